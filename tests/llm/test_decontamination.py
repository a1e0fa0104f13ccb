"""Benchmark items in documents, copied or with other values in their slots."""

from vaultsight.llm.decontamination import find_benchmark_items

ITEM = "A farmer sells 12 apples to Maria and 30 pears to Tom, so how many km did the 12 apples of Maria travel?"


def test_copies_and_changed_questions(spark):
    texts = {
        1: "Before it. " + ITEM + " After it.",
        2: ITEM.replace("12", "7").replace("Maria", "Ada").replace("30", "99"),
        3: ITEM.replace("12 apples of", "13 apples of").replace("Maria travel", "Eve travel"),  # first half as it was
        4: "A farmer sells nothing of that kind to anybody in this whole long sentence.",
        5: None, 6: "", 7: "12 12 12 12 12 12 12 12 12 12 12", 8: "x " * 60_000 + ITEM.upper(),
        9: ITEM.replace(" ", "\n  "),
        10: ITEM.replace("12", "5").replace("30", "5").replace("Maria", "Ada").replace("Tom", "Ada"),
        11: ITEM.replace("12 apples to Maria", "7 apples to Ada").replace("30", "9").replace("Tom", "Bob")
        .replace("12 apples of", "8 apples of"),  # 12 stands for 7 and 8
    }
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in texts.items()] + [(1, texts[1], 0, 0)],
                                 "doc_id long, text string, item long, slots int").repartition(3)
    benchmark = spark.createDataFrame([(10, ITEM), (10, ITEM), (11, "too short"), (12, None), (None, "1 2 3 4 5 6 7 8 9")],
                                      "item_id long, text string")
    got = {r.doc_id: r for r in find_benchmark_items(docs, benchmark).collect()}
    assert sorted(got) == [1, 2, 3, 8, 9, 10]
    assert (got[1].item_id, got[1].first_word, got[1].changed_slots) == (10, 2, 0)
    assert got[2].changed_slots > 0
    assert find_benchmark_items(docs.limit(0), benchmark).count() == 0
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0


def test_rows_without_a_key(spark):
    docs = spark.createDataFrame([(None, ITEM), (None, "Nothing of this kind is in here at all, not a single word."), (1, "no")],
                                 "doc_id long, text string")
    found = find_benchmark_items(docs, spark.createDataFrame([(10, ITEM), (None, "1 hour"), (None, ITEM)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id or 0, r.changed_slots) for r in found.collect()) == [(None, 0, 0), (None, 10, 0)]


def test_short_items_and_items_of_values(spark):
    items = {1: "What is 12 * 7 + 5 - 3 ?", 2: "What is the capital of France?", 3: "3 4 5 6 7 8 9 10 11 12", 4: "?", 5: ""}
    texts = {1: "Now: What is 12 * 7 + 5 - 3? It is 86.", 2: "he asks, What is the capital of France?", 3: "What is 8 * 9 + 1 - 2 ?",
             4: "Say: what is the capital of Spain?", 5: "1 2 3 4 5 6 7 8 9 10 11 12 13", 6: "20 21 22 23 24 25 26 27 28 29 30 31",
             7: "What is 8 * 9 + 1 or 2 ?", 8: "5 - 3", 9: "?", 10: "", 11: "7 + 5 - 3 apples"}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "id long, text string")
    found = find_benchmark_items(frame(texts), frame(items), key="id", item="id").toDF("doc", "item", "first", "n", "changed")
    assert sorted((r.doc, r.item) for r in found.collect()) == [(1, 1), (2, 2), (3, 1), (4, 2), (5, 3)]
