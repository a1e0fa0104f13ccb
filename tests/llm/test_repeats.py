"""Line and passage deduplication against direct computations on small texts."""

import random
import re

import numpy as np

from vaultsight.llm.line_dedup import CuckooFilter, drop_repeated_lines, update_line_index
from vaultsight.llm.passage_dedup import remove_repeated_passages

BLANK = " \t\n\v\f\r"


def _texts(rng, separator):
    pool = [" ".join(rng.choices(["Ab", "cd", "é", "efg", "hi"], k=rng.randint(1, 14))) + "." for _ in range(40)]
    texts = [separator.join(rng.choice(pool) for _ in range(rng.randint(0, 15))) for _ in range(60)]
    return [*texts, None, "", "\n\n", " \t ", "x" * 50_000]


def _without_lines(rows, min_docs=3, min_chars=12):
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(BLANK))
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs
                or max(holders[key(x)]) == doc]
        result.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(result)


def _lines(docs, index):
    return sorted(map(tuple, drop_repeated_lines(docs, index, "id").select(
        "row.id", "text", "n_lines", "n_dropped").collect()))


def test_lines_after_additions_and_deletions(spark):
    rows = list(enumerate(_texts(random.Random(1), "\n")))
    frame = lambda part: spark.createDataFrame([(k, t, 1) for k, t in part], "id long, text string, n_lines int")
    limits = {"key": "id", "min_docs": 3, "min_chars": 12}
    whole = update_line_index(frame(rows).repartition(3), **limits)
    assert _lines(frame(rows), whole) == _without_lines(rows)
    fewer = update_line_index(frame([]), frame(rows[20:]), whole, key="id")
    assert _lines(frame(rows[:20]), fewer) == _without_lines(rows[:20])
    again = update_line_index(frame(rows[20:]), None, fewer, key="id")
    assert _lines(frame(rows), again) == _without_lines(rows)


def test_rows_of_one_document_count_once(spark):
    line = "a line that two documents hold"
    docs = spark.createDataFrame([(k, line) for k in (1, 1, 1, 1, 2, 2)], "id long, text string").repartition(6)
    index = update_line_index(docs, key="id", min_docs=3, min_chars=12)
    assert {r[3] for r in _lines(docs, index)} == {0}


def test_cuckoo_filter_holds_what_it_was_given():
    keys = np.random.default_rng(3).integers(0, 2**64, 5000, dtype=np.uint64)
    lines = CuckooFilter.with_room_for(4000)
    assert lines.add(keys[:4000]) and lines.holds(keys[:4000]).all()
    assert lines.holds(keys[4000:]).mean() < 0.01
    lines.remove(keys[:2000])
    assert lines.holds(keys[2000:4000]).all() and lines.holds(keys[:2000]).mean() < 0.01


def _without_passages(rows, min_words):
    runs, split = {}, {}
    for doc, text in sorted(rows):
        split[doc] = s = [x for x in re.split(r"(?<=[.!?] )|(?<=\n)", text or "") if x] or [""]
        enough = lambda i, j: sum(len(x.split()) for x in s[i:j]) >= min_words
        ahead = {(i, next((j for j in range(i + 1, len(s) + 1) if enough(i, j)), None)) for i in range(len(s)) if s[i].split()}
        back = {(next((i for i in range(j - 1, -1, -1) if enough(i, j)), None), j) for j in range(1, len(s) + 1) if s[j - 1].split()}
        for i, j in ahead | back:
            if i is not None and j is not None:
                runs.setdefault(tuple(tuple(x.lower().split()) for x in s[i:j]), []).append((doc, i, j))
    gone = {(doc, k) for copies in runs.values() for doc, i, j in sorted(copies)[1:] for k in range(i, j)}
    return [(doc, len(s), "".join(x for k, x in enumerate(s) if (doc, k) not in gone))
            for doc, s in split.items()]


def test_passages_equal_direct_computation(spark):
    texts = [t for t in _texts(random.Random(2), " ") if t != " \t "] + ["No stop at all " * 50]
    rows = [(k, t) for k, t in enumerate(texts) if t != "\n\n"]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = remove_repeated_passages(docs, min_words=10).select("row.doc_id", "n_sentences", "text")
    assert sorted(map(tuple, got.collect())) == _without_passages(rows, 10)


def test_whole_passages_and_single_sentences_go(spark):
    sentence = lambda name, n: " ".join(f"{name}{k}" for k in range(n)) + ". "
    passage = sentence("a", 30) + sentence("b", 12) + sentence("c", 10)
    rows = [(1, "One. " + passage + "Two."), (2, "Three. " + passage + sentence("d", 40)), (3, sentence("e", 200)), (4, sentence("e", 200))]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.select("row.doc_id", "text").collect()} == {
        1: rows[0][1], 2: "Three. " + sentence("d", 40), 3: rows[2][1], 4: ""}


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_lines(docs, update_line_index(docs)).count() == 0
    assert remove_repeated_passages(docs).count() == 0
