"""Mixing: targets, draws, permutations and the words that end up in the mix."""

from collections import Counter

import numpy as np

from vaultsight.llm.mixing import mixed_texts, permuted, plan_mix, shard_slots, target_sizes, words_taken


def test_targets_share_what_full_sources_cannot_take():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    assert target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert target_sizes([0, 0], [5, 2]) == [0.0, 0.0]


def test_shards_share_all_slots():
    slots = np.array([500, 0, 77, 3])
    parts = [shard_slots(slots, 7, k, 1) for k in range(7)]
    assert sum(n for _, n in parts).tolist() == slots.tolist()
    assert all((a + n == b).all() for (a, n), (b, _) in zip(parts, parts[1:]))
    assert {int(n.sum()) for _, n in parts} <= {82, 83}


def test_permutations_are_one_to_one():
    for size in (1, 2, 3, 64, 1000):
        orders = [permuted(np.arange(size), size, seed).tolist() for seed in (1, 2)]
        assert all(sorted(o) == list(range(size)) for o in orders)
    assert orders[0] != orders[1]


def test_texts_match_the_words_taken(spark):
    rows = [(k, " ".join(f"d{k}" for _ in range(k * 7 % 50)), ["b", "a", None, "Z"][k % 4], 1) for k in range(80)]
    rows += [(100, None, "a", 1), (101, " ", "only blank", 1), (None, "x y z", "b", 1), (5, rows[5][1], rows[5][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, number int").repartition(3)
    plan = plan_mix(docs, block_words=8)
    taken = words_taken(spark, plan).collect()
    assert len(taken) == len(set(rows))
    by_source = Counter()
    for r in taken:
        assert 0 <= r.taken <= 3 * r["size"]
        by_source[r.source, r.target] += r.taken
    assert all(abs(n - target) <= 2 for (_, target), n in by_source.items())
    words = Counter(w for r in mixed_texts(docs, plan).collect() for w in r.text.split())
    assert all(words[f"d{r.id}"] == r.taken for r in taken if 0 <= r.id < 100)


def test_small_sources_and_rows_without_a_key(spark):
    rows = [(None, f"{s}{k} " * 10, s) for s in ("a", "b", "c") for k in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = words_taken(spark, plan_mix(docs)).collect()
    assert len(taken) == 18
    by_source = Counter()
    for r in taken:
        by_source[r.source, r.target] += r.taken
    assert sorted(t for _, t in by_source) == [22.5, 45.0, 112.5]
    assert all(abs(n - target) <= 1 for (_, target), n in by_source.items())


def test_draws_are_random_at_every_size():
    for scale in (1, 10**10):
        slots = np.array([600, 300, 100]) * scale
        parts = np.array([shard_slots(slots, 50, k, 3)[1] for k in range(50)])
        assert (parts.sum(axis=0) == slots).all() and len(set(parts[:, 0].tolist())) > 5
        assert (abs(parts[:, 0] / parts.sum(axis=1) - 0.6) < 0.4).all()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    plan = plan_mix(docs)
    assert words_taken(spark, plan).count() == 0 and mixed_texts(docs, plan).count() == 0
