"""Nearest vectors against exact distances to all vectors."""

import numpy as np

from vaultsight.llm.nearest_vectors import nearest_vectors


def test_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(12, 32))
    vectors = centres[rng.integers(0, 12, 3000)] + 0.4 * rng.normal(size=(3000, 32))
    vectors[100:400] = vectors[100]
    odd = [(5000, None, 1), (5001, [0.0] * 32, 1), (5002, [1.0] * 31 + [None], 1), (5003, [float("nan")] * 32, 1),
           (5004, [float("inf")] * 32, 1), (5005, [], 1), (None, [1.0] * 32, 1)]
    rows = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)] + odd,
                                 "vec_id long, embedding array<double>, rank int").repartition(4)
    got = {}
    for r in nearest_vectors(rows, rows.filter("vec_id % 50 = 0")).sort("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    hits = 0
    for q in range(0, 3000, 50):
        distance = np.sqrt(((vectors - vectors[q]) ** 2).sum(1))
        nearest = [k for k in np.lexsort((np.arange(3000), distance)) if k != q][:10]
        assert len(got[q]) == 10 and all(np.isclose(distance[k], d) for k, d in got[q])
        hits += len({k for k, _ in got[q]} & set(nearest))
        if 100 <= q < 400:
            assert [k for k, _ in got[q]] == nearest
    assert sorted(got) == list(range(0, 3000, 50)) and hits >= 0.95 * 600


def test_recall_of_many_weakly_clustered_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = 0.3 * rng.normal(size=(12, 64))[rng.integers(0, 12, 20_000)] + rng.normal(size=(20_000, 64))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>").repartition(4)
    got = {}
    for r in nearest_vectors(rows, rows.filter("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    true = {q: set(np.argsort(((vectors - vectors[q]) ** 2).sum(1))[1:11].tolist()) for q in range(0, 20_000, 100)}
    assert sum(len(got[q] & true[q]) for q in true) >= 0.93 * 10 * len(true)


def test_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 2.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_vectors(rows, rows).sort("query_id").collect()] == [
        (1, 1, 2), (2, 1, 1)]
    assert nearest_vectors(rows.limit(0), rows.limit(0)).count() == 0
