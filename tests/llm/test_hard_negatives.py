"""Hard negatives against a search through all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vaultsight.llm import hard_negatives
from vaultsight.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, anchor string, id int"


def expected(rows, n_positives=5, n_negatives=10):
    """Every row's answer by sorting all scores."""
    usable = {}
    for key, vector, label, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[2] is None, r[2] or 0)):
        if key is not None and label is not None and vector and len(vector) == 8 and all(
                x is not None and np.isfinite(x) for x in vector):
            usable.setdefault(key, (label, np.floor(256 * np.array(vector)).astype(np.int64)))
    found = []
    for a in (k for k in usable if k % 10 == 0):
        label, vector = usable[a]
        scores = sorted((-int(v @ vector), k) for k, (_, v) in usable.items() if k != a)
        same = [(k, -s) for s, k in scores if usable[k][0] == label][:n_positives]
        for positive, p in same:
            fits = [(k, -s) for s, k in scores if usable[k][0] != label and 30 * p <= -100 * s <= 90 * p]
            found += [(a, positive, rank, k, p, s) for rank, (k, s) in enumerate(fits[:n_negatives], 1)]
    return sorted(found)


def mined(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(map(tuple, mine_hard_negatives(df, F.col("id") % 10 == 0).collect()))


@pytest.mark.parametrize("block", [8192, 50])
def test_equals_search_through_all(spark, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 8)) + rng.normal(size=(4, 8))[rng.integers(0, 4, 600)]
    vectors[200:320] = vectors[200]  # copies tie
    labels = rng.choice([1, 2, 3], 600, p=[0.7, 0.2, 0.1]).tolist()
    rows = [(k, v.tolist(), l, "x", 1) for k, (v, l) in enumerate(zip(vectors, labels))]
    rows += rows[:30]  # repeated rows
    rows += [(1000, None, 1, None, 1), (1010, [1.0] * 8, None, None, 1), (1020, [float("nan")] * 8, 1, None, 1),
             (1030, [float("inf")] * 8, 1, None, 1), (1040, [None] + [1.0] * 7, 1, None, 1), (1050, [], 1, None, 1),
             (None, [9.0] * 8, 1, None, 1), (1060, [1.0] * 5, 1, None, 1), (1070, [0.0] * 8, 1, None, None)]
    want = expected(rows)
    assert len(want) > 1000 and mined(spark, rows) == want


def test_few_rows(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(10, [1.0] * 8, 1, None, None)]) == []
    near = [(10, [1.0] * 8, 1, None, 1), (11, [1.0] * 8, 1, None, 1), (12, [0.5] * 8, 2, None, 1)]
    assert mined(spark, near) == [(10, 11, 1, 12, 8 * 256 * 256, 8 * 256 * 128)]
