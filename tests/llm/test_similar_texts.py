"""Similar texts against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa

from vaultsight.llm import similar_texts
from vaultsight.llm.similar_texts import similar_text_groups


def _expected(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = ({tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
                     or ({tuple(words)} if words else set()))
    group = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= percent * len(sets[a] | sets[b]) and group[a] > group[b]:
                    group[a], changed = group[b], True
    return sorted((k, len(sets[k]), group[k]) for k in sets)


def _rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(150)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    texts = [None, "", " \t\n", "Solo", "solo", "two words", "Two  Words", "a b c", "x " * 3000]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(20, 90))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
        texts += [" ".join(base), passage + " " + " ".join(base)]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 4)
    rows = _rows()
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc long, text string, size string")
    for n, percent in ((3, 90), (3, 60), (5, 80)):
        got = similar_text_groups(docs.repartition(3), "doc", ngram=n, percent=percent)
        assert sorted(map(tuple, got.collect())) == _expected(rows, n, percent)


def test_missing_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "one two three"), (3, "one two three"), (3, "one two three")],
                                 "doc long, text string")
    got = similar_text_groups(docs, "doc", ngram=3).collect()
    assert sorted(map(tuple, got), key=str) == [(3, 1, 3), (3, 1, 3), (None, 1, None)]
    assert similar_text_groups(docs.limit(0), "doc").count() == 0


def test_groups_that_cannot_match_are_not_compared_in_full(monkeypatch, tmp_path):
    """Many texts share rare phrases, yet only texts whose prefixes agree are compared as a whole."""
    rng = np.random.default_rng(3)
    common, sets = np.arange(3, dtype=np.uint64), []
    for k in range(300):
        own = rng.choice(np.arange(100, 1_000_000, dtype=np.uint64), 97, replace=False)
        sets.append(np.concatenate([common, own]))
    sets[7] = sets[200].copy()
    sets[7][-4:] = [11, 12, 13, 14]
    np.concatenate(sets).tofile(tmp_path / "0")
    compared = []
    in_full = similar_texts._similar
    monkeypatch.setattr(similar_texts, "_similar",
                        lambda found, *rest: compared.append(len(found)) or in_full(found, *rest))
    columns = {"id": range(300), "size": [100] * 300, "part": [0] * 300, "start": range(0, 30_000, 100),
               "prefix_key": range(300)}
    members = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns.values()], names=list(columns))
    block = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, 300], pa.int32()), members)], ["sets"])
    links, = similar_texts._compare(str(tmp_path), 90)(iter([block]))
    assert links.to_pylist() == [{"a": 200, "b": 7}]
    assert compared == [2]
