"""Importance resampling against a plain computation, one document after the other."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from vaultsight.llm.target_resampling import draw_highest, score_by_target

BUCKETS = 500


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % BUCKETS for r in runs]


def expected(docs, target, longest, percent, min_words):
    documents = Counter(b for _, t in docs for b in features(t, longest)[1])
    wanted = Counter(b for t in target for b in features(t, longest)[1])
    s_all, t_all = (sum(c.values()) + BUCKETS for c in (documents, wanted))
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((documents[b] + 1) * t_all)))
    rows = []
    for key, text in docs:
        words, found = features(text, longest)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([key, words, len(found), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[-1] = rank
    return sorted(rows, key=str)


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_equals_plain_computation(spark, longest):
    rng = np.random.default_rng(longest)
    words = ["Alpha", "beta", "ÉTÉ", "été", "x1", "42", "über", "Zeta", "日本", "end"]
    gaps = [" ", ", ", "\n", "-", "\x00", "\t\t"]
    text = lambda n: "".join(words[int(w)] + gaps[int(g)] for w, g in zip(rng.choice(10, n, p=np.arange(1, 11) / 55),
                                                                          rng.integers(0, 6, n)))
    docs = [(k, text(int(rng.integers(0, 40)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, "..."), (303, text(60_000)), (304, "one"), (None, text(30)), *docs[:5]]
    target = [text(12)[::-1] for _ in range(20)] + ["Alpha beta alpha beta", None]
    scored = score_by_target(
        spark.createDataFrame([(k, t, 1, "x") for k, t in docs], "doc_id long, text string, score int, key string")
        .repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), longest=longest, buckets=BUCKETS)
    got = sorted((list(r) for r in draw_highest(scored, percent=30, min_words=20).collect()), key=str)
    assert got == expected(docs, target, longest, 30, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert draw_highest(score_by_target(none, none)).count() == 0
    one = spark.createDataFrame([(1, "only one")], "doc_id long, text string")
    assert [r["rank"] for r in draw_highest(score_by_target(one, none)).collect()] == [None]
