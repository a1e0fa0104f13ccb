"""The language model against a direct computation with dictionaries."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vaultsight.llm import language_model
from vaultsight.llm.language_model import score_texts, train_language_model


def _tokens(text):
    return [*(text or "").lower().split(), "</s>"]


def _discount(sizes):
    n = Counter(min(c, 5) for c in sizes)
    if not all(n[k] for k in (1, 2, 3, 4)):
        return [0, 0.5, 1.0, 1.5]
    y = n[1] / (n[1] + 2 * n[2])
    found = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
    return [0, *(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))]


def _model(texts, order):
    """Probability function of a token after its context."""
    counts = Counter()
    for text in texts:
        padded = ["<s>"] * (order - 1) + _tokens(text)
        counts.update(tuple(padded[i:i + order]) for i in range(len(padded) - order + 1))
    levels = {order: counts}
    for n in range(order - 1, 0, -1):
        levels[n] = Counter(g[1:] for g in levels[n + 1])
    discounts = {n: _discount(c.values()) for n, c in levels.items()}
    followers = {n: defaultdict(dict) for n in levels}
    for n, c in levels.items():
        for gram, count in c.items():
            followers[n][gram[:-1]][gram[-1]] = count

    def chance(context, word):
        n = len(context) + 1
        lower = chance(context[1:], word) if n > 1 else 1 / (len(levels[1]) + 1)
        seen = followers[n].get(context)
        if not seen:
            return lower
        d = discounts[n]
        count = seen.get(word, 0)
        return (count - d[min(count, 3)] + lower * sum(d[min(c, 3)] for c in seen.values())) / sum(seen.values())
    return chance


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_direct_computation(spark, order):
    rng = random.Random(order)
    words = ["Um", "um", "ü", "ab", "ba", *(f"w{int(rng.paretovariate(0.7))}" for _ in range(60))]
    train = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(60)] + [None, ""]
    test = [*train[:5], "unseen words only", None, "ab " * 5000]
    model = train_language_model(spark.createDataFrame([(t,) for t in train], "text string").repartition(4),
                                 order=order)
    got = score_texts(spark.createDataFrame(list(enumerate(test)), "score int, text string"), model, "score")
    chance = _model(train, order)
    frequencies = Counter(t for text in train for t in _tokens(text))
    total = sum(frequencies.values()) + len(frequencies) + 1
    assert model.tokens == sum(frequencies.values())
    for row, text in zip(sorted(got.collect()), test):
        tokens = _tokens(text)
        padded = ["<s>"] * (order - 1) + tokens
        score = sum(math.log10(chance(tuple(padded[i:i + order - 1]), padded[i + order - 1]))
                    for i in range(len(tokens)))
        assert row[1] == len(tokens) and row.n_known == sum(t in frequencies for t in tokens)
        assert math.isclose(row.base_score, sum(math.log10((frequencies[t] + 1) / total) for t in tokens))
        assert math.isclose(row[4], score, rel_tol=1e-9)


def test_training_on_nothing(spark):
    docs = spark.createDataFrame([(1, "a b")], "id int, text string")
    model = train_language_model(docs.limit(0))
    assert [tuple(r)[:3] for r in score_texts(docs, model, "id").collect()] == [(1, 3, 0)]
    assert score_texts(docs.limit(0), model, "id").count() == 0


def test_two_words_before_count(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d b e")] * 5, "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b c"), (2, "a b e")], docs.schema)
    likely, unlikely = score_texts(asked, train_language_model(docs), "doc_id").sort("doc_id").collect()
    assert likely.score > unlikely.score + 0.1


class _Numbers:
    """Numbers words by the upper half of their hash."""

    def look_up(self, words, column):
        return np.ones(len(words), bool), (words >> np.uint64(32)) + np.uint64(1)


@pytest.mark.parametrize("at_once", [1, 5, 7])
def test_counts_do_not_depend_on_parts(monkeypatch, at_once):
    batch = pa.RecordBatch.from_pydict({"text": ["a b a b c " * 9, None, "b", "a b c d e f g", ""]})

    def ngrams():
        counts = Counter()
        for rows in language_model._count_texts(3, 4, _Numbers())(iter([batch, batch])):
            for row in rows.to_pylist():
                for count, *words in zip(*(c.tolist() for c in language_model._unpack_ngrams(row["parts"]))):
                    counts[tuple(words)] += count
        return counts
    whole = ngrams()
    monkeypatch.setattr(language_model, "TOKENS_AT_ONCE", at_once)
    assert ngrams() == whole and whole.total() == 2 * (46 + 1 + 2 + 8 + 1)
