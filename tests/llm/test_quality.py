"""The quality model on made-up good and bad texts, and on odd ones."""

import random

import numpy as np

from vaultsight.llm.quality import estimate_accuracies, score_quality, train_quality_model


def _texts(rng, n):
    words = [a + b for a in ("ba", "ko", "li", "mu", "ter") for b in ("na", "so", "ti", "ren", "")]
    for key in range(n):
        text = rng.choices(words, k=rng.randint(30, 120))
        kind = rng.choice(["good"] * 6 + ["shouted", "repeated", "symbols", "insults"])
        if kind == "shouted":
            text = [w.upper() + "!!" for w in text]
        elif kind == "repeated":
            text = [w for w in text[:8] for _ in range(12)]
        elif kind == "symbols":
            text = [w + rng.choice(["###", "$$$", "%%%"]) for w in text]
        elif kind == "insults":  # made-up words, known to the model only from the reviews
            text += rng.choices(["grobnik", "zwurf", "plaxen", "druffel", "mokschi"], k=4)
            rng.shuffle(text)
        yield key, " ".join(text), kind


def test_held_out_accuracy(spark):
    rows = list(_texts(random.Random(6), 3000))
    docs = spark.createDataFrame([(k, t, 0.5) for k, t, _ in rows], "doc_id long, text string, bad_probability double")
    reviews = spark.createDataFrame([(k, kind != "good", kind == "insults") for k, _, kind in rows if k % 3 == 0]
                                    + [(1, None, None), (None, True, True)], "doc_id long, bad boolean, toxic boolean")
    model = train_quality_model(docs.filter("doc_id < 2000").repartition(3), reviews)
    got = {r.doc_id: r.bad_probability > 0.5 for r in
           score_quality(docs.filter("doc_id >= 2000"), model).select("row.doc_id", "bad_probability").collect()}
    right = [got[k] == (kind != "good") for k, _, kind in rows if k >= 2000]
    assert sum(right) >= 0.97 * len(right)
    insulting = [got[k] for k, _, kind in rows if k >= 2000 and kind == "insults"]
    assert len(model.insults) == 5 and sum(insulting) >= 0.97 * len(insulting)


def test_odd_rows_and_no_training_data(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "a " * 50_000), (1, " \n")], "doc_id long, text string")
    reviews = spark.createDataFrame([], "doc_id long, bad boolean, toxic boolean")
    for train in (docs, docs.limit(0)):
        scores = score_quality(docs, train_quality_model(train, reviews)).collect()
        assert len(scores) == 4 and all(0 <= r.bad_probability <= 1 for r in scores)


def test_well_written_insults_are_bad_without_a_review():
    # Votes in base 3, five on style, then insults, then the review (0 good, 1 bad, 2 none).
    good, insulting, symbols = 2 * 3 ** 6, 3 ** 5 + 2 * 3 ** 6, 1 + 3 + 2 * 3 ** 6
    reviewed_good, reviewed_poor = 0, 1 + 3 + 3 ** 6
    patterns = np.array([good, insulting, symbols, reviewed_good, reviewed_poor])
    bad = estimate_accuracies(patterns, np.array([6000.0, 300, 800, 3000, 500]))
    assert (bad > 0.5).tolist() == [False, True, True, False, True]
