"""Languages of held-out texts, and of odd ones."""

import numpy as np
import pytest

from vaultsight.llm.language_id import identify_languages, train_language_id

# Made-up words: each language has its own syllables, and some that all share.
SYLLABLES = {"aa": "ka lo mi ta", "bb": "sch ung ein ta", "cc": "éa ñu çi ta"}


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(4)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang].split(), 3))
    return [(k, lang, " ".join(word(lang).capitalize() for _ in range(12)))
            for k, lang in enumerate(rng.choice(list(SYLLABLES), 600, p=[0.8, 0.15, 0.05]))]


def predictions(spark, model, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    return [(r.lang_pred, r.score) for r in identify_languages(df.coalesce(1), model).collect()]


@pytest.fixture(scope="module")
def model(spark, texts):
    rows = [(k, t, str(lang)) for k, lang, t in texts[:400]]
    rows += [(None, "ka lo", None), (900, None, "aa"), (901, "", "bb"), *rows[:20]]
    return train_language_id(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_texts(spark, model, texts):
    found = predictions(spark, model, [(k, t, None, None) for k, _, t in texts[400:]])
    assert [lang for lang, _ in found] == [lang for _, lang, _ in texts[400:]]
    assert all(0.9 < s <= 1 for _, s in found)


def test_new_words_are_judged_by_their_parts(spark, model):
    rows = [(1, "schungeineinschung", None, None), (2, "ÇIÑUÉAÉAÑUÇI, 12", None, None), (3, "kalomikalomi", None, None)]
    assert [lang for lang, _ in predictions(spark, model, rows)] == ["bb", "cc", "aa"]


def test_odd_texts(spark, model, texts):
    rows = [(1, None, "aa", "x"), (2, "", None, None), (3, "12 + 7 = 19 !?", None, None), (None, "ka", None, None),
            (4, "日本", None, None), (5, " ".join(t for _, lang, t in texts if lang == "cc") * 200, None, None)]
    found = predictions(spark, model, rows)
    assert found[:3] == [("und", 0.0)] * 3
    # Unknown letters leave the most frequent language.
    assert [lang for lang, _ in found[3:]] == ["aa", "aa", "cc"] and all(0 <= s <= 1 for _, s in found)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert predictions(spark, train_language_id(none), [(1, "word", None, None)]) == [("und", 0.0)]
    assert identify_languages(none, train_language_id(none)).count() == 0
