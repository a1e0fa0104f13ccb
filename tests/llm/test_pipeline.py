"""The whole pipeline on a small set of tables."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline

from tests.conftest import data_root


def test_every_stage_keeps_the_columns_and_most_documents(spark):
    tables = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns, name
    mix = corpus_pipeline.run(spark, tables)
    assert mix.columns == ["shard", "place", "source", "text"] and mix.count() > 0
    assert count > docs.count() > count // 2


WORDS = "the old farmer walked along river banks and sold fresh apples to every neighbour near a quiet village".split()


@pytest.fixture()
def tables(spark, tmp_path):
    """Made-up reviews and a benchmark item."""
    spark.createDataFrame([(k, 1, 0) for k in range(10)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


ITEM = "Which of the seven wooden bridges did the tired postman cross before noon on that rainy day?"


def text(seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ly"]) for _ in range(60))


def documents(spark, rows):
    """Rows with columns that clash with names that the stages use themselves."""
    return spark.createDataFrame([(key, t, "en", "a", len(t or ""), 1, "x") for key, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, id int, row string")


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:4])
def test_odd_rows_pass_each_stage(spark, tables, name, stage):
    rows = [(k, text(k)) for k in range(40)] + [(5, text(5)), (None, text(90)), (None, text(91)), (50, None), (None, None), (51, "")]
    docs = documents(spark, rows).repartition(3)
    kept = stage(spark, docs, tables)
    assert kept.columns == docs.columns
    found = Counter((r.doc_id, r.text or "") for r in kept.collect())
    if name == "quality":  # without a word there is little to judge
        found, rows = Counter({k: n for k, n in found.items() if k[1]}), [r for r in rows if r[1]]
    assert found == Counter((key, t or "") for key, t in rows)
    assert stage(spark, docs.limit(0), tables).count() == 0


def test_stages_remove_what_they_should(spark, tables):
    stages = dict(corpus_pipeline.STAGES)
    leaked = documents(spark, [(1, f"{text(1)} {ITEM}"), (2, text(2)), (None, f"{ITEM} {text(3)}"), (None, text(4))])
    assert {r.text for r in stages["decontamination"](spark, leaked, tables).collect()} == {text(2), text(4)}
    copies = documents(spark, [(7, text(1)), (3, text(1) + " end"), (9, text(2)), (None, text(1)), (9, text(2))])
    assert sorted((r.doc_id or 0) for r in stages["similar_texts"](spark, copies, tables).collect()) == [0, 3, 9, 9]
    line = "This line of more than forty characters is in every single document."
    repeated = documents(spark, [(k, f"{text(k)}\n{line}") for k in range(6)])
    kept = stages["line_dedup"](spark, repeated, tables).collect()
    assert [r.doc_id for r in kept if line in r.text] == [5] and all(r.n_chars == len(r.text) for r in kept)


def test_mix_of_odd_rows(spark, tables):
    docs = documents(spark, [(k, text(k)) for k in range(20)] + [(None, text(30)), (40, None), (41, ""), (3, text(3))])
    mix = dict(corpus_pipeline.STAGES)["mixing"]
    words = sum(len(r.text.split()) for r in mix(spark, docs, tables).collect())
    assert abs(words - 21 * 60) <= 12
    assert mix(spark, docs.limit(0), tables).count() == 0
