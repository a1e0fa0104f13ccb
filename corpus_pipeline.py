"""Turn raw documents into a training mix, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage
before it kept. All but the last return the columns of ``documents``, and any
others that the table has.

A missing text counts as an empty one, which most stages keep as such; an empty
table stays empty. Repeated rows share a key and stay or go together. Rows
without a key are judged like others, but are similar to nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm import decontamination, line_dedup, mixing, quality, similar_texts
from vaultsight.llm.hash_tables import broadcast_if_small, new_job_folder, stored
from vaultsight.sources import table_path


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Rewritten texts with the other columns, in the order of the input."""
    return changed.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))


def _name() -> Column:
    """Names a row by its key, or by its text if it has none."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(F.col("text")))


def _without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Leave out the rows whose names are in the only column of ``removed``."""
    return docs.join(broadcast_if_small(removed.toDF("removed name")), _name() == F.col("removed name"), "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.train_quality_model(docs, quality.read_reviews(spark, tables_dir))
    return _as_documents(quality.score_quality(docs, model).filter("bad_probability < 0.5"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines that another one keeps; n_chars is the new length."""
    changed = line_dedup.drop_repeated_lines(docs, line_dedup.update_line_index(docs))
    return _as_documents(changed, docs).withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest key of each group of similar texts."""
    groups = stored(similar_texts.similar_text_groups(docs, "doc_id").filter("group_id != doc_id").select("doc_id"),
                    new_job_folder(spark, "pipeline"))
    return _without(docs, groups)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, not even one with other values."""
    named = docs.select(_name().alias("doc_id"), "text")
    found = decontamination.find_benchmark_items(named, spark.read.parquet(table_path(tables_dir, "benchmark")))
    return _without(docs, stored(found.select("doc_id").distinct(), new_job_folder(spark, "pipeline")))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Blocks of text in the order of training, sources at their target weights."""
    return mixing.mixed_texts(docs, mixing.plan_mix(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("similar_texts", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    location = new_job_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"{location}/{name}")
    return docs
