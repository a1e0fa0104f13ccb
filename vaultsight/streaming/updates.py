"""The result table of a stream: the newest row of every key.

Each micro-batch adds the rows whose keys changed in a folder of its own. Once
there are many of them, a run ends by writing the newest rows as a base, and
later batches are kept with that base. Reading the result therefore costs as much
as its keys and the last few batches, however old the stream is.

A batch that is replayed after a failure adds nothing if its rows are there
already, so a restart counts nothing twice, also where the rows of a key are summed
up. A base is written only when every batch before it has been committed to the
stream's checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vaultsight.plans.storage import committed_children, latest_snapshot, write_snapshot

BATCH_COL = "_batch"

#: Batches that are kept beside a base before the next one is written.
COMPACT_AFTER = 16


def _batches(spark: SparkSession, table: str) -> tuple[str | None, str]:
    """The newest base, if any, and the folder of the batches after it."""
    base = latest_snapshot(spark, f"{table}/base")
    return base, f"{table}/after/{base.rsplit('/', 1)[1] if base else 'start'}"


def add_batch(rows: DataFrame, table: str, batch_id: int) -> None:
    """Add the changed rows of one micro-batch, unless an earlier try has added them."""
    _, folder = _batches(rows.sparkSession, table)
    name = f"batch={batch_id:012d}"
    if not any(child.startswith(name) for child in committed_children(rows.sparkSession, folder)):
        rows.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.parquet(f"{folder}/{name}-{uuid.uuid4().hex[:8]}")


def read_updates(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The base and all later rows; ``schema`` is that of the added rows."""
    base, folder = _batches(spark, table)
    paths = [f"{folder}/{name}" for name in committed_children(spark, folder)] + ([base] if base else [])
    schema = StructType([*schema.fields]).add(BATCH_COL, "long")
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def newest_rows(spark: SparkSession, table: str, keys: list[str], schema: StructType,
                order: str = BATCH_COL) -> DataFrame:
    """The newest row of every key, in the columns of ``schema``.

    ``order`` is a SQL expression that is largest for that row, if it is not the one of the latest batch.
    """
    return _newest(read_updates(spark, table, schema), keys, order).select(*schema.names)


def _newest(updates: DataFrame, keys: list[str], order: str) -> DataFrame:
    values = F.struct(*(c for c in updates.columns if c not in keys))
    return updates.groupBy(*keys).agg(F.max_by(values, F.expr(order)).alias("v")).select(*keys, "v.*")


def summed_rows(updates: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key with the sums of its values, for tables whose batches hold changes of them."""
    values = [c for c in updates.columns if c not in (*keys, BATCH_COL)]
    return updates.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in values))


def compact(spark: SparkSession, table: str, keys: list[str], schema: StructType,
            order: str | None = BATCH_COL) -> None:
    """Write a new base if enough batches have gathered. No batch may be in progress.

    Without an ``order`` the rows of a key are summed up.
    """
    _, folder = _batches(spark, table)
    if len(committed_children(spark, folder)) >= COMPACT_AFTER:
        updates = read_updates(spark, table, schema)
        write_snapshot(_newest(updates, keys, order) if order else summed_rows(updates, keys), f"{table}/base")
