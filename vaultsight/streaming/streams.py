"""Structured Streaming versions of the real-time reports.

Each stream keeps its aggregation state in Spark's state store under a
checkpoint folder and emits, per micro-batch, the rows whose keys changed
(``update`` mode). They are added to the stream's result table (see ``updates``),
and the report is the newest row per key. No watermark is used: sums are
order-independent, so arbitrarily late rows simply update their key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.functions import credit_rule_amount, floor_at_zero, month_label, normalized_type
from vaultsight.functions.expressions import normalized_type_sql
from vaultsight.plans.storage import path_exists, warehouse_root, write_snapshot
from vaultsight.sources import landing
from vaultsight.sources.tables import SCHEMAS, table_path
from vaultsight.streaming.updates import add_batch, compact, newest_rows


def read_stream(spark: SparkSession, path: str, name: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream a table's files with its declared schema.

    ``path`` is either a folder the files arrive in or a single Parquet file.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path_exists(spark, path) and _is_dir(spark, path):
        return reader.parquet(path)
    return (reader.option("pathGlobFilter", os.path.basename(path))
            .parquet(os.path.dirname(path)))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


def drain(stream: DataFrame, state_dir: str, handle: Callable[[DataFrame, int], None],
          mode: str = "append") -> None:
    """Pass every micro-batch to ``handle`` until all that has arrived is processed."""
    (stream.writeStream.outputMode(mode).option("checkpointLocation", f"{state_dir}/checkpoint")
     .foreachBatch(handle).trigger(availableNow=True).start().awaitTermination())


def run_updates(updates: DataFrame, state_dir: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregation until its source is drained; return the newest row of every key."""
    spark, table = updates.sparkSession, f"{state_dir}/updates"
    drain(updates, state_dir, lambda batch, batch_id: add_batch(batch, table, batch_id), "update")
    compact(spark, table, keys, updates.schema)
    return newest_rows(spark, table, keys, updates.schema)


def balance_updates(txns: DataFrame) -> DataFrame:
    """Running balance and storage allocation per customer (streaming aggregation)."""
    return (txns.groupBy("customer_id")
            .agg(F.coalesce(F.sum(credit_rule_amount()), F.lit(0).cast("long")).alias("balance"))
            .withColumn("required_data", floor_at_zero("balance")))


def type_total_updates(txns: DataFrame) -> DataFrame:
    """Row count and amount per normalized type (streaming aggregation)."""
    return (txns.groupBy(normalized_type().alias("txn_type"))
            .agg(F.count(F.lit(1)).alias("txn_count"), F.sum("txn_amount").alias("total_amount")))


def monthly_flow_updates(txns: DataFrame) -> DataFrame:
    """Row count and net flow per customer and booking month (streaming aggregation)."""
    return (txns.where(F.col("txn_date").isNotNull())
            .groupBy("customer_id", month_label("txn_date").alias("txn_month"))
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.coalesce(F.sum(credit_rule_amount()), F.lit(0).cast("long"))
                 .alias("net_flow")))


def current_node_updates(moves: DataFrame) -> DataFrame:
    """Latest move per customer: by moved_on, then recorded_at, then smaller node."""
    best = F.max_by(F.struct("region_id", "node_id", "moved_on", "recorded_at"),
                    F.struct("moved_on", "recorded_at", (-F.col("node_id")).alias("n")))
    return (moves.where(F.col("node_id").isNotNull()).groupBy("customer_id")
            .agg(best.alias("m"))
            .select("customer_id", "m.region_id", "m.node_id", "m.moved_on", "m.recorded_at"))


def earliest_line_updates(lines: DataFrame) -> DataFrame:
    """Per (source_file, line_no), the copy with the earliest load (streaming aggregation).

    Re-delivered copies of a line therefore count once, and the same copy wins
    whatever order the deliveries arrive in.
    """
    fields = ["loaded_at"] + landing.TEXT_FIELDS
    return (lines.groupBy(*landing.LINE_KEY)
            .agg(F.min_by(F.struct(*fields), F.col("loaded_at")).alias("line"))
            .select(*landing.LINE_KEY, *[F.col(f"line.{f}").alias(f) for f in fields]))


def run_landing_lines(lines: DataFrame, state_dir: str) -> DataFrame:
    """Keep the earliest copy of every landing line, validated; quarantine the rejected ones.

    The quarantine is written anew after each run, as an earlier copy that
    arrives late can make a rejected line valid.
    """
    kept = run_updates(earliest_line_updates(lines), state_dir, landing.LINE_KEY)
    checked = landing.validate_lines(kept)
    write_snapshot(landing.rejected_lines(checked), f"{state_dir}/rejects")
    return checked


def landing_balances(checked: DataFrame) -> DataFrame:
    """Balance change per customer over the accepted ones of the validated lines."""
    amount = F.col("t_txn_amount")
    signed = F.when(F.col("t_txn_type").isin("purchase", "withdrawal"), -amount).otherwise(amount)
    return (checked.where(F.col("reason").isNull())
            .groupBy(F.col("t_customer_id").alias("customer_id"))
            .agg(F.sum(signed).alias("balance_change"))
            .withColumn("required_data", floor_at_zero("balance_change")))


def _state(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{warehouse_root(spark, tables_dir)}/streams/{name}"


def _arriving(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stream(spark, table_path(tables_dir, name), name)


def allocation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Real-time balance and storage per customer, from the ledger read as a stream."""
    return run_updates(balance_updates(_arriving(spark, tables_dir, "customer_transactions")),
                       _state(spark, tables_dir, "allocation"), ["customer_id"])


def stream_type_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and amount per transaction type over the ledger stream."""
    return run_updates(type_total_updates(_arriving(spark, tables_dir, "customer_transactions")),
                       _state(spark, tables_dir, "type_totals"), ["txn_type"])


def stream_monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer and booking month: rows and net flow, late rows folded in."""
    return run_updates(monthly_flow_updates(_arriving(spark, tables_dir, "customer_transactions")),
                       _state(spark, tables_dir, "monthly_net_flow"), ["customer_id", "txn_month"])


def current_node_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current node of each customer from the reassignment message stream."""
    return run_updates(current_node_updates(_arriving(spark, tables_dir, "node_moves")),
                       _state(spark, tables_dir, "current_node"), ["customer_id"])


def landing_balance_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance change per customer from landing files as they arrive; bad lines quarantined."""
    return landing_balances(run_landing_lines(_arriving(spark, tables_dir, "ledger_landing"),
                                              _state(spark, tables_dir, "landing_balance")))


_CREDIT_SQL = (f"CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal') "
               "THEN -txn_amount ELSE txn_amount END")

ALLOCATION_STREAM_SQL = f"""
SELECT customer_id, CAST(coalesce(sum({_CREDIT_SQL}), 0) AS BIGINT) AS balance,
       CAST(greatest(coalesce(sum({_CREDIT_SQL}), 0), 0) AS BIGINT) AS required_data
FROM customer_transactions GROUP BY customer_id
"""

STREAM_TYPE_TOTALS_SQL = f"""
SELECT {normalized_type_sql()} AS txn_type, count(*) AS txn_count,
       CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM customer_transactions GROUP BY 1
"""

STREAM_MONTHLY_NET_FLOW_SQL = f"""
SELECT customer_id, strftime(txn_date, '%Y-%m') AS txn_month, count(*) AS txn_count,
       CAST(coalesce(sum({_CREDIT_SQL}), 0) AS BIGINT) AS net_flow
FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY 1, 2
"""

CURRENT_NODE_STREAM_SQL = """
SELECT customer_id,
       arg_max(region_id, (moved_on, recorded_at, -node_id)) AS region_id,
       arg_max(node_id, (moved_on, recorded_at, -node_id)) AS node_id,
       max(moved_on) AS moved_on,
       arg_max(recorded_at, (moved_on, recorded_at, -node_id)) AS recorded_at
FROM node_moves WHERE node_id IS NOT NULL GROUP BY customer_id
"""

LANDING_BALANCE_STREAM_SQL = f"""
WITH a AS ({landing.LOAD_LEDGER_FILES_SQL}),
s AS (SELECT customer_id, sum(CASE WHEN txn_type IN ('purchase', 'withdrawal')
                                   THEN -txn_amount ELSE txn_amount END) AS b
      FROM a GROUP BY customer_id)
SELECT customer_id, CAST(b AS BIGINT) AS balance_change,
       CAST(greatest(b, 0) AS BIGINT) AS required_data
FROM s
"""
