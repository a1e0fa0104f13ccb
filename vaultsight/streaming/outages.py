"""Periods in which a customer's balance buys no storage, kept current as ledger rows arrive.

Each micro-batch adds its flows per customer and day to a table of days. Then the
periods of the customers it touched are found again from their days, so a late
row lengthens, splits, joins or removes periods that were reported before. The
days are kept in that table only: no task has to hold its share of them in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END
from vaultsight.functions.expressions import credit_rule_amount
from vaultsight.operators.balances import DAILY_BALANCE_SQL, balance_pieces
from vaultsight.operators.ledger import DAY_FLOW
from vaultsight.plans.storage import warehouse_root
from vaultsight.sources.tables import table_path
from vaultsight.streaming.streams import drain, read_stream
from vaultsight.streaming.updates import BATCH_COL, add_batch, compact, newest_rows, read_updates, summed_rows

_DAY = ["customer_id", "txn_date"]


def storage_outages(txns: DataFrame) -> DataFrame:
    """Longest runs of days with a balance of 0 or less; last_day and days are NULL while one goes on.

    Accepts the ledger or its day totals.
    """
    by_day = Window.partitionBy("customer_id").orderBy("start")
    dry = F.col("balance") <= 0
    begins = dry & ~F.coalesce(F.lag(dry).over(by_day), F.lit(False))
    run = F.count_if("begins").over(by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = F.when(F.max("stop") < F.lit(OPEN_END), F.max("stop"))
    return (balance_pieces(txns, F.lit(OPEN_END)).withColumn("begins", begins).withColumn("run", run).where(dry)
            .groupBy("customer_id", "run")
            .agg(F.min("start").alias("first_day"), last.alias("last_day"), F.min("balance").alias("lowest_balance"))
            .select("customer_id", "first_day", "last_day",
                    (F.datediff("last_day", "first_day") + 1).alias("days"), "lowest_balance"))


def follow_outages(txns: DataFrame, state_dir: str) -> DataFrame:
    """Drain the ledger stream; return the current periods of all customers."""
    spark = txns.sparkSession
    days, periods = f"{state_dir}/days", f"{state_dir}/periods"
    flows = txns.where(F.col("txn_date").isNotNull()).select(*_DAY, credit_rule_amount().alias(DAY_FLOW))
    # One row per customer, so that a customer without periods replaces its earlier ones too.
    runs = F.struct("first_day", "last_day", "days", "lowest_balance")
    by_customer = lambda found: found.groupBy("customer_id").agg(F.collect_list(runs).alias("periods"))
    schema = by_customer(storage_outages(spark.createDataFrame([], flows.schema))).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_batch(summed_rows(batch, _DAY), days, batch_id)
        updates = read_updates(spark, days, flows.schema)
        touched = updates.where(F.col(BATCH_COL) == batch_id).select("customer_id").distinct()
        known = summed_rows(updates.join(touched, "customer_id", "left_semi"), _DAY)
        found = touched.join(by_customer(storage_outages(known)), "customer_id", "left")
        add_batch(found, periods, batch_id)

    drain(flows, state_dir, handle)
    compact(spark, days, _DAY, flows.schema, order=None)
    compact(spark, periods, ["customer_id"], schema)
    return newest_rows(spark, periods, ["customer_id"], schema).select("customer_id", F.inline("periods"))


def storage_outage_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods without storage of every customer, from the ledger read as a stream."""
    return follow_outages(read_stream(spark, table_path(tables_dir, "customer_transactions"), "customer_transactions"),
                          f"{warehouse_root(spark, tables_dir)}/streams/storage_periods")


STORAGE_OUTAGE_STREAM_SQL = f"""
WITH db AS ({DAILY_BALANCE_SQL}),
dry AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY customer_id ORDER BY day) AS INTEGER) AS run
        FROM db WHERE balance <= 0),
r AS (SELECT customer_id, min(day) AS first_day, max(day) AS last_day, min(balance) AS lowest_balance
      FROM dry GROUP BY customer_id, run),
h AS (SELECT max(day) AS horizon FROM db)
SELECT customer_id, first_day, CASE WHEN last_day < horizon THEN last_day END AS last_day,
       CAST(CASE WHEN last_day < horizon THEN last_day - first_day + 1 END AS INTEGER) AS days, lowest_balance
FROM r, h
"""
