"""The nightly ledger run: load landing files, merge them, refresh balances, rebuild options.

State kept under the warehouse folder of the source dataset:

* ``ledger_increment/batch=<id>/`` - accepted landing lines appended by each
  merge, keyed by (source_file, line_no). A batch becomes visible only when
  Spark's committer has written its ``_SUCCESS`` marker, so a run stopped
  mid-write leaves nothing half-applied; the rerun recomputes the missing
  lines and appends them under a new batch id.
* ``month_end/v=<id>/`` - versions of the month-end balance table. Each holds
  only customer-months that changed and notes the increment batches it
  reflects; the current table keeps, per customer-month, the newest row (merge
  on read). When the files of the ledger history change, a new base is built.

A finished step leaves a committed table that notes its inputs, so a failed
night is resumed by running it again: steps whose inputs did not change are
not repeated.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.functions import month_label
from vaultsight.operators import allocation, balances, ledger
from vaultsight.operators.balances import MONTH_END_BALANCE_SQL
from vaultsight.plans.storage import (
    built_once,
    committed_children,
    held_inputs,
    latest_snapshot,
    live_versions,
    next_version_name,
    publish,
    source_tag,
    warehouse_root,
    write_snapshot,
    write_version,
)
from vaultsight.sources import landing, read_table

INCREMENT_COLUMNS = ["customer_id", "txn_date", "txn_type", "txn_amount"]


def _landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ledger_landing")


def _accept_lines(lines: DataFrame, root: str) -> DataFrame:
    """Write the quarantine of the landing lines; return the accepted rows."""
    checked = landing.validate_lines(landing.distinct_lines(lines))
    write_snapshot(landing.rejected_lines(checked), f"{root}/ledger_landing_rejects")
    return landing.accepted_lines(checked)


def load_ledger_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate and type the landing lines; write accepted rows and the quarantine."""
    root = warehouse_root(spark, tables_dir)
    return publish(spark, _accept_lines(_landing(spark, tables_dir), root),
                   f"{root}/ledger_landing_accepted")


def ledger_landing_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing lines that fail validation, with the first reason."""
    return landing.ledger_landing_rejects(_landing(spark, tables_dir))


def landing_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: lines, accepted, rejected, re-delivery and late lines."""
    return landing.landing_file_audit(_landing(spark, tables_dir))


def _increment_dir(root: str) -> str:
    return f"{root}/ledger_increment"


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Names (batch=<id>) of the committed increment batches."""
    return [n for n in committed_children(spark, _increment_dir(root)) if n.startswith("batch=")]


def read_increment(spark: SparkSession, root: str, batches: list[str] | None = None
                   ) -> DataFrame | None:
    """The applied landing lines of the given (default: all committed) batches."""
    names = committed_batches(spark, root) if batches is None else batches
    if not names:
        return None
    paths = [f"{_increment_dir(root)}/{n}" for n in names]
    return spark.read.parquet(*paths)


def append_accepted_lines(spark: SparkSession, accepted: DataFrame, root: str) -> None:
    """Append the accepted lines that no committed batch holds yet, as one new batch."""
    applied = read_increment(spark, root)
    new = (accepted if applied is None
           else accepted.join(applied.select(*landing.LINE_KEY), landing.LINE_KEY, "left_anti"))
    if not new.isEmpty():
        batch = next_version_name(spark, _increment_dir(root), "batch=")
        new.write.parquet(f"{_increment_dir(root)}/{batch}")


def take_up_landing_lines(spark: SparkSession, tables_dir: str) -> None:
    """Validate the landing lines if their files have changed, and append the accepted ones once."""
    root, lines = warehouse_root(spark, tables_dir), _landing(spark, tables_dir)
    accepted = built_once(spark, f"{root}/ledger_landing_accepted", f"landing={source_tag(lines)}",
                          lambda: _accept_lines(lines, root))
    append_accepted_lines(spark, accepted, root)


def apply_ledger_increment(spark: SparkSession, history: DataFrame, landing_lines: DataFrame,
                           root: str) -> DataFrame:
    """Append the accepted landing lines not applied yet; return the merged ledger."""
    append_accepted_lines(spark, landing.load_ledger_files(landing_lines), root)
    return merged_ledger(spark, history, root)


def merged_ledger(spark: SparkSession, history: DataFrame, root: str,
                  batches: list[str] | None = None) -> DataFrame:
    """The ledger history plus the increment lines of the given (default: all) batches."""
    inc = read_increment(spark, root, batches)
    if inc is None:
        return history.select(*INCREMENT_COLUMNS)
    return history.select(*INCREMENT_COLUMNS).unionByName(inc.select(*INCREMENT_COLUMNS))


def merge_ledger_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger after appending tonight's accepted lines exactly once."""
    root = warehouse_root(spark, tables_dir)
    history = read_table(spark, tables_dir, "customer_transactions")
    return apply_ledger_increment(spark, history, _landing(spark, tables_dir), root)


def _month_end_dir(root: str) -> str:
    return f"{root}/month_end"


def compact_month_end(spark: SparkSession, root: str) -> None:
    """Rewrite the month-end table as one base version; later reads skip older ones."""
    current = current_month_end(spark, root)
    if current is not None:
        table = _month_end_dir(root)
        write_version(current, table, held_inputs(spark, table), base=True)


def current_month_end(spark: SparkSession, root: str) -> DataFrame | None:
    """The month-end table: per customer-month, the newest row."""
    paths = live_versions(spark, _month_end_dir(root))
    if not paths:
        return None
    return (spark.read.parquet(*paths).groupBy("customer_id", "txn_month")
            .agg(F.max_by("closing_balance", "version").alias("closing_balance")))


def _history_name(history: DataFrame) -> str:
    return f"history={source_tag(history)}"


def refresh_month_end(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Bring the month-end table up to date with the committed increment batches.

    The table is built from the merged ledger on the first run and whenever the
    history's files have changed. Other runs never read the ledger: the new
    lines' signed amounts are accumulated per customer and month and added to
    the stored balances, and only customer-months that change are written - for
    customers with new lines, their months from the earliest new line on; for
    everyone else, the months added when the horizon moves forward. Each
    version notes the batches it reflects, whatever order they came in.
    """
    table = _month_end_dir(root)
    source, batches = _history_name(history), committed_batches(spark, root)
    held = held_inputs(spark, table)
    pending = [b for b in batches if b not in held]
    if source not in held:
        ledger_rows = merged_ledger(spark, history, root, batches)
        write_version(balances.month_end_balance(ledger_rows), table, [source, *batches], base=True)
    elif pending:
        changed = _month_end_delta(current_month_end(spark, root), read_increment(spark, root, pending))
        write_version(changed, table, pending)
    return current_month_end(spark, root)


def _month_end_delta(current: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Changed and added month-end rows after appending ``new_lines`` to the ledger."""
    month = F.to_date("txn_month", "yyyy-MM")
    flows = (balances.daily_flows(new_lines)
             .groupBy("customer_id", F.trunc("txn_date", "month").alias("m"))
             .agg(F.sum("flow").alias("flow")))
    touched = flows.groupBy("customer_id").agg(F.min("m").alias("from_m"))
    old_horizon = F.to_date(current.agg(F.max("txn_month")).scalar(), "yyyy-MM")
    new_horizon = F.greatest(old_horizon, flows.agg(F.max("m")).scalar())
    # Touched customers: every month from their earliest new line to the
    # horizon, old balance (carried past the old horizon, 0 before the first
    # month) plus the new lines accumulated so far.
    grid = touched.select("customer_id", F.explode(F.sequence(
        "from_m", new_horizon, balances.one_month())).alias("m"))
    old = current.select("customer_id", month.alias("old_m"), "closing_balance")
    w = (Window.partitionBy("customer_id").orderBy("m")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    recomputed = (grid.join(flows, ["customer_id", "m"], "left")
                  .withColumn("old_m", F.least(F.col("m"), old_horizon))
                  .join(old, ["customer_id", "old_m"], "left")
                  .select("customer_id", month_label("m").alias("txn_month"),
                          (F.coalesce(F.col("closing_balance"), F.lit(0).cast("long"))
                           + F.sum(F.coalesce(F.col("flow"), F.lit(0).cast("long"))).over(w))
                          .alias("closing_balance")))
    # Untouched customers only gain the months past the old horizon, at the
    # balance they closed the old horizon with.
    carried = (current.where(month == old_horizon)
               .join(touched, "customer_id", "left_anti")
               .where(new_horizon > old_horizon)
               .select("customer_id", "closing_balance",
                       F.explode(F.sequence(F.add_months(old_horizon, 1), new_horizon,
                                            balances.one_month())).alias("m"))
               .select("customer_id", month_label("m").alias("txn_month"), "closing_balance"))
    return recomputed.unionByName(carried)


def month_end_balance_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end balances of the merged ledger, kept current incrementally."""
    root = warehouse_root(spark, tables_dir)
    history = read_table(spark, tables_dir, "customer_transactions")
    apply_ledger_increment(spark, history, _landing(spark, tables_dir), root)
    return refresh_month_end(spark, history, root)


def nightly_ledger_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load, merge, refresh, then rebuild the storage options table over the merged ledger.

    Rerunning after a failure resumes with the step that failed: landing lines
    are parsed again only if their files changed, and the merge reads the table
    of accepted lines. The options are computed from the ledger's summaries
    (its day values), which after the first night grow only by each new batch.
    """
    root = warehouse_root(spark, tables_dir)
    history = read_table(spark, tables_dir, "customer_transactions")
    take_up_landing_lines(spark, tables_dir)
    refresh_month_end(spark, history, root)
    merged = "\n".join([_history_name(history), *committed_batches(spark, root)])

    def options() -> DataFrame:
        return allocation.allocation_comparison(ledger_summaries(spark, history, root))
    return built_once(spark, f"{root}/allocation_options_nightly",
                      f"ledger={hashlib.sha1(merged.encode()).hexdigest()[:16]}", options)


def ledger_summaries(spark: SparkSession, history: DataFrame, root: str) -> DataFrame:
    """Day values of the merged ledger, without rescanning it.

    The history's are built on the first night and again when its files have
    changed; every committed increment batch gets its own once, from its few
    lines. Values that several parts hold are listed once for each, which the
    reports add up as they deal them out by customer.
    """
    parts = {_history_name(history): history}
    for batch in committed_batches(spark, root):
        parts[batch] = spark.read.parquet(f"{_increment_dir(root)}/{batch}")
    for name, rows in parts.items():
        built_once(spark, f"{root}/day_values/{name}", name, lambda rows=rows: ledger.day_values(rows))
    return spark.read.parquet(*(latest_snapshot(spark, f"{root}/day_values/{name}") for name in parts))


def closed_month_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late postings in the landing files change the balances and storage of closed months."""
    after = month_end_balance_refresh(spark, tables_dir)
    before = balances.month_end_balance(read_table(spark, tables_dir, "customer_transactions"))
    lines = read_increment(spark, warehouse_root(spark, tables_dir))
    return balances.month_restatement(before, after, landing.load_ledger_files(_landing(spark, tables_dir))
                                      if lines is None else lines)


MERGE_LEDGER_INCREMENT_SQL = f"""
SELECT customer_id, txn_date, txn_type, txn_amount FROM customer_transactions
UNION ALL
SELECT customer_id, txn_date, txn_type, txn_amount FROM ({landing.LOAD_LEDGER_FILES_SQL})
"""

MONTH_END_BALANCE_REFRESH_SQL = f"""
WITH customer_transactions AS ({MERGE_LEDGER_INCREMENT_SQL})
SELECT * FROM ({MONTH_END_BALANCE_SQL})
"""

CLOSED_MONTH_RESTATEMENT_SQL = f"""
WITH b AS ({MONTH_END_BALANCE_SQL}), a AS ({MONTH_END_BALANCE_REFRESH_SQL}), l AS ({landing.LOAD_LEDGER_FILES_SQL}),
x AS (
  SELECT a.txn_month, coalesce(b.closing_balance, 0) AS old, a.closing_balance AS new
  FROM a LEFT JOIN b ON b.customer_id = a.customer_id AND b.txn_month = a.txn_month
  WHERE a.txn_month <= (SELECT max(txn_month) FROM b))
SELECT txn_month, (SELECT count(*) FROM l WHERE strftime(l.txn_date, '%Y-%m') = x.txn_month) AS late_postings,
       count(*) FILTER (WHERE old <> new) AS changed_customers,
       CAST(sum(old) AS BIGINT) AS balance_before, CAST(sum(new) AS BIGINT) AS balance_after,
       CAST(sum(greatest(old, 0)) AS BIGINT) AS storage_before, CAST(sum(greatest(new, 0)) AS BIGINT) AS storage_after
FROM x GROUP BY txn_month
"""
