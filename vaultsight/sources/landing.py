"""Validation and typing of the raw nightly ledger lines.

Every field arrives as text. A line is accepted when, after trimming Unicode
white space, its customer id is 1-19 decimal digits that fit a bigint, its
date is a real calendar date written YYYY-MM-DD, its type has 1-10 characters
and its amount is plain digits that fit a bigint. Anything else goes to the
quarantine with the first failed check. Checks are built-in expressions, so
validation runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultsight.functions import strip_white_space
from vaultsight.functions.expressions import WHITE_SPACE_CLASS

LINE_KEY = ["source_file", "line_no"]
TEXT_FIELDS = ["customer_id", "txn_date", "txn_type", "txn_amount"]
REASONS = ("bad_customer_id", "bad_txn_date", "bad_txn_type", "bad_txn_amount")


def _ok(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Adds typed fields (``t_*``) and ``reason`` (NULL when the line is accepted)."""
    cid = strip_white_space("customer_id")
    day = strip_white_space("txn_date")
    typ = strip_white_space("txn_type")
    amt = strip_white_space("txn_amount")
    t_cid = cid.try_cast("bigint")
    t_day = day.try_cast("date")
    t_amt = amt.try_cast("bigint")
    cid_ok = _ok(cid.rlike(r"^[0-9]{1,19}$") & t_cid.isNotNull())
    day_ok = _ok(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & t_day.isNotNull())
    typ_ok = _ok((F.length(typ) >= 1) & (F.length(typ) <= 10))
    amt_ok = _ok(amt.rlike(r"^[0-9]+$") & t_amt.isNotNull())
    reason = (F.when(~cid_ok, F.lit(REASONS[0])).when(~day_ok, F.lit(REASONS[1]))
              .when(~typ_ok, F.lit(REASONS[2])).when(~amt_ok, F.lit(REASONS[3])))
    return lines.select(
        "*",
        t_cid.alias("t_customer_id"), t_day.alias("t_txn_date"),
        F.lower(typ).alias("t_txn_type"), t_amt.alias("t_txn_amount"),
        reason.alias("reason"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): re-delivered copies collapse to the first load."""
    fields = ["loaded_at"] + TEXT_FIELDS
    first = (lines.groupBy(*LINE_KEY)
             .agg(F.min_by(F.struct(*fields), F.col("loaded_at")).alias("line")))
    return first.select(*LINE_KEY, *[F.col(f"line.{f}").alias(f) for f in fields])


def accepted_lines(checked: DataFrame) -> DataFrame:
    """Typed ledger rows of the accepted lines."""
    return checked.where(F.col("reason").isNull()).select(
        "source_file", "line_no",
        F.col("t_customer_id").alias("customer_id"),
        F.col("t_txn_date").alias("txn_date"),
        F.col("t_txn_type").alias("txn_type"),
        F.col("t_txn_amount").alias("txn_amount"))


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Quarantined lines with their raw text and the first failed check."""
    return checked.where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", *TEXT_FIELDS, "reason")


def load_ledger_files(landing: DataFrame) -> DataFrame:
    """Accepted landing lines as typed ledger rows, each delivered line once."""
    return accepted_lines(validate_lines(distinct_lines(landing)))


def ledger_landing_rejects(landing: DataFrame) -> DataFrame:
    """Quarantine of the distinct landing lines that fail validation."""
    return rejected_lines(validate_lines(distinct_lines(landing)))


def landing_file_audit(landing: DataFrame) -> DataFrame:
    """Per delivery (file and load time): lines, accepted, rejected, re-delivery, late lines.

    A late line is an accepted line dated more than one day before the UTC day
    the file was first loaded. Lines are first counted per delivery and
    booking day, so even a very large file is reduced map-side before its
    counts meet the file's first load.
    """
    accepted = F.col("reason").isNull()
    per_day = (validate_lines(landing)
               .groupBy("source_file", "loaded_at", "t_txn_date")
               .agg(F.count(F.lit(1)).alias("lines"), F.count_if(accepted).alias("accepted")))
    first_load = (landing.groupBy("source_file")
                  .agg(_utc_day_of_min("loaded_at").alias("first_day"),
                       F.min("loaded_at").alias("first_loaded_at")))
    late = F.datediff(F.col("first_day"), F.col("t_txn_date")) > 1
    per_delivery = (per_day.join(first_load, "source_file")
                    .groupBy("source_file", "loaded_at", "first_loaded_at")
                    .agg(F.sum("lines").alias("lines"),
                         F.sum("accepted").alias("accepted"),
                         F.coalesce(F.sum(F.when(late, F.col("accepted"))), F.lit(0).cast("long"))
                         .alias("late_lines")))
    return per_delivery.select(
        "source_file", "loaded_at", "lines", "accepted",
        (F.col("lines") - F.col("accepted")).alias("rejected"),
        (F.col("loaded_at") > F.col("first_loaded_at")).alias("redelivery"), "late_lines")


def _utc_day_of_min(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.min(F.unix_seconds(F.col(ts))) / 86400).cast("int"))


_TRIM = f"'^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$'"


def _checked_sql(source: str) -> str:
    """DuckDB text adding the trimmed fields and the rejection reason to ``source``."""
    return f"""
SELECT *,
  CASE WHEN NOT coalesce(regexp_matches(c, '^[0-9]{{1,19}}$') AND TRY_CAST(c AS BIGINT)
                         IS NOT NULL, false) THEN 'bad_customer_id'
       WHEN NOT coalesce(regexp_matches(d, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$')
                         AND TRY_CAST(d AS DATE) IS NOT NULL, false) THEN 'bad_txn_date'
       WHEN NOT coalesce(length(t) BETWEEN 1 AND 10, false) THEN 'bad_txn_type'
       WHEN NOT coalesce(regexp_matches(a, '^[0-9]+$') AND TRY_CAST(a AS BIGINT) IS NOT NULL,
                         false) THEN 'bad_txn_amount' END AS reason
FROM (SELECT *, regexp_replace(customer_id, {_TRIM}, '', 'g') AS c,
             regexp_replace(txn_date, {_TRIM}, '', 'g') AS d,
             regexp_replace(txn_type, {_TRIM}, '', 'g') AS t,
             regexp_replace(txn_amount, {_TRIM}, '', 'g') AS a
      FROM {source})
"""


_DISTINCT_LINES = "(SELECT DISTINCT ON (source_file, line_no) * FROM ledger_landing " \
                  "ORDER BY source_file, line_no, loaded_at)"

LOAD_LEDGER_FILES_SQL = f"""
SELECT source_file, line_no, CAST(c AS BIGINT) AS customer_id, CAST(d AS DATE) AS txn_date,
       lower(t) AS txn_type, CAST(a AS BIGINT) AS txn_amount
FROM ({_checked_sql(_DISTINCT_LINES)}) WHERE reason IS NULL
"""

LEDGER_LANDING_REJECTS_SQL = f"""
SELECT source_file, line_no, customer_id, txn_date, txn_type, txn_amount, reason
FROM ({_checked_sql(_DISTINCT_LINES)}) WHERE reason IS NOT NULL
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH ch AS ({_checked_sql("ledger_landing")}),
f AS (SELECT source_file, min(loaded_at) AS first_at,
             CAST(timezone('UTC', min(loaded_at)) AS DATE) AS first_day
      FROM ledger_landing GROUP BY source_file)
SELECT ch.source_file, ch.loaded_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS accepted,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       ch.loaded_at > f.first_at AS redelivery,
       count(*) FILTER (WHERE reason IS NULL AND TRY_CAST(d AS DATE) < f.first_day - 1)
         AS late_lines
FROM ch JOIN f USING (source_file)
GROUP BY ch.source_file, ch.loaded_at, f.first_at, f.first_day
"""
