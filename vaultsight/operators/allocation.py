"""Storage provisioning options: how much storage to provision per month.

Each option turns customer balances into a monthly storage figure. The first
four follow the legacy report definitions; the others answer the
business questions as asked (calendar month ends, a trailing 30-day mean and
daily simple or compound interest). Day-level options work on balance pieces
split by month, so their cost grows with change days and months, not with
customers times calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import floor_at_zero, month_label, round_ratio
from vaultsight.functions.expressions import round_ratio_sql
from vaultsight.operators.balances import (
    BALANCE_GROWTH_SHARE_STRICT_SQL,
    DAILY_BALANCE_SQL,
    MONTH_END_BALANCE_SQL,
    one_month,
    balance_pieces,
    month_end_balance,
    pieces_by_month,
)
from vaultsight.operators.ledger import (
    PREVIOUS_MONTH_FLOW_SQL,
    RUNNING_BALANCE_SQL,
    customer_day_balances,
    previous_month_flow,
)

__all__ = [
    "BALANCE_GROWTH_SHARE_STRICT_SQL",
    "allocation_average",
    "allocation_interest",
    "allocation_month_end",
    "allocation_previous_month",
    "allocation_realtime",
    "allocation_trailing_30d",
    "interest_daily_compound",
    "interest_daily_simple",
    "allocation_comparison",
]


def _monthly(df: DataFrame, value, name: str) -> DataFrame:
    return df.groupBy("txn_month").agg(value.alias(name)).orderBy("txn_month")


def allocation_previous_month(txns: DataFrame) -> DataFrame:
    """Option 1, legacy definition: sum of each active customer's floored previous-month flow."""
    req = previous_month_flow(txns).withColumn("required", floor_at_zero("previous_flow"))
    return _monthly(req, F.sum("required"), "data_needed_per_month")


def allocation_average(txns: DataFrame) -> DataFrame:
    """Option 2, legacy definition: the mean of the same floored flows (2 decimals)."""
    req = previous_month_flow(txns).withColumn("required", floor_at_zero("previous_flow"))
    return _monthly(req, round_ratio(F.sum("required"), F.count("required"), 2),
                    "data_needed_per_month")


def _realtime_sum(txns: DataFrame) -> DataFrame:
    days = customer_day_balances(txns).withColumn("txn_month", month_label("txn_date"))
    return days.withColumn("weighted", floor_at_zero("running_total").cast("decimal(38,0)") * F.col("n_rows"))


def allocation_realtime(txns: DataFrame) -> DataFrame:
    """Option 3, legacy definition: per month, the floored running balance summed over rows."""
    return _monthly(_realtime_sum(txns), F.sum("weighted").cast("long"), "data_needed_per_month")


def allocation_interest(txns: DataFrame, annual_rate_pct: int = 6,
                        day_count: int = 365) -> DataFrame:
    """Legacy interest option: one day of simple interest per transaction row."""
    return _monthly(_realtime_sum(txns),
                    round_ratio(F.sum("weighted") * annual_rate_pct, F.lit(100 * day_count), 2),
                    "data_required_per_month")


def allocation_month_end(txns: DataFrame) -> DataFrame:
    """Option 1 as asked: the floored balance at the previous calendar month end."""
    meb = month_end_balance(txns)
    w = Window.partitionBy("customer_id").orderBy("txn_month")
    prev = F.coalesce(floor_at_zero(F.lag("closing_balance").over(w)), F.lit(0).cast("long"))
    return _monthly(meb.withColumn("required", prev), F.sum("required"),
                    "data_needed_per_month")


def _month_range(txns: DataFrame) -> DataFrame:
    """Every month from the ledger's earliest to its latest dated month (a few rows)."""
    bounds = (txns.where(F.col("txn_date").isNotNull())
              .agg(F.trunc(F.min("txn_date"), "month").alias("lo"),
                   F.trunc(F.max("txn_date"), "month").alias("hi")))
    return bounds.select(F.explode(F.sequence("lo", "hi", one_month())).alias("month"))


def allocation_trailing_30d(txns: DataFrame, days: int = 30) -> DataFrame:
    """Option 2 as asked: per month, the sum over customers of the floored mean
    end-of-day balance over the ``days`` days before the month's first day."""
    pieces = balance_pieces(txns)
    bounds = (txns.where(F.col("txn_date").isNotNull())
              .agg(F.trunc(F.min("txn_date"), "month").alias("lo"),
                   F.trunc(F.max("txn_date"), "month").alias("hi")))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    # A piece [start, stop] overlaps the window before month M when
    # start + 1 <= M <= stop + days; at most two month starts qualify.
    first_m = F.greatest(F.add_months(F.trunc("start", "month"), 1), lo)
    last_m = F.least(F.trunc(F.date_add("stop", days), "month"), hi)
    hits = pieces.where(first_m <= last_m).select(
        "customer_id", "start", "stop", "balance",
        F.explode(F.sequence(first_m, last_m, one_month())).alias("month"))
    overlap = (F.datediff(F.least(F.col("stop"), F.date_sub("month", 1)),
                          F.greatest(F.col("start"), F.date_sub("month", days))) + 1)
    per_customer = (hits.groupBy("customer_id", "month")
                    .agg(F.sum(F.col("balance") * overlap).alias("total")))
    per_month = (per_customer.groupBy("month")
                 .agg(F.sum(floor_at_zero("total")).alias("t")))
    months = _month_range(txns)
    return (months.join(per_month, "month", "left")
            .select(month_label("month").alias("txn_month"),
                    round_ratio(F.coalesce(F.col("t"), F.lit(0)), F.lit(days), 2)
                    .alias("data_needed_per_month"))
            .orderBy("txn_month"))


def interest_daily_simple(txns: DataFrame, annual_rate_pct: int = 6,
                          day_count: int = 365) -> DataFrame:
    """Simple interest on the floored end-of-day balance of every day, by month."""
    split = pieces_by_month(balance_pieces(txns))
    per_month = (split.groupBy("month")
                 .agg(F.sum(floor_at_zero("balance") * F.col("days")).alias("s")))
    return (per_month.select(
        month_label("month").alias("txn_month"),
        round_ratio(F.col("s") * annual_rate_pct, F.lit(100 * day_count), 2)
        .alias("data_required_per_month"))
        .orderBy("txn_month"))


def interest_daily_compound(txns: DataFrame, annual_rate_pct: int = 6,
                            day_count: int = 365) -> DataFrame:
    """Daily compounding interest that accrues to storage, summed by month.

    Accrued interest follows I(t) = I(t-1) + r * (P(t) + I(t-1)) with P the
    floored end-of-day balance. Its closed form is
    I(T) = g**T * sum_{t <= T} r * P(t) * g**(-t) with g = 1 + r, so each
    constant-balance piece contributes a geometric series, and a month's
    accrual is I at its last day minus I at the previous month's last day.
    Day numbers count from each customer's first day.
    """
    r = annual_rate_pct / 100.0 / day_count
    g = 1.0 + r
    split = pieces_by_month(balance_pieces(txns))
    u0 = F.datediff("m_start", "first_day")
    n = F.col("days")
    # r * P * sum_{u=u0}^{u0+n-1} g**(-u)
    series = (F.lit(r) * floor_at_zero("balance").cast("double") * F.pow(F.lit(g), -u0)
              * (F.lit(1.0) - F.pow(F.lit(g), -n)) / F.lit(1.0 - 1.0 / g))
    per_cm = (split.groupBy("customer_id", "month")
              .agg(F.sum(series).alias("part"),
                   F.max(F.datediff("m_stop", "first_day")).alias("u_end")))
    w = Window.partitionBy("customer_id").orderBy("month")
    cum = F.sum("part").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    accrued = per_cm.select("customer_id", "month",
                            (F.pow(F.lit(g), F.col("u_end")) * cum).alias("accrued"))
    increase = F.col("accrued") - F.coalesce(F.lag("accrued").over(w), F.lit(0.0))
    per_month = (accrued.select("month", increase.alias("inc"))
                 .groupBy("month").agg(F.sum("inc").alias("total")))
    return (per_month.select(month_label("month").alias("txn_month"),
                             F.round(F.col("total"), 2).alias("data_required_per_month"))
            .orderBy("txn_month"))


OPTIONS = (
    ("previous_month", allocation_previous_month),
    ("average_previous_month", allocation_average),
    ("realtime", allocation_realtime),
    ("interest_per_transaction", allocation_interest),
    ("month_end_balance", allocation_month_end),
    ("trailing_30d", allocation_trailing_30d),
    ("daily_simple_interest", interest_daily_simple),
    ("daily_compound_interest", interest_daily_compound),
)


def allocation_comparison(txns: DataFrame) -> DataFrame:
    """Every provisioning option in one long table: txn_month, option, data_needed.

    ``txns`` may hold the ledger's day values (``ledger.day_values``), for instance
    written once as a table. The options then read that smaller table, and those
    based on balances share one shuffle of it by customer.
    """
    parts = []
    for name, option in OPTIONS:
        df = option(txns)
        value = [c for c in df.columns if c != "txn_month"][0]
        parts.append(df.select("txn_month", F.lit(name).alias("option"),
                               F.col(value).cast("double").alias("data_needed")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_FLOORED_PREV = f"""
SELECT txn_month, CASE WHEN previous_flow < 0 THEN 0 ELSE previous_flow END AS required
FROM ({PREVIOUS_MONTH_FLOW_SQL})
"""

ALLOCATION_PREVIOUS_MONTH_SQL = f"""
SELECT txn_month, CAST(sum(required) AS BIGINT) AS data_needed_per_month
FROM ({_FLOORED_PREV}) GROUP BY txn_month ORDER BY txn_month
"""

ALLOCATION_AVERAGE_SQL = f"""
SELECT txn_month, {round_ratio_sql("sum(required)", "count(required)", 2)}
       AS data_needed_per_month
FROM ({_FLOORED_PREV}) GROUP BY txn_month ORDER BY txn_month
"""

_REALTIME_ROWS = f"""
SELECT strftime(txn_date, '%Y-%m') AS txn_month,
       CASE WHEN running_total < 0 THEN 0 ELSE running_total END AS c
FROM ({RUNNING_BALANCE_SQL})
"""

ALLOCATION_REALTIME_SQL = f"""
SELECT txn_month, CAST(sum(c) AS BIGINT) AS data_needed_per_month
FROM ({_REALTIME_ROWS}) GROUP BY txn_month ORDER BY txn_month
"""

ALLOCATION_INTEREST_SQL = f"""
SELECT txn_month, {round_ratio_sql("6 * sum(c)", "36500", 2)} AS data_required_per_month
FROM ({_REALTIME_ROWS}) GROUP BY txn_month ORDER BY txn_month
"""

ALLOCATION_MONTH_END_SQL = f"""
WITH meb AS ({MONTH_END_BALANCE_SQL}),
l AS (SELECT txn_month,
             coalesce(CASE WHEN lag(closing_balance) OVER w < 0 THEN 0
                           ELSE lag(closing_balance) OVER w END, 0) AS required
      FROM meb WINDOW w AS (PARTITION BY customer_id ORDER BY txn_month))
SELECT txn_month, CAST(sum(required) AS BIGINT) AS data_needed_per_month
FROM l GROUP BY txn_month ORDER BY txn_month
"""

ALLOCATION_TRAILING_30D_SQL = f"""
WITH db AS ({DAILY_BALANCE_SQL}),
bounds AS (SELECT date_trunc('month', min(txn_date)) AS lo, date_trunc('month', max(txn_date))
                  AS hi FROM customer_transactions WHERE txn_date IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS m FROM bounds,
           unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS t(m)),
per AS (SELECT months.m, db.customer_id, sum(db.balance) AS total
        FROM months JOIN db ON db.day >= months.m - INTERVAL 30 DAY AND db.day < months.m
        GROUP BY months.m, db.customer_id),
tot AS (SELECT m, sum(CASE WHEN total < 0 THEN 0 ELSE total END) AS t FROM per GROUP BY m)
SELECT strftime(months.m, '%Y-%m') AS txn_month,
       {round_ratio_sql("coalesce(tot.t, 0)", "30", 2)} AS data_needed_per_month
FROM months LEFT JOIN tot ON tot.m = months.m ORDER BY txn_month
"""

INTEREST_DAILY_SIMPLE_SQL = f"""
SELECT strftime(day, '%Y-%m') AS txn_month,
       {round_ratio_sql("6 * sum(CASE WHEN balance < 0 THEN 0 ELSE balance END)", "36500", 2)}
         AS data_required_per_month
FROM ({DAILY_BALANCE_SQL}) GROUP BY 1 ORDER BY 1
"""
