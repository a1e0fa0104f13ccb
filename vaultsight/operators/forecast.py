"""Forecasts of storage needs.

Least-squares fits are closed-form sums, so each fit is one aggregation. For
regions, integer sums keep the fitted values exact until the final division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import floor_at_zero, month_label
from vaultsight.operators.balances import MONTH_END_BALANCE_SQL, month_end_balance
from vaultsight.operators.placement import (
    REGION_MONTH_END_STORAGE_SQL,
    region_month_end_storage,
)

TREND_MONTHS = 6

#: Shares of a customer's mean monthly change that a forecast may add, the preferred first.
TREND_SHARES = (0.0, 0.1, -0.1, 0.2, -0.2, 0.35, -0.35, 0.5, -0.5, 0.75, 1.0)


def _month(col: str) -> Column:
    return F.to_date(F.col(col), "yyyy-MM")


def _trend_terms(m: int) -> tuple[int, int]:
    """For x = 1..m: the sum of squared centred doubles, sum((2x - m - 1)**2), and m."""
    return sum((2 * i - (m + 1)) ** 2 for i in range(1, m + 1)), m


def region_storage_forecast(txns: DataFrame, nodes: DataFrame, regions: DataFrame,
                            months: int = TREND_MONTHS) -> DataFrame:
    """Next month's storage per region from the linear trend of its last month ends.

    With x = 1..m over the latest m months, c = 2x - m - 1, S = sum(c * y) and
    Q = sum(c**2), the slope is 2S / Q and the value at x = m + 1 is
    (Q * sum(y) + m(m + 1) * S) / (m * Q); both are exact integer ratios until
    the final division. Regions missing any of the m months are left out.
    """
    # The latest month-end month is the ledger's latest booking month.
    latest = month_label(txns.where(F.col("txn_date").isNotNull())
                         .agg(F.max("txn_date")).scalar())
    storage = region_month_end_storage(txns, nodes, regions)
    x = F.months_between(_month("txn_month"), F.to_date(latest, "yyyy-MM")).cast("int") + months
    pts = storage.withColumn("x", x).where((F.col("x") >= 1) & (F.col("x") <= months))
    q, m = _trend_terms(months)
    centred = F.col("x") * 2 - (m + 1)
    fit = pts.groupBy("region_id", "region_name").agg(
        F.count(F.lit(1)).alias("m"),
        F.sum("required_storage").alias("sy"),
        F.sum(centred * F.col("required_storage")).alias("s"))
    slope = (F.col("s") * 2).cast("double") / F.lit(float(q))
    forecast = ((F.col("sy") * q + F.col("s") * (m * (m + 1))).cast("double")
                / F.lit(float(m * q)))
    return (fit.where(F.col("m") == months)
            .select("region_id", "region_name",
                    month_label(F.add_months(F.to_date(latest, "yyyy-MM"), 1))
                    .alias("next_month"),
                    slope.alias("slope"), forecast.alias("forecast_storage")))


def customer_balance_forecast(txns: DataFrame) -> DataFrame:
    """Each customer's next month-end balance from its whole history of month ends.

    The forecast is the last balance plus a share of the customer's mean monthly
    change so far. The share, which may be zero or negative, is the one of
    ``TREND_SHARES`` that would have had the smallest median error over all
    customers and months. With one month the forecast is that balance. The
    storage need is the forecast, rounded, floored at zero.
    """
    by_month = Window.partitionBy("customer_id").orderBy("txn_month")
    past = by_month.rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("closing_balance") - F.lag("closing_balance").over(by_month)
    changes = month_end_balance(txns).withColumn("change", change.cast("double"))
    known = changes.select("change", F.avg("change").over(past).alias("mean")).where("mean is not null")
    errors = known.agg(*(F.percentile_approx(F.abs(F.col("change") - F.col("mean") * s), 0.5).alias(str(k))
                         for k, s in enumerate(TREND_SHARES)))
    best = F.array_min(F.array(*(F.struct(F.col(str(k)).alias("error"), F.lit(k).alias("k"), F.lit(s).alias("share"))
                                 for k, s in enumerate(TREND_SHARES))))
    share = errors.select(best["share"]).scalar()
    latest = changes.groupBy("customer_id").agg(
        F.max("txn_month").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months_used"),
        F.max_by("closing_balance", "txn_month").alias("balance"),
        F.coalesce(F.avg("change"), F.lit(0.0)).alias("mean"))
    slope = F.col("mean") * share
    return latest.select(
        "customer_id",
        month_label(F.add_months(F.to_date("last_month", "yyyy-MM"), 1)).alias("next_month"),
        "months_used", slope.alias("slope"), (F.col("balance") + slope).alias("forecast_balance"),
        floor_at_zero(F.round(F.col("balance") + slope, 0).cast("long")).alias("forecast_required_data"))


def storage_forecast_backtest(txns: DataFrame, nodes: DataFrame, regions: DataFrame,
                              lengths: tuple[int, ...] = (1, 3, 6, 12)) -> DataFrame:
    """Per region, how far forecasts from its last 1, 3, 6 or 12 months would have missed.

    A month counts if the region has storage in it and in every month of the
    longest history. The forecast is that of the straight line through the history,
    which is a weighted sum of its values; with one month it is that month's value.
    """
    longest = max(lengths)
    month = F.year("day") * 12 + F.month("day")
    before = Window.partitionBy("region_id").orderBy("month").rangeBetween(-longest, -1)
    tested = (region_month_end_storage(txns, nodes, regions).withColumn("day", F.to_date("txn_month", "yyyy-MM"))
              .withColumn("month", month).withColumn("past", F.collect_list("required_storage").over(before))
              .where(F.size("past") == longest))

    # Errors are summed up as whole numbers, ``scale`` times too large, so the order of the months changes no digit.
    def attempt(n: int) -> Column:
        scale = max(n * (n - 1), 1)
        forecast = F.col("past")[longest - 1] if n == 1 else sum(
            ((6 * k - 2 * n - 4) * F.col("past")[longest - n + k - 1] for k in range(2, n + 1)),
            (2 - 2 * n) * F.col("past")[longest - n])
        return F.struct(F.lit(n).alias("months_used"), F.lit(scale).alias("scale"),
                        (forecast - F.col("required_storage") * scale).alias("error"))

    all_scales = F.count("*") * F.max("scale")
    return (tested.select("region_id", "region_name", F.inline(F.array(*map(attempt, lengths))))
            .groupBy("region_id", "region_name", "months_used")
            .agg(F.count("*").alias("months_tested"), (F.sum(F.abs("error")) / all_scales).alias("mean_error"),
                 (F.max(F.abs("error")) / F.max("scale")).alias("worst_error"), (F.sum("error") / all_scales).alias("bias")))


STORAGE_FORECAST_BACKTEST_SQL = f"""
WITH s AS (
  SELECT *, CAST(left(txn_month, 4) AS INTEGER) * 12 + CAST(right(txn_month, 2) AS INTEGER) AS m
  FROM ({REGION_MONTH_END_STORAGE_SQL})),
p AS (
  SELECT s.region_id, s.region_name, s.m, s.required_storage AS truth, k.n,
         sum(h.m - s.m) AS x, sum(h.required_storage) AS y, sum((h.m - s.m) * h.required_storage) AS xy,
         sum((h.m - s.m) * (h.m - s.m)) AS xx
  FROM s, (SELECT unnest([1, 3, 6, 12]) AS n) k, s h
  WHERE h.region_id = s.region_id AND h.m BETWEEN s.m - k.n AND s.m - 1
    AND (SELECT count(*) FROM s x WHERE x.region_id = s.region_id AND x.m BETWEEN s.m - 12 AND s.m - 1) = 12
  GROUP BY s.region_id, s.region_name, s.m, s.required_storage, k.n),
-- The least-squares line at x = 0 is (y * xx - x * xy) / (n * xx - x * x).
e AS (
  SELECT *, CASE WHEN n = 1 THEN 1 ELSE n * xx - x * x END AS scale,
         CASE WHEN n = 1 THEN y ELSE y * xx - x * xy END - truth * scale AS error FROM p)
SELECT region_id, region_name, n AS months_used, count(*) AS months_tested,
       CAST(sum(abs(error)) AS DOUBLE) / CAST(count(*) * max(scale) AS DOUBLE) AS mean_error,
       CAST(max(abs(error)) AS DOUBLE) / CAST(max(scale) AS DOUBLE) AS worst_error,
       CAST(sum(error) AS DOUBLE) / CAST(count(*) * max(scale) AS DOUBLE) AS bias
FROM e GROUP BY region_id, region_name, n
"""

REGION_STORAGE_FORECAST_SQL = f"""
WITH meb AS ({MONTH_END_BALANCE_SQL}),
latest AS (SELECT max(txn_month) AS lm FROM meb),
s AS ({REGION_MONTH_END_STORAGE_SQL}),
p AS (SELECT s.*, 6 + CAST(datediff('month', strptime(lm || '-01', '%Y-%m-%d'),
                                    strptime(txn_month || '-01', '%Y-%m-%d')) AS INTEGER) AS x
      FROM s, latest),
f AS (SELECT region_id, region_name, count(*) AS m, sum(required_storage) AS sy,
             sum((2 * x - 7) * required_storage) AS sxy
      FROM p WHERE x BETWEEN 1 AND 6 GROUP BY region_id, region_name)
SELECT region_id, region_name,
       strftime(strptime(lm || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH, '%Y-%m') AS next_month,
       CAST(2 * sxy AS DOUBLE) / 70.0 AS slope,
       CAST(70 * sy + 42 * sxy AS DOUBLE) / 420.0 AS forecast_storage
FROM f, latest WHERE m = 6
"""
