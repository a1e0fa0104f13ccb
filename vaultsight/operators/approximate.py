"""Approximate distinct counts and quantiles for histories too large to sort.

They use Spark's mergeable sketches (HyperLogLog and the
Greenwald-Khanna quantile summary), which aggregate map-side and never sort a
group. The reports define a quantile as the value at position floor(p*(n-1)).
The sketch is asked for evenly spaced ranks before n is known, and the rank in
the middle of that position is picked afterwards, so groups of every size are
answered in the same way.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsight.functions import month_label
from vaultsight.operators.assignments import (
    PERCENTILES,
    closed_stays,
    percentile_index,
    with_region_names,
)
from vaultsight.operators.balances import month_end_balance

RANKS = 1000
SKETCH_ACCURACY = 10000
HLL_LG_BUCKETS = 16


def approx_quantiles(df: DataFrame, key: str, value: str,
                     percentiles: tuple[tuple[str, Fraction], ...]) -> DataFrame:
    """Per key: n and, for each named p, a value within 1% of rank of position floor(p*(n-1))."""
    sketch = df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [k / RANKS for k in range(RANKS + 1)], SKETCH_ACCURACY).alias("q"))
    # ceil(RANKS * (position + 1/2) / n), in whole numbers
    rank = lambda p: F.ceil((percentile_index(p, F.col("n")) * 2 + 1) * (RANKS // 2) / F.col("n"))
    return sketch.select(key, "n", *[
        F.element_at("q", rank(p).cast("int") + 1).cast(df.schema[value].dataType).alias(name)
        for name, p in percentiles])


def approx_reallocation_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Approximate per-region median, 80th and 95th percentile of finished stay lengths."""
    days = closed_stays(nodes).select("region_id", F.col("reallocation_days").alias("days"))
    q = approx_quantiles(days, "region_id", "days", PERCENTILES)
    return with_region_names(q, regions).select(
        "region_id", "region_name", *[n for n, _ in PERCENTILES])


def approx_monthly_active_customers(txns: DataFrame) -> DataFrame:
    """Approximate distinct customers transacting in each month.

    Uses Spark's HyperLogLog sketch with 2**16 buckets (relative standard
    error about 0.4%); sketches merge map-side, so only one sketch per month
    and task is shuffled.
    """
    sketch = F.hll_sketch_agg("customer_id", HLL_LG_BUCKETS)
    return (txns.where(F.col("txn_date").isNotNull())
            .groupBy(month_label("txn_date").alias("txn_month"))
            .agg(F.hll_sketch_estimate(sketch).alias("active_customers")))


BALANCE_QUANTILES = (("p10", Fraction(1, 10)), ("p50", Fraction(1, 2)), ("p90", Fraction(9, 10)))


def approx_balance_quantiles(txns: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of month-end balances per month."""
    meb = month_end_balance(txns)
    q = approx_quantiles(meb, "txn_month", "closing_balance", BALANCE_QUANTILES)
    return q.select("txn_month", F.col("n").alias("customers"), "p10", "p50", "p90")
