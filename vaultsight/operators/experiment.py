"""An experiment with three customer groups, each given storage by its own rule.

What a customer is given changes linearly over stretches of days: a balance is
constant between transactions, and the sum over a trailing window grows or
shrinks by the same amount every day. So only the first and last day of each
stretch are shuffled. Summed by day, their levels and slopes give every day's
total, and no row per customer and day is ever made.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import floor_at_zero, month_label
from vaultsight.operators.balances import (
    DAILY_BALANCE_SQL,
    balance_pieces,
    daily_flows,
    horizon_day,
    month_end_balance,
)
from vaultsight.operators.ledger import as_day_totals

#: Groups by the remainder of the customer number.
PREVIOUS_MONTH_END, TRAILING, REALTIME = "previous_month_end", "trailing_30d", "realtime"

_STRETCH = ("start", "stop", "level", "slope")


def _previous_month_end(days: DataFrame, end: Column) -> DataFrame:
    """Each month-end balance holds for the following month."""
    start = F.add_months(F.to_date("txn_month", "yyyy-MM"), 1)
    return (month_end_balance(days, end)
            .select(start.alias("start"), F.last_day(start).alias("stop"), floor_at_zero("closing_balance").alias("level"),
                    F.lit(0).cast("long").alias("slope")).where(F.col("start") <= end))


def _realtime(days: DataFrame, end: Column) -> DataFrame:
    return balance_pieces(days, end).select("start", "stop", floor_at_zero("balance").alias("level"),
                                            F.lit(0).cast("long").alias("slope"))


def _trailing_sum(days: DataFrame, end: Column, window: int) -> DataFrame:
    """The positive part of the balances summed over the ``window`` days before each day.

    A day's flow makes the sum grow by that flow each day, until the day it came
    in on leaves the window.
    """
    flows = daily_flows(days).select("customer_id", F.col("txn_date").alias("start"), "flow")
    later = flows.select("customer_id", F.date_add("start", window).alias("start"), (-F.col("flow")).alias("flow"))
    changes = (flows.unionByName(later).where(F.col("start") <= end)
               .groupBy("customer_id", "start").agg(F.sum("flow").alias("flow")))
    by_day = Window.partitionBy("customer_id").orderBy("start")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    day = F.unix_date("start").cast("decimal(38,0)")
    lines = changes.select(
        "start", F.coalesce(F.date_sub(F.lead("start").over(by_day), 1), end).alias("stop"),
        F.sum("flow").over(so_far).alias("slope"),
        (day * F.sum("flow").over(so_far) - F.sum(day * F.col("flow")).over(so_far)).cast("long").alias("level"))
    # Of a line that crosses zero only the days above it count.
    level, slope = F.col("level"), F.col("slope")
    skipped = F.when(level > 0, 0).when(slope > 0, F.expr("-level div slope + 1"))
    kept = F.when((level > 0) & (slope < 0), F.expr("(level - 1) div -slope"))
    first = F.date_add("start", F.least(skipped, F.lit(1_000_000)).cast("int"))
    last = F.least(F.col("stop"), F.date_add("start", F.least(kept, F.lit(1_000_000)).cast("int")))
    return (lines.select(first.alias("start"), last.alias("stop"), (level + slope * skipped).alias("level"), "slope")
            .where("start <= stop"))


def allocation_experiment(txns: DataFrame, window: int = 30) -> DataFrame:
    """Per month and option: customers, highest total on one day, and mean per customer and day.

    A customer takes part from its first dated row to the end of the ledger's last
    month. Accepts the ledger or its day totals.
    """
    days = as_day_totals(txns)
    end = horizon_day(days)
    group = lambda k: days.where(F.pmod("customer_id", F.lit(3)) == k)
    stretches = [(PREVIOUS_MONTH_END, _previous_month_end(group(0), end)), (TRAILING, _trailing_sum(group(1), end, window)),
                 (REALTIME, _realtime(group(2), end))]
    number = F.pmod("customer_id", F.lit(3))
    events = (days.groupBy("customer_id").agg(F.min("txn_date").alias("day"))
              .select(F.when(number == 0, PREVIOUS_MONTH_END).when(number == 1, TRAILING).otherwise(REALTIME).alias("option"),
                      "day", F.lit(1).alias("customers"), F.lit(0).cast("decimal(38,0)").alias("level"),
                      F.lit(0).cast("long").alias("slope")))
    for option, lines in stretches:
        at_zero = F.col("level") - F.unix_date("start").cast("decimal(38,0)") * F.col("slope")
        both = F.array(F.struct(F.col("start").alias("day"), at_zero.alias("level"), F.col("slope")),
                       F.struct(F.date_add("stop", 1).alias("day"), (-at_zero).alias("level"), (-F.col("slope")).alias("slope")))
        events = events.unionByName(lines.select(F.inline(both)).select(
            F.lit(option).alias("option"), "day", F.lit(0).alias("customers"), F.col("level").cast("decimal(38,0)").alias("level"), "slope"))
    by_day = Window.partitionBy("option").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ("customers", "level", "slope")
    daily = (events.groupBy("option", "day").agg(*(F.sum(c).alias(c) for c in summed))
             .select("option", "day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), end).alias("until"),
                     *(F.sum(c).over(so_far).alias(c) for c in summed))
             .where((F.col("day") <= end) & (F.col("customers") > 0))
             .withColumn("day", F.explode(F.sequence("day", F.least("until", end)))))
    total = F.col("level") + F.unix_date("day") * F.col("slope").cast("decimal(38,0)")
    scale = F.when(F.col("option") == TRAILING, float(window)).otherwise(1.0)
    return (daily.groupBy(month_label("day").alias("txn_month"), "option")
            .agg(F.max("customers").alias("customers"), F.max(total).alias("peak"), F.sum(total).alias("sum"),
                 F.sum("customers").alias("days"))
            .select("txn_month", "option", "customers", (F.col("peak").cast("double") / scale).alias("peak_data"),
                    (F.col("sum").cast("double") / (scale * F.col("days"))).alias("mean_data")))


ALLOCATION_EXPERIMENT_SQL = f"""
WITH db AS ({DAILY_BALANCE_SQL}),
t AS (
  SELECT customer_id, day, balance, ((customer_id % 3) + 3) % 3 AS k,
         coalesce(sum(balance) OVER (PARTITION BY customer_id ORDER BY day
                  RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS trailing
  FROM db),
x AS (
  SELECT t.customer_id, t.day,
         CASE t.k WHEN 0 THEN 'previous_month_end' WHEN 1 THEN 'trailing_30d' ELSE 'realtime' END AS option,
         CASE t.k WHEN 1 THEN 30.0 ELSE 1.0 END AS scale,
         greatest(CASE t.k WHEN 0 THEN coalesce(p.balance, 0) WHEN 1 THEN t.trailing ELSE t.balance END, 0) AS need
  FROM t LEFT JOIN db p ON p.customer_id = t.customer_id AND p.day = CAST(date_trunc('month', t.day) AS DATE) - 1),
d AS (SELECT option, scale, day, sum(need) AS total, count(*) AS n FROM x GROUP BY ALL),
c AS (SELECT option, strftime(day, '%Y-%m') AS txn_month, count(DISTINCT customer_id) AS customers FROM x GROUP BY ALL)
SELECT txn_month, option, customers, CAST(max(total) AS DOUBLE) / CAST(scale AS DOUBLE) AS peak_data,
       CAST(sum(total) AS DOUBLE) / (CAST(scale AS DOUBLE) * sum(n)) AS mean_data
FROM d JOIN c USING (option) WHERE strftime(d.day, '%Y-%m') = c.txn_month
GROUP BY txn_month, option, customers, scale
"""
