"""Calendar balances: true month-end and end-of-day balances with idle periods filled.

A customer's balance is a step function that changes only on days with
transactions. Each change starts a *piece* ``[start, stop]`` of constant
balance that lasts until the day before the next change, or the ledger's
horizon. Month-end and daily views are produced by exploding pieces over the
months or days they cover, which never needs a calendar cross join and keeps
every window partition to one customer's change days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import credit_rule_amount, floor_at_zero, month_label, round_ratio
from vaultsight.functions.expressions import normalized_type_sql, round_ratio_sql
from vaultsight.operators.ledger import COPIES, DAY_FLOW, as_day_totals

def one_month() -> Column:
    return F.expr("INTERVAL 1 MONTH")


def one_day() -> Column:
    return F.expr("INTERVAL 1 DAY")


def daily_flows(txns: DataFrame) -> DataFrame:
    """Per customer and dated day, the day's net flow with NULL amounts as zero.

    Accepts the ledger or its day totals.
    """
    days = as_day_totals(txns)
    return days.select("customer_id", "txn_date",
                       F.coalesce(F.col(DAY_FLOW), F.lit(0).cast("long")).alias("flow"))


def horizon_day(txns: DataFrame) -> Column:
    """Last day of the ledger's latest month, as a scalar subquery."""
    return F.last_day(
        txns.where(F.col("txn_date").isNotNull()).agg(F.max("txn_date")).scalar())


def balance_pieces(txns: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Per customer, each run of days with a constant end-of-day balance.

    Columns: customer_id, first_day (the customer's first dated day), start,
    stop (inclusive) and balance. Days before a customer's first row are not
    covered; NULL amounts count as zero. Accepts the ledger or its day totals.
    """
    daily = daily_flows(txns)
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.coalesce(F.date_sub(F.lead("txn_date").over(w), 1),
                      horizon_day(txns) if horizon is None else horizon)
    return daily.select(
        "customer_id",
        F.min("txn_date").over(Window.partitionBy("customer_id")).alias("first_day"),
        F.col("txn_date").alias("start"),
        stop.alias("stop"),
        F.sum("flow").over(running).alias("balance"),
    )


def pieces_by_month(pieces: DataFrame) -> DataFrame:
    """Split pieces at month boundaries: one row per piece and calendar month it covers.

    Adds ``month`` (first day), ``m_start`` and ``m_stop`` (the covered days
    within that month) and ``days``.
    """
    months = F.sequence(F.trunc("start", "month"), F.trunc("stop", "month"), one_month())
    split = pieces.withColumn("month", F.explode(months))
    m_start = F.greatest(F.col("start"), F.col("month"))
    m_stop = F.least(F.col("stop"), F.last_day("month"))
    return (split.withColumn("m_start", m_start).withColumn("m_stop", m_stop)
            .withColumn("days", F.datediff("m_stop", "m_start") + 1))


def month_end_balance(txns: DataFrame, horizon: Column | None = None) -> DataFrame:
    """Balance at every calendar month end from the customer's first month to the horizon.

    Idle months carry the balance forward; a month's row is the balance after
    all transactions dated on or before its last day. The horizon is the
    ledger's latest month unless a date in another month is given. Accepts the
    ledger, its day totals or its day values.
    """
    rows = as_day_totals(txns) if COPIES in txns.columns else txns
    flow = F.col(DAY_FLOW) if DAY_FLOW in rows.columns else credit_rule_amount()
    monthly = (rows.where(F.col("txn_date").isNotNull())
               .groupBy("customer_id", F.trunc("txn_date", "month").alias("month"))
               .agg(F.sum(F.coalesce(flow, F.lit(0).cast("long"))).alias("flow")))
    w = Window.partitionBy("customer_id").orderBy("month")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = horizon_day(txns) if horizon is None else horizon
    last = F.coalesce(F.add_months(F.lead("month").over(w), -1), F.trunc(end, "month"))
    steps = monthly.select("customer_id", "month", last.alias("last"),
                           F.sum("flow").over(running).alias("closing_balance"))
    exploded = steps.select(
        "customer_id", F.explode(F.sequence("month", "last", one_month())).alias("month"),
        "closing_balance")
    return exploded.select("customer_id", month_label("month").alias("txn_month"),
                           "closing_balance")


def daily_balance(txns: DataFrame, horizon: Column | None = None) -> DataFrame:
    """End-of-day balance for every day from the customer's first row to the horizon.

    The horizon is the end of the ledger's last month unless a day is given.
    """
    pieces = balance_pieces(txns, horizon)
    return pieces.select(
        "customer_id",
        F.explode(F.sequence("start", "stop", one_day())).alias("day"),
        "balance")


def balance_before(txns: DataFrame, days: DataFrame) -> DataFrame:
    """Add ``balance``, the customer's at the end of the day before ``day``; 0 at first.

    Days and flows are interleaved per customer and summed up, so no customer's
    days are ever paired with its transactions.
    """
    flows = daily_flows(txns).select("customer_id", F.col("txn_date").alias("day"), F.lit(1).alias("kind"), "flow")
    asked = days.withColumn("kind", F.lit(0)).withColumn("flow", F.lit(0).cast("long"))
    so_far = (Window.partitionBy("customer_id").orderBy("day", "kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (asked.unionByName(flows, allowMissingColumns=True).withColumn("balance", F.sum("flow").over(so_far))
            .where("kind = 0").select(*days.columns, "balance"))


def balance_growth_share_strict(txns: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Percent of customers whose month-end balance rose by more than the threshold
    of its absolute size in some calendar month (zero bases never qualify)."""
    meb = month_end_balance(txns)
    w = Window.partitionBy("customer_id").orderBy("txn_month")
    prev = F.lag("closing_balance").over(w)
    flagged = meb.select("customer_id", "closing_balance", prev.alias("prev"))
    cur, prev = F.col("closing_balance"), F.col("prev")
    grows = (prev != 0) & ((cur - prev) * 100 > F.abs(prev) * threshold_pct)
    per_customer = flagged.groupBy("customer_id").agg(F.bool_or(grows).alias("q"))
    return per_customer.agg(
        round_ratio(F.count_if(F.col("q")) * 100, F.count(F.lit(1)), 2)
        .alias("percentage_of_customers"))


def top_storage_customers(txns: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` customers needing the most storage at month end.

    The rank filter lets Spark cut each map task to ``k`` rows per month before
    the shuffle, so no task ever sorts a whole month's customers.
    """
    meb = month_end_balance(txns).withColumn("required_storage",
                                             floor_at_zero("closing_balance"))
    w = Window.partitionBy("txn_month").orderBy(F.desc("required_storage"), "customer_id")
    return (meb.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("txn_month", "rank", "customer_id", "required_storage"))


def month_restatement(before: DataFrame, after: DataFrame, lines: DataFrame) -> DataFrame:
    """Per closed month, balances and storage before and after late postings were taken up.

    ``before`` and ``after`` are month-end balances; months after the latest one
    of ``before`` are not closed yet. ``lines`` are the postings taken up.
    """
    latest = before.agg(F.max("txn_month")).scalar()
    either = lambda side: F.coalesce(side, F.lit(0).cast("long"))
    both = (after.where(F.col("txn_month") <= latest).withColumnRenamed("closing_balance", "new")
            .join(before.withColumnRenamed("closing_balance", "old"), ["customer_id", "txn_month"], "full")
            .select("txn_month", either("old").alias("old"), either("new").alias("new")))
    late = lines.groupBy(month_label("txn_date").alias("txn_month")).agg(F.count("*").alias("late"))
    return (both.groupBy("txn_month").agg(
        F.count_if(F.col("old") != F.col("new")).alias("changed_customers"),
        F.sum("old").alias("balance_before"), F.sum("new").alias("balance_after"),
        F.sum(floor_at_zero("old")).alias("storage_before"), F.sum(floor_at_zero("new")).alias("storage_after"))
        .join(late, "txn_month", "left")
        .select("txn_month", either("late").alias("late_postings"), "changed_customers", "balance_before", "balance_after",
                "storage_before", "storage_after"))


_SIGNED_DATED = f"""
signed AS (
  SELECT customer_id, txn_date,
         CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal') THEN -txn_amount
              ELSE txn_amount END AS s
  FROM customer_transactions WHERE txn_date IS NOT NULL)
"""

MONTH_END_BALANCE_SQL = f"""
WITH {_SIGNED_DATED},
firsts AS (SELECT customer_id, min(txn_date) AS first_day FROM signed GROUP BY customer_id),
horizon AS (SELECT last_day(max(txn_date)) AS h FROM signed),
months AS (
  SELECT f.customer_id, CAST(m AS DATE) AS month_start
  FROM firsts f, horizon,
       unnest(generate_series(date_trunc('month', f.first_day), h, INTERVAL 1 MONTH)) AS t(m))
SELECT m.customer_id, strftime(m.month_start, '%Y-%m') AS txn_month,
       CAST(coalesce((SELECT sum(s) FROM signed x WHERE x.customer_id = m.customer_id
                      AND x.txn_date <= last_day(m.month_start)), 0) AS BIGINT)
         AS closing_balance
FROM months m
"""

DAILY_BALANCE_SQL = f"""
WITH {_SIGNED_DATED},
firsts AS (SELECT customer_id, min(txn_date) AS first_day FROM signed GROUP BY customer_id),
horizon AS (SELECT last_day(max(txn_date)) AS h FROM signed),
flows AS (SELECT customer_id, txn_date, coalesce(sum(s), 0) AS f FROM signed
          GROUP BY customer_id, txn_date),
days AS (
  SELECT f.customer_id, CAST(d AS DATE) AS day
  FROM firsts f, horizon, unnest(generate_series(f.first_day, h, INTERVAL 1 DAY)) AS t(d))
SELECT d.customer_id, d.day,
       CAST(sum(coalesce(fl.f, 0)) OVER (PARTITION BY d.customer_id ORDER BY d.day)
            AS BIGINT) AS balance
FROM days d LEFT JOIN flows fl ON fl.customer_id = d.customer_id AND fl.txn_date = d.day
"""

BALANCE_GROWTH_SHARE_STRICT_SQL = f"""
WITH meb AS ({MONTH_END_BALANCE_SQL}),
l AS (SELECT customer_id, closing_balance AS cur,
             lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY txn_month) AS prev
      FROM meb),
c AS (SELECT customer_id, bool_or(prev <> 0 AND 100 * (cur - prev) > 5 * abs(prev)) AS q
      FROM l GROUP BY customer_id)
SELECT {round_ratio_sql("100 * count(*) FILTER (WHERE q)", "count(*)", 2)}
       AS percentage_of_customers
FROM c
"""

TOP_STORAGE_CUSTOMERS_SQL = f"""
WITH meb AS ({MONTH_END_BALANCE_SQL}),
r AS (SELECT txn_month, customer_id,
             CASE WHEN closing_balance < 0 THEN 0 ELSE closing_balance END AS required_storage
      FROM meb),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY txn_month
                   ORDER BY required_storage DESC, customer_id) AS INTEGER) AS rank FROM r)
SELECT txn_month, rank, customer_id, required_storage FROM k WHERE rank <= 10
"""
