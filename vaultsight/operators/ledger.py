"""Ledger operators: signing, running balances and month-by-month flows.

Skew: one treasury account may hold a large share of all ledger rows. No
operator here runs an ordered window over raw rows keyed by customer. Rows are
first reduced to one row per customer and day (map-side partial aggregation),
and only those day rows are windowed per customer, so a window partition holds
at most one row per calendar day whatever the customer's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import (
    credit_rule_amount,
    deal_out,
    debit_rule_amount,
    floor_at_zero,
    month_label,
    round_ratio,
)
from vaultsight.functions.expressions import normalized_type_sql, round_ratio_sql

def _by_customer(order_col: str):
    return Window.partitionBy("customer_id").orderBy(order_col)


def _running(order_col: str):
    return (_by_customer(order_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))


def signed_transactions(txns: DataFrame) -> DataFrame:
    """Each ledger row with its amount signed under both sign rules.

    ``debit_rule_amount`` treats every non-deposit as a debit;
    ``credit_rule_amount`` treats only purchases and withdrawals as debits.
    """
    return txns.select(
        "customer_id", "txn_date", "txn_type", "txn_amount",
        debit_rule_amount().alias("debit_rule_amount"),
        credit_rule_amount().alias("credit_rule_amount"),
    )


DAY_FLOW = "day_flow"


def day_totals(txns: DataFrame) -> DataFrame:
    """The ledger reduced to one row per customer and dated day.

    Columns: customer_id, txn_date, n_rows (rows booked that day) and
    day_flow, the sum of the credit-rule amounts (NULL when every amount of
    the day is NULL). Partial aggregation runs map-side, so a busy customer is
    reduced before anything is shuffled. Every balance and allocation report
    can start from this much smaller table instead of the raw ledger.
    """
    return (txns.where(F.col("txn_date").isNotNull())
            .groupBy("customer_id", "txn_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(credit_rule_amount()).alias(DAY_FLOW)))


def as_day_totals(ledger_or_days: DataFrame) -> DataFrame:
    """Day totals of a ledger or of its day values, or the frame itself when it already holds them."""
    if DAY_FLOW in ledger_or_days.columns:
        return ledger_or_days
    if COPIES in ledger_or_days.columns:
        return (_dealt_values(ledger_or_days).groupBy("customer_id", "txn_date")
                .agg(F.sum(COPIES).alias("n_rows"), F.sum(F.col("credit") * F.col(COPIES)).alias(DAY_FLOW)))
    return day_totals(ledger_or_days)


def customer_day_balances(txns: DataFrame) -> DataFrame:
    """One row per customer and dated day: rows booked, net flow and closing balance.

    ``running_total`` is the sum of all signed (credit rule) amounts up to and
    including the day, NULL while the customer has no non-NULL amount yet.
    Accepts the ledger, its day totals or its day values.
    """
    daily = as_day_totals(txns)
    return daily.withColumn("running_total", F.sum(DAY_FLOW).over(_running("txn_date")))


def running_balance(txns: DataFrame) -> DataFrame:
    """Each dated transaction with its signed amount and that day's closing balance.

    All rows of one day carry the same end-of-day balance, whatever their order.
    The day balances come from map-side partial aggregation and a window over
    customer-days; the ledger rows are shuffled once, on (customer_id,
    txn_date), to meet them, which spreads a busy customer over its days (or
    not at all when adaptive execution broadcasts a small day table).
    """
    rows = (txns.where(F.col("txn_date").isNotNull())
            .select("customer_id", "txn_date", credit_rule_amount().alias("_transaction")))
    days = customer_day_balances(txns).select("customer_id", "txn_date", "running_total")
    return rows.join(days, ["customer_id", "txn_date"], "inner").select(
        "customer_id", "txn_date", "_transaction", "running_total")


def running_balance_stats(txns: DataFrame) -> DataFrame:
    """Per customer: min, max and transaction-weighted mean of the running balance."""
    days = customer_day_balances(txns)
    rt = F.col("running_total")
    return days.groupBy("customer_id").agg(
        F.min(rt).alias("minimum_running_balance"),
        F.max(rt).alias("maximum_running_balance"),
        round_ratio(F.sum(rt.cast("decimal(38,0)") * F.col("n_rows")),
                    F.sum(F.when(rt.isNotNull(), F.col("n_rows"))), 1)
        .alias("average_running_balance"),
    )


def required_storage(balances: DataFrame, balance_col: str = "running_total",
                     out_col: str = "required_data") -> DataFrame:
    """Append the storage a balance buys: the balance floored at zero."""
    return balances.withColumn(out_col, floor_at_zero(balance_col))


def transaction_interest(txns: DataFrame, annual_rate_pct: int = 6,
                         day_count: int = 365) -> DataFrame:
    """running_balance rows with one day of simple interest on the balance (6 decimals)."""
    return running_balance(txns).withColumn(
        "daily_interest",
        round_ratio(F.col("running_total") * F.lit(annual_rate_pct),
                    F.lit(100 * day_count), 6))


COPIES = "copies"


def day_values(txns: DataFrame) -> DataFrame:
    """Distinct signed values per customer and dated day, with how often each occurs.

    Columns: customer_id, txn_date, signed (debit rule), credit (credit rule) and
    copies. This table can stand in for the ledger in every balance and allocation
    report: it has no more rows, and few for a busy customer with equal amounts.
    """
    rows = (txns.where(F.col("txn_date").isNotNull())
            .select("customer_id", "txn_date", debit_rule_amount().alias("signed"),
                    credit_rule_amount().alias("credit")))
    return (deal_out(rows, txns.count(), "customer_id", "txn_date")
            .groupBy("customer_id", "txn_date", "signed", "credit").agg(F.count(F.lit(1)).alias(COPIES)))


def _dealt_values(values: DataFrame) -> DataFrame:
    """Day values dealt out by customer, which serves every later step of a report.

    Reports that need the same columns share this shuffle when they run as one query.
    """
    return deal_out(values.where(F.col("txn_date").isNotNull()), values.count(), "customer_id")


def monthly_values(txns: DataFrame) -> DataFrame:
    """Distinct signed (debit rule) values per customer-month, with how often each occurs.

    Columns: customer_id, txn_month, signed, copies. Accepts the ledger or its day values.
    """
    if COPIES in txns.columns:
        rows, copies = _dealt_values(txns), F.sum(COPIES)
    else:
        rows = txns.where(F.col("txn_date").isNotNull()).withColumn("signed", debit_rule_amount())
        copies = F.count(F.lit(1))
    return (rows.select("*", month_label("txn_date").alias("txn_month"))
            .groupBy("customer_id", "txn_month", "signed").agg(copies.alias(COPIES)))


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    """Per customer-month, the net flow with equal signed amounts once, and in full.

    ``total_balance`` sums the distinct signed (debit rule) values, which is how
    the legacy monthly balance collapses equal transactions;
    ``total_flow`` sums every value. Distinct values are found by a grouped
    pre-aggregation, not a distinct-aggregate expansion. Accepts the ledger or
    its day values.
    """
    per_value = monthly_values(txns)
    return per_value.groupBy("customer_id", "txn_month").agg(
        F.sum("signed").alias("total_balance"),
        F.sum(F.col("signed") * F.col(COPIES)).alias("total_flow"),
    )


def monthly_closing_balance(txns: DataFrame) -> DataFrame:
    """Cumulative ``total_balance`` over a customer's active months."""
    flows = monthly_net_flow(txns)
    return flows.select(
        "customer_id", "txn_month",
        F.sum("total_balance").over(_running("txn_month")).alias("closing_balance"))


def balance_growth(txns: DataFrame) -> DataFrame:
    """Percent change of the closing balance from the previous active month.

    The base keeps its sign (-100 to -150 gives 50); NULL for a zero or missing base.
    """
    closing = monthly_closing_balance(txns)
    w = _by_customer("txn_month")
    with_last = closing.withColumn("last_month_closing_balance",
                                   F.lag("closing_balance").over(w))
    cur, last = F.col("closing_balance"), F.col("last_month_closing_balance")
    sign = F.when(last < 0, F.lit(-1)).otherwise(F.lit(1))
    pct = F.when(last != 0, round_ratio((cur - last) * 100 * sign, F.abs(last), 4))
    return with_last.withColumn("percentage_increase", pct)


def balance_growth_share(txns: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Percent of all ledger customers with some month of growth >= the threshold.

    The comparison is done in integers, so exactly 5% qualifies.
    """
    growth = balance_growth(txns)
    cur, last = F.col("closing_balance"), F.col("last_month_closing_balance")
    sign = F.when(last < 0, F.lit(-1)).otherwise(F.lit(1))
    grows = (last != 0) & ((cur - last) * 100 * sign >= F.abs(last) * threshold_pct)
    qualifying = (growth.where(grows).select("customer_id").distinct()
                  .agg(F.count(F.lit(1)).alias("n")))
    everyone = txns.agg(F.count_distinct("customer_id").alias("n"))
    return qualifying.select(
        round_ratio(F.col("n") * 100, everyone.scalar(), 2).alias("percentage_of_customers"))


def previous_month_flow(txns: DataFrame) -> DataFrame:
    """Net flow (``total_balance``) of the customer's previous active month.

    A customer's first active month uses its own flow.
    """
    flows = monthly_net_flow(txns)
    w = _by_customer("txn_month")
    prev = F.when(F.row_number().over(w) == 1, F.col("total_balance")).otherwise(
        F.lag("total_balance").over(w))
    return flows.select("customer_id", "txn_month", prev.alias("previous_flow"))


SIGNED_TRANSACTIONS_SQL = f"""
SELECT customer_id, txn_date, txn_type, txn_amount,
       CASE WHEN {normalized_type_sql()} = 'deposit' THEN txn_amount ELSE -txn_amount END
         AS debit_rule_amount,
       CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal') THEN -txn_amount
            ELSE txn_amount END AS credit_rule_amount
FROM customer_transactions
"""

_SIGNED_CTE = f"""
signed AS (
  SELECT customer_id, txn_date, strftime(txn_date, '%Y-%m') AS txn_month,
         CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal') THEN -txn_amount
              ELSE txn_amount END AS credit,
         CASE WHEN {normalized_type_sql()} = 'deposit' THEN txn_amount
              ELSE -txn_amount END AS debit
  FROM customer_transactions WHERE txn_date IS NOT NULL)
"""

RUNNING_BALANCE_SQL = f"""
WITH {_SIGNED_CTE}
SELECT customer_id, txn_date, credit AS _transaction,
       CAST(sum(credit) OVER (PARTITION BY customer_id ORDER BY txn_date
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM signed
"""

RUNNING_BALANCE_STATS_SQL = f"""
WITH rb AS ({RUNNING_BALANCE_SQL})
SELECT customer_id, min(running_total) AS minimum_running_balance,
       max(running_total) AS maximum_running_balance,
       {round_ratio_sql("sum(running_total)", "count(running_total)", 1)}
         AS average_running_balance
FROM rb GROUP BY customer_id
"""

REQUIRED_STORAGE_SQL = f"""
SELECT *, CASE WHEN running_total < 0 THEN 0 ELSE running_total END AS required_data
FROM ({RUNNING_BALANCE_SQL})
"""

TRANSACTION_INTEREST_SQL = f"""
SELECT *, {round_ratio_sql("running_total * 6", "36500", 6)} AS daily_interest
FROM ({RUNNING_BALANCE_SQL})
"""

MONTHLY_NET_FLOW_SQL = f"""
WITH {_SIGNED_CTE}
SELECT customer_id, txn_month, CAST(sum(DISTINCT debit) AS BIGINT) AS total_balance,
       CAST(sum(debit) AS BIGINT) AS total_flow
FROM signed GROUP BY customer_id, txn_month
"""

MONTHLY_CLOSING_BALANCE_SQL = f"""
SELECT customer_id, txn_month,
       CAST(sum(total_balance) OVER (PARTITION BY customer_id ORDER BY txn_month)
            AS BIGINT) AS closing_balance
FROM ({MONTHLY_NET_FLOW_SQL})
"""

BALANCE_GROWTH_SQL = f"""
WITH c AS (
  SELECT *, lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY txn_month)
              AS last_month_closing_balance
  FROM ({MONTHLY_CLOSING_BALANCE_SQL}))
SELECT customer_id, txn_month, closing_balance, last_month_closing_balance,
       CASE WHEN last_month_closing_balance <> 0 THEN
         {round_ratio_sql("100 * (closing_balance - last_month_closing_balance)"
                          " * sign(last_month_closing_balance)",
                          "abs(last_month_closing_balance)", 4)} END AS percentage_increase
FROM c
"""

BALANCE_GROWTH_SHARE_SQL = f"""
WITH g AS ({BALANCE_GROWTH_SQL}),
q AS (SELECT count(DISTINCT customer_id) AS n FROM g
      WHERE last_month_closing_balance <> 0
        AND 100 * (closing_balance - last_month_closing_balance)
            * sign(last_month_closing_balance) >= 5 * abs(last_month_closing_balance))
SELECT {round_ratio_sql("100 * (SELECT n FROM q)",
                        "(SELECT count(DISTINCT customer_id) FROM customer_transactions)", 2)}
       AS percentage_of_customers
"""

PREVIOUS_MONTH_FLOW_SQL = f"""
SELECT customer_id, txn_month,
       lag(total_balance, 1, total_balance) OVER (PARTITION BY customer_id ORDER BY txn_month)
         AS previous_flow
FROM ({MONTHLY_NET_FLOW_SQL})
"""
