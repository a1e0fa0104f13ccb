"""Transaction activity: type summaries, deposit habits and monthly engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import credit_rule_amount, deal_out, month_label, normalized_type, round_ratio
from vaultsight.functions.expressions import normalized_type_sql, round_ratio_sql


def txn_type_summary(txns: DataFrame) -> DataFrame:
    """Per normalized type: number of rows (``number_of_customers``) and total amount.

    The column name is the legacy report's, which counts transactions under it.
    """
    return (txns.groupBy(normalized_type().alias("txn_type"))
            .agg(F.count(F.lit(1)).alias("number_of_customers"),
                 F.sum("txn_amount").alias("total_amount")))


def txn_type_unique_customers(txns: DataFrame) -> DataFrame:
    """Per normalized type: distinct customers and total amount."""
    return (txns.groupBy(normalized_type().alias("txn_type"))
            .agg(F.count_distinct("customer_id").alias("number_of_customers"),
                 F.sum("txn_amount").alias("total_amount")))


def deposit_averages(txns: DataFrame, txn_type: str = "deposit") -> DataFrame:
    """Mean deposit count and mean deposit total over customers who deposited (4 decimals)."""
    per_customer = (txns.where(normalized_type() == F.lit(txn_type))
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("amount")))
    return (per_customer.groupBy(F.lit(txn_type).alias("txn_type"))
            .agg(round_ratio(F.sum("n"), F.count(F.lit(1)), 4).alias("average_deposit_count"),
                 round_ratio(F.sum("amount"), F.count("amount"), 4)
                 .alias("average_deposit_amount")))


def _typed_rows(txns: DataFrame) -> DataFrame:
    return (txns.where(F.col("txn_date").isNotNull())
            .select("customer_id", month_label("txn_date").alias("txn_month"),
                    normalized_type().alias("t"), "txn_amount",
                    credit_rule_amount().alias("credit")))


def monthly_type_counts(txns: DataFrame) -> DataFrame:
    """Per customer and month: deposits, purchases and withdrawals made."""
    t = F.col("t")
    return (_typed_rows(txns).groupBy("customer_id", "txn_month")
            .agg(F.count_if(t == "deposit").alias("deposit_count"),
                 F.count_if(t == "purchase").alias("purchase_count"),
                 F.count_if(t == "withdrawal").alias("withdrawal_count")))


def monthly_engaged_customers(txns: DataFrame, min_deposits: int = 2,
                              min_debits: int = 1) -> DataFrame:
    """Per month, customers with more than one deposit and a purchase or withdrawal."""
    counts = monthly_type_counts(txns)
    engaged = ((F.col("deposit_count") >= min_deposits)
               & (F.col("purchase_count") + F.col("withdrawal_count") >= min_debits))
    return (counts.where(engaged).groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("customers_meeting_criteria"))
            .orderBy("txn_month"))


def customer_month_summary(txns: DataFrame) -> DataFrame:
    """One wide row per customer and month: type counts, amounts, flow, balance, engagement.

    Rows are dealt out by customer and month first, so a busy customer is spread over its months.
    """
    t = F.col("t")
    amount = F.col("txn_amount")
    zero = F.lit(0).cast("long")
    size, customer_month = txns.count(), ["customer_id", "txn_month"]
    monthly = (deal_out(_typed_rows(txns), size, *customer_month).groupBy(*customer_month)
               .agg(F.count_if(t == "deposit").alias("deposit_count"),
                    F.count_if(t == "purchase").alias("purchase_count"),
                    F.count_if(t == "withdrawal").alias("withdrawal_count"),
                    F.count_if(~t.isin("deposit", "purchase", "withdrawal") | t.isNull())
                    .alias("other_count"),
                    F.coalesce(F.sum(F.when(t == "deposit", amount)), zero)
                    .alias("deposit_amount"),
                    F.coalesce(F.sum(F.when(t.isin("purchase", "withdrawal"), amount)), zero)
                    .alias("debit_amount"),
                    F.coalesce(F.sum("credit"), zero).alias("net_flow")))
    w = (Window.partitionBy("customer_id").orderBy("txn_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (deal_out(monthly, size, "customer_id")
            .withColumn("closing_balance", F.sum("net_flow").over(w))
            .withColumn("engaged", (F.col("deposit_count") > 1)
                        & (F.col("purchase_count") + F.col("withdrawal_count") >= 1)))


_TYPED_CTE = f"""
typed AS (
  SELECT customer_id, txn_date, strftime(txn_date, '%Y-%m') AS txn_month,
         {normalized_type_sql()} AS t, txn_amount
  FROM customer_transactions)
"""

TXN_TYPE_SUMMARY_SQL = f"""
WITH {_TYPED_CTE}
SELECT t AS txn_type, count(*) AS number_of_customers, CAST(sum(txn_amount) AS BIGINT)
       AS total_amount
FROM typed GROUP BY t
"""

TXN_TYPE_UNIQUE_CUSTOMERS_SQL = f"""
WITH {_TYPED_CTE}
SELECT t AS txn_type, count(DISTINCT customer_id) AS number_of_customers,
       CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM typed GROUP BY t
"""

DEPOSIT_AVERAGES_SQL = f"""
WITH {_TYPED_CTE},
per AS (SELECT customer_id, count(*) AS n, sum(txn_amount) AS amount
        FROM typed WHERE t = 'deposit' GROUP BY customer_id)
SELECT 'deposit' AS txn_type,
       {round_ratio_sql("sum(n)", "count(*)", 4)} AS average_deposit_count,
       {round_ratio_sql("sum(amount)", "count(amount)", 4)} AS average_deposit_amount
FROM per HAVING count(*) > 0
"""

MONTHLY_TYPE_COUNTS_SQL = f"""
WITH {_TYPED_CTE}
SELECT customer_id, txn_month,
       count(*) FILTER (WHERE t = 'deposit') AS deposit_count,
       count(*) FILTER (WHERE t = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE t = 'withdrawal') AS withdrawal_count
FROM typed WHERE txn_date IS NOT NULL GROUP BY customer_id, txn_month
"""

MONTHLY_ENGAGED_CUSTOMERS_SQL = f"""
SELECT txn_month, count(*) AS customers_meeting_criteria
FROM ({MONTHLY_TYPE_COUNTS_SQL})
WHERE deposit_count > 1 AND purchase_count + withdrawal_count >= 1
GROUP BY txn_month ORDER BY txn_month
"""

CUSTOMER_MONTH_SUMMARY_SQL = f"""
WITH {_TYPED_CTE},
m AS (
  SELECT customer_id, txn_month,
         count(*) FILTER (WHERE t = 'deposit') AS deposit_count,
         count(*) FILTER (WHERE t = 'purchase') AS purchase_count,
         count(*) FILTER (WHERE t = 'withdrawal') AS withdrawal_count,
         count(*) FILTER (WHERE t IS NULL OR t NOT IN ('deposit', 'purchase', 'withdrawal'))
           AS other_count,
         CAST(coalesce(sum(txn_amount) FILTER (WHERE t = 'deposit'), 0) AS BIGINT)
           AS deposit_amount,
         CAST(coalesce(sum(txn_amount) FILTER (WHERE t IN ('purchase', 'withdrawal')), 0)
           AS BIGINT) AS debit_amount,
         CAST(coalesce(sum(CASE WHEN t IN ('purchase', 'withdrawal') THEN -txn_amount
                                ELSE txn_amount END), 0) AS BIGINT) AS net_flow
  FROM typed WHERE txn_date IS NOT NULL GROUP BY customer_id, txn_month)
SELECT *, CAST(sum(net_flow) OVER (PARTITION BY customer_id ORDER BY txn_month) AS BIGINT)
            AS closing_balance,
       deposit_count > 1 AND purchase_count + withdrawal_count >= 1 AS engaged
FROM m
"""
