"""Batch jobs over the ledger, one per report.

Each job takes a Spark session and the folder holding the bank's tables and
returns the report as a DataFrame; jobs whose report is a shared table also
write it under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vaultsight.operators import (
    activity,
    allocation,
    approximate,
    balances,
    customers,
    experiment,
    forecast,
    ledger,
    planning,
    quality,
)
from vaultsight.plans.storage import publish, warehouse_root
from vaultsight.sources import read_table


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_transactions")


def signed_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ledger row with its amount signed under both sign rules."""
    return ledger.signed_transactions(_txns(spark, tables_dir))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with its signed amount and the day's closing balance."""
    return ledger.running_balance(_txns(spark, tables_dir))


def running_balance_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: minimum, maximum and mean running balance."""
    return ledger.running_balance_stats(_txns(spark, tables_dir))


def required_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage needed after each transaction: the running balance floored at zero."""
    return ledger.required_storage(ledger.running_balance(_txns(spark, tables_dir)))


def transaction_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transaction with one day of 6% simple interest on its running balance."""
    return ledger.transaction_interest(_txns(spark, tables_dir))


def monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer-month: net flow with equal amounts once, and in full."""
    return ledger.monthly_net_flow(_txns(spark, tables_dir))


def monthly_closing_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing balance at the end of each active month, by the legacy definition."""
    return ledger.monthly_closing_balance(_txns(spark, tables_dir))


def balance_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-over-month percent change of the closing balance."""
    return ledger.balance_growth(_txns(spark, tables_dir))


def balance_growth_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of customers with a month of at least 5% growth."""
    return ledger.balance_growth_share(_txns(spark, tables_dir))


def previous_month_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per active customer-month, the previous active month's net flow."""
    return ledger.previous_month_flow(_txns(spark, tables_dir))


def txn_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction type: rows and total amount."""
    return activity.txn_type_summary(_txns(spark, tables_dir))


def txn_type_unique_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per transaction type: distinct customers and total amount."""
    return activity.txn_type_unique_customers(_txns(spark, tables_dir))


def deposit_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean deposit count and amount per depositing customer."""
    return activity.deposit_averages(_txns(spark, tables_dir))


def monthly_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer-month: deposits, purchases and withdrawals."""
    return activity.monthly_type_counts(_txns(spark, tables_dir))


def monthly_engaged_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: customers with several deposits and a purchase or withdrawal."""
    return activity.monthly_engaged_customers(_txns(spark, tables_dir))


def customer_month_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide customer-month summary, written as a table."""
    df = activity.customer_month_summary(_txns(spark, tables_dir))
    return publish(spark, df, f"{warehouse_root(spark, tables_dir)}/customer_month_summary")


def month_end_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True balance at every calendar month end, idle months carried forward."""
    return balances.month_end_balance(_txns(spark, tables_dir))


def daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End-of-day balance of every customer for every day to the horizon."""
    return balances.daily_balance(_txns(spark, tables_dir))


def balance_growth_share_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of customers whose month-end balance rose by more than 5% in a month."""
    return balances.balance_growth_share_strict(_txns(spark, tables_dir))


def top_storage_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, the ten customers needing the most storage."""
    return balances.top_storage_customers(_txns(spark, tables_dir))


def allocation_previous_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage option 1, legacy definition."""
    return allocation.allocation_previous_month(_txns(spark, tables_dir))


def allocation_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage option 2, legacy definition."""
    return allocation.allocation_average(_txns(spark, tables_dir))


def allocation_realtime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage option 3, legacy definition."""
    return allocation.allocation_realtime(_txns(spark, tables_dir))


def allocation_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy interest option: one day of interest per transaction."""
    return allocation.allocation_interest(_txns(spark, tables_dir))


def allocation_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage option 1 as asked: previous calendar month-end balance."""
    return allocation.allocation_month_end(_txns(spark, tables_dir))


def allocation_trailing_30d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage option 2 as asked: 30-day trailing mean balance."""
    return allocation.allocation_trailing_30d(_txns(spark, tables_dir))


def interest_daily_simple(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily simple interest on the floored balance, by month."""
    return allocation.interest_daily_simple(_txns(spark, tables_dir))


def interest_daily_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily compounding interest accruing to storage, by month."""
    return allocation.interest_daily_compound(_txns(spark, tables_dir))


def allocation_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All provisioning options side by side, written as the options table."""
    root = warehouse_root(spark, tables_dir)
    values = publish(spark, ledger.day_values(_txns(spark, tables_dir)), f"{root}/ledger_day_values")
    return publish(spark, allocation.allocation_comparison(values), f"{root}/allocation_options")


def ledger_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of faulty or suspicious ledger row."""
    return quality.ledger_quality_report(_txns(spark, tables_dir))


def approx_monthly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers transacting per month."""
    return approximate.approx_monthly_active_customers(_txns(spark, tables_dir))


def approx_balance_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of month-end balances per month."""
    return approximate.approx_balance_quantiles(_txns(spark, tables_dir))


def customer_balance_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's next month-end balance and storage need from its recent trend."""
    return forecast.customer_balance_forecast(_txns(spark, tables_dir))


def storage_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month, how many customers' storage rose or fell by more than 5%, and by how much."""
    return planning.storage_churn(_txns(spark, tables_dir))


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per opening month and later month, active customers and the storage they need."""
    return planning.customer_cohort_retention(_txns(spark, tables_dir))


def allocation_experiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage needed by three customer groups, each under its own option; written as a table."""
    root = warehouse_root(spark, tables_dir)
    days = publish(spark, ledger.day_totals(_txns(spark, tables_dir)), f"{root}/ledger_day_totals")
    return publish(spark, experiment.allocation_experiment(days), f"{root}/allocation_experiment")


def unusual_debits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases and withdrawals far above what the customer usually spends, to check for theft."""
    return customers.unusual_debits(_txns(spark, tables_dir))


def inactivity_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's risk of making no transaction in the coming month, to win it back in time."""
    return customers.inactivity_risk(_txns(spark, tables_dir))
