"""Placing ledger activity on the node that held the customer's data that day.

Each customer's stays are listed in one row, which meets the days to place by
customer. Days are one per customer and calendar day or month, never ledger rows,
so neither side of that join grows with a busy customer's transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END, credit_rule_amount, floor_at_zero, month_label
from vaultsight.functions.expressions import normalized_type_sql
from vaultsight.operators.assignments import with_region_names
from vaultsight.operators.balances import MONTH_END_BALANCE_SQL, month_end_balance


def usable_stays(nodes: DataFrame) -> DataFrame:
    """Stays that name a node and do not end before they start; a NULL end is open. Repeats are kept."""
    end = F.coalesce(F.col("end_date"), F.lit(OPEN_END))
    return (nodes.where(F.col("node_id").isNotNull() & (end >= F.col("start_date")))
            .select("customer_id", "region_id", "node_id", "start_date", end.alias("end_date")))


def placement_stays(nodes: DataFrame) -> DataFrame:
    """Usable stays, of which exact repeats count once."""
    return usable_stays(nodes).distinct()


def stay_on_day(days: DataFrame, stays: DataFrame) -> DataFrame:
    """Add the region and node of the stay covering the ``day`` of each row's customer.

    Among covering stays the latest start wins, then the smaller node, then the
    smaller region; both are NULL when no stay covers the day. All columns of
    ``days`` are kept. Stays may be repeated.
    """
    # The best stay is the largest of these.
    stay = F.struct("start_date", (-F.col("node_id")).alias("n"), (-F.col("region_id")).alias("r"), "end_date")
    listed = stays.groupBy("customer_id").agg(F.collect_set(stay).alias("stays"))
    covers = lambda s: (s["start_date"] <= F.col("day")) & (F.col("day") <= s["end_date"])
    return (days.join(listed, "customer_id", "left")
            .withColumn("best", F.array_max(F.filter("stays", covers)))
            .select(*days.columns, (-F.col("best.r")).alias("region_id"), (-F.col("best.n")).alias("node_id")))


def transactions_with_node(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each dated transaction with the region and node of the stay covering its day."""
    dated = txns.where(F.col("txn_date").isNotNull())
    days = dated.select("customer_id", F.col("txn_date").alias("day")).distinct()
    placed = stay_on_day(days, usable_stays(nodes)).withColumnRenamed("day", "txn_date")
    return (dated.join(placed, ["customer_id", "txn_date"], "left")
            .select("customer_id", "txn_date", "txn_type", "txn_amount", "region_id", "node_id"))


def region_monthly_net_flow(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region (NULL when unplaced) and month: rows, customers and net money flow.

    Rows are first reduced to customer-days, so only day rows are placed.
    """
    daily = (txns.where(F.col("txn_date").isNotNull())
             .groupBy("customer_id", F.col("txn_date").alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.sum(credit_rule_amount()).alias("flow")))
    region_month = ["region_id", "txn_month"]
    agg = (stay_on_day(daily, usable_stays(nodes)).withColumn("txn_month", month_label("day"))
           .groupBy("customer_id", *region_month).agg(F.sum("n").alias("n"), F.sum("flow").alias("flow"))
           .groupBy(*region_month)
           .agg(F.sum("n").alias("txn_count"),
                F.count("customer_id").alias("customers"),
                F.coalesce(F.sum("flow"), F.lit(0).cast("long")).alias("net_flow")))
    return (agg.join(regions.select("region_id", "region_name"), "region_id", "left")
            .select("region_id", "region_name", "txn_month", "txn_count", "customers",
                    "net_flow"))


def placed_month_ends(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """month_end_balance rows placed on the stay covering the month's last day."""
    meb = month_end_balance(txns).withColumn("day", F.last_day(F.to_date("txn_month", "yyyy-MM")))
    return stay_on_day(meb, usable_stays(nodes)).where(F.col("node_id").isNotNull())


def region_month_end_storage(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per known region and month end: placed customers and their floored balances."""
    agg = (placed_month_ends(txns, nodes).groupBy("region_id", "txn_month")
           .agg(F.count(F.lit(1)).alias("customers"),
                F.sum(floor_at_zero("closing_balance")).alias("required_storage")))
    return with_region_names(agg, regions).select(
        "region_id", "region_name", "txn_month", "customers", "required_storage")


def node_month_end_storage(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per region, node and month end: placed customers and their floored balances."""
    return (placed_month_ends(txns, nodes).groupBy("region_id", "node_id", "txn_month")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(floor_at_zero("closing_balance")).alias("required_storage")))


def region_balance_mix(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per known region and month end: placed customers in debt, at zero and in credit.

    Customers in debt need no storage although they hold a stay; the total
    debt shows the exposure behind them. Placement is that of
    region_month_end_storage.
    """
    b = F.col("closing_balance")
    agg = (placed_month_ends(txns, nodes).groupBy("region_id", "txn_month")
           .agg(F.count_if(b < 0).alias("negative_customers"),
                F.count_if(b == 0).alias("zero_customers"),
                F.count_if(b > 0).alias("positive_customers"),
                F.coalesce(F.sum(F.when(b < 0, b)), F.lit(0).cast("long"))
                .alias("negative_balance")))
    return with_region_names(agg, regions).select(
        "region_id", "region_name", "txn_month", "negative_customers", "zero_customers",
        "positive_customers", "negative_balance")


def customer_balance_profile(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per ledger customer: activity span, counts, balance, storage and current node."""
    per_customer = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.min("txn_date").alias("first_txn_date"),
        F.max("txn_date").alias("last_txn_date"),
        F.count_distinct(month_label("txn_date")).alias("active_months"),
        F.coalesce(F.sum(credit_rule_amount()), F.lit(0).cast("long")).alias("balance"))
    current = (nodes.where(F.col("node_id").isNotNull())
               .groupBy("customer_id")
               .agg(F.max_by(F.struct("region_id", "node_id"),
                             F.struct("start_date",
                                      F.coalesce(F.col("end_date"), F.lit(OPEN_END)).alias("e"),
                                      (-F.col("node_id")).alias("n"),
                                      (-F.col("region_id")).alias("r"))).alias("cur"))
               .select("customer_id", F.col("cur.region_id").alias("current_region_id"),
                       F.col("cur.node_id").alias("current_node_id")))
    return (per_customer.join(current, "customer_id", "left")
            .select("customer_id", "txn_count", "first_txn_date", "last_txn_date",
                    "active_months", "balance",
                    F.greatest(F.col("balance"), F.lit(0).cast("long")).alias("required_data"),
                    "current_region_id", "current_node_id"))


def ledger_customers_without_stays(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ledger customers with no stay at all, with their row count and first date."""
    per_customer = txns.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), F.min("txn_date").alias("first_txn_date"))
    return per_customer.join(nodes.select("customer_id"), "customer_id", "left_anti")


_STAYS_CTE = """
stays AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
                 coalesce(end_date, DATE '9999-12-31') AS end_date
          FROM customer_nodes
          WHERE node_id IS NOT NULL AND coalesce(end_date, DATE '9999-12-31') >= start_date)
"""


def _placed_sql(days: str) -> str:
    """Days (customer_id, day) with the covering stay, by its definition."""
    return f"""
SELECT d.customer_id, d.day,
       arg_max(s.region_id, (s.start_date, -s.node_id, -s.region_id)) AS region_id,
       arg_max(s.node_id, (s.start_date, -s.node_id, -s.region_id)) AS node_id
FROM ({days}) d LEFT JOIN stays s ON s.customer_id = d.customer_id
     AND s.start_date <= d.day AND d.day <= s.end_date
GROUP BY d.customer_id, d.day
"""


TRANSACTIONS_WITH_NODE_SQL = f"""
WITH {_STAYS_CTE},
p AS ({_placed_sql("SELECT DISTINCT customer_id, txn_date AS day FROM customer_transactions "
                   "WHERE txn_date IS NOT NULL")})
SELECT t.customer_id, t.txn_date, t.txn_type, t.txn_amount, p.region_id, p.node_id
FROM customer_transactions t JOIN p ON p.customer_id = t.customer_id AND p.day = t.txn_date
"""

REGION_MONTHLY_NET_FLOW_SQL = f"""
WITH twn AS ({TRANSACTIONS_WITH_NODE_SQL})
SELECT twn.region_id, r.region_name, strftime(txn_date, '%Y-%m') AS txn_month,
       count(*) AS txn_count, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal')
                              THEN -txn_amount ELSE txn_amount END), 0) AS BIGINT) AS net_flow
FROM twn LEFT JOIN regions r ON r.region_id = twn.region_id
GROUP BY twn.region_id, r.region_name, txn_month
"""

_PLACED_MONTH_ENDS = f"""
WITH {_STAYS_CTE},
meb AS ({MONTH_END_BALANCE_SQL}),
me AS (SELECT *, last_day(strptime(txn_month || '-01', '%Y-%m-%d'))::DATE AS day FROM meb),
p AS ({_placed_sql("SELECT customer_id, day FROM me")})
SELECT me.customer_id, me.txn_month, me.closing_balance, p.region_id, p.node_id
FROM me JOIN p ON p.customer_id = me.customer_id AND p.day = me.day
WHERE p.node_id IS NOT NULL
"""

REGION_MONTH_END_STORAGE_SQL = f"""
SELECT x.region_id, r.region_name, txn_month, count(*) AS customers,
       CAST(sum(CASE WHEN closing_balance < 0 THEN 0 ELSE closing_balance END) AS BIGINT)
         AS required_storage
FROM ({_PLACED_MONTH_ENDS}) x JOIN regions r ON r.region_id = x.region_id
GROUP BY x.region_id, r.region_name, txn_month
"""

NODE_MONTH_END_STORAGE_SQL = f"""
SELECT region_id, node_id, txn_month, count(*) AS customers,
       CAST(sum(CASE WHEN closing_balance < 0 THEN 0 ELSE closing_balance END) AS BIGINT)
         AS required_storage
FROM ({_PLACED_MONTH_ENDS}) GROUP BY region_id, node_id, txn_month
"""

CUSTOMER_BALANCE_PROFILE_SQL = f"""
WITH t AS (
  SELECT customer_id, count(*) AS txn_count, min(txn_date) AS first_txn_date,
         max(txn_date) AS last_txn_date,
         count(DISTINCT strftime(txn_date, '%Y-%m')) AS active_months,
         CAST(coalesce(sum(CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal')
                                THEN -txn_amount ELSE txn_amount END), 0) AS BIGINT) AS balance
  FROM customer_transactions GROUP BY customer_id),
c AS (
  SELECT customer_id,
         arg_max(region_id, (start_date, coalesce(end_date, DATE '9999-12-31'), -node_id,
                             -region_id)) AS current_region_id,
         arg_max(node_id, (start_date, coalesce(end_date, DATE '9999-12-31'), -node_id,
                           -region_id)) AS current_node_id
  FROM customer_nodes WHERE node_id IS NOT NULL GROUP BY customer_id)
SELECT t.customer_id, txn_count, first_txn_date, last_txn_date, active_months, balance,
       CASE WHEN balance < 0 THEN 0 ELSE balance END AS required_data,
       current_region_id, current_node_id
FROM t LEFT JOIN c ON c.customer_id = t.customer_id
"""

LEDGER_CUSTOMERS_WITHOUT_STAYS_SQL = """
SELECT customer_id, count(*) AS txn_count, min(txn_date) AS first_txn_date
FROM customer_transactions
WHERE customer_id NOT IN (SELECT customer_id FROM customer_nodes)
GROUP BY customer_id
"""

REGION_BALANCE_MIX_SQL = f"""
SELECT x.region_id, r.region_name, txn_month,
       count(*) FILTER (WHERE closing_balance < 0) AS negative_customers,
       count(*) FILTER (WHERE closing_balance = 0) AS zero_customers,
       count(*) FILTER (WHERE closing_balance > 0) AS positive_customers,
       CAST(coalesce(sum(closing_balance) FILTER (WHERE closing_balance < 0), 0) AS BIGINT)
         AS negative_balance
FROM ({_PLACED_MONTH_ENDS}) x JOIN regions r ON r.region_id = x.region_id
GROUP BY x.region_id, r.region_name, txn_month
"""
