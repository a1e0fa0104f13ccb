"""Planning: change of storage needs, customer cohorts, room left on the nodes, and overdue moves."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END, floor_at_zero, month_label
from vaultsight.functions.expressions import credit_rule_amount, normalized_type_sql
from vaultsight.operators.assignments import (
    NEW_NODE_PERCENTILES_SQL,
    NUMBERED_MERGED_STAYS_SQL,
    new_node_percentiles,
    numbered_merged_stays,
)
from vaultsight.operators.balances import MONTH_END_BALANCE_SQL, horizon_day, month_end_balance, one_month
from vaultsight.operators.placement import NODE_MONTH_END_STORAGE_SQL, node_month_end_storage


def storage_churn(txns: DataFrame, threshold_pct: int = 5) -> DataFrame:
    """Per month, customers whose storage rose or fell by more than the threshold, and by how much.

    Storage is the month-end balance floored at zero; before a customer's first
    month it is 0, and any rise from 0 counts.
    """
    by_month = Window.partitionBy("customer_id").orderBy("txn_month")
    needs = (month_end_balance(txns)
             .select("customer_id", "txn_month", floor_at_zero("closing_balance").alias("now"))
             .withColumn("before", F.coalesce(F.lag("now").over(by_month), F.lit(0).cast("long"))))
    change = F.col("now") - F.col("before")
    limit = F.col("before").cast("decimal(38,0)") * threshold_pct
    rose = change.cast("decimal(38,0)") * 100 > limit
    fell = -change.cast("decimal(38,0)") * 100 > limit
    total = lambda which, amount: F.sum(F.when(which, amount).otherwise(F.lit(0).cast("long")))
    return needs.groupBy("txn_month").agg(
        F.count("*").alias("customers"), F.count_if(rose).alias("rose_customers"),
        F.count_if(fell).alias("fell_customers"), total(rose, change).alias("storage_added"),
        total(fell, -change).alias("storage_released"))


def customer_cohort_retention(txns: DataFrame) -> DataFrame:
    """Activity and storage of the customers who opened in the same month, in every later month.

    Any dated row is activity. A customer has a month-end balance in every month
    from its first on, so these rows also give the months without activity.
    """
    opened = F.min("txn_month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    months = ["cohort_month", "txn_month"]
    active = (txns.where(F.col("txn_date").isNotNull())
              .select("customer_id", month_label("txn_date").alias("txn_month")).distinct()
              .select("txn_month", opened).groupBy(*months).agg(F.count("*").alias("active")))
    storage = (month_end_balance(txns).select("txn_month", "closing_balance", opened).groupBy(*months)
               .agg(F.count("*").alias("cohort_customers"),
                    F.sum(floor_at_zero("closing_balance")).alias("required_storage")))
    return storage.join(active, months, "left").select(
        *months, "cohort_customers",
        F.coalesce("active", F.lit(0).cast("long")).alias("active_customers"), "required_storage")


def node_capacity_headroom(txns: DataFrame, nodes: DataFrame, units: DataFrame) -> DataFrame:
    """Storage each node must hold at each month end against the capacity in service that day.

    Covers every month of the ledger and every node with customers or a unit in
    service. Free storage is negative on an overfull node. A unit of unknown
    capacity counts as 0, and one that ends before it starts is never in service.
    """
    first = txns.agg(F.trunc(F.min("txn_date"), "month")).scalar()
    spans = units.select(
        "region_id", "node_id", "capacity", F.greatest("valid_from", first).alias("start"),
        F.least(F.coalesce("valid_to", horizon_day(txns)), horizon_day(txns)).alias("stop"))
    node_month = ["region_id", "node_id", "txn_month"]
    capacity = (spans.where("start <= stop")
                .withColumn("month", F.explode(F.sequence(F.trunc("start", "month"), F.trunc("stop", "month"),
                                                          one_month())))
                .where(F.last_day("month") <= F.col("stop"))
                .groupBy("region_id", "node_id", month_label("month").alias("txn_month"))
                .agg(F.coalesce(F.sum("capacity"), F.lit(0).cast("long")).alias("capacity")))
    known = lambda name: F.coalesce(name, F.lit(0).cast("long"))
    return node_month_end_storage(txns, nodes).join(capacity, node_month, "full").select(
        *node_month, *(known(c).alias(c) for c in ("customers", "required_storage", "capacity")),
        (known("capacity") - known("required_storage")).alias("free_storage"))


def overdue_rotations(txns: DataFrame, nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Customers who have been on their node longer than 95% of finished stays in the region.

    The time on the node runs to the history's latest start of a stay. Customers
    without an open stay and regions without finished stays are left out.
    """
    stay = F.struct("region_id", "node_id", "start_date", "end_date")
    days = F.datediff(nodes.agg(F.max("start_date")).scalar(), F.col("start_date"))
    limits = new_node_percentiles(nodes, regions).select("region_id", F.col("_95thPercentile").alias("limit_days"))
    overdue = (numbered_merged_stays(nodes).groupBy("customer_id").agg(F.max_by(stay, "run").alias("stay"))
               .select("customer_id", "stay.*").where(F.col("end_date") == F.lit(OPEN_END))
               .withColumn("days_on_node", days).join(limits, "region_id").where("days_on_node > limit_days"))
    balance = txns.groupBy("customer_id").agg(F.sum(credit_rule_amount()).alias("balance"))
    return overdue.join(balance, "customer_id", "left").select(
        "customer_id", "region_id", "node_id", "start_date", "days_on_node", "limit_days",
        F.coalesce("balance", F.lit(0).cast("long")).alias("balance"))


def rotation_plan(overdue: DataFrame, rooms: DataFrame, save: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give overdue customers another node of their region, as far as there is room.

    ``overdue`` has distinct customer_id with region_id, node_id and storage;
    ``rooms`` has the free_storage of each node that can receive customers. No node
    is overfilled, and a customer stays only if it fits on no other node in the end.

    Nodes are filled one after the other, at the same time in all regions. Each
    takes the smallest of the waiting customers until the next one is too large;
    then so are all others that wait, whatever happens to the later nodes. How
    much is taken up to each customer is a running total over ranges of storage,
    so no task holds all customers of a region. ``save`` writes a step and reads
    it back, which keeps the next one from starting over.
    """
    filled = Window.partitionBy("region_id").orderBy(F.desc("free_storage"), "node_id")
    targets = save(rooms.where("free_storage > 0").select(
        "region_id", F.col("node_id").alias("target"), "free_storage", F.row_number().over(filled).alias("step")))
    # Sixteen ranges for each doubling of storage. Customers without storage always fit; a hash spreads them.
    size = F.when(F.col("storage") == 0, -1 - F.pmod(F.xxhash64("customer_id"), F.lit(64))).otherwise(
        F.floor(F.log2("storage") * 16)).cast("int")
    plan = save(overdue.select("customer_id", "region_id", "node_id", "storage", size.alias("range"),
                               F.lit(None).cast("int").alias("new_node_id")))
    in_range = ["region_id", "range"]
    for step in range(1, (targets.agg(F.max("step")).first()[0] or 0) + 1):
        waiting = plan.where("new_node_id IS NULL").join(
            F.broadcast(targets.where(F.col("step") == step)), "region_id").where("node_id != target AND storage <= free_storage")
        smaller = (waiting.groupBy(*in_range).agg(F.sum("storage").alias("total"))
                   .select(*in_range, F.coalesce(F.sum("total").over(
                       Window.partitionBy("region_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)),
                       F.lit(0)).alias("before")))
        up_to = F.sum("storage").over(Window.partitionBy(*in_range).orderBy("storage", "customer_id")
                                      .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        moved = (waiting.withColumn("up_to", up_to).join(smaller, in_range)
                 .where(F.col("before") + F.col("up_to") <= F.col("free_storage")).select("customer_id", "target"))
        plan = save(plan.join(moved, "customer_id", "left")
                    .withColumn("new_node_id", F.coalesce("new_node_id", "target")).drop("target"))
    return plan.select("customer_id", "region_id", "node_id", "storage", "new_node_id")


STORAGE_CHURN_SQL = f"""
WITH s AS (
  SELECT customer_id, txn_month, greatest(closing_balance, 0) AS need FROM ({MONTH_END_BALANCE_SQL})),
c AS (
  SELECT s.txn_month, s.need, coalesce(p.need, 0) AS prev
  FROM s LEFT JOIN s p ON p.customer_id = s.customer_id
   AND p.txn_month = strftime(CAST(s.txn_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT txn_month, count(*) AS customers,
       count(*) FILTER (WHERE need * 20 > prev * 21) AS rose_customers,
       count(*) FILTER (WHERE need * 20 < prev * 19) AS fell_customers,
       CAST(coalesce(sum(need - prev) FILTER (WHERE need * 20 > prev * 21), 0) AS BIGINT) AS storage_added,
       CAST(coalesce(sum(prev - need) FILTER (WHERE need * 20 < prev * 19), 0) AS BIGINT) AS storage_released
FROM c GROUP BY txn_month
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH c AS (
  SELECT customer_id, strftime(min(txn_date), '%Y-%m') AS cohort_month
  FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY customer_id),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month),
m AS (
  SELECT strftime(unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date), INTERVAL 1 MONTH)),
                  '%Y-%m') AS txn_month
  FROM customer_transactions),
a AS (
  SELECT cohort_month, strftime(txn_date, '%Y-%m') AS txn_month, count(DISTINCT customer_id) AS active
  FROM customer_transactions JOIN c USING (customer_id) WHERE txn_date IS NOT NULL GROUP BY ALL),
s AS (
  SELECT cohort_month, txn_month, sum(greatest(closing_balance, 0)) AS storage
  FROM ({MONTH_END_BALANCE_SQL}) JOIN c USING (customer_id) GROUP BY ALL)
SELECT n.cohort_month, m.txn_month, cohort_customers, coalesce(active, 0) AS active_customers,
       CAST(coalesce(storage, 0) AS BIGINT) AS required_storage
FROM n JOIN m ON m.txn_month >= n.cohort_month
LEFT JOIN a ON a.cohort_month = n.cohort_month AND a.txn_month = m.txn_month
LEFT JOIN s ON s.cohort_month = n.cohort_month AND s.txn_month = m.txn_month
"""

NODE_CAPACITY_HEADROOM_SQL = f"""
WITH m AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(txn_date)), max(txn_date),
                                              INTERVAL 1 MONTH)) AS DATE)) AS day
  FROM customer_transactions),
u AS (
  SELECT region_id, node_id, strftime(day, '%Y-%m') AS txn_month, sum(coalesce(capacity, 0)) AS capacity
  FROM node_capacity JOIN m ON day >= valid_from AND (valid_to IS NULL OR day <= valid_to) GROUP BY ALL),
x AS (
  SELECT region_id, node_id, txn_month, coalesce(customers, 0) AS customers,
         coalesce(required_storage, 0) AS required_storage, CAST(coalesce(capacity, 0) AS BIGINT) AS capacity
  FROM ({NODE_MONTH_END_STORAGE_SQL}) FULL JOIN u USING (region_id, node_id, txn_month))
SELECT *, capacity - required_storage AS free_storage FROM x
"""

OVERDUE_ROTATIONS_SQL = f"""
WITH m AS ({NUMBERED_MERGED_STAYS_SQL}),
c AS (
  SELECT *, CAST((SELECT max(start_date) FROM customer_nodes) - start_date AS INTEGER) AS days_on_node
  FROM m WHERE run = (SELECT max(run) FROM m x WHERE x.customer_id = m.customer_id)
   AND end_date = DATE '9999-12-31'),
b AS (
  SELECT customer_id, sum(CASE WHEN {normalized_type_sql()} IN ('purchase', 'withdrawal')
                               THEN -txn_amount ELSE txn_amount END) AS balance
  FROM customer_transactions GROUP BY customer_id)
SELECT c.customer_id, c.region_id, node_id, start_date, days_on_node, p._95thPercentile AS limit_days,
       CAST(coalesce(balance, 0) AS BIGINT) AS balance
FROM c JOIN ({NEW_NODE_PERCENTILES_SQL}) p ON p.region_id = c.region_id
LEFT JOIN b ON b.customer_id = c.customer_id
WHERE days_on_node > p._95thPercentile
"""
