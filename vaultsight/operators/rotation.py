"""How customers rotate between nodes: data moved, time before a move, and how well moves can be guessed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import floor_at_zero, month_label
from vaultsight.functions.expressions import normalized_type_sql
from vaultsight.operators.assignments import (
    MERGED_STAYS_SQL,
    clean_stays,
    is_closed,
    merged_stays,
    numbered_merged_stays,
    with_region_names,
)
from vaultsight.operators.balances import balance_before
from vaultsight.operators.placement import usable_stays

#: Stays of one customer whose predecessors are found together.
STAYS_AT_ONCE = 512


def node_rebalance_load(txns: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node and month, how many moves go onto and off the node and how much storage they carry.

    A move is a stay on another node than the customer's stay before it. It
    carries the customer's balance at the end of the day before, floored at zero.
    """
    by_run = Window.partitionBy("customer_id").orderBy("run")
    moves = (numbered_merged_stays(usable_stays(nodes))
             .select("customer_id", "region_id", "node_id", F.col("start_date").alias("day"),
                     F.lag("region_id").over(by_run).alias("old_region"), F.lag("node_id").over(by_run).alias("old_node"))
             .where(F.col("old_node").isNotNull()))
    here = lambda region, node, onto: F.struct(F.col(region).alias("region_id"), F.col(node).alias("node_id"),
                                               F.lit(onto).alias("onto"))
    sides = (balance_before(txns, moves)
             .select(month_label("day").alias("txn_month"), floor_at_zero("balance").alias("storage"),
                     F.explode(F.array(here("region_id", "node_id", True), here("old_region", "old_node", False))).alias("side"))
             .select("side.*", "txn_month", "storage"))
    storage = lambda which: F.coalesce(F.sum(F.when(which, F.col("storage"))), F.lit(0).cast("long"))
    onto = F.col("onto")
    return sides.groupBy("region_id", "node_id", "txn_month").agg(
        F.count_if(onto).alias("moves_in"), storage(onto).alias("storage_in"),
        F.count_if(~onto).alias("moves_out"), storage(~onto).alias("storage_out"))


def stay_survival(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, the share of stays that outlast each length, counting stays still running.

    This is the product-limit estimate: a running stay is at risk for as long as
    it has lasted, up to the latest start of a stay in the history. Lengths are
    counted first, so the ordered window runs over distinct lengths only.
    """
    latest = nodes.agg(F.max("start_date")).scalar()
    days = F.datediff(F.when(is_closed(), F.col("end_date")).otherwise(latest), F.col("start_date"))
    lengths = (merged_stays(nodes).select("region_id", days.alias("days"), is_closed().alias("finished"))
               .where("days >= 0").groupBy("region_id", "days")
               .agg(F.count("*").alias("stays"), F.count_if("finished").alias("ended")))
    by_days = Window.partitionBy("region_id").orderBy("days")
    at_risk = F.sum("stays").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    survivors = (lengths.withColumn("at_risk", at_risk).where("ended > 0")
                 .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(
                     by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return with_region_names(survivors, regions).select("region_id", "region_name", "days", "at_risk", "ended", "survival")


def _numbered_stays(stays: DataFrame) -> DataFrame:
    """Add ``number``, which counts a customer's stays from 0 by start, end, node and region."""
    key = ["customer_id", "start_date"]
    days = Window.partitionBy("customer_id").orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    before = (stays.groupBy(*key).agg(F.count("*").alias("n"))
              .select(*key, F.coalesce(F.sum("n").over(days), F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("end_date", "node_id", "region_id"))
    return stays.withColumn("place", place).join(before, key).withColumn("number", F.col("before") + F.col("place") - 1)


def rotation_predictability(nodes: DataFrame, longest: int = 3) -> DataFrame:
    """Per region, how well a customer's next node can be guessed from its last 0 to ``longest`` ones.

    ``entropy_bits`` is what remains unknown about the next node, ``guess_share``
    how often always naming the most frequent one is right. A fixed cycle gives 0
    and 1, a fair draw among n nodes the logarithm of n and 1/n.
    """
    # Windows hold a limited number of stays; the last ones before it are repeated in the next.
    part = F.expr(f"number div {STAYS_AT_ONCE}")
    near_end = F.col("number") % STAYS_AT_ONCE >= STAYS_AT_ONCE - longest
    stays = (_numbered_stays(clean_stays(nodes))
             .select("customer_id", "region_id", "node_id", "number", part.alias("own"),
                     F.explode(F.when(near_end, F.array(part, part + 1)).otherwise(F.array(part))).alias("part")))
    in_order = Window.partitionBy("customer_id", "part").orderBy("number")
    here = F.struct("region_id", "node_id")
    seen = stays.withColumn("past", F.collect_list(here).over(in_order.rowsBetween(-longest, -1))).where("own = part")
    last = lambda n: F.slice("past", F.size("past") - n + 1, n)
    history = F.array(*(F.when((F.size("past") >= n) & F.forall(last(n), lambda s: s["region_id"].eqNullSafe(F.col("region_id"))),
                               F.struct(F.lit(n).alias("history_length"), last(n)["node_id"].alias("history")))
                        for n in range(1, longest + 1)),
                      F.struct(F.lit(0).alias("history_length"), F.array().cast("array<int>").alias("history")))
    row = ["region_id", "history_length"]
    counts = (seen.select("region_id", "node_id", F.explode(F.array_compact(history)).alias("h"))
              .groupBy("region_id", "h.history_length", "h.history", "node_id").agg(F.count("*").alias("n")))
    same_history = Window.partitionBy(*row, "history")
    known = counts.select(*row, "node_id", "n", F.sum("n").over(same_history).alias("of"),
                          F.row_number().over(same_history.orderBy(F.desc("n"), "node_id")).alias("place"))
    total = F.sum("n")
    return known.groupBy(*row).agg(
        total.alias("sequences"), F.count_distinct("node_id").alias("nodes"),
        (F.sum(F.col("n") * F.log2(F.col("of") / F.col("n"))) / total).alias("entropy_bits"),
        (F.sum(F.when(F.col("place") == 1, F.col("n"))) / total).alias("guess_share"))


NODE_REBALANCE_LOAD_SQL = f"""
WITH s AS (
  SELECT DISTINCT customer_id, region_id, node_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
  FROM customer_nodes WHERE node_id IS NOT NULL AND coalesce(end_date, DATE '9999-12-31') >= start_date),
p AS (
  SELECT *, lag(region_id) OVER w AS old_region, lag(node_id) OVER w AS old_node
  FROM s WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id)),
m AS (
  SELECT *, greatest(coalesce((
           SELECT sum(CASE WHEN {normalized_type_sql("t.txn_type")} IN ('purchase', 'withdrawal')
                           THEN -txn_amount ELSE txn_amount END)
           FROM customer_transactions t WHERE t.customer_id = p.customer_id AND t.txn_date < p.start_date), 0), 0) AS storage
  FROM p WHERE old_node IS NOT NULL AND (old_node <> node_id OR old_region <> region_id)),
b AS (
  SELECT region_id, node_id, start_date, storage, 1 AS onto FROM m
  UNION ALL SELECT old_region, old_node, start_date, storage, 0 FROM m)
SELECT region_id, node_id, strftime(start_date, '%Y-%m') AS txn_month,
       count(*) FILTER (WHERE onto = 1) AS moves_in,
       CAST(coalesce(sum(storage) FILTER (WHERE onto = 1), 0) AS BIGINT) AS storage_in,
       count(*) FILTER (WHERE onto = 0) AS moves_out,
       CAST(coalesce(sum(storage) FILTER (WHERE onto = 0), 0) AS BIGINT) AS storage_out
FROM b GROUP BY ALL
"""

STAY_SURVIVAL_SQL = f"""
WITH s AS (
  SELECT region_id, end_date < DATE '9999-01-01' AS finished,
         CAST(CASE WHEN end_date < DATE '9999-01-01' THEN end_date
                   ELSE (SELECT max(start_date) FROM customer_nodes) END - start_date AS INTEGER) AS days
  FROM ({MERGED_STAYS_SQL})),
d AS (SELECT region_id, days, count(*) AS ended FROM s WHERE finished AND days >= 0 GROUP BY ALL),
r AS (
  SELECT *, (SELECT count(*) FROM s WHERE s.region_id = d.region_id AND s.days >= d.days) AS at_risk FROM d)
SELECT r.region_id, region_name, days, at_risk, ended,
       (SELECT product(1 - x.ended / x.at_risk ORDER BY x.days) FROM r x WHERE x.region_id = r.region_id AND x.days <= r.days) AS survival
FROM r JOIN regions USING (region_id)
"""

ROTATION_PREDICTABILITY_SQL = """
WITH s AS (
  SELECT DISTINCT customer_id, region_id, node_id, start_date, coalesce(end_date, DATE '9999-12-31') AS end_date
  FROM customer_nodes WHERE node_id IS NOT NULL),
o AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, end_date, node_id, region_id) AS i FROM s),
q AS (
  SELECT o.region_id, k.k AS history_length, o.node_id,
         (SELECT list(h.node_id ORDER BY h.i) FROM o h WHERE h.customer_id = o.customer_id AND h.i BETWEEN o.i - k.k AND o.i - 1
                 AND h.region_id = o.region_id) AS history
  FROM o, (SELECT unnest([0, 1, 2, 3]) AS k) k),
c AS (
  SELECT region_id, history_length, history, node_id, count(*) AS n FROM q
  WHERE coalesce(len(history), 0) = history_length GROUP BY ALL),
g AS (SELECT *, sum(n) OVER (PARTITION BY region_id, history_length, history) AS total,
             max(n) OVER (PARTITION BY region_id, history_length, history) AS most,
             row_number() OVER (PARTITION BY region_id, history_length, history) AS i FROM c)
SELECT region_id, history_length, CAST(sum(n) AS BIGINT) AS sequences, count(DISTINCT node_id) AS nodes,
       sum(-n * log2(n / total)) / sum(n) AS entropy_bits,
       sum(most) FILTER (WHERE i = 1) / sum(n) AS guess_share
FROM g GROUP BY region_id, history_length
"""
