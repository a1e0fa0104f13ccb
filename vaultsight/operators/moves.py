"""Reassignment messages folded into the type-2 stay history.

A message says that from ``moved_on`` the customer is on a new node. Exact
re-sends collapse, corrections (same customer and day, recorded later)
replace earlier messages, and a move is applied only when it starts after the
customer's latest-starting stay; anything else is rejected with a reason.
Since accepted moves start after every stay, a customer's accepted moves are
exactly its surviving messages dated after its latest stay start, so the fold
needs no sequential loop: the first accepted move closes the latest stay and
each accepted move ends the day before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END
from vaultsight.operators.history import LOAD_ASSIGNMENT_HISTORY_SQL

MOVE_COLUMNS = ["customer_id", "region_id", "node_id", "moved_on", "recorded_at"]


def ranked_moves(moves: DataFrame) -> DataFrame:
    """Distinct messages with a node, ranked within customer and day (1 = the survivor)."""
    w = Window.partitionBy("customer_id", "moved_on").orderBy(
        F.desc("recorded_at"), "node_id", "region_id")
    return (moves.select(*MOVE_COLUMNS).distinct().where(F.col("node_id").isNotNull())
            .withColumn("rank", F.row_number().over(w)))


def _latest_starts(history: DataFrame) -> DataFrame:
    return history.groupBy("customer_id").agg(F.max("start_date").alias("latest_start"))


def classify_moves(history: DataFrame, moves: DataFrame) -> DataFrame:
    """Surviving messages with ``accepted`` set when they start after the latest stay."""
    survivors = ranked_moves(moves).where(F.col("rank") == 1).drop("rank")
    starts = _latest_starts(history)
    return (survivors.join(starts, "customer_id", "left")
            .withColumn("accepted", F.col("latest_start").isNull()
                        | (F.col("moved_on") > F.col("latest_start"))))


def apply_node_moves(history: DataFrame, moves: DataFrame) -> DataFrame:
    """The stay history after every accepted move (one row per stay)."""
    accepted = classify_moves(history, moves).where("accepted").select(*MOVE_COLUMNS)
    mw = Window.partitionBy("customer_id").orderBy("moved_on")
    new_stays = accepted.select(
        "customer_id", "region_id", "node_id", F.col("moved_on").alias("start_date"),
        F.coalesce(F.date_sub(F.lead("moved_on").over(mw), 1), F.lit(OPEN_END))
        .alias("end_date"))
    first = accepted.groupBy("customer_id").agg(F.min("moved_on").alias("first_move"))
    # The stay a first move closes: the latest start, then the latest end, then
    # the smaller node and region.
    stay = F.struct("start_date", "end_date", (-F.col("node_id")).alias("n"), (-F.col("region_id")).alias("r"))
    is_latest = stay == F.col("latest")
    closed = (history.withColumn("latest", F.max(stay).over(Window.partitionBy("customer_id")))
              .join(first, "customer_id", "left")
              .select("customer_id", "region_id", "node_id", "start_date",
                      F.when(is_latest & F.col("first_move").isNotNull(), F.date_sub("first_move", 1))
                      .otherwise(F.col("end_date")).alias("end_date")))
    return closed.unionByName(new_stays)


def node_moves_rejects(history: DataFrame, moves: DataFrame) -> DataFrame:
    """Distinct messages that are not applied, with the reason."""
    distinct = moves.select(*MOVE_COLUMNS).distinct()
    null_node = distinct.where(F.col("node_id").isNull()).withColumn("reason",
                                                                     F.lit("null_node"))
    ranked = ranked_moves(moves)
    superseded = (ranked.where(F.col("rank") > 1).select(*MOVE_COLUMNS)
                  .withColumn("reason", F.lit("superseded")))
    late = (classify_moves(history, moves).where(~F.col("accepted")).select(*MOVE_COLUMNS)
            .withColumn("reason", F.lit("not_after_current_start")))
    return null_node.unionByName(superseded).unionByName(late)


_MOVES_CTE = f"""
h AS ({LOAD_ASSIGNMENT_HISTORY_SQL}),
d AS (SELECT DISTINCT customer_id, region_id, node_id, moved_on, recorded_at FROM node_moves),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id, moved_on
                                   ORDER BY recorded_at DESC, node_id, region_id) AS rn
      FROM d WHERE node_id IS NOT NULL),
hs AS (SELECT customer_id, max(start_date) AS latest_start FROM h GROUP BY customer_id)
"""

MERGE_NODE_MOVES_SQL = f"""
WITH {_MOVES_CTE},
acc AS (SELECT r.* FROM r LEFT JOIN hs USING (customer_id)
        WHERE rn = 1 AND (hs.latest_start IS NULL OR r.moved_on > hs.latest_start)),
f AS (SELECT customer_id, min(moved_on) AS first_move FROM acc GROUP BY customer_id),
hr AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                  ORDER BY start_date DESC, end_date DESC, node_id, region_id) AS rk FROM h)
SELECT hr.customer_id, region_id, node_id, start_date,
       CASE WHEN rk = 1 AND f.first_move IS NOT NULL THEN CAST(f.first_move - 1 AS DATE)
            ELSE end_date END AS end_date
FROM hr LEFT JOIN f USING (customer_id)
UNION ALL
SELECT customer_id, region_id, node_id, moved_on AS start_date,
       coalesce(CAST(lead(moved_on) OVER (PARTITION BY customer_id ORDER BY moved_on) - 1
                     AS DATE), DATE '9999-12-31') AS end_date
FROM acc
"""

NODE_MOVES_REJECTS_SQL = f"""
WITH {_MOVES_CTE}
SELECT customer_id, region_id, node_id, moved_on, recorded_at, 'null_node' AS reason
FROM d WHERE node_id IS NULL
UNION ALL
SELECT customer_id, region_id, node_id, moved_on, recorded_at, 'superseded' FROM r WHERE rn > 1
UNION ALL
SELECT r.customer_id, region_id, node_id, moved_on, recorded_at, 'not_after_current_start'
FROM r JOIN hs USING (customer_id) WHERE rn = 1 AND r.moved_on <= hs.latest_start
"""
