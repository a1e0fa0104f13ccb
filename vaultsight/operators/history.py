"""Assignment-history analysis: occupancy, rotation patterns, overlaps and validation.

Occupancy is computed by a sweep: each customer's stays on one node are
unioned, turned into +1/-1 events, summed per node and day (map-side partial
aggregation), and a running sum per node gives the count; only then are the
counts expanded to days. Overlapping pairs are enumerated from each stay's
rank range, so the work is proportional to the pairs found, not to all pairs
of a customer's stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END, OPEN_YEAR_START, deal_out, round_ratio
from vaultsight.functions.expressions import round_ratio_sql
from vaultsight.operators.assignments import (
    PERCENTILES,
    is_closed,
    length_percentiles,
    with_region_names,
)
from vaultsight.operators.placement import placement_stays, usable_stays

STAY_COLUMNS = ["customer_id", "region_id", "node_id", "start_date", "end_date"]


def node_daily_occupancy(nodes: DataFrame) -> DataFrame:
    """Customers assigned to each region and node on each day of the history."""
    first_day = nodes.agg(F.min("start_date")).scalar()
    last_day = nodes.agg(F.max("start_date")).scalar()
    key = ["customer_id", "region_id", "node_id"]
    # Only the longest stay per start day matters for the union of a
    # customer's days on a node; the window then holds one row per start day.
    stays = (placement_stays(nodes).groupBy(*key, "start_date")
             .agg(F.max("end_date").alias("end_date")))
    w = Window.partitionBy(*key).orderBy("start_date")
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    spans = (stays.withColumn("new", (reach.isNull() | (F.col("start_date") > reach)).cast("int"))
             .withColumn("span", F.sum("new").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy(*key, "span")
             .agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")))
    clipped = spans.select("region_id", "node_id", "s",
                           F.least(F.col("e"), last_day).alias("e"))
    events = (clipped.select("region_id", "node_id", F.col("s").alias("day"),
                             F.lit(1).alias("delta"))
              .unionByName(clipped.select("region_id", "node_id",
                                          F.date_add("e", 1).alias("day"),
                                          F.lit(-1).alias("delta"))))
    per_day = events.groupBy("region_id", "node_id", "day").agg(F.sum("delta").alias("delta"))
    nw = Window.partitionBy("region_id", "node_id").orderBy("day")
    counts = per_day.select(
        "region_id", "node_id", "day",
        F.sum("delta").over(nw.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("customers"),
        F.coalesce(F.date_sub(F.lead("day").over(nw), 1), last_day).alias("until"))
    live = counts.where((F.col("customers") > 0) & (F.col("day") <= last_day)
                        & (F.col("day") >= first_day))
    return live.select(
        "region_id", "node_id",
        F.explode(F.sequence("day", F.least(F.col("until"), last_day))).alias("day"),
        F.col("customers").cast("long").alias("customers"))


def node_transition_counts(nodes: DataFrame) -> DataFrame:
    """How often customers move from one (region, node) to the next.

    A stay's successor is the next stay of the customer ordered by start, end,
    node and region: within its start day from a small window, else the first
    stay of the next start day, found over one row per customer and start day.
    """
    stays = (nodes.where(F.col("node_id").isNotNull())
             .select("customer_id", "region_id", "node_id", "start_date",
                     F.coalesce(F.col("end_date"), F.lit(OPEN_END)).alias("end_date"))
             .distinct())
    key = ["customer_id", "start_date"]
    order = ["end_date", "node_id", "region_id"]
    within = Window.partitionBy(*key).orderBy(*order)
    here = F.struct("region_id", "node_id")
    local = stays.withColumn("next_here", F.lead(here).over(within))
    firsts = (stays.groupBy(*key).agg(F.min_by(here, F.struct(*order)).alias("first"))
              .withColumn("next_day_first", F.lead("first").over(
                  Window.partitionBy("customer_id").orderBy("start_date")))
              .drop("first"))
    nxt = F.coalesce(F.col("next_here"), F.col("next_day_first"))
    moves = local.join(firsts, key).select(
        "customer_id",
        F.col("region_id").alias("from_region_id"), F.col("node_id").alias("from_node_id"),
        nxt.getField("region_id").alias("to_region_id"),
        nxt.getField("node_id").alias("to_node_id"),
        nxt.isNotNull().alias("has_next"))
    return (moves.where("has_next")
            .groupBy("from_region_id", "from_node_id", "to_region_id", "to_node_id")
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_distinct("customer_id").alias("customers")))


def stay_gap_days(nodes: DataFrame) -> DataFrame:
    """Per customer with a usable stay: gaps between its stays and the days in them.

    A gap is a run of days after one covered period and before the next, when
    the customer's data had no recorded node. Stays are reduced to the longest
    per start day and unioned into covered spans with a window over start
    days; touching or overlapping stays form one span.
    """
    days = (placement_stays(nodes).groupBy("customer_id", "start_date")
            .agg(F.max("end_date").alias("end_date")))
    w = Window.partitionBy("customer_id").orderBy("start_date")
    reach = F.max("end_date").over(w.rowsBetween(Window.unboundedPreceding, -1))
    new_span = (reach.isNull() | (F.datediff(F.col("start_date"), reach) > 1)).cast("int")
    spans = (days.withColumn("new", new_span)
             .withColumn("span", F.sum("new").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .groupBy("customer_id", "span")
             .agg(F.min("start_date").alias("s"), F.max("end_date").alias("e")))
    following = spans.withColumn("next_s", F.lead("s").over(
        Window.partitionBy("customer_id").orderBy("s")))
    has_gap = F.col("next_s").isNotNull()
    return following.groupBy("customer_id").agg(
        F.count_if(has_gap).alias("gaps"),
        F.coalesce(F.sum(F.when(has_gap, F.datediff("next_s", "e") - 1)),
                   F.lit(0)).cast("long").alias("gap_days"),
        F.min(F.when(has_gap, F.date_add("e", 1))).alias("first_gap_start"))


def node_stay_stats(nodes: DataFrame) -> DataFrame:
    """Per region and node: stays, customers, open and closed stays, mean closed length.

    Stays are dealt out by customer once; each customer's are summed up before nodes are.
    """
    stays = deal_out(nodes.where(F.col("node_id").isNotNull()), nodes.count(), "customer_id").distinct()
    open_ = ~is_closed()
    length = F.datediff("end_date", "start_date")
    valid_closed = is_closed() & (F.col("end_date") >= F.col("start_date"))
    per_customer = stays.groupBy("customer_id", "region_id", "node_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(open_).alias("open_stays"),
        F.count_if(~open_).alias("closed_stays"),
        F.sum(F.when(valid_closed, length)).alias("days"),
        F.count_if(valid_closed).alias("valid_stays"))
    return per_customer.groupBy("region_id", "node_id").agg(
        F.sum("stays").alias("stays"),
        F.count("customer_id").alias("customers"),
        F.sum("open_stays").alias("open_stays"),
        F.sum("closed_stays").alias("closed_stays"),
        round_ratio(F.sum("days"), F.sum("valid_stays"), 2).alias("avg_stay_days"))


def _valid_stays(nodes: DataFrame) -> DataFrame:
    """Distinct stays with end not before start; a NULL end reads as open."""
    return (nodes.select("customer_id", "region_id", "node_id", "start_date",
                         F.coalesce(F.col("end_date"), F.lit(OPEN_END)).alias("end_date"))
            .where(F.col("end_date") >= F.col("start_date"))
            .distinct())


def _ranked_with_reach(stays: DataFrame) -> DataFrame:
    """Ranks a customer's stays and finds how far each one reaches.

    ``rank`` orders stays by start, end, node (NULL first) and region;
    ``reach`` counts the stays that start on or before this one ends, so the
    stays overlapping it later in the order are exactly ranks rank+1..reach.
    Ranks come from per-start-day counts and reach from an as-of lookup of the
    distinct end days, so both windows hold one row per customer and day.
    Also adds ``day_stays`` (stays starting the same day) and ``reached_before``
    (the largest reach of any stay starting on an earlier day).
    """
    key = ["customer_id", "start_date"]
    within = Window.partitionBy(*key).orderBy(
        "end_date", F.col("node_id").asc_nulls_first(), "region_id")
    days = Window.partitionBy("customer_id").orderBy("start_date")
    per_day = (stays.groupBy(*key).agg(F.count(F.lit(1)).alias("day_stays"))
               .withColumn("before", F.coalesce(
                   F.sum("day_stays").over(days.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0).cast("long")))
               .withColumn("through", F.col("before") + F.col("day_stays")))
    starts = per_day.select("customer_id", F.col("start_date").alias("d"),
                            F.lit(0).alias("kind"), "through")
    ends = (stays.select("customer_id", F.col("end_date").alias("d")).distinct()
            .select("customer_id", "d", F.lit(1).alias("kind"),
                    F.lit(None).cast("long").alias("through")))
    asof = (Window.partitionBy("customer_id").orderBy("d", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    reach = (starts.unionByName(ends)
             .withColumn("reach", F.last("through", ignorenulls=True).over(asof))
             .where(F.col("kind") == 1)
             .select("customer_id", F.col("d").alias("end_date"), "reach"))
    ranked = (stays.withColumn("pos", F.row_number().over(within))
              .join(per_day, key)
              .withColumn("rank", (F.col("before") + F.col("pos")).cast("long"))
              .join(reach, ["customer_id", "end_date"]))
    day_reach = (ranked.groupBy(*key).agg(F.max("reach").alias("day_reach"))
                 .withColumn("reached_before", F.max("day_reach").over(
                     days.rowsBetween(Window.unboundedPreceding, -1))))
    return ranked.join(day_reach.select(*key, "reached_before"), key)


def overlapping_stays(nodes: DataFrame) -> DataFrame:
    """Every pair of a customer's distinct stays that share at least one day."""
    ranked = _ranked_with_reach(_valid_stays(nodes))
    firsts = (ranked.where(F.col("reach") > F.col("rank"))
              .select("customer_id",
                      F.col("start_date").alias("first_start"),
                      F.col("end_date").alias("first_end"),
                      F.col("node_id").alias("first_node_id"),
                      F.col("region_id").alias("first_region_id"),
                      F.explode(F.sequence(F.col("rank") + 1, F.col("reach")))
                      .alias("rank")))
    seconds = ranked.select("customer_id", "rank",
                            F.col("start_date").alias("second_start"),
                            F.col("end_date").alias("second_end"),
                            F.col("node_id").alias("second_node_id"),
                            F.col("region_id").alias("second_region_id"))
    pairs = firsts.join(seconds, ["customer_id", "rank"])
    days = F.datediff(F.least("first_end", "second_end"), F.col("second_start")) + 1
    return pairs.select("customer_id", "first_start", "first_end", "first_node_id",
                        "first_region_id", "second_start", "second_end", "second_node_id",
                        "second_region_id", days.alias("overlap_days"))


def _issue_rows(one_row: DataFrame, issues: list[str]) -> DataFrame:
    """Turn a one-row frame of ``<issue>_rows`` / ``<issue>_customers`` into issue rows."""
    items = F.array(*[F.struct(F.lit(i).alias("issue"),
                               F.col(f"{i}_rows").cast("long").alias("rows"),
                               F.col(f"{i}_customers").cast("long").alias("customers"))
                      for i in issues])
    return one_row.select(F.explode(items).alias("x")).select("x.*")


STAY_ISSUES = ["repeated_row", "null_node", "null_end", "end_before_start", "unknown_region",
               "overlap", "no_open_stay"]


def stay_quality_report(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Seven rows: counts of each kind of fault in the stay history."""
    end = F.coalesce(F.col("end_date"), F.lit(OPEN_END))
    valid = end >= F.col("start_date")
    is_open = F.col("end_date").isNull() | (F.col("end_date") >= F.lit(OPEN_YEAR_START))
    # Stays are dealt out by customer once, which serves all steps. Windows hold one row per start day.
    per_day = (nodes.repartition("customer_id").groupBy(*STAY_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
               .groupBy("customer_id", "start_date")
               .agg(F.collect_list(F.struct("region_id", "node_id", "end_date", "copies")).alias("stays"),
                    F.size(F.collect_set(F.when(valid, F.struct("region_id", "node_id", end)))).alias("valid_stays"),
                    F.max(F.when(valid, end)).alias("last_end")))
    days = Window.partitionBy("customer_id")
    earlier = days.orderBy("start_date").rowsBetween(Window.unboundedPreceding, -1)
    later = days.orderBy(F.desc("start_date")).rowsBetween(Window.unboundedPreceding, -1)
    known = regions.select("region_id", F.lit(True).alias("known"))
    flagged = (per_day.withColumn("reached", F.max("last_end").over(earlier))
               .withColumn("next_start", F.min(F.when(F.col("valid_stays") > 0, F.col("start_date"))).over(later))
               .select("customer_id", "start_date", "valid_stays", "reached", "next_start", F.inline("stays"))
               .join(F.broadcast(known), "region_id", "left"))
    # Overlap is judged among valid stays: another one starts the same day, a later
    # one starts before this one ends, or an earlier one ends after this one starts.
    overlap = valid & ((F.col("valid_stays") > 1) | F.coalesce(F.col("next_start") <= end, F.lit(False))
                       | F.coalesce(F.col("reached") >= F.col("start_date"), F.lit(False)))
    flags = {
        "repeated_row": F.col("copies") > 1,
        "null_node": F.col("node_id").isNull(),
        "null_end": F.col("end_date").isNull(),
        "end_before_start": F.col("end_date") < F.col("start_date"),
        "unknown_region": F.col("known").isNull(),
        "overlap": overlap,
    }
    # A customer without any open stay has all of its stays flagged.
    no_open = F.when(F.max(is_open.cast("int")) == 0, F.count(F.lit(1))).otherwise(F.lit(0))
    per_customer = flagged.groupBy("customer_id").agg(*(
        [F.sum(F.col("copies") - 1).alias("repeated_row_n")]
        + [F.count_if(cond).alias(f"{i}_n") for i, cond in flags.items() if i != "repeated_row"]
        + [no_open.alias("no_open_stay_n")]))
    totals = per_customer.agg(*(
        [F.coalesce(F.sum(f"{i}_n"), F.lit(0)).alias(f"{i}_rows") for i in STAY_ISSUES]
        + [F.count_if(F.col(f"{i}_n") > 0).alias(f"{i}_customers") for i in STAY_ISSUES]))
    return _issue_rows(totals, STAY_ISSUES)


def node_exploration_report(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """One row per region with every node-exploration figure."""
    days = F.datediff("end_date", "start_date")
    per_region = nodes.groupBy("region_id").agg(
        F.count("node_id").alias("stay_rows"),
        F.count_distinct("node_id").alias("distinct_nodes"),
        F.count_distinct("customer_id").alias("customers"),
        round_ratio(F.sum(F.when(is_closed(), days)), F.count_if(is_closed()), 2)
        .alias("avg_reallocation_days"))
    pct = length_percentiles(nodes.where(is_closed()).select("region_id", days.alias("days")))
    return (with_region_names(per_region, regions).join(pct, "region_id", "left")
            .select("region_id", "region_name", "stay_rows", "distinct_nodes", "customers",
                    "avg_reallocation_days", *[n for n, _ in PERCENTILES]))


def assignment_rejects(nodes: DataFrame) -> DataFrame:
    """Distinct stays that cannot be used, with the reason."""
    reason = (F.when(F.col("node_id").isNull(), F.lit("null_node"))
              .when(F.col("end_date") < F.col("start_date"), F.lit("end_before_start")))
    return (nodes.distinct().withColumn("reason", reason)
            .where(F.col("reason").isNotNull()))


def validated_stays(nodes: DataFrame) -> DataFrame:
    """Distinct usable stays, dealt out by customer; a NULL end is written as the open sentinel."""
    return deal_out(usable_stays(nodes), nodes.count(), "customer_id").distinct()


NODE_DAILY_OCCUPANCY_SQL = """
WITH s AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
                  coalesce(end_date, DATE '9999-12-31') AS end_date
           FROM customer_nodes
           WHERE node_id IS NOT NULL AND coalesce(end_date, DATE '9999-12-31') >= start_date),
b AS (SELECT min(start_date) AS lo, max(start_date) AS hi FROM customer_nodes),
d AS (SELECT CAST(x AS DATE) AS day FROM b, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) t(x))
SELECT s.region_id, s.node_id, d.day, count(DISTINCT s.customer_id) AS customers
FROM d JOIN s ON s.start_date <= d.day AND d.day <= s.end_date
GROUP BY s.region_id, s.node_id, d.day
"""

NODE_TRANSITION_COUNTS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
                  coalesce(end_date, DATE '9999-12-31') AS end_date
           FROM customer_nodes WHERE node_id IS NOT NULL),
m AS (SELECT customer_id, region_id AS from_region_id, node_id AS from_node_id,
             lead(region_id) OVER w AS to_region_id, lead(node_id) OVER w AS to_node_id,
             lead(start_date) OVER w AS nxt
      FROM s WINDOW w AS (PARTITION BY customer_id
                          ORDER BY start_date, end_date, node_id, region_id))
SELECT from_region_id, from_node_id, to_region_id, to_node_id, count(*) AS transitions,
       count(DISTINCT customer_id) AS customers
FROM m WHERE nxt IS NOT NULL GROUP BY ALL
"""

NODE_STAY_STATS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM customer_nodes WHERE node_id IS NOT NULL)
SELECT region_id, node_id, count(*) AS stays, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE end_date IS NULL OR end_date >= DATE '9999-01-01') AS open_stays,
       count(*) FILTER (WHERE end_date < DATE '9999-01-01') AS closed_stays,
       {round_ratio_sql(
           "sum(end_date - start_date) FILTER (WHERE end_date < DATE '9999-01-01' "
           "AND end_date >= start_date)",
           "count(*) FILTER (WHERE end_date < DATE '9999-01-01' AND end_date >= start_date)", 2)}
         AS avg_stay_days
FROM s GROUP BY region_id, node_id
"""

_VALID_STAYS = """
v AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
             coalesce(end_date, DATE '9999-12-31') AS end_date
      FROM customer_nodes WHERE coalesce(end_date, DATE '9999-12-31') >= start_date),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id
                ORDER BY start_date, end_date, node_id NULLS FIRST, region_id) AS rk FROM v)
"""

OVERLAPPING_STAYS_SQL = f"""
WITH {_VALID_STAYS}
SELECT a.customer_id, a.start_date AS first_start, a.end_date AS first_end,
       a.node_id AS first_node_id, a.region_id AS first_region_id,
       b.start_date AS second_start, b.end_date AS second_end, b.node_id AS second_node_id,
       b.region_id AS second_region_id,
       CAST(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1 AS INTEGER)
         AS overlap_days
FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.rk < b.rk
     AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

STAY_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM customer_nodes),
rep AS (SELECT customer_id, count(*) - 1 AS extra FROM customer_nodes
        GROUP BY customer_id, region_id, node_id, start_date, end_date HAVING count(*) > 1),
{_VALID_STAYS},
ov AS (SELECT DISTINCT a.customer_id, a.region_id, a.node_id, a.start_date, a.end_date
       FROM r a JOIN r b ON a.customer_id = b.customer_id AND a.rk <> b.rk
            AND a.start_date <= b.end_date AND b.start_date <= a.end_date),
noopen AS (SELECT customer_id FROM d GROUP BY customer_id
           HAVING count(*) FILTER (WHERE end_date IS NULL OR end_date >= DATE '9999-01-01') = 0),
x AS (
  SELECT 'repeated_row' AS issue, coalesce(sum(extra), 0) AS rows,
         count(DISTINCT customer_id) AS customers, 1 AS o FROM rep
  UNION ALL SELECT 'null_node', count(*), count(DISTINCT customer_id), 2 FROM d
            WHERE node_id IS NULL
  UNION ALL SELECT 'null_end', count(*), count(DISTINCT customer_id), 3 FROM d
            WHERE end_date IS NULL
  UNION ALL SELECT 'end_before_start', count(*), count(DISTINCT customer_id), 4 FROM d
            WHERE end_date < start_date
  UNION ALL SELECT 'unknown_region', count(*), count(DISTINCT customer_id), 5 FROM d
            WHERE region_id IS NULL OR region_id NOT IN (SELECT region_id FROM regions)
  UNION ALL SELECT 'overlap', count(*), count(DISTINCT customer_id), 6 FROM ov
  UNION ALL SELECT 'no_open_stay', count(*), count(DISTINCT customer_id), 7 FROM d
            WHERE customer_id IN (SELECT customer_id FROM noopen))
SELECT issue, CAST(rows AS BIGINT) AS rows, CAST(customers AS BIGINT) AS customers FROM x
"""

NODE_EXPLORATION_REPORT_SQL = f"""
WITH j AS (SELECT n.*, r.region_name FROM customer_nodes n JOIN regions r USING (region_id)),
c AS (SELECT region_id, CAST(end_date - start_date AS INTEGER) AS days,
             row_number() OVER (PARTITION BY region_id ORDER BY end_date - start_date) - 1
               AS pos,
             count(*) OVER (PARTITION BY region_id) AS n
      FROM j WHERE end_date < DATE '9999-01-01'),
p AS (SELECT region_id,
             {round_ratio_sql("sum(days)", "count(*)", 2)} AS avg_reallocation_days,
             CAST(max(days) FILTER (WHERE pos = (n - 1) // 2) AS INTEGER) AS Median,
             CAST(max(days) FILTER (WHERE pos = (4 * (n - 1)) // 5) AS INTEGER)
               AS _80thPercentile,
             CAST(max(days) FILTER (WHERE pos = (19 * (n - 1)) // 20) AS INTEGER)
               AS _95thPercentile
      FROM c GROUP BY region_id),
g AS (SELECT region_id, region_name, count(node_id) AS stay_rows,
             count(DISTINCT node_id) AS distinct_nodes, count(DISTINCT customer_id) AS customers
      FROM j GROUP BY region_id, region_name)
SELECT g.region_id, g.region_name, stay_rows, distinct_nodes, customers, avg_reallocation_days,
       Median, _80thPercentile, _95thPercentile
FROM g LEFT JOIN p USING (region_id)
"""

ASSIGNMENT_REJECTS_SQL = """
SELECT DISTINCT *, CASE WHEN node_id IS NULL THEN 'null_node' ELSE 'end_before_start' END
       AS reason
FROM customer_nodes WHERE node_id IS NULL OR end_date < start_date
"""

LOAD_ASSIGNMENT_HISTORY_SQL = """
SELECT DISTINCT customer_id, region_id, node_id, start_date,
       coalesce(end_date, DATE '9999-12-31') AS end_date
FROM customer_nodes
WHERE node_id IS NOT NULL AND coalesce(end_date, DATE '9999-12-31') >= start_date
"""

STAY_GAP_DAYS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
                  coalesce(end_date, DATE '9999-12-31') AS end_date
           FROM customer_nodes
           WHERE node_id IS NOT NULL AND coalesce(end_date, DATE '9999-12-31') >= start_date),
d AS (SELECT customer_id, start_date, max(end_date) AS end_date FROM s GROUP BY 1, 2),
r AS (SELECT *, max(end_date) OVER (PARTITION BY customer_id ORDER BY start_date
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM d),
f AS (SELECT *, sum(CASE WHEN reach IS NULL OR start_date - reach > 1 THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY start_date ROWS UNBOUNDED PRECEDING)
                AS span FROM r),
sp AS (SELECT customer_id, span, min(start_date) AS s, max(end_date) AS e FROM f GROUP BY 1, 2),
g AS (SELECT customer_id, e, lead(s) OVER (PARTITION BY customer_id ORDER BY s) AS nxt FROM sp)
SELECT customer_id, count(nxt) AS gaps, CAST(coalesce(sum(nxt - e - 1), 0) AS BIGINT) AS gap_days,
       min(CASE WHEN nxt IS NOT NULL THEN CAST(e + 1 AS DATE) END) AS first_gap_start
FROM g GROUP BY customer_id
"""
