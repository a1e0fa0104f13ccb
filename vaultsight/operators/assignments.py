"""Assignment history: how customers are spread and rotated across storage nodes.

Region dimensions are joined only after aggregating by ``region_id``, so the
join is between two small relations whatever the size of the history.
Percentiles are read from a per-region histogram of stay lengths: the ordered
window runs over distinct lengths, never over every stay of a region.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.functions import OPEN_END, OPEN_YEAR_START, round_ratio
from vaultsight.functions.expressions import round_ratio_sql

PERCENTILES = (("Median", Fraction(1, 2)), ("_80thPercentile", Fraction(4, 5)),
               ("_95thPercentile", Fraction(19, 20)))


def with_region_names(by_region: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join of a per-region result to the region names (unknown regions drop)."""
    return by_region.join(regions.select("region_id", "region_name"), "region_id", "inner")


def node_count(nodes: DataFrame) -> DataFrame:
    """Distinct node numbers used anywhere in the history."""
    return nodes.agg(F.count_distinct("node_id").alias("number_of_nodes"))


def _per_region(nodes: DataFrame, regions: DataFrame, value: Column, name: str) -> DataFrame:
    agg = nodes.groupBy("region_id").agg(value.alias(name))
    return (with_region_names(agg, regions)
            .select("region_id", "region_name", name).orderBy("region_id"))


def region_node_count(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, stay rows that name a node (the legacy 'nodes per region')."""
    return _per_region(nodes, regions, F.count("node_id"), "number_of_nodes")


def region_distinct_nodes(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, distinct nodes its stays use."""
    return _per_region(nodes, regions, F.count_distinct("node_id"), "number_of_nodes")


def region_customer_count(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, distinct customers with a stay there."""
    return _per_region(nodes, regions, F.count_distinct("customer_id"), "number_of_customers")


def is_closed(end_col: str = "end_date") -> Column:
    """A finished stay: a known end date before the open-stay year."""
    end = F.col(end_col)
    return end.isNotNull() & (end < F.lit(OPEN_YEAR_START))


def closed_stays(nodes: DataFrame) -> DataFrame:
    """Finished stays with their length in days (0 for a same-day stay)."""
    return (nodes.where(is_closed())
            .withColumn("reallocation_days", F.datediff("end_date", "start_date")))


def avg_reallocation_days(nodes: DataFrame) -> DataFrame:
    """Mean length of finished stays (2 decimals)."""
    days = closed_stays(nodes)
    return days.agg(round_ratio(F.sum("reallocation_days"), F.count(F.lit(1)), 2)
                    .alias("average_reallocation_days"))


def percentile_index(p: Fraction, n: Column) -> Column:
    """Zero-based index floor(p * (n - 1)), exact in integers."""
    top = (n - 1) * p.numerator
    return ((top - F.pmod(top, F.lit(p.denominator))) / p.denominator).cast("long")


def length_percentiles(days: DataFrame, key: str = "region_id",
                       value: str = "days", percentiles=PERCENTILES) -> DataFrame:
    """Per key, the sorted ``value`` at position floor(p * (n - 1)) for each p.

    The values are first counted into a histogram; the cumulative count over
    the histogram locates each position.
    """
    hist = days.groupBy(key, value).agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(key).orderBy(value)
    ranked = hist.select(
        key, value,
        F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"),
        F.sum("c").over(Window.partitionBy(key)).alias("n"))
    aggs = [F.min(F.when(F.col("cum") > percentile_index(p, F.col("n")), F.col(value)))
            .cast("int").alias(name) for name, p in percentiles]
    return ranked.groupBy(key).agg(*aggs)


def reallocation_percentiles(nodes: DataFrame, regions: DataFrame,
                             ps: tuple[tuple[str, Fraction], ...] = PERCENTILES) -> DataFrame:
    """Per region, percentiles of finished stay lengths: the median, 80th and 95th unless others are named."""
    days = closed_stays(nodes).select("region_id",
                                      F.col("reallocation_days").alias("days"))
    pct = length_percentiles(days, percentiles=ps)
    return with_region_names(pct, regions).select("region_id", "region_name", *[name for name, _ in ps])


def _named_stays(nodes: DataFrame) -> DataFrame:
    return nodes.where(F.col("node_id").isNotNull()).select(
        "customer_id", "region_id", "node_id", "start_date", F.coalesce(F.col("end_date"), F.lit(OPEN_END)).alias("end_date"))


def clean_stays(nodes: DataFrame) -> DataFrame:
    """Distinct stays that name a node, with a NULL end read as the open sentinel."""
    return _named_stays(nodes).distinct()


def merged_stays(nodes: DataFrame) -> DataFrame:
    """Consecutive stays on the same region and node merged into one row."""
    return numbered_merged_stays(nodes).drop("run")


def numbered_merged_stays(nodes: DataFrame) -> DataFrame:
    """Merged stays with ``run``, which counts each customer's upwards in time.

    Each row is the time a customer spent before moving to a different node.
    A run ending in an open stay stays open. Stays are ordered by start, end,
    node and region. Those of one start day are listed in one row, so the window
    that counts runs holds one row per customer and start day. Stays are dealt
    out by customer once, which serves all steps.
    """
    days = (_named_stays(nodes).repartition("customer_id").groupBy("customer_id", "start_date")
            .agg(F.array_sort(F.collect_set(F.struct("end_date", "node_id", "region_id"))).alias("stays")))
    by_day = Window.partitionBy("customer_id").orderBy("start_date")
    place = lambda stay: F.struct(stay["region_id"].alias("region_id"), stay["node_id"].alias("node_id"))
    stays_before = F.concat(F.array("last_before"), F.slice("stays", 1, F.size("stays") - 1))
    changes = F.zip_with("stays", stays_before, lambda stay, before: (place(stay) != place(before)).cast("long"))
    total = lambda numbers: F.aggregate(numbers, F.lit(0).cast("long"), lambda so_far, n: so_far + n)
    runs = (days.withColumn("last_before", F.lag(F.element_at("stays", -1)).over(by_day))
            .withColumn("changes", changes)
            .withColumn("runs_before", F.coalesce(F.sum(total("changes")).over(
                by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .select("customer_id", "start_date", "runs_before", "changes", F.posexplode("stays").alias("pos", "stay"))
            .select("customer_id", "start_date", "stay.*",
                    (F.col("runs_before") + total(F.slice("changes", 1, F.col("pos") + 1))).alias("run")))
    return (runs.groupBy("customer_id", "run")
            .agg(F.first("region_id").alias("region_id"),
                 F.first("node_id").alias("node_id"),
                 F.min("start_date").alias("start_date"),
                 F.max_by("end_date", F.struct("start_date", "end_date", "node_id", "region_id")).alias("end_date"))
            .select("customer_id", "region_id", "node_id", "start_date", "end_date", "run"))


def avg_days_to_new_node(nodes: DataFrame) -> DataFrame:
    """Mean days before a move to a different node, over finished merged stays."""
    return avg_reallocation_days(merged_stays(nodes))


def new_node_percentiles(nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Per region, percentiles of days before a move to a different node."""
    return reallocation_percentiles(merged_stays(nodes), regions)


NODE_COUNT_SQL = """
SELECT count(DISTINCT node_id) AS number_of_nodes FROM customer_nodes
"""

REGION_NODE_COUNT_SQL = """
SELECT r.region_id, r.region_name, count(n.node_id) AS number_of_nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_id, r.region_name ORDER BY r.region_id
"""

REGION_DISTINCT_NODES_SQL = """
SELECT r.region_id, r.region_name, count(DISTINCT n.node_id) AS number_of_nodes
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_id, r.region_name ORDER BY r.region_id
"""

REGION_CUSTOMER_COUNT_SQL = """
SELECT r.region_id, r.region_name, count(DISTINCT n.customer_id) AS number_of_customers
FROM customer_nodes n JOIN regions r ON n.region_id = r.region_id
GROUP BY r.region_id, r.region_name ORDER BY r.region_id
"""

CLOSED_STAYS_SQL = """
SELECT *, CAST(end_date - start_date AS INTEGER) AS reallocation_days
FROM customer_nodes WHERE end_date < DATE '9999-01-01'
"""

AVG_REALLOCATION_DAYS_SQL = f"""
SELECT {round_ratio_sql("sum(reallocation_days)", "count(*)", 2)} AS average_reallocation_days
FROM ({CLOSED_STAYS_SQL})
"""


def _percentiles_sql(closed: str) -> str:
    """Percentiles by their definition: row position floor(p * (n - 1)) in days order."""
    return f"""
WITH c AS (SELECT region_id, days,
                  row_number() OVER (PARTITION BY region_id ORDER BY days) - 1 AS pos,
                  count(*) OVER (PARTITION BY region_id) AS n
           FROM ({closed}) JOIN regions USING (region_id))
SELECT c.region_id, r.region_name,
       CAST(max(days) FILTER (WHERE pos = (n - 1) // 2) AS INTEGER) AS Median,
       CAST(max(days) FILTER (WHERE pos = (4 * (n - 1)) // 5) AS INTEGER) AS _80thPercentile,
       CAST(max(days) FILTER (WHERE pos = (19 * (n - 1)) // 20) AS INTEGER) AS _95thPercentile
FROM c JOIN regions r USING (region_id) GROUP BY c.region_id, r.region_name
"""


REALLOCATION_PERCENTILES_SQL = _percentiles_sql(
    "SELECT region_id, CAST(end_date - start_date AS INTEGER) AS days FROM customer_nodes "
    "WHERE end_date < DATE '9999-01-01'")

NUMBERED_MERGED_STAYS_SQL = """
WITH s AS (SELECT DISTINCT customer_id, region_id, node_id, start_date,
                  coalesce(end_date, DATE '9999-12-31') AS end_date
           FROM customer_nodes WHERE node_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(node_id) OVER w IS NULL OR lag(node_id) OVER w <> node_id
                       OR lag(region_id) OVER w <> region_id THEN 1 ELSE 0 END AS nr
      FROM s WINDOW w AS (PARTITION BY customer_id
                          ORDER BY start_date, end_date, node_id, region_id)),
g AS (SELECT *, sum(nr) OVER (PARTITION BY customer_id
                 ORDER BY start_date, end_date, node_id, region_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM f)
SELECT customer_id, any_value(region_id) AS region_id, any_value(node_id) AS node_id,
       min(start_date) AS start_date,
       arg_max(end_date, (start_date, end_date, node_id, region_id)) AS end_date, run
FROM g GROUP BY customer_id, run
"""

MERGED_STAYS_SQL = f"SELECT * EXCLUDE (run) FROM ({NUMBERED_MERGED_STAYS_SQL})"

AVG_DAYS_TO_NEW_NODE_SQL = f"""
SELECT {round_ratio_sql("sum(end_date - start_date)", "count(*)", 2)}
       AS average_reallocation_days
FROM ({MERGED_STAYS_SQL}) WHERE end_date < DATE '9999-01-01'
"""

NEW_NODE_PERCENTILES_SQL = _percentiles_sql(
    f"SELECT region_id, CAST(end_date - start_date AS INTEGER) AS days FROM ({MERGED_STAYS_SQL}) "
    "WHERE end_date < DATE '9999-01-01'")
