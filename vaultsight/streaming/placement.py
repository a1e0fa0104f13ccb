"""Ledger lines placed on the node that holds the customer's data, as lines and moves arrive.

Lines and node moves are two sources of one query, so every micro-batch first
folds its moves into the stay history and then places its lines by it. Lines of
a moved customer that arrived earlier are placed again. As one batch is handled
after the other, no line misses a move.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.operators.moves import MERGE_NODE_MOVES_SQL
from vaultsight.operators.placement import stay_on_day
from vaultsight.plans.assignment_jobs import fold_node_moves
from vaultsight.plans.storage import warehouse_root
from vaultsight.sources import landing, read_table, table_path
from vaultsight.streaming.streams import drain, read_stream
from vaultsight.streaming.updates import BATCH_COL, add_batch, compact, newest_rows

#: Of several copies of a line the one loaded first counts, in its latest placement.
_FIRST_LOADED = f"struct(-unix_micros(loaded_at), {BATCH_COL})"

_TYPED = ["t_customer_id", "t_txn_date", "t_txn_type", "t_txn_amount"]


def _place(lines: DataFrame, stays: DataFrame) -> DataFrame:
    """Validated lines with the region and node of the stay covering their day, or NULL."""
    days = lines.where("reason IS NULL").select(
        F.col("t_customer_id").alias("customer_id"), F.col("t_txn_date").alias("day")).distinct()
    placed = stay_on_day(days, stays.join(days.select("customer_id").distinct(), "customer_id", "left_semi"))
    return lines.join(placed.withColumnsRenamed({"customer_id": "t_customer_id", "day": "t_txn_date"}),
                      ["t_customer_id", "t_txn_date"], "left")


def place_arriving_lines(lines: DataFrame, moves: DataFrame, nodes: DataFrame, state_dir: str) -> DataFrame:
    """Drain both streams; return every accepted line once, with its current region and node.

    ``nodes`` is the stay history before the moves. A rerun goes on from the
    checkpoint in ``state_dir``; a batch that is repeated changes nothing.
    """
    spark, table = nodes.sparkSession, f"{state_dir}/lines"
    row = lambda df: F.struct(*df.columns)
    nothing = lambda df: F.lit(None).cast(df.select(row(df).alias("x")).schema["x"].dataType)
    both = lines.select(row(lines).alias("line"), nothing(moves).alias("move")).unionByName(
        moves.select(nothing(lines).alias("line"), row(moves).alias("move")))
    kept = [*landing.LINE_KEY, "loaded_at", "reason", *_TYPED]
    empty = landing.validate_lines(spark.createDataFrame([], lines.schema)).select(
        *kept, F.lit(None).cast("int").alias("region_id"), F.lit(None).cast("int").alias("node_id"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Every use of a micro-batch reads its files again, so what is used more than once is kept on the workers' disks.
        new_moves = batch.where("move IS NOT NULL").select("move.*").persist(StorageLevel.DISK_ONLY)
        stays = fold_node_moves(spark, nodes, new_moves, state_dir)
        arrived = landing.validate_lines(landing.distinct_lines(batch.where("line IS NOT NULL").select("line.*"))).select(*kept)
        if not new_moves.isEmpty():
            # A move can also lengthen the stay before it, so all lines of its customer are placed again.
            moved = new_moves.select(F.col("customer_id").alias("t_customer_id")).distinct()
            known = newest_rows(spark, table, landing.LINE_KEY, empty.schema, _FIRST_LOADED).where("reason IS NULL")
            arrived = arrived.unionByName(known.join(moved, "t_customer_id", "left_semi").select(*kept))
        arrived = arrived.persist(StorageLevel.DISK_ONLY)
        add_batch(_place(arrived, stays).select(*empty.columns), table, batch_id)
        arrived.unpersist()
        new_moves.unpersist()

    drain(both, state_dir, handle)
    compact(spark, table, landing.LINE_KEY, empty.schema, _FIRST_LOADED)
    result = newest_rows(spark, table, landing.LINE_KEY, empty.schema, _FIRST_LOADED).where("reason IS NULL")
    return result.select(*landing.LINE_KEY, *(F.col(c).alias(c.removeprefix("t_")) for c in _TYPED), "region_id", "node_id")


def transaction_placement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newly delivered transactions with the region and node that hold the customer's data that day."""
    lines, moves = (read_stream(spark, table_path(tables_dir, name), name) for name in ("ledger_landing", "node_moves"))
    return place_arriving_lines(lines, moves, read_table(spark, tables_dir, "customer_nodes"),
                                f"{warehouse_root(spark, tables_dir)}/streams/transaction_placement")


TRANSACTION_PLACEMENT_STREAM_SQL = f"""
WITH l AS ({landing.LOAD_LEDGER_FILES_SQL}), stays AS ({MERGE_NODE_MOVES_SQL})
SELECT source_file, line_no, l.customer_id, txn_date, txn_type, txn_amount,
       arg_max(region_id, (start_date, -node_id, -region_id)) AS region_id,
       arg_max(node_id, (start_date, -node_id, -region_id)) AS node_id
FROM l LEFT JOIN stays s ON s.customer_id = l.customer_id AND txn_date BETWEEN start_date AND end_date
GROUP BY ALL
"""
