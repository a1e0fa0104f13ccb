"""The month-close run: fold in the month's files and moves, then check every node's capacity.

Each step leaves a committed table that notes what it was made from. A step whose
inputs have not changed is skipped, so a stopped run is simply run again and
goes on with the step that failed. The tables are those of the nightly jobs:
whatever they have taken up already is not taken up twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from vaultsight.operators import planning
from vaultsight.plans import assignment_jobs, nightly
from vaultsight.plans.storage import built_once, committed_children, source_tag, warehouse_root
from vaultsight.sources import read_table


def month_close_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage each node must hold at each month end against its capacity, from the merged tables."""
    root = warehouse_root(spark, tables_dir)
    ledger, nodes, moves, units = (read_table(spark, tables_dir, name) for name in
                                   ("customer_transactions", "customer_nodes", "node_moves", "node_capacity"))
    nightly.take_up_landing_lines(spark, tables_dir)
    built_once(spark, f"{root}/assignment_history", f"nodes={source_tag(nodes)}",
               lambda: assignment_jobs.accept_stays(nodes, root))
    stays = assignment_jobs.fold_node_moves(spark, nodes, moves, root)

    merged = "\n".join([source_tag(ledger), *nightly.committed_batches(spark, root), source_tag(nodes),
                        *committed_children(spark, assignment_jobs.moves_log(root)), source_tag(units)])
    return built_once(
        spark, f"{root}/node_capacity_headroom", f"merged={hashlib.sha1(merged.encode()).hexdigest()[:16]}",
        lambda: planning.node_capacity_headroom(nightly.merged_ledger(spark, ledger, root), stays, units))


MONTH_CLOSE_RUN_SQL = f"""
WITH ledger AS ({nightly.MERGE_LEDGER_INCREMENT_SQL}), stays AS ({assignment_jobs.moves_ops.MERGE_NODE_MOVES_SQL}),
customer_transactions AS (SELECT * FROM ledger), customer_nodes AS (SELECT * FROM stays)
SELECT * FROM ({planning.NODE_CAPACITY_HEADROOM_SQL})
"""
