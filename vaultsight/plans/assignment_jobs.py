"""Batch jobs over the node-assignment history, one per report.

Jobs that place ledger activity on nodes read both the ledger and the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.functions import floor_at_zero
from vaultsight.operators import approximate, assignments, forecast, history, placement, planning, rotation
from vaultsight.operators import moves as moves_ops
from vaultsight.plans.storage import (
    committed_children,
    held_inputs,
    live_versions,
    publish,
    source_tag,
    warehouse_root,
    write_snapshot,
    write_version,
)
from vaultsight.sources import read_table


def _nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_nodes")


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_transactions")


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "regions")


def node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct node numbers used anywhere."""
    return assignments.node_count(_nodes(spark, tables_dir))


def region_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, stay rows naming a node."""
    return assignments.region_node_count(_nodes(spark, tables_dir), _regions(spark, tables_dir))


def region_distinct_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, distinct nodes used."""
    return assignments.region_distinct_nodes(_nodes(spark, tables_dir),
                                             _regions(spark, tables_dir))


def region_customer_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, distinct customers."""
    return assignments.region_customer_count(_nodes(spark, tables_dir),
                                             _regions(spark, tables_dir))


def closed_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finished stays with their length."""
    return assignments.closed_stays(_nodes(spark, tables_dir))


def avg_reallocation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean length of finished stays."""
    return assignments.avg_reallocation_days(_nodes(spark, tables_dir))


def reallocation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region stay-length percentiles."""
    return assignments.reallocation_percentiles(_nodes(spark, tables_dir),
                                                _regions(spark, tables_dir))


def merged_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History with consecutive stays on one node merged."""
    return assignments.merged_stays(_nodes(spark, tables_dir))


def avg_days_to_new_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean days before a move to a different node."""
    return assignments.avg_days_to_new_node(_nodes(spark, tables_dir))


def new_node_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region percentiles of days before a move to a different node."""
    return assignments.new_node_percentiles(_nodes(spark, tables_dir),
                                            _regions(spark, tables_dir))


def node_daily_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers on each node on each day of the history."""
    return history.node_daily_occupancy(_nodes(spark, tables_dir))


def node_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between nodes, by from/to pair."""
    return history.node_transition_counts(_nodes(spark, tables_dir))


def node_stay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and node: stays, customers and stay lengths."""
    return history.node_stay_stats(_nodes(spark, tables_dir))


def overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a customer's stays that claim the same day."""
    return history.overlapping_stays(_nodes(spark, tables_dir))


def stay_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each kind of fault in the stay history."""
    return history.stay_quality_report(_nodes(spark, tables_dir), _regions(spark, tables_dir))


def node_exploration_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region node exploration figures, written as the report table."""
    df = history.node_exploration_report(_nodes(spark, tables_dir), _regions(spark, tables_dir))
    return publish(spark, df, f"{warehouse_root(spark, tables_dir)}/node_exploration_report")


def assignment_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays that cannot be used (no node, or end before start), with the reason."""
    return history.assignment_rejects(_nodes(spark, tables_dir))


def accept_stays(nodes: DataFrame, root: str) -> DataFrame:
    """Write the quarantine of the stay history; return the usable stays."""
    write_snapshot(history.assignment_rejects(nodes), f"{root}/assignment_rejects")
    return history.validated_stays(nodes)


def load_assignment_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the stay history: write the clean stays and the quarantined ones."""
    root = warehouse_root(spark, tables_dir)
    return publish(spark, accept_stays(_nodes(spark, tables_dir), root), f"{root}/assignment_history")


def transactions_with_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dated transaction with the node holding the customer's data that day."""
    return placement.transactions_with_node(_txns(spark, tables_dir), _nodes(spark, tables_dir))


def region_monthly_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and month: rows, customers and net flow, placed by stay."""
    return placement.region_monthly_net_flow(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                             _regions(spark, tables_dir))


def region_month_end_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and month end: customers and storage to provision."""
    return placement.region_month_end_storage(_txns(spark, tables_dir),
                                              _nodes(spark, tables_dir),
                                              _regions(spark, tables_dir))


def node_month_end_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and month end: customers and storage to hold."""
    return placement.node_month_end_storage(_txns(spark, tables_dir), _nodes(spark, tables_dir))


def customer_balance_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ledger customer with balance, storage and current node."""
    return placement.customer_balance_profile(_txns(spark, tables_dir),
                                              _nodes(spark, tables_dir))


def ledger_customers_without_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger customers that have no node assignment at all."""
    return placement.ledger_customers_without_stays(_txns(spark, tables_dir),
                                                    _nodes(spark, tables_dir))


def approx_reallocation_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate per-region stay-length percentiles."""
    return approximate.approx_reallocation_percentiles(_nodes(spark, tables_dir),
                                                       _regions(spark, tables_dir))


def region_storage_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's storage per region from its six-month trend."""
    return forecast.region_storage_forecast(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                            _regions(spark, tables_dir))


def _moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "node_moves")


def newest_per_customer(spark: SparkSession, table: str) -> DataFrame | None:
    """The rows of a table of moves or stays: each customer's from its newest version."""
    paths = live_versions(spark, table)
    if not paths:
        return None
    rows = spark.read.parquet(*paths)
    if len(paths) > 1:
        newest = rows.groupBy("customer_id").agg(F.max("version").alias("version"))
        rows = rows.join(newest, ["customer_id", "version"], "left_semi")
    return rows.drop("version")


def compact_stay_history(spark: SparkSession, tables_dir: str) -> None:
    """Rewrite the stay history table as one base version; later reads skip older ones."""
    table = f"{warehouse_root(spark, tables_dir)}/stay_history"
    stays = newest_per_customer(spark, table)
    if stays is not None:
        write_version(stays, table, held_inputs(spark, table), base=True)


def moves_log(root: str) -> str:
    """Folder of all distinct messages taken up so far."""
    return f"{root}/node_moves_seen"


def fold_node_moves(spark: SparkSession, nodes: DataFrame, moves: DataFrame, root: str) -> DataFrame:
    """Fold new messages into the stay history table; return the table.

    Every distinct message is kept. For a customer with new ones, all its
    messages are folded again into its validated stays, so stays and rejects do
    not depend on the order or the runs in which messages arrive. Only such
    customers are rewritten; when the files of ``nodes`` change, all are. Known
    messages write nothing, and a stopped run is simply run again.
    """
    log = moves_log(root)

    def messages(names: list[str]) -> DataFrame:
        return spark.read.parquet(*(f"{log}/{n}" for n in names))
    seen = committed_children(spark, log)
    new = moves.select(*moves_ops.MOVE_COLUMNS).distinct()
    if seen:
        new = new.subtract(messages(seen))
    if not seen or not new.isEmpty():
        write_snapshot(new, log)
        seen = committed_children(spark, log)
    source = f"nodes={source_tag(nodes)}"
    for name, fold in (("node_moves_rejects", moves_ops.node_moves_rejects),
                       ("stay_history", moves_ops.apply_node_moves)):
        table = f"{root}/{name}"
        held = held_inputs(spark, table)
        pending = [n for n in seen if n not in held]
        if source not in held:
            write_version(fold(history.validated_stays(nodes), messages(seen)), table,
                          [source, *seen], base=True)
        elif pending:
            changed = messages(pending).select("customer_id").distinct()
            stays = history.validated_stays(nodes.join(changed, "customer_id", "left_semi"))
            write_version(fold(stays, messages(seen).join(changed, "customer_id", "left_semi")),
                          table, pending)
    return newest_per_customer(spark, f"{root}/stay_history")


def merge_node_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the reassignment messages into the stay history; write the rejects with reasons."""
    return fold_node_moves(spark, _nodes(spark, tables_dir), _moves(spark, tables_dir),
                           warehouse_root(spark, tables_dir))


def node_moves_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reassignment messages that are not applied to the validated history, with the reason."""
    stays = history.validated_stays(_nodes(spark, tables_dir))
    return moves_ops.node_moves_rejects(stays, _moves(spark, tables_dir))


def region_balance_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region and month end: customers in debt, at zero and in credit."""
    return placement.region_balance_mix(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                        _regions(spark, tables_dir))


def stay_gap_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: gaps between stays, when no node held its data."""
    return history.stay_gap_days(_nodes(spark, tables_dir))


def node_capacity_headroom(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storage each node must hold at each month end against its installed capacity."""
    return planning.node_capacity_headroom(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                           read_table(spark, tables_dir, "node_capacity"))


def overdue_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who have stayed on one node unusually long for their region."""
    return planning.overdue_rotations(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                      _regions(spark, tables_dir))


def node_rebalance_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per node and month, the storage that moves bring onto and take off the node."""
    return rotation.node_rebalance_load(_txns(spark, tables_dir), _nodes(spark, tables_dir))


def stay_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, the share of stays that outlast each length, counting stays still running."""
    return rotation.stay_survival(_nodes(spark, tables_dir), _regions(spark, tables_dir))


def rotation_predictability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how well a customer's next node can be guessed from its last ones."""
    return rotation.rotation_predictability(_nodes(spark, tables_dir))


def rotation_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where to move each overdue customer, or NULL where no other node has room; written as a table."""
    root = warehouse_root(spark, tables_dir)
    late = overdue_rotations(spark, tables_dir).select(
        "customer_id", "region_id", "node_id", floor_at_zero("balance").alias("storage"))
    headroom = publish(spark, node_capacity_headroom(spark, tables_dir), f"{root}/node_headroom")
    rooms = headroom.where(F.col("txn_month") == headroom.agg(F.max("txn_month")).scalar())
    plan = planning.rotation_plan(late, rooms, lambda step: publish(spark, step, f"{root}/rotation_plan_steps"))
    return publish(spark, plan, f"{root}/rotation_plan")


def storage_forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per region, how far forecasts from histories of several lengths would have missed."""
    return forecast.storage_forecast_backtest(_txns(spark, tables_dir), _nodes(spark, tables_dir),
                                              _regions(spark, tables_dir))
