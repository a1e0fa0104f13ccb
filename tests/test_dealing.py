"""Reports must split their work further as tables grow, and share shuffles between their parts."""

from __future__ import annotations

import os
import re

import pytest

from tests.conftest import data_root
from vaultsight.functions import dealing
from vaultsight.operators import activity, allocation, customers, history, ledger, moves
from vaultsight.sources import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report, table", [
    (activity.customer_month_summary, "customer_transactions"),
    (customers.unusual_debits, "customer_transactions"),
    (history.node_stay_stats, "customer_nodes"),
])
def test_tasks_do_not_grow_with_the_table(spark, monkeypatch, report, table):
    rows = read_table(spark, os.path.join(data_root(), "sf0.001"), table)
    monkeypatch.setattr(dealing, "ROWS_AT_ONCE", 100)
    dealt = re.findall(r"Exchange hashpartitioning\(customer_id.*?, (\d+)\)", _plan(report(rows)))
    assert dealt and min(map(int, dealt)) >= min(rows.count() // 100, 20)


def test_options_share_the_shuffles_of_the_ledgers_day_values(spark, tmp_path):
    txns = read_table(spark, os.path.join(data_root(), "sf0.001"), "customer_transactions")
    ledger.day_values(txns).write.parquet(f"{tmp_path}/values")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(allocation.allocation_comparison(spark.read.parquet(f"{tmp_path}/values")))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    dealt = [line for line in plan.splitlines()
             if "Exchange hashpartitioning(customer_id" in line and "ReusedExchange" not in line]
    assert len(dealt) == 2


def test_moves_are_folded_in_without_joining_all_stays_to_themselves(spark):
    nodes, messages = (read_table(spark, os.path.join(data_root(), "sf0.001"), name)
                       for name in ("customer_nodes", "node_moves"))
    plan = _plan(moves.apply_node_moves(history.validated_stays(nodes), messages))
    # Once for the stays, and once for their start days in each of the two uses of accepted moves.
    assert plan.count("FileScan parquet [customer_id#") and len(re.findall(r"FileScan parquet .*start_date", plan)) <= 3
