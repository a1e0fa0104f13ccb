"""Reports that deal their rows out by customer once must not do it again for each step."""

from __future__ import annotations

import os

import pytest

from tests.conftest import data_root
from vaultsight.plans import assignment_jobs

#: The most shuffles by key that each report may plan.
SHUFFLES = {
    "node_month_end_storage": 4,
    "overdue_rotations": 5,
    "stay_quality_report": 1,
    "node_rebalance_load": 4,
    "node_capacity_headroom": 5,
    "region_balance_mix": 4,
    "region_month_end_storage": 4,
    "storage_forecast_backtest": 5,
    "region_storage_forecast": 5,
    "transactions_with_node": 2,
    "region_monthly_net_flow": 4,
}


@pytest.mark.parametrize("name", SHUFFLES)
def test_reports_shuffle_their_rows_no_more_than_needed(spark, name):
    report = getattr(assignment_jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= SHUFFLES[name]
