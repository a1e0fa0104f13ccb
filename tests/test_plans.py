"""Physical plans keep the shapes that scale: no all-pairs joins, no Python
evaluation, no window over a whole table, and scans that read only what they need."""

from __future__ import annotations

import os

import pytest

from vaultsight.plans import assignment_jobs, ledger_jobs, nightly

from .conftest import data_root

PLAN_JOBS = [
    ledger_jobs.running_balance, ledger_jobs.running_balance_stats,
    ledger_jobs.monthly_closing_balance, ledger_jobs.balance_growth_share,
    ledger_jobs.month_end_balance, ledger_jobs.daily_balance,
    ledger_jobs.top_storage_customers, ledger_jobs.allocation_trailing_30d,
    ledger_jobs.interest_daily_compound, ledger_jobs.ledger_quality_report,
    assignment_jobs.reallocation_percentiles, assignment_jobs.merged_stays,
    assignment_jobs.transactions_with_node, assignment_jobs.region_month_end_storage,
    assignment_jobs.node_daily_occupancy, assignment_jobs.overlapping_stays,
    assignment_jobs.stay_quality_report, nightly.landing_file_audit,
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", PLAN_JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_unscalable_operators(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for name in FORBIDDEN:
        assert name not in plan
    for line in plan.splitlines():
        if line.strip().lstrip("+-: ").startswith("Window ["):
            # A window's partition keys follow its expression list; none may be empty.
            assert "], [], [" not in line, line


def test_closed_stay_filter_reaches_the_scan(spark):
    df = assignment_jobs.closed_stays(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(end_date), LessThan(end_date,9999-01-01)]" in plan


def test_scans_read_only_needed_columns(spark):
    df = ledger_jobs.txn_type_summary(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "ReadSchema: struct<txn_type:string,txn_amount:bigint>" in plan
    df = assignment_jobs.region_customer_count(spark, os.path.join(data_root(), "sf0.001"))
    assert "ReadSchema: struct<customer_id:bigint,region_id:int>" in _plan(df)
