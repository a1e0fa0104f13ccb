"""Reports without a single DuckDB statement, checked against brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from vaultsight.operators import allocation, approximate, balances, forecast, ledger
from vaultsight.plans import assignment_jobs, ledger_jobs

from .conftest import data_root, duck_for


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_percentiles_within_rank_bound(spark, folder):
    tables = os.path.join(data_root(), folder)
    con = duck_for(tables)
    got = _rows(assignment_jobs.approx_reallocation_percentiles(spark, tables))
    sorted_days = defaultdict(list)
    for region, days in con.execute(
            "SELECT region_id, end_date - start_date FROM customer_nodes JOIN regions "
            "USING (region_id) WHERE end_date < DATE '9999-01-01'").fetchall():
        sorted_days[region].append(days)
    assert {r["region_id"] for r in got} == set(sorted_days)
    for r in got:
        values = sorted(sorted_days[r["region_id"]])
        n = len(values)
        for name, p in (("Median", 0.5), ("_80thPercentile", 0.8), ("_95thPercentile", 0.95)):
            k = math.floor(p * (n - 1) + 1e-9)
            ok = [j for j in range(n) if abs(j - k) <= 0.01 * n and values[j] == r[name]]
            assert ok, (r, name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_active_customers_within_two_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    con = duck_for(tables)
    exact = dict(con.execute(
        "SELECT strftime(txn_date, '%Y-%m'), count(DISTINCT customer_id) "
        "FROM customer_transactions WHERE txn_date IS NOT NULL GROUP BY 1").fetchall())
    got = {r["txn_month"]: r["active_customers"]
           for r in _rows(ledger_jobs.approx_monthly_active_customers(spark, tables))}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.02 * n


def test_approx_balance_quantiles_within_rank_bound(spark):
    tables = os.path.join(data_root(), "sf0.001")
    meb = _rows(ledger_jobs.month_end_balance(spark, tables))
    by_month = defaultdict(list)
    for r in meb:
        by_month[r["txn_month"]].append(r["closing_balance"])
    got = _rows(ledger_jobs.approx_balance_quantiles(spark, tables))
    assert {r["txn_month"] for r in got} == set(by_month)
    for r in got:
        values = sorted(by_month[r["txn_month"]])
        n = len(values)
        assert r["customers"] == n
        for name, p in (("p10", 0.1), ("p50", 0.5), ("p90", 0.9)):
            k = math.floor(p * (n - 1) + 1e-9)
            assert any(abs(j - k) <= 0.01 * n and values[j] == r[name] for j in range(n))


def _daily_balances(spark, tables):
    daily = defaultdict(dict)
    for r in _rows(ledger_jobs.daily_balance(spark, tables)):
        daily[r["customer_id"]][r["day"]] = r["balance"]
    return daily


def test_compound_interest_matches_day_by_day_recurrence(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rate = 0.06 / 365
    per_month = defaultdict(float)
    for days in _daily_balances(spark, tables).values():
        accrued = 0.0
        for day in sorted(days):
            step = rate * (max(days[day], 0) + accrued)
            accrued += step
            per_month[day.strftime("%Y-%m")] += step
    got = {r["txn_month"]: r["data_required_per_month"]
           for r in _rows(ledger_jobs.interest_daily_compound(spark, tables))}
    simple = {r["txn_month"]: r["data_required_per_month"]
              for r in _rows(ledger_jobs.interest_daily_simple(spark, tables))}
    assert set(got) == set(per_month)
    for month, value in per_month.items():
        assert abs(got[month] - value) <= 0.006
        assert got[month] >= simple[month] - 0.01


def test_customer_forecast_is_no_worse_than_the_last_balance(spark):
    tables = os.path.join(data_root(), "sf0.01")
    txns = spark.read.parquet(f"{tables}/customer_transactions.parquet")
    for month in ("2024-02", "2024-05"):
        before = txns.where(txns.txn_date < dt.date.fromisoformat(f"{month}-01"))
        forecast_rows = {r["customer_id"]: r for r in _rows(forecast.customer_balance_forecast(before))}
        last = {r["customer_id"]: r["closing_balance"] for r in
                sorted(_rows(balances.month_end_balance(before)), key=lambda r: r["txn_month"])}
        truth = {r["customer_id"]: r["closing_balance"] for r in _rows(balances.month_end_balance(txns))
                 if r["txn_month"] == month and r["customer_id"] in last}
        assert {r["next_month"] for r in forecast_rows.values()} == {month}
        errors = [[abs(f(c) - y) for c, y in truth.items()]
                  for f in (lambda c: forecast_rows[c]["forecast_balance"], last.get)]
        assert np.median(errors[0]) <= np.median(errors[1]), (month, [np.median(e) for e in errors])


def test_approximate_quantiles_for_groups_of_every_size(spark):
    halves = (("p10", Fraction(1, 10)), ("p50", Fraction(1, 2)), ("p95", Fraction(19, 20)))
    sizes = (1, 2, 99, 199, 200, 5000)
    values = spark.createDataFrame([(n, (7 * k) % n) for n in sizes for k in range(n) if n % 7], "n_rows int, v long")
    for r in approximate.approx_quantiles(values, "n_rows", "v", halves).collect():
        assert r["n"] == r["n_rows"]
        for name, p in halves:  # the values are 0 .. n-1, so each is its own position
            assert abs(r[name] - math.floor(p * (r["n"] - 1))) <= 0.01 * r["n"], r


def test_products_beyond_64_bits(spark):
    # Made-up day totals of one account: five billion rows at a balance of five billion.
    many = 5_000_000_000
    days = spark.createDataFrame([(1, dt.date(2024, 1, 1), many, many)],
                                 f"customer_id long, txn_date date, n_rows long, {ledger.DAY_FLOW} long")
    assert ledger.running_balance_stats(days).first()["average_running_balance"] == float(many)
    interest = allocation.allocation_interest(days).first()["data_required_per_month"]
    assert interest == pytest.approx(many * many * 6 / 36500)


def test_daily_balance_agrees_with_month_ends(spark):
    tables = os.path.join(data_root(), "odd")
    daily = _daily_balances(spark, tables)
    for r in _rows(ledger_jobs.month_end_balance(spark, tables)):
        y, m = map(int, r["txn_month"].split("-"))
        last = (dt.date(y + m // 12, m % 12 + 1, 1) - dt.timedelta(days=1))
        assert daily[r["customer_id"]][last] == r["closing_balance"]


def test_comparison_holds_every_option(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "sf0.001")
    table = _rows(ledger_jobs.allocation_comparison(spark, tables))
    by_option = defaultdict(dict)
    for r in table:
        by_option[r["option"]][r["txn_month"]] = r["data_needed"]
    assert set(by_option) == {name for name, _ in allocation.OPTIONS}
    realtime = {r["txn_month"]: r["data_needed_per_month"]
                for r in _rows(ledger_jobs.allocation_realtime(spark, tables))}
    assert by_option["realtime"] == {k: float(v) for k, v in realtime.items()}


def test_small_handmade_ledger(spark):
    # Made-up ledger exercising equal amounts, idle months, same-day ties,
    # a negative base, exactly 5% growth, a leap day and an unknown type.
    rows = [
        (101, "2020-01-05", "deposit", 100), (101, "2020-01-20", "deposit", 100),
        (101, "2020-03-10", "purchase", 30), (101, "2020-03-10", "withdrawal", 30),
        (102, "2020-01-10", "withdrawal", 100), (102, "2020-02-10", "purchase", 50),
        (103, "2020-01-15", "deposit", 200), (103, "2020-02-01", "deposit", 6),
        (103, "2020-02-02", "deposit", 9), (103, "2020-02-03", "purchase", 5),
        (103, "2020-03-01", "withdrawal", 10),
        (104, "2020-01-31", "deposit", 0), (104, "2020-02-29", "deposit", 40),
    ]
    txns = spark.createDataFrame(
        [(c, dt.date.fromisoformat(d), t, a) for c, d, t, a in rows],
        "customer_id bigint, txn_date date, txn_type string, txn_amount bigint")
    realtime = {r[0]: r[1] for r in allocation.allocation_realtime(txns).collect()}
    assert realtime == {"2020-01": 500, "2020-02": 671, "2020-03": 480}
    trailing = {r[0]: r[1] for r in allocation.allocation_trailing_30d(txns).collect()}
    assert trailing == {"2020-01": 0.0, "2020-02": 243.33, "2020-03": 411.03}
    simple = {r[0]: r[1] for r in allocation.interest_daily_simple(txns).collect()}
    assert simple == {"2020-01": 1.2, "2020-02": 1.96, "2020-03": 2.03}
    compound = {r[0]: r[1] for r in allocation.interest_daily_compound(txns).collect()}
    assert compound == {"2020-01": 1.2, "2020-02": 1.97, "2020-03": 2.05}
    month_end = {r[0]: r[1] for r in allocation.allocation_month_end(txns).collect()}
    assert month_end == {"2020-01": 0, "2020-02": 400, "2020-03": 450}
    strict = balances.balance_growth_share_strict(txns).collect()[0][0]
    assert strict == 0.0
    fc = {r["customer_id"]: r for r in _rows(forecast.customer_balance_forecast(txns))}
    assert fc[104]["forecast_balance"] == pytest.approx(40 + fc[104]["slope"])
