"""Rotation, experiment and capacity reports on small made-up histories with known answers."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from vaultsight.operators import balances, experiment, planning, rotation
from vaultsight.plans.storage import publish
from vaultsight.streaming import outages

D = dt.date.fromisoformat
OPEN = dt.date(9999, 12, 31)
STAYS = "customer_id bigint, region_id int, node_id int, start_date date, end_date date"
LEDGER = "customer_id bigint, txn_date date, txn_type string, txn_amount bigint"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_moves_carry_the_balance_of_the_day_before(spark):
    nodes = spark.createDataFrame([
        (1, 1, 1, D("2024-01-01"), D("2024-01-31")), (1, 1, 1, D("2024-02-01"), D("2024-02-09")),  # no move
        (1, 1, 2, D("2024-02-10"), None), (1, 1, 2, D("2024-02-10"), None),
        (2, 1, 2, D("2024-01-01"), D("2024-02-19")), (2, 9, 2, D("2024-02-20"), OPEN),  # the same number elsewhere
        (3, 1, 1, D("2024-01-01"), D("2024-01-31")), (3, 1, None, D("2024-02-01"), OPEN)], STAYS)
    ledger = spark.createDataFrame([
        (1, D("2024-01-05"), "deposit", 100), (1, D("2024-02-09"), " Purchase", 30), (1, D("2024-02-10"), "deposit", 500),
        (2, D("2024-01-05"), "withdrawal", 7), (1, None, "deposit", 9)], LEDGER)
    assert rows(rotation.node_rebalance_load(ledger, nodes)) == [
        (1, 1, "2024-02", 0, 0, 1, 70), (1, 2, "2024-02", 1, 70, 1, 0), (9, 2, "2024-02", 1, 0, 0, 0)]


def test_running_stays_count_as_long_as_they_have_lasted(spark):
    start = D("2024-01-01")
    stay = lambda c, days: (c, 1, 1, start, start + dt.timedelta(days) if days is not None else None)
    nodes = spark.createDataFrame([stay(1, 5), stay(2, 5), stay(3, 10), stay(4, None), stay(5, 20), stay(6, -3),
                                   (7, 8, 1, start, start), (8, 1, 1, D("2024-01-08"), None)], STAYS)
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    # The history's latest start is 7 days on: customer 4 is at risk for 7 days, customer 8 for 0.
    got = rows(rotation.stay_survival(nodes, regions))
    assert [r[2:5] for r in got] == [(5, 5, 2), (10, 2, 1), (20, 1, 1)]
    assert [r[5] for r in got] == pytest.approx([0.6, 0.3, 0.0])


def test_a_cycle_is_fully_predictable_and_a_fair_draw_is_not(spark, monkeypatch):
    monkeypatch.setattr(rotation, "STAYS_AT_ONCE", 5)  # a customer's stays span several windows
    day = lambda k: D("2020-01-01") + dt.timedelta(k)
    cycle = [(1, 1, k % 4, day(k), day(k)) for k in range(41)]
    # Every pair of nodes follows each other equally often.
    pairs = [n for a in range(4) for b in range(4) for n in (a, b)]
    draw = [(10 + k // 2, 2, n, day(k % 2), day(k % 2)) for k, n in enumerate(pairs)]
    got = {r[:2]: r[2:] for r in rows(rotation.rotation_predictability(spark.createDataFrame(cycle + draw, STAYS)))}
    assert [got[1, k][0] for k in range(4)] == [41, 40, 39, 38]
    assert all(got[1, k][2:] == pytest.approx((0.0, 1.0)) for k in (1, 2, 3))
    assert got[2, 0] == pytest.approx((32, 4, 2.0, 0.25)) and got[2, 1] == pytest.approx((16, 4, 2.0, 0.25))
    assert (2, 2) not in got


def test_experiment_equals_a_day_by_day_computation(spark):
    rng = random.Random(2)
    ledger = [(c, D("2024-01-20") + dt.timedelta(rng.randrange(100)), rng.choice(["deposit", "purchase"]), rng.randrange(1000))
              for c in range(-2, 10) for _ in range(rng.randrange(1, 15))] + [(3, None, "deposit", 5), (4, D("2024-02-01"), "fee", None)]
    txns = spark.createDataFrame(ledger, LEDGER)
    daily = {(r.customer_id, r.day): r.balance for r in balances.daily_balance(txns).collect()}
    totals, members = {}, {}
    for (c, day), balance in daily.items():
        before = lambda n: daily.get((c, day - dt.timedelta(n)), 0)
        option, need = [("previous_month_end", before(day.day)), ("trailing_30d", sum(before(n) for n in range(1, 31)) / 30),
                        ("realtime", balance)][c % 3]
        key = day.strftime("%Y-%m"), option
        totals.setdefault(key, {}).setdefault(day, []).append(max(need, 0))
        members.setdefault(key, set()).add(c)
    want = sorted((*k, len(members[k]), max(map(sum, days.values())), sum(map(sum, days.values())) / sum(map(len, days.values())))
                  for k, days in totals.items())
    got = rows(experiment.allocation_experiment(txns))
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in want]


def test_outages_of_one_customer(spark):
    ledger = [(1, D("2024-01-01"), "deposit", 5), (1, D("2024-01-03"), "purchase", 5), (1, D("2024-01-05"), "purchase", 2),
              (1, D("2024-01-08"), "deposit", 9), (1, D("2024-01-20"), "purchase", 50), (2, D("2024-01-02"), "deposit", 1)]
    assert [tuple(r) for r in outages.storage_outages(spark.createDataFrame(ledger, LEDGER)).sort("first_day").collect()] == [
        (1, D("2024-01-03"), D("2024-01-07"), 5, -2), (1, D("2024-01-20"), None, None, -43)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_plan_overfills_no_node_and_leaves_nobody_who_fits(spark, scratch_checkpoint, seed):
    rng = random.Random(seed)
    late = [(c, rng.choice([1, 1, 2, 3]), rng.randrange(1, 5), rng.choice([0, 0, 10, rng.randrange(1, 400), rng.randrange(1, 9000)]))
            for c in range(400)]
    rooms = [(1, 1, 9000), (1, 2, 5), (1, 3, 20_000), (1, 4, -7), (2, 2, 300_000), (2, 4, 0), (4, 1, 100)]
    frame = spark.createDataFrame(late, "customer_id bigint, region_id int, node_id int, storage bigint")
    plan = planning.rotation_plan(frame, spark.createDataFrame(rooms, "region_id int, node_id int, free_storage bigint"),
                                  lambda step: publish(spark, step, f"{scratch_checkpoint}/steps"))
    got = plan.collect()
    assert sorted(tuple(r)[:4] for r in got) == sorted(late)
    left = {(r, n): free for r, n, free in rooms if free > 0}
    for r in got:
        if r.new_node_id is not None:
            assert r.new_node_id != r.node_id
            left[r.region_id, r.new_node_id] -= r.storage
    assert min(left.values()) >= 0
    for r in got:
        if r.new_node_id is None:
            assert all(room < r.storage for (region, node), room in left.items() if region == r.region_id and node != r.node_id)
    assert sum(r.new_node_id is not None for r in got) > 100


def test_late_postings_restate_closed_months(spark):
    frame = lambda rows: spark.createDataFrame(rows, "customer_id bigint, txn_month string, closing_balance bigint")
    before = frame([(1, "2024-01", 10), (1, "2024-02", -5), (2, "2024-02", 7)])
    after = frame([(1, "2024-01", 10), (1, "2024-02", 3), (1, "2024-03", 3), (2, "2024-02", 7), (2, "2024-03", 7), (3, "2024-02", -4)])
    lines = spark.createDataFrame([(1, D("2024-02-03"), "deposit", 8), (3, D("2024-02-04"), "purchase", 4), (3, D("2024-03-01"), "fee", 4)], LEDGER)
    assert rows(balances.month_restatement(before, after, lines)) == [
        ("2024-01", 0, 0, 10, 10, 10, 10), ("2024-02", 2, 2, 2, 6, 7, 10)]
