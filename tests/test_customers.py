"""Unusual debits and inactivity risk: small made-up ledgers with known answers, and held-out months."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from vaultsight.operators.customers import inactivity_risk, unusual_debits
from vaultsight.plans import ledger_jobs

from .conftest import data_root, duck_for

D = dt.date.fromisoformat
LEDGER = "customer_id bigint, txn_date date, txn_type string, txn_amount bigint"


def _expected(ledger):
    debits = [r for r in ledger if r[1] and r[3] and r[3] > 0 and (r[2] or "").strip().lower() in ("purchase", "withdrawal")]
    for row in debits:
        earlier = sorted(r[3] for r in debits if r[0] == row[0] and 1 <= (row[1] - r[1]).days <= 90)
        if len(earlier) >= 5 and row[3] > 10 * earlier[(len(earlier) - 1) // 2]:
            yield *row, len(earlier), earlier[(len(earlier) - 1) // 2]


def test_unusual_debits_equal_a_plain_search(spark):
    rng = random.Random(4)
    types = ["purchase", "withdrawal", " Purchase\t", "deposit", None]
    ledger = [(rng.randint(1, 4), D("2023-12-01") + dt.timedelta(rng.randint(0, 200)), rng.choice(types),
               rng.choice([None, 0, -5, 2**62, *(int(10 ** rng.uniform(0, 4)) for _ in range(60))]))
              for _ in range(700)]
    ledger += [(9, D("2024-01-01"), "purchase", 7)] * 5 + [(9, D("2024-03-31"), "purchase", 71)] * 2
    ledger += [(9, D("2024-04-01"), "purchase", 900), (9, None, "purchase", 900)]
    got = unusual_debits(spark.createDataFrame(ledger, LEDGER)).collect()
    want = list(_expected(ledger))
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 20
    assert want.count((9, D("2024-03-31"), "purchase", 71, 5, 7)) == 2
    assert unusual_debits(spark.createDataFrame([], LEDGER)).count() == 0


def test_risk_separates_customers_who_stay_inactive(spark):
    """Held out is the latest month; neither counting rows nor the month's own share does as well."""
    tables = os.path.join(data_root(), "sf0.01")
    risks = {(r.customer_id, r.txn_month): r.risk for r in ledger_jobs.inactivity_risk(spark, tables).collect()}
    first, *_ = duck_for(tables).execute(
        "SELECT strftime(max(txn_date), '%Y-%m'), strftime(max(txn_date) + INTERVAL 1 MONTH, '%Y-%m') "
        "FROM customer_transactions").fetchall()
    rows = duck_for(tables).execute(
        "SELECT customer_id, count(*) FILTER (WHERE strftime(txn_date, '%Y-%m') < $1), "
        "count(*) FILTER (WHERE strftime(txn_date, '%Y-%m') = $1) FROM customer_transactions GROUP BY 1",
        [first[0]]).fetchall()
    scored = [(risks[c, first[0]], -earlier, now == 0) for c, earlier, now in rows if earlier]
    assert {m for _, m in risks} == set(first)
    assert sum(m == first[0] for _, m in risks) == len(scored) >= 1000

    def separation(column):
        gone = [s[column] for s in scored if s[2]]
        here = [s[column] for s in scored if not s[2]]
        return sum((g > h) + (g == h) / 2 for g in gone for h in here) / len(gone) / len(here)

    share = sum(s[2] for s in scored) / len(scored)
    assert separation(0) > separation(1) + 0.02
    assert sum((risk - gone) ** 2 for risk, _, gone in scored) / len(scored) < 0.9 * share * (1 - share)


def test_later_rows_do_not_change_the_risk(spark):
    rows = [(c, D(f"2024-{m:02}-10"), "deposit", 1) for c in range(40) for m in range(1, 7) if (c + m) % (c % 5 + 1) == 0]
    risk = lambda ledger: {r.customer_id: r.risk for r in inactivity_risk(
        spark.createDataFrame(ledger, LEDGER)).where("txn_month = '2024-07'").collect()}
    before = risk(rows)
    assert before == pytest.approx(risk(rows + [(1, D("2024-07-02"), None, None), (99, D("2024-07-02"), "x", 1), (2, None, "x", 1)]))
    assert before[0] < before[4] and len(before) == 40


def test_a_ledger_of_one_month_has_no_experience_to_learn_from(spark):
    one = spark.createDataFrame([(1, D("2024-12-05"), "deposit", 1)], LEDGER)
    assert [tuple(r) for r in inactivity_risk(one).collect()] == [(1, "2025-01", pytest.approx(0.5, abs=0.1))]
    assert inactivity_risk(one.limit(0)).count() == 0
