"""Small hand-built inputs with known answers, including faulty rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from vaultsight.operators import assignments, history, ledger, placement
from vaultsight.sources import load_table
from vaultsight.streaming import streams

D = dt.date.fromisoformat
OPEN = dt.date(9999, 12, 31)


def _stays(spark):
    # Made-up stay history: repeated node, open sentinel, NULL end, a same-day
    # stay and a region missing from the region table.
    rows = [
        (101, 1, 1, D("2020-01-01"), D("2020-01-11")),
        (101, 1, 1, D("2020-01-12"), D("2020-02-01")),
        (101, 1, 2, D("2020-02-02"), D("2020-03-03")),
        (101, 1, 3, D("2020-03-04"), OPEN),
        (102, 1, 2, D("2020-01-01"), D("2020-02-10")),
        (102, 1, 1, D("2020-02-11"), None),
        (103, 2, 5, D("2020-01-05"), D("2020-01-05")),
        (103, 2, 4, D("2020-01-06"), OPEN),
        (104, 9, 1, D("2020-01-01"), OPEN),
    ]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, "
                                        "start_date date, end_date date")
    regions = spark.createDataFrame([(1, "North"), (2, "South")],
                                    "region_id int, region_name string")
    return nodes, regions


def test_assignment_fixture(spark):
    nodes, regions = _stays(spark)
    assert assignments.node_count(nodes).collect()[0][0] == 5
    assert [tuple(r) for r in assignments.region_node_count(nodes, regions).collect()] == \
        [(1, "North", 6), (2, "South", 2)]
    assert [r[2] for r in assignments.region_customer_count(nodes, regions).collect()] == [2, 1]
    assert [r[2] for r in assignments.region_distinct_nodes(nodes, regions).collect()] == [3, 2]
    assert assignments.avg_reallocation_days(nodes).collect()[0][0] == 20.0
    pct = {r[0]: tuple(r[2:]) for r in
           assignments.reallocation_percentiles(nodes, regions).collect()}
    assert pct == {1: (20, 30, 30), 2: (0, 0, 0)}
    merged = assignments.merged_stays(nodes)
    assert merged.count() == 8
    assert assignments.avg_days_to_new_node(nodes).collect()[0][0] == 25.25


def test_placement_and_overlaps(spark):
    # Made-up stays where a long stay encloses a later short one.
    rows = [(1, 1, 1, D("2020-01-01"), D("2020-01-31")),
            (1, 1, 2, D("2020-01-10"), D("2020-01-12")),
            (1, 1, 3, D("2020-02-05"), None)]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, "
                                        "start_date date, end_date date")
    days = spark.createDataFrame(
        [(1, D(d)) for d in ("2020-01-05", "2020-01-11", "2020-01-20", "2020-02-01",
                             "2020-03-01")] + [(2, D("2020-01-01"))],
        "customer_id bigint, day date")
    got = {(r[0], r[1]): r[3] for r in
           placement.stay_on_day(days, placement.placement_stays(nodes)).collect()}
    assert got == {(1, D("2020-01-05")): 1, (1, D("2020-01-11")): 2, (1, D("2020-01-20")): 1,
                   (1, D("2020-02-01")): None, (1, D("2020-03-01")): 3, (2, D("2020-01-01")): None}
    pairs = [(r.first_node_id, r.second_node_id, r.overlap_days)
             for r in history.overlapping_stays(nodes).collect()]
    assert pairs == [(1, 2, 3)]


def test_load_table_round_trip_through_csv(spark):
    # Made-up ledger rows written as CSV text and read back typed.
    rows = [(41, D("2021-07-09"), "deposit", 77), (41, D("2021-11-30"), "purchase", 5),
            (2, None, None, None)]
    df = spark.createDataFrame(rows, "customer_id bigint, txn_date date, txn_type string, "
                                     "txn_amount bigint")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "ledger")
    df.write.option("header", "true").csv(folder)
    back = load_table(spark, "customer_transactions", folder, "csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    assert back.schema == df.schema


@pytest.mark.parametrize("lines, error", [
    (["7,2021-01-02,deposit,many"], "txn_amount cannot hold many"),
    (["7,2021-13-01,deposit,5"], "txn_date cannot hold 2021-13-01"),
])
def test_load_table_reports_values_it_cannot_hold(spark, tmp_path, lines, error):
    # Deliberately broken ledger lines, made up for the test.
    (tmp_path / "a.csv").write_text("\n".join(["customer_id,txn_date,txn_type,txn_amount", *lines]))
    with pytest.raises(Exception, match=error):
        load_table(spark, "customer_transactions", str(tmp_path), "csv").collect()


def test_load_table_matches_columns_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("txn_amount,txn_type,customer_id,txn_date\n500,deposit,7,2021-01-02")
    assert tuple(load_table(spark, "customer_transactions", str(tmp_path), "csv").first()) == (
        7, D("2021-01-02"), "deposit", 500)
    spark.createDataFrame([(1, "North")], "region int, region_name string").write.parquet(str(tmp_path / "p"))
    with pytest.raises(ValueError, match="no column region_id"):
        load_table(spark, "regions", str(tmp_path / "p"))


def test_stream_with_no_files_yet(spark):
    arriving = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = streams.read_stream(spark, arriving, "customer_transactions")
    out = streams.run_updates(streams.balance_updates(src), state, ["customer_id"])
    assert out.count() == 0
    assert ledger.day_totals(spark.createDataFrame(
        [], "customer_id bigint, txn_date date, txn_type string, txn_amount bigint")).count() == 0


def test_small_groups_use_exact_positions(spark):
    from vaultsight.operators import approximate

    # Made-up stays: one small region with lengths 10, 20, 30, 40, where the
    # position floor(0.8 * 3) = 2 gives 30 (a nearest-rank rule would give 40).
    rows = [(i, 1, 1, D("2020-01-01"), D("2020-01-01") + dt.timedelta(days=d))
            for i, d in enumerate((10, 20, 30, 40))]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, "
                                        "start_date date, end_date date")
    regions = spark.createDataFrame([(1, "North")], "region_id int, region_name string")
    got = approximate.approx_reallocation_percentiles(nodes, regions).collect()
    assert [tuple(r) for r in got] == [(1, "North", 20, 30, 30)]
    exact = assignments.reallocation_percentiles(nodes, regions).collect()
    assert [tuple(r) for r in exact] == [(1, "North", 20, 30, 30)]


def test_stay_gaps(spark):
    # Made-up stays: touching stays form one span, an overlap too, then a
    # three-day gap before an open stay; a faulty stay (end before start) is ignored.
    rows = [(7, 1, 1, D("2020-01-01"), D("2020-01-10")),
            (7, 1, 2, D("2020-01-11"), D("2020-01-20")),
            (7, 1, 3, D("2020-01-15"), D("2020-01-25")),
            (7, 1, 4, D("2020-01-29"), None),
            (7, 1, 5, D("2020-03-01"), D("2020-02-01")),
            (8, 2, 1, D("2020-01-01"), OPEN)]
    nodes = spark.createDataFrame(rows, "customer_id bigint, region_id int, node_id int, "
                                        "start_date date, end_date date")
    got = {r[0]: tuple(r[1:]) for r in history.stay_gap_days(nodes).collect()}
    assert got == {7: (1, 3, D("2020-01-26")), 8: (0, 0, None)}


def test_landing_line_rules(spark):
    import datetime as _dt

    from vaultsight.sources import landing

    # Made-up landing lines, one per rule; the second copy of line 1 is a re-delivery.
    t0 = _dt.datetime(2024, 6, 2, 3, 0, 0)
    t1 = _dt.datetime(2024, 6, 3, 3, 0, 0)
    rows = [
        ("f1", 1, t0, " 0042 ", "2024-06-01", "Deposit ", "100"),
        ("f1", 1, t1, " 0042 ", "2024-06-01", "Deposit ", "100"),
        ("f1", 2, t0, "N/A", "2024-06-01", "deposit", "1"),
        ("f1", 3, t0, "9" * 20, "2024-06-01", "deposit", "1"),
        ("f1", 4, t0, "7", "2024-06-31", "deposit", "1"),
        ("f1", 5, t0, "7", "01.06.2024", "deposit", "1"),
        ("f1", 6, t0, "7", "2024-06-01", "x" * 11, "1"),
        ("f1", 7, t0, "7", "2024-06-01", None, "1"),
        ("f1", 8, t0, "7", "2024-06-01", "fee", "1,000"),
        ("f1", 9, t0, "7", "2024-06-01", "fee", "-5"),
        ("f1", 10, t0, "7", "2024-06-01", "refund", "\t12\t"),
    ]
    lines = spark.createDataFrame(
        rows, "source_file string, line_no bigint, loaded_at timestamp, customer_id string, "
              "txn_date string, txn_type string, txn_amount string")
    accepted = {r.line_no: (r.customer_id, r.txn_date, r.txn_type, r.txn_amount)
                for r in landing.load_ledger_files(lines).collect()}
    assert accepted == {1: (42, D("2024-06-01"), "deposit", 100),
                        10: (7, D("2024-06-01"), "refund", 12)}
    reasons = {r.line_no: r.reason for r in landing.ledger_landing_rejects(lines).collect()}
    assert reasons == {2: "bad_customer_id", 3: "bad_customer_id", 4: "bad_txn_date",
                       5: "bad_txn_date", 6: "bad_txn_type", 7: "bad_txn_type",
                       8: "bad_txn_amount", 9: "bad_txn_amount"}
    audit = {(r.loaded_at, r.lines, r.accepted, r.redelivery)
             for r in landing.landing_file_audit(lines).collect()}
    assert audit == {(t0, 10, 2, False), (t1, 1, 1, True)}


def test_node_move_rules(spark):
    import datetime as _dt

    from vaultsight.operators import moves

    history_rows = [(1, 1, 1, D("2024-05-01"), OPEN), (1, 1, 2, D("2024-03-01"),
                                                       D("2024-04-30"))]
    stays = spark.createDataFrame(history_rows, "customer_id bigint, region_id int, "
                                                "node_id int, start_date date, end_date date")
    t = _dt.datetime(2024, 6, 10, 12, 0, 0)
    # Made-up messages: a re-send, a correction recorded later, a back-dated move,
    # a message without node and a new customer.
    msgs = [(1, 1, 3, D("2024-06-05"), t), (1, 1, 3, D("2024-06-05"), t),
            (1, 1, 4, D("2024-06-05"), t + _dt.timedelta(hours=1)),
            (1, 1, 5, D("2024-06-20"), t),
            (1, 1, 6, D("2024-04-15"), t),
            (1, 1, None, D("2024-06-25"), t),
            (2, 3, 2, D("2024-06-03"), t)]
    node_moves = spark.createDataFrame(msgs, "customer_id bigint, region_id int, node_id int, "
                                             "moved_on date, recorded_at timestamp")
    after = sorted(tuple(r) for r in moves.apply_node_moves(stays, node_moves).collect())
    assert after == [(1, 1, 1, D("2024-05-01"), D("2024-06-04")),
                     (1, 1, 2, D("2024-03-01"), D("2024-04-30")),
                     (1, 1, 4, D("2024-06-05"), D("2024-06-19")),
                     (1, 1, 5, D("2024-06-20"), OPEN),
                     (2, 3, 2, D("2024-06-03"), OPEN)]
    reasons = {(r.node_id, r.reason)
               for r in moves.node_moves_rejects(stays, node_moves).collect()}
    assert reasons == {(3, "superseded"), (6, "not_after_current_start"), (None, "null_node")}
    again = moves.apply_node_moves(moves.apply_node_moves(stays, node_moves), node_moves)
    assert sorted(tuple(r) for r in again.collect()) == after
