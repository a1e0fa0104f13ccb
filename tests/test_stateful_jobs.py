"""Jobs with state: restarts, re-runs and re-deliveries never change the result."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from vaultsight.operators import balances, placement
from vaultsight.plans import assignment_jobs, month_close, nightly
from vaultsight.plans.storage import committed_children, latest_snapshot, warehouse_root
from vaultsight.sources import landing, read_table
from vaultsight.sources.tables import SCHEMAS
from vaultsight.streaming import streams, updates
from vaultsight.streaming.outages import STORAGE_OUTAGE_STREAM_SQL, follow_outages
from vaultsight.streaming.placement import TRANSACTION_PLACEMENT_STREAM_SQL, place_arriving_lines

from .conftest import assert_same_rows, data_root, duck_for


def _split_files(source: str, folder: str, parts: int, order_col: str | None = None) -> list[str]:
    """Write a table as several Parquet files, rows shuffled; returns the file paths."""
    table = pq.read_table(source)
    if order_col is None:
        idx = pa.array(sorted(range(table.num_rows), key=lambda i: (i * 7919) % table.num_rows))
        table = table.take(idx)
    else:
        table = table.sort_by([(order_col, "descending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df):
    return sorted((tuple(r) for r in df.collect()),
                  key=lambda r: tuple((v is None, str(v)) for v in r))


def test_allocation_stream_survives_restart(spark):
    tables = os.path.join(data_root(), "sf0.001")
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arriving = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = _split_files(os.path.join(tables, "customer_transactions.parquet"), staging, 4)
    for path in files[:2]:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
    src = streams.read_stream(spark, arriving, "customer_transactions", files_per_batch=1)
    streams.run_updates(streams.balance_updates(src), state, ["customer_id"])
    for path in files[2:]:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
    src = streams.read_stream(spark, arriving, "customer_transactions", files_per_batch=1)
    got = streams.run_updates(streams.balance_updates(src), state, ["customer_id"])
    txns = read_table(spark, tables, "customer_transactions")
    want = placement.customer_balance_profile(txns, read_table(spark, tables, "customer_nodes"))
    assert _rows(got) == _rows(want.select("customer_id", "balance", "required_data"))


def test_landing_stream_counts_each_line_once(spark):
    tables = os.path.join(data_root(), "odd")
    arriving = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Later deliveries arrive first, in several micro-batches.
    _split_files(os.path.join(tables, "ledger_landing.parquet"), arriving, 5, "loaded_at")
    lines = streams.read_stream(spark, arriving, "ledger_landing", files_per_batch=2)
    got = streams.landing_balances(streams.run_landing_lines(lines, state))
    accepted = landing.load_ledger_files(read_table(spark, tables, "ledger_landing"))
    amount = F.col("txn_amount")
    want = (accepted.groupBy("customer_id")
            .agg(F.sum(F.when(F.col("txn_type").isin("purchase", "withdrawal"), -amount)
                       .otherwise(amount)).alias("b")))
    assert _rows(got.select("customer_id", "balance_change")) == _rows(want)
    rejects = spark.read.parquet(f"{state}/rejects").select("source_file", "line_no").distinct()
    assert rejects.count() == landing.ledger_landing_rejects(
        read_table(spark, tables, "ledger_landing")).count()


def test_old_batches_are_compacted(spark, monkeypatch):
    monkeypatch.setattr(updates, "COMPACT_AFTER", 2)
    tables = os.path.join(data_root(), "sf0.001")
    arriving, staging, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    files = _split_files(os.path.join(tables, "customer_transactions.parquet"), staging, 5)
    read = []
    for path in files:
        os.link(path, os.path.join(arriving, os.path.basename(path)))
        src = streams.read_stream(spark, arriving, "customer_transactions", files_per_batch=1)
        got = streams.run_updates(streams.balance_updates(src), state, ["customer_id"])
        read.append(len({os.path.dirname(f) for f in got.inputFiles()}))
    want = placement.customer_balance_profile(read_table(spark, tables, "customer_transactions"),
                                              read_table(spark, tables, "customer_nodes"))
    assert _rows(got) == _rows(want.select("customer_id", "balance", "required_data"))
    assert max(read) == 2  # a base and the batch after it


def test_a_late_earlier_copy_leaves_the_quarantine(spark):
    # Made-up deliveries: the first copy of a line to arrive is damaged, an earlier one is not.
    schema = SCHEMAS["ledger_landing"]
    arriving, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    found = []
    for day, amount in ((2, "NaN"), (1, "12")):
        line = ("f", 1, dt.datetime(2024, 6, day), "7", "2024-06-01", "deposit", amount)
        spark.createDataFrame([line], schema).coalesce(1).write.mode("append").parquet(arriving)
        checked = streams.run_landing_lines(streams.read_stream(spark, arriving, "ledger_landing"), state)
        found.append((_rows(streams.landing_balances(checked)),
                      spark.read.parquet(latest_snapshot(spark, f"{state}/rejects")).count()))
    assert found == [([], 1), ([(7, 12, 12)], 0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_merge_is_idempotent(spark, scratch_checkpoint, folder):
    tables = os.path.join(data_root(), folder)
    first = _rows(nightly.merge_ledger_increment(spark, tables))
    root = warehouse_root(spark, tables)
    # A write that stopped before its commit is never read.
    partial = f"{root}/ledger_increment/batch=00000000T000000000000-stopped"
    os.makedirs(partial)
    pq.write_table(pa.table({"source_file": ["x"], "line_no": [1]}),
                   os.path.join(partial, "part-0.parquet"))
    second = _rows(nightly.merge_ledger_increment(spark, tables))
    assert first == second
    assert len(nightly.committed_batches(spark, root)) == 1


def test_month_end_refresh_incremental_equals_full(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    root = warehouse_root(spark, tables)
    history = read_table(spark, tables, "customer_transactions")
    nightly.refresh_month_end(spark, history, root)          # history only
    merged = nightly.apply_ledger_increment(
        spark, history, read_table(spark, tables, "ledger_landing"), root)
    refreshed = nightly.refresh_month_end(spark, history, root)
    assert _rows(refreshed) == _rows(balances.month_end_balance(merged))
    patches = committed_children(spark, f"{root}/month_end")
    again = nightly.refresh_month_end(spark, history, root)
    assert committed_children(spark, f"{root}/month_end") == patches
    assert _rows(again) == _rows(refreshed)


def test_node_moves_apply_once(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    first = _rows(assignment_jobs.merge_node_moves(spark, tables))
    root = warehouse_root(spark, tables)
    versions = committed_children(spark, f"{root}/stay_history")
    second = _rows(assignment_jobs.merge_node_moves(spark, tables))
    assert first == second
    assert committed_children(spark, f"{root}/stay_history") == versions


def test_month_end_refresh_over_two_nights(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    root = warehouse_root(spark, tables)
    history = read_table(spark, tables, "customer_transactions")
    lines = read_table(spark, tables, "ledger_landing")
    cut = lines.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY unix_seconds(loaded_at))")
                    ).first()[0]
    first_night = lines.where(F.unix_seconds("loaded_at") <= cut)
    nightly.apply_ledger_increment(spark, history, first_night, root)
    first = nightly.refresh_month_end(spark, history, root)
    merged_first = nightly.merged_ledger(spark, history, root)
    assert _rows(first) == _rows(balances.month_end_balance(merged_first))
    merged = nightly.apply_ledger_increment(spark, history, lines, root)
    second = nightly.refresh_month_end(spark, history, root)
    assert _rows(second) == _rows(balances.month_end_balance(merged))


def test_nightly_options_from_summaries_match_the_merged_ledger(spark, scratch_checkpoint):
    from vaultsight.operators import allocation

    tables = os.path.join(data_root(), "odd")
    root = warehouse_root(spark, tables)
    first = {(r[0], r[1]): r[2] for r in nightly.nightly_ledger_run(spark, tables).collect()}
    merged = nightly.merged_ledger(spark, read_table(spark, tables, "customer_transactions"), root)
    want = {(r[0], r[1]): r[2] for r in allocation.allocation_comparison(merged).collect()}
    assert set(first) == set(want)
    for key, value in want.items():
        got = first[key]
        assert (got is None and value is None) or abs(got - value) <= 0.011, key
    again = {(r[0], r[1]): r[2] for r in nightly.nightly_ledger_run(spark, tables).collect()}
    assert again == first


def test_compaction_keeps_the_tables(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    root = warehouse_root(spark, tables)
    history = read_table(spark, tables, "customer_transactions")
    lines = read_table(spark, tables, "ledger_landing")
    nightly.refresh_month_end(spark, history, root)
    early = lines.where(F.col("loaded_at") < F.lit("2024-06-15 00:00:00").cast("timestamp"))
    nightly.apply_ledger_increment(spark, history, early, root)
    nightly.refresh_month_end(spark, history, root)
    before = _rows(nightly.current_month_end(spark, root))
    nightly.compact_month_end(spark, root)
    assert _rows(nightly.current_month_end(spark, root)) == before
    merged = nightly.apply_ledger_increment(spark, history, lines, root)
    after = nightly.refresh_month_end(spark, history, root)
    assert _rows(after) == _rows(balances.month_end_balance(merged))
    stays = _rows(assignment_jobs.merge_node_moves(spark, tables))
    assignment_jobs.compact_stay_history(spark, tables)
    assert _rows(assignment_jobs.newest_per_customer(spark, f"{root}/stay_history")) == stays


def test_node_moves_do_not_depend_on_their_runs(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    nodes, moves = (read_table(spark, tables, t) for t in ("customer_nodes", "node_moves"))
    part = F.pmod(F.xxhash64("moved_on", "recorded_at"), F.lit(2))
    for run in (0, 1):  # corrections and earlier days arrive in either run
        got = assignment_jobs.fold_node_moves(spark, nodes, moves.where(part == run), scratch_checkpoint)
    stays = assignment_jobs.history.validated_stays(nodes)
    assert _rows(got) == _rows(assignment_jobs.moves_ops.apply_node_moves(stays, moves))
    rejects = assignment_jobs.newest_per_customer(spark, f"{scratch_checkpoint}/node_moves_rejects")
    assert _rows(rejects) == _rows(assignment_jobs.moves_ops.node_moves_rejects(stays, moves))


def _bank(folder, ledger_rows):
    """A made-up ledger and one landed line, written as tables."""
    pq.write_table(pa.table({
        "customer_id": pa.array([r[0] for r in ledger_rows], pa.int64()),
        "txn_date": pa.array([dt.date(2024, r[1], 5) for r in ledger_rows]),
        "txn_type": [r[2] for r in ledger_rows],
        "txn_amount": pa.array([r[3] for r in ledger_rows], pa.int64())}),
        os.path.join(folder, "customer_transactions.parquet"))
    pq.write_table(pa.table({
        "source_file": ["a"], "line_no": pa.array([1], pa.int64()), "customer_id": ["1"],
        "txn_date": ["2024-02-03"], "txn_type": ["deposit"], "txn_amount": ["7"],
        "loaded_at": pa.array([dt.datetime(2024, 2, 4)], pa.timestamp("us", tz="UTC"))}),
        os.path.join(folder, "ledger_landing.parquet"))


def test_nightly_tables_follow_the_ledger_and_late_batches(spark, scratch_checkpoint):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _bank(tables, [(1, 1, "deposit", 100)])
    root = warehouse_root(spark, tables)
    nightly.nightly_ledger_run(spark, tables)
    assert _rows(nightly.current_month_end(spark, root)) == [(1, "2024-01", 100), (1, "2024-02", 107)]
    _bank(tables, [(1, 1, "deposit", 100), (2, 2, "purchase", 30)])
    options = _rows(nightly.nightly_ledger_run(spark, tables))
    assert _rows(nightly.current_month_end(spark, root)) == [
        (1, "2024-01", 100), (1, "2024-02", 107), (2, "2024-02", -30)]
    history = read_table(spark, tables, "customer_transactions")
    merged = nightly.merged_ledger(spark, history, root)
    assert options == _rows(nightly.allocation.allocation_comparison(merged))
    # A batch whose name sorts before the one applied already.
    batch = spark.createDataFrame([("b", 1, 2, dt.date(2024, 2, 9), "deposit", 50)],
                                  nightly.read_increment(spark, root).schema)
    batch.write.parquet(f"{root}/ledger_increment/batch=0000000000-late")
    assert _rows(nightly.refresh_month_end(spark, history, root))[-1] == (2, "2024-02", 20)


@pytest.mark.parametrize("step", ["append_accepted_lines", "refresh_month_end", "ledger_summaries"])
def test_stopped_night_resumes(spark, scratch_checkpoint, monkeypatch, step):
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _bank(tables, [(1, 1, "deposit", 100), (2, 2, "purchase", 30)])

    def stop(*_):
        raise RuntimeError("stopped")
    with monkeypatch.context() as patched:
        patched.setattr(nightly, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_ledger_run(spark, tables)
    # The landing lines are loaded already and not parsed again.
    monkeypatch.setattr(nightly, "_accept_lines", stop)
    got = _rows(nightly.nightly_ledger_run(spark, tables))
    merged = nightly.merged_ledger(spark, read_table(spark, tables, "customer_transactions"),
                                   warehouse_root(spark, tables))
    assert got == _rows(nightly.allocation.allocation_comparison(merged))


def test_placed_lines_follow_moves_in_any_order(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    nodes = read_table(spark, tables, "customer_nodes")
    folders = {name: tempfile.mkdtemp(prefix="run-", dir="/tmp") for name in ("ledger_landing", "node_moves")}
    staging = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {}
    for name, order in (("ledger_landing", "loaded_at"), ("node_moves", "recorded_at")):
        os.makedirs(os.path.join(staging, name))
        files[name] = _split_files(os.path.join(tables, f"{name}.parquet"), os.path.join(staging, name), 4, order)
    for arriving in ({"ledger_landing": [0, 1, 2]}, {"node_moves": [0, 1], "ledger_landing": [3]}, {"node_moves": [2, 3]}):
        for name, parts in arriving.items():
            for part in parts:
                os.link(files[name][part], os.path.join(folders[name], os.path.basename(files[name][part])))
        lines, moves = (streams.read_stream(spark, folders[name], name, files_per_batch=2) for name in folders)
        got = place_arriving_lines(lines, moves, nodes, f"{scratch_checkpoint}/placed")
    con = duck_for(tables)
    assert_same_rows(got, con, TRANSACTION_PLACEMENT_STREAM_SQL)


def test_arriving_lines_are_read_twice_at_most(spark, scratch_checkpoint):
    tables = os.path.join(data_root(), "odd")
    lines, moves = (streams.read_stream(spark, os.path.join(tables, f"{name}.parquet"), name)
                    for name in ("ledger_landing", "node_moves"))
    reads = spark.sparkContext.accumulator(0)

    def counted(number):
        reads.add(1)
        return number
    lines = lines.withColumn("line_no", F.udf(counted, "long").asNondeterministic()("line_no"))
    place_arriving_lines(lines, moves, read_table(spark, tables, "customer_nodes"), f"{scratch_checkpoint}/placed")
    # Once to pick out the moves that arrive with them, and once for the lines themselves.
    assert 0 < reads.value <= 2 * read_table(spark, tables, "ledger_landing").count()


def test_late_rows_correct_reported_outages(spark, monkeypatch):
    monkeypatch.setattr(updates, "COMPACT_AFTER", 2)
    tables = os.path.join(data_root(), "odd")
    arriving, staging, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    for path in _split_files(os.path.join(tables, "customer_transactions.parquet"), staging, 3):
        os.link(path, os.path.join(arriving, os.path.basename(path)))
        got = follow_outages(streams.read_stream(spark, arriving, "customer_transactions", files_per_batch=1), state)
    assert_same_rows(got, duck_for(tables), STORAGE_OUTAGE_STREAM_SQL)


def test_outages_add_a_repeated_batch_once_and_keep_no_days_in_memory(spark):
    # Made-up flows; the batch comes again, as after a stop before its checkpoint.
    flows = spark.createDataFrame([(1, 5), (1, 7), (2, 3)], "customer_id bigint, flow bigint")
    table = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/days"
    for batch_id in (0, 0, 1):
        updates.add_batch(flows, table, batch_id)
    total = updates.summed_rows(updates.read_updates(spark, table, flows.schema), ["customer_id"])
    assert sorted(tuple(r) for r in total.collect()) == [(1, 24), (2, 6)]
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ledger = os.path.join(data_root(), "odd", "customer_transactions.parquet")
    follow_outages(streams.read_stream(spark, ledger, "customer_transactions"), state)
    assert not os.path.exists(f"{state}/checkpoint/state")


def test_month_close_resumes_and_takes_up_what_arrives_later(spark, scratch_checkpoint, monkeypatch):
    source = os.path.join(data_root(), "sf0.001")
    tables = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("customer_transactions", "customer_nodes", "node_capacity"):
        shutil.copyfile(os.path.join(source, f"{name}.parquet"), os.path.join(tables, f"{name}.parquet"))
    for name, order in (("ledger_landing", "loaded_at"), ("node_moves", "moved_on")):
        os.makedirs(os.path.join(tables, f"{name}.parquet"))
        os.makedirs(os.path.join(tables, "later", name))
        parts = _split_files(os.path.join(source, f"{name}.parquet"), os.path.join(tables, "later", name), 2, order)
        # Files come in the order of loading, moves in any order.
        for path in reversed(parts):
            os.link(path, os.path.join(tables, f"{name}.parquet", os.path.basename(path)))
            if path == parts[-1]:
                break
    # The run stops before its last step, then goes on without repeating the others.
    with monkeypatch.context() as broken:
        broken.setattr(month_close.planning, "node_capacity_headroom", lambda *tables: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            month_close.month_close_run(spark, tables)
    root = warehouse_root(spark, tables)
    steps = [f"{root}/{name}" for name in ("ledger_landing_accepted", "ledger_increment", "assignment_history", "stay_history")]
    before = [committed_children(spark, step) for step in steps]
    assert all(before)
    month_close.month_close_run(spark, tables)
    assert [committed_children(spark, step) for step in steps] == before
    for name in ("ledger_landing", "node_moves"):
        os.link(os.path.join(tables, "later", name, "part-000.parquet"), os.path.join(tables, f"{name}.parquet", "part-000.parquet"))
    spark.catalog.clearCache()
    assert_same_rows(month_close.month_close_run(spark, tables), duck_for(source), month_close.MONTH_CLOSE_RUN_SQL)
