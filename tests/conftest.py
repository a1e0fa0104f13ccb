"""Shared fixtures: one local Spark session and DuckDB views over the test tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("regions", "customer_nodes", "customer_transactions", "ledger_landing", "node_moves",
          "node_capacity")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; it must be given."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("vaultsight-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    if not (session.conf.get("spark.checkpoint.dir", None)
            or session.sparkContext.getCheckpointDir()):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture()
def scratch_checkpoint(spark):
    """A fresh folder for the job tables a test writes."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.conf.set("vaultsight.warehouse.dir", folder)
    yield folder
    spark.conf.unset("vaultsight.warehouse.dir")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    """Timestamps with a zone become naive UTC, as Spark returns them in a UTC session."""
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def canonical_rows(rows) -> list[tuple]:
    rows = [tuple(_plain(v) for v in r) for r in rows]

    def key(v):
        return (v is None, str(type(v)), v if v is not None else 0)
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(key(v) for v in r))


def assert_same_rows(spark_df, con, sql: str) -> None:
    """Spark result equals the DuckDB result, ignoring row order."""
    got = [tuple(r) for r in spark_df.collect()]
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    want = [tuple(r) for r in rel.fetchall()]
    assert spark_df.columns == cols
    got_c, want_c = canonical_rows(got), canonical_rows(want)
    assert len(got_c) == len(want_c)
    for g, w in zip(got_c, want_c):
        assert g == w, (g, w)
