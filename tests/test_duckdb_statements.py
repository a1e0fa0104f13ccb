"""Every report that comes with a DuckDB statement matches it on the small and the odd tables.

The statement of a job is the constant named after it, with ``_SQL``, in any of the library's modules.
"""

from __future__ import annotations

import importlib
import math
import os
import pkgutil

import pytest

import vaultsight
from vaultsight.plans import assignment_jobs, ledger_jobs, month_close, nightly
from vaultsight.streaming import outages, placement, streams

from .conftest import assert_same_rows, canonical_rows, data_root, duck_for

JOB_MODULES = (ledger_jobs, assignment_jobs, nightly, month_close, streams, outages, placement)

#: Reports whose means, shares and products are not rounded; the last bits depend on the order of the sums.
UNROUNDED = ("allocation_experiment", "rotation_predictability", "stay_survival", "storage_forecast_backtest")


def _statements() -> dict[str, tuple]:
    """Job and statement by name."""
    found = {}
    for info in pkgutil.walk_packages(vaultsight.__path__, "vaultsight."):
        if not info.name.startswith("vaultsight.llm"):
            for constant, sql in vars(importlib.import_module(info.name)).items():
                name = constant.removesuffix("_SQL").lower()
                jobs = [getattr(m, name) for m in JOB_MODULES if hasattr(m, name)]
                if constant.endswith("_SQL") and jobs:
                    found[name] = jobs[0], sql
    return found


STATEMENTS = _statements()


def test_statements_are_found():
    assert len(STATEMENTS) >= 78 and set(UNROUNDED) <= set(STATEMENTS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_statement(spark, scratch_checkpoint, folder, name):
    tables = os.path.join(data_root(), folder)
    con, (job, sql) = duck_for(tables), STATEMENTS[name]
    result = job(spark, tables)
    if name not in UNROUNDED:
        assert_same_rows(result, con, sql)
        return
    want = con.execute(sql)
    assert result.columns == [d[0] for d in want.description]
    got, want = canonical_rows(result.collect()), canonical_rows(want.fetchall())
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-14) if isinstance(a, float) else a == b
                   for a, b in zip(g, w)), (g, w)
