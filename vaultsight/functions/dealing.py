"""Dealing rows out to tasks of bounded size, however large their table is."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of a table that one task is meant to hold in memory.
ROWS_AT_ONCE = 500_000


def deal_out(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Bring rows with equal ``keys`` together, in more partitions the more rows there are.

    ``size`` is the number of rows, or an upper bound such as that of their table.
    The session's number of shuffle partitions serves smaller tables; beyond them
    it would let every task's memory grow with the table.
    """
    needed = size // ROWS_AT_ONCE
    if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows.repartition(needed, *keys)
    return rows.repartition(*keys)
