"""Lookup tables of 64-bit keys, kept as sorted arrays and memory-mapped by workers.

Some statistics of a corpus grow with it, so they are never broadcast. Spark
groups them into shards by ranges of the key; each shard is written as sorted
arrays to the shared folder in ``spark.checkpoint.dir``, which must be mounted
on every worker. A worker maps the files and reads only the pages it looks up,
in key order. Shard files are written under another name and then renamed, so
a repeated or speculative task leaves the same complete file.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import IO
from urllib.parse import unquote, urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.plans.storage import checkpoint_root

#: Tables of numbers with up to so many rows are broadcast.
BROADCAST_ROWS = 1_000_000


def new_job_folder(spark: SparkSession, name: str) -> str:
    """Location of a new folder for one run's tables, shared by all workers."""
    return f"{checkpoint_root(spark)}/vaultsight-{name}/{uuid.uuid4().hex}"


def mounted_path(location: str) -> str:
    """File path of a shared folder that every worker has mounted."""
    parts = urlparse(location)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"{location}: spark.checkpoint.dir must be a folder mounted on all workers")
    return unquote(parts.path)


def shard_count(spark: SparkSession) -> int:
    """Shards grow with the data as the cluster's shuffle partitions do."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stored(df: DataFrame, location: str) -> DataFrame:
    """Write a table once and read it back, so later steps and lost executors never redo it."""
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a table of numbers for broadcasting; beyond ``BROADCAST_ROWS`` it is left to a shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each key; shards follow the order of the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def sum_by_key(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]) != 0)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


@contextmanager
def new_file(folder: str, name: str) -> Iterator[IO[bytes]]:
    """A new file that takes its name only once it is complete."""
    os.makedirs(folder, exist_ok=True)
    partial = f"{folder}/.{name}-{uuid.uuid4().hex}"
    with open(partial, "wb") as out:
        yield out
    os.replace(partial, f"{folder}/{name}")


def write_arrays(folder: str, shard: int, **arrays: np.ndarray) -> None:
    """Write one shard's arrays; ``keys`` must be sorted. An empty shard has no file.

    Other columns take no more bytes than their largest value needs.
    """
    for name, values in arrays.items():
        if len(values):
            if name != "keys":
                values = values.astype(np.min_scalar_type(values.max()))
            with new_file(folder, f"{name}-{shard}.npy") as out:
                np.save(out, values)


@dataclass(frozen=True)
class HashTable:
    """A table written by ``write_arrays``, one file per shard and column.

    Files stay mapped as long as the table object lives, which is one task's time on a worker.
    """

    folder: str
    shards: int
    _mapped: dict[str, np.ndarray | None] = field(default_factory=dict, repr=False, compare=False)

    def column(self, name: str, shard: int) -> np.ndarray | None:
        """One shard of a column as a memory-mapped array, or None if the shard is empty."""
        path = f"{self.folder}/{name}-{shard}.npy"
        if path not in self._mapped:
            self._mapped[path] = np.load(path, mmap_mode="r") if os.path.exists(path) else None
        return self._mapped[path]

    def look_up(self, keys: np.ndarray, *columns: str,
                near: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
        """Whether each key is in the table, then its values (absent: 0) by column.

        ``near`` holds the keys that decided the shards, if not the keys themselves.
        """
        found = np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), np.uint64) for _ in columns]
        shard = shard_of(keys if near is None else near, self.shards)
        order = np.lexsort((keys, shard)) if near is not None else np.argsort(keys)
        cuts = np.searchsorted(shard[order], np.arange(self.shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            table = self.column("keys", k)
            if table is None:
                continue
            rows = order[cuts[k]:cuts[k + 1]]
            at = np.minimum(np.searchsorted(table, keys[rows]), len(table) - 1)
            hit = table[at] == keys[rows]
            found[rows] = hit
            for out, column in zip(values, columns):
                out[rows[hit]] = self.column(column, k)[at[hit]]
        return found, *values


def pack_shards(columns: dict[str, np.ndarray], shards: int) -> pa.RecordBatch:
    """One row per shard with the bytes of its part of each column; the first column is the key."""
    shard = shard_of(next(iter(columns.values())), shards)
    order = np.argsort(shard, kind="stable")
    used, starts = np.unique(shard[order], return_index=True)
    parts = np.split(order, starts[1:]) if len(used) else []
    return pa.RecordBatch.from_pydict(
        {"shard": pa.array(used, pa.int32())}
        | {n: pa.array([c[p].tobytes() for p in parts], pa.binary()) for n, c in columns.items()})


def packed_schema(names: list[str]) -> str:
    """Spark schema of what ``pack_shards`` returns."""
    return "shard int, " + ", ".join(f"`{n}` binary" for n in names)


def write_packed(packed: DataFrame, location: str, add_up: bool = False, at_least: int = 0) -> HashTable:
    """Write packed rows as a hash table; ``add_up`` sums the values of equal keys.

    Then keys whose first sum is below ``at_least`` are left out.
    """
    shards, folder, names = shard_count(packed.sparkSession), mounted_path(location), packed.columns[1:]

    def write(key, group: pd.DataFrame) -> pd.DataFrame:
        keys, *values = (np.frombuffer(b"".join(group[n]), np.uint64) for n in names)
        if add_up:
            keys, *values = sum_by_key(keys, *values)
            if at_least > 1:
                often = values[0] >= at_least
                keys, values = keys[often], [v[often] for v in values]
        else:
            order = np.argsort(keys, kind="stable")
            keys, values = keys[order], [v[order] for v in values]
        write_arrays(folder, key[0], keys=keys, **dict(zip(names[1:], values)))
        return pd.DataFrame({"shard": [key[0]], "n": [len(keys)]})

    packed.groupBy("shard").applyInPandas(write, "shard int, n long").agg({"n": "sum"}).collect()
    return HashTable(folder, shards)


def write_table(rows: DataFrame, location: str) -> HashTable:
    """Write rows of non-null long columns, the first of which is a distinct key, as a hash table.

    Values are read back as 64-bit words.
    """
    shards, names = shard_count(rows.sparkSession), rows.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pack_shards({n: c.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
                               for n, c in zip(names, batch.columns)}, shards)

    return write_packed(rows.mapInArrow(pack, packed_schema(names)), location)
