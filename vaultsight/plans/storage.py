"""Where jobs keep their tables, and how they write them safely.

Job state lives under the shared folder the cluster names in
``spark.checkpoint.dir``, in a subfolder per source dataset, so every executor
and every later run sees the same tables. Nothing is ever deleted: each write
goes to a new, uniquely named folder and becomes visible only once Spark's
committer has finished the job, so a run stopped part-way leaves no partial
table behind.

Versions are numbered, so their order depends on no clock; one run at a time
writes a table. A version can note which inputs it holds. The notes are written
before it and count once it is committed, so a rerun neither skips nor repeats
an input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SNAPSHOT_PREFIX = "v="

# Version of the folder layout; a layout change starts from fresh tables
# instead of misreading old ones.
LAYOUT = "layout-3"


WAREHOUSE_CONF = "vaultsight.warehouse.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for job tables.

    ``vaultsight.warehouse.dir`` when the session sets it, else the cluster's
    ``spark.checkpoint.dir``, else a folder in Spark's own warehouse, which the
    workers share as well.
    """
    base = (spark.conf.get(WAREHOUSE_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    return base.rstrip("/") if base else f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/jobs"


def warehouse_root(spark: SparkSession, tables_dir: str) -> str:
    """Folder for the tables derived from one source dataset."""
    location = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(location.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/vaultsight/{LAYOUT}/{tag}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Names of sub-folders of ``path`` that hold a committed Spark write."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName())
    return sorted(names)


def new_version_name() -> str:
    """Sortable, unique folder name for one write."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{SNAPSHOT_PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def next_version_name(spark: SparkSession, table_dir: str, prefix: str = SNAPSHOT_PREFIX) -> str:
    """Unique folder name that sorts after every committed version of the table."""
    names = [n for n in committed_children(spark, table_dir) if n.startswith(prefix)]
    last = int(names[-1].removeprefix(prefix).split("-")[0]) if names else 0
    return f"{prefix}{last + 1:010d}-{uuid.uuid4().hex[:8]}"


def source_tag(df: DataFrame) -> str:
    """Short hash of the names, sizes and times of the files that ``df`` reads."""
    names: dict[str, set[str]] = {}
    for file in df.inputFiles():
        folder, name = file.rsplit("/", 1)
        names.setdefault(folder, set()).add(unquote(name))
    state = []
    for folder, wanted in names.items():
        fs, hpath = _fs(df.sparkSession, unquote(folder))
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if name in wanted:
                state.append(f"{folder}/{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:16]


def _note_inputs(spark: SparkSession, table_dir: str, version: str, inputs: Iterable[str]) -> None:
    for name in inputs:
        fs, hpath = _fs(spark, f"{table_dir}/_inputs/{version}/{name}")
        fs.create(hpath).close()


def _inputs(spark: SparkSession, table_dir: str, version: str) -> set[str]:
    fs, hpath = _fs(spark, f"{table_dir}/_inputs/{version}")
    return {s.getPath().getName() for s in fs.listStatus(hpath)} if fs.exists(hpath) else set()


def write_snapshot(df: DataFrame, table_dir: str, inputs: Iterable[str] = (),
                   partition_by: Iterable[str] = ()) -> str:
    """Write ``df`` as a new version of the table; returns the version's path."""
    name = next_version_name(df.sparkSession, table_dir)
    _note_inputs(df.sparkSession, table_dir, name, inputs)
    df.write.partitionBy(*partition_by).parquet(f"{table_dir}/{name}")
    return f"{table_dir}/{name}"


def built_once(spark: SparkSession, table_dir: str, source: str, build: Callable[[], DataFrame],
               partition_by: Iterable[str] = ()) -> DataFrame:
    """The table as built from ``source``; it is built only if its newest version is not."""
    path = latest_snapshot(spark, table_dir)
    if path is None or source not in _inputs(spark, table_dir, path.rsplit("/", 1)[1]):
        path = write_snapshot(build(), table_dir, [source], partition_by)
    return spark.read.parquet(path)


def latest_snapshot(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a table, if any."""
    names = [n for n in committed_children(spark, table_dir) if n.startswith(SNAPSHOT_PREFIX)]
    return f"{table_dir}/{names[-1]}" if names else None


def publish(spark: SparkSession, df: DataFrame, table_dir: str,
            partition_by: Iterable[str] = ()) -> DataFrame:
    """Write a table as a new version and return it read back from storage."""
    return spark.read.parquet(write_snapshot(df, table_dir, partition_by=partition_by))


BASE_SUFFIX = "-base"


def _live_names(spark: SparkSession, table_dir: str) -> list[str]:
    names = [n for n in committed_children(spark, table_dir) if n.startswith(SNAPSHOT_PREFIX)]
    bases = [i for i, n in enumerate(names) if n.endswith(BASE_SUFFIX)]
    return names[bases[-1] if bases else 0:]


def live_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Paths of the committed versions a merge-on-read table is made of.

    A base version holds the whole table; older versions are no longer read.
    """
    return [f"{table_dir}/{n}" for n in _live_names(spark, table_dir)]


def held_inputs(spark: SparkSession, table_dir: str) -> set[str]:
    """Names of the inputs that a merge-on-read table holds."""
    return set().union(*(_inputs(spark, table_dir, n) for n in _live_names(spark, table_dir)))


def write_version(rows: DataFrame, table_dir: str, inputs: Iterable[str], base: bool = False) -> None:
    """Add changed rows, or a new base, to a merge-on-read table; ``version`` orders them."""
    spark = rows.sparkSession
    name = next_version_name(spark, table_dir) + (BASE_SUFFIX if base else "")
    _note_inputs(spark, table_dir, name, inputs)
    rows.withColumn("version", F.lit(name)).write.parquet(f"{table_dir}/{name}")
