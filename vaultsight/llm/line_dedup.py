"""Remove lines that many documents repeat; documents can be added and deleted later.

The exact reference counts are the documents that hold each line, kept as a log
of additions and deletions. Lines that enough documents hold are repeated. For
them the index has a table of the exact lines with the document that keeps them,
and cuckoo filters, one per range of line hashes. Texts are rewritten in one
pass without a shuffle: a line is looked up exactly only if its filter knows it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import (
    HashTable,
    mounted_path,
    new_job_folder,
    shard_of,
    stored,
    write_arrays,
    write_table,
)
from vaultsight.llm.rewriting import keyed_texts, rewrite_texts
from vaultsight.llm.words import LOWER, mix, text_chunks
from vaultsight.sources import table_path

_WHITE_SPACE = b" \t\n\v\f\r"
_SLOTS = 4
_MOST_MOVES = 500

#: Filters of an index; a filter takes about three bytes for each repeated line in its range.
FILTER_SHARDS = 256


class CuckooFilter:
    """A set of 64-bit keys as 16-bit fingerprints, each in one of two buckets."""

    def __init__(self, buckets: np.ndarray):
        self.buckets = buckets

    @classmethod
    def with_room_for(cls, keys: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(1, int(keys / _SLOTS / 0.8)).bit_length(), _SLOTS), np.uint16))

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys & np.uint64(0xFFFF)) | np.uint64(1)
        first = (keys >> np.uint64(16)) & np.uint64(len(self.buckets) - 1)
        return marks.astype(np.uint16), first, self._other(first, marks)

    def _other(self, bucket, mark):
        return bucket ^ (mix(mark) & np.uint64(len(self.buckets) - 1))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the set; never false for one that is."""
        marks, first, second = self._places(keys)
        return ((self.buckets[first] == marks[:, None])
                | (self.buckets[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add keys; False if there is no room, which leaves the filter unusable."""
        rng = np.random.default_rng(len(keys))
        for mark, first, second in zip(*self._places(keys)):
            bucket = first
            for place in (first, second):
                if not self.buckets[place].all():
                    bucket = place
            for _ in range(_MOST_MOVES):
                free = np.flatnonzero(self.buckets[bucket] == 0)
                if len(free):
                    self.buckets[bucket, free[0]] = mark
                    break
                slot = rng.integers(_SLOTS)
                mark, self.buckets[bucket, slot] = self.buckets[bucket, slot], mark
                bucket = self._other(bucket, np.array([mark], np.uint64))[0]
            else:
                return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added before."""
        for mark, first, second in zip(*self._places(keys)):
            bucket = first if (self.buckets[first] == mark).any() else second
            self.buckets[bucket, np.flatnonzero(self.buckets[bucket] == mark)[0]] = 0


@dataclass(frozen=True)
class LineIndex:
    """Where the log of holders, the repeated lines and their filters lie."""

    holders: tuple[str, ...]
    repeated: str
    exact: HashTable
    filters: str
    min_docs: int
    min_chars: int


def _line_keys(texts: list[bytes], min_chars: int) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    """Lines of each text; number and 128-bit hash of the lines that are long enough.

    Lines are numbered over all texts. Case (A-Z) and white space at the ends
    of a line do not count.
    """
    lines = [t.split(b"\n") for t in texts]
    places, digests, number = [], [], 0
    for of_text in lines:
        for line in of_text:
            if len(line) >= min_chars:
                line = line.strip(_WHITE_SPACE)
                if len(line) >= min_chars and len(line.decode()) >= min_chars:
                    places.append(number)
                    digests.append(xxhash.xxh3_128_digest(line.translate(LOWER)))
            number += 1
    return lines, np.array(places, np.int64), np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)


def _held_lines(docs: DataFrame, key: str, text: str, min_chars: int) -> DataFrame:
    """The distinct long lines of each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                lines, places, keys = _line_keys(texts, min_chars)
                doc = np.searchsorted(np.cumsum([len(x) for x in lines]), places, "right")
                rows = pd.DataFrame({"a": keys[:, 0].view(np.int64), "b": keys[:, 1].view(np.int64),
                                     "id": batch.column(0).to_numpy()[start + doc]}).drop_duplicates()
                yield pa.RecordBatch.from_pandas(rows, preserve_index=False)
    return keyed_texts(docs, key, text).mapInArrow(find, "a long, b long, id long")


def _write_filter(folder: str, old_folder: str | None):
    """Bring one shard's filter up to date, or build it anew if it has no room."""
    def write(key, group: pd.DataFrame) -> pd.DataFrame:
        keys = group["a"].to_numpy().view(np.uint64)
        before, now = group["before"].to_numpy(bool), group["now"].to_numpy(bool)
        done = False
        if before.any():
            lines = CuckooFilter(np.load(f"{old_folder}/keys-{key[0]}.npy"))
            lines.remove(keys[before & ~now])
            done = lines.add(keys[now & ~before])
        room = int(now.sum())
        while not done:
            lines = CuckooFilter.with_room_for(room)
            done = lines.add(keys[now])
            room = 2 * room + 1
        write_arrays(folder, key[0], keys=lines.buckets)
        return pd.DataFrame({"shard": [key[0]]})
    return write


def update_line_index(added: DataFrame, removed: DataFrame | None = None,
                      index: LineIndex | None = None, key: str = "doc_id", text: str = "text",
                      min_docs: int = 5, min_chars: int = 40) -> LineIndex:
    """Index of repeated lines after documents were added and deleted.

    Without an earlier index it starts one, whose limits hold for all later
    updates. Deleted documents are given with the text they were added with.
    """
    spark = added.sparkSession
    location = new_job_folder(spark, "line-dedup")
    if index:
        min_docs, min_chars = index.min_docs, index.min_chars
    changes = _held_lines(added, key, text, min_chars).withColumn("change", F.lit(1))
    if removed is not None:
        changes = changes.union(_held_lines(removed, key, text, min_chars)
                                .withColumn("change", F.lit(-1)))
    stored(changes, f"{location}/holders")
    holders = (*(index.holders if index else ()), f"{location}/holders")
    # A document may have several rows, so holders are counted only once they are distinct.
    log = (spark.read.schema(changes.schema).parquet(*holders)
           .groupBy("a", "b", "id").agg(F.sum("change").alias("change")).filter("change > 0"))
    repeated = stored(log.groupBy("a", "b").agg(F.count("*").alias("docs"), F.max("id").alias("keeper"))
                      .filter(F.col("docs") >= min_docs), f"{location}/repeated")
    exact = write_table(repeated.select("a", "b", "keeper"), f"{location}/exact")

    now = repeated.select("a", "b", F.lit(1).alias("now"), F.lit(0).alias("before"))
    if index:
        now = now.union(spark.read.schema(repeated.schema).parquet(index.repeated)
                        .select("a", "b", F.lit(0), F.lit(1)))
    # Both sides of a shard's range come from the same high bits of the line's hash.
    shard = F.shiftrightunsigned(F.shiftrightunsigned("a", 32) * FILTER_SHARDS, 32).cast("int")
    filters = mounted_path(f"{location}/filters")
    (now.groupBy("a", "b").agg(F.max("now").alias("now"), F.max("before").alias("before"))
     .groupBy(shard.alias("shard")).applyInPandas(
         _write_filter(filters, index.filters if index else None), "shard int")
     .agg(F.count("*")).collect())
    return LineIndex(holders, f"{location}/repeated", exact, filters, min_docs, min_chars)


def drop_repeated_lines(docs: DataFrame, index: LineIndex, key: str = "doc_id",
                        text: str = "text") -> DataFrame:
    """Remove repeated lines from every document but the one that keeps them.

    That is the document with the largest key; it keeps all its copies of the
    line. A missing or empty text is one empty line. Returns ``row`` (a struct
    of the other columns), text, n_lines (before) and n_dropped.
    """
    filters = HashTable(index.filters, FILTER_SHARDS)

    def change(ids: np.ndarray, texts: list[bytes]):
        lines, places, keys = _line_keys(texts, index.min_chars)
        sizes = np.fromiter(map(len, lines), np.int64, len(lines))
        ends = np.cumsum(sizes)
        a, b = keys[:, 0], keys[:, 1]
        maybe = np.zeros(len(a), bool)
        shard = shard_of(a, FILTER_SHARDS)
        for k in np.unique(shard):
            table = filters.column("keys", k)
            if table is not None:
                maybe[shard == k] = CuckooFilter(table).holds(a[shard == k])
        places, a, b = places[maybe], a[maybe], b[maybe]
        found, same, keeper = index.exact.look_up(a, "b", "keeper")
        doc = np.searchsorted(ends, places, "right")
        drop = np.zeros(int(sizes.sum()), bool)
        drop[places[found & (same == b) & (keeper.view(np.int64) != ids[doc])]] = True
        dropped = np.add.reduceat(drop.astype(np.int64), ends - sizes)
        kept = [t if not n else b"\n".join(x for x, gone in zip(of_text, drop[e - len(of_text):e]) if not gone)
                for t, n, of_text, e in zip(texts, dropped, lines, ends)]
        return kept, sizes, dropped
    return rewrite_texts(docs, key, text, "n_lines long, n_dropped long", change)


def drop_repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of at least 40 characters that five documents hold stay in one of them."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return drop_repeated_lines(docs, update_line_index(docs)).select(
        "row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
