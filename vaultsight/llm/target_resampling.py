"""Draw the documents that look most like a target collection of texts.

Importance resampling: all runs of consecutive words are hashed into buckets,
and a bucket gains weight where the target uses it more than the documents do.
A document's weight is the mean gain of its features. Noise from a hash of its
key is added before the highest scores are drawn, so the draw is a random one
that prefers likely documents, and a rerun repeats it.

Words are runs of digits, letters a-z and characters beyond ASCII, with A-Z
lower-cased. They are split and numbered by Arrow's kernels, a batch at a time.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder, stored
from vaultsight.sources import table_path

#: What separates words, once A-Z are lower-cased.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Texts are split into words in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 20


def _slices(texts: pa.StringArray) -> Iterator[tuple[int, pa.StringArray]]:
    """Consecutive slices of texts of bounded size, with the row each starts at."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(texts)).tolist()
    for start, end in zip(starts, starts[1:]):
        yield start, texts.slice(start, end - start)


def hashed_ngrams(texts: pa.StringArray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and bucket of every run of up to ``longest`` words, and each row's number of words.

    A bucket is the CRC-32 of the run's words, joined by one space, modulo
    ``buckets``. It is computed once for each distinct run: a run is the pair of
    a shorter one and its last word, whose checksum continues the shorter run's.
    """
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), _GAP)
    words, owner = pc.list_flatten(lists), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    owner = owner.filter(real).to_numpy().astype(np.int64)
    index = coded.indices.to_numpy().astype(np.int64)
    names = [w.encode() for w in coded.dictionary.to_pylist()]
    checksums = np.array([zlib.crc32(w) for w in names], np.int64)
    run, rows, found = index, [owner], [checksums[index]]
    for length in range(2, min(longest, len(owner)) + 1):
        inside = owner[length - 1:] == owner[:len(owner) - length + 1]
        pairs, again = np.unique(run[:len(inside)] * len(names) + index[length - 1:], return_inverse=True)
        checksums = np.array([zlib.crc32(b" " + names[p % len(names)], int(checksums[p // len(names)]))
                              for p in pairs.tolist()], np.int64)
        run = again
        rows.append(owner[:len(inside)][inside])
        found.append(checksums[run[inside]])
    return np.concatenate(rows), np.concatenate(found) % buckets, np.bincount(owner, minlength=len(texts))


def count_buckets(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in _slices(batch.column(0)):
                totals += np.bincount(hashed_ngrams(texts, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in (docs.select(F.col(text).cast("string")).mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        totals[row.bucket] = row.n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much more often the target uses each bucket, rounded down."""
    size = len(documents)
    s_all, t_all = int(documents.sum()) + size, int(target.sum()) + size
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def score_by_target(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text",
                    target_text: str = "text", longest: int = 2, buckets: int = 10_000,
                    seed: int = 2024) -> DataFrame:
    """Weight and noisy score of every document.

    Returns the key, n_words, n_features, weight and score. Missing and empty
    texts have no features and weight 0. Repeated rows have equal results.
    """
    gains = bucket_gains(count_buckets(docs, text, longest, buckets),
                         count_buckets(target, target_text, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in _slices(batch.column(1)):
                rows, found, words = hashed_ngrams(texts, longest, buckets)
                features = np.bincount(rows, minlength=len(texts))
                # Sums of whole numbers below 2**53 are exact as doubles.
                total = np.bincount(rows, gains[found], len(texts)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(words), pa.array(features),
                     pa.array(total // np.maximum(features, 1))], names=["key", "n_words", "n_features", "weight"])

    kind = docs.schema[key].dataType.simpleString()
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(weigh, f"key {kind}, n_words long, n_features long, weight long")
            .withColumn("score", F.col("weight") + noise).withColumnRenamed("key", key))


def draw_highest(scored: DataFrame, key: str = "doc_id", percent: int = 10, min_words: int = 20) -> DataFrame:
    """Add ``rank`` (from 1) to the given share of documents with the highest scores; others have none.

    Only documents of at least ``min_words`` words take part. Ties go to smaller
    keys, a missing key last. Scores are whole numbers in a range that does not
    grow with the table (about 100,000 values), so their counts tell where each
    score's ranks begin, and only documents of equal score are sorted together.
    """
    spark = scored.sparkSession
    fits = F.col("n_words") >= min_words
    counts = sorted(((r.score, r["count"]) for r in scored.filter(fits).groupBy("score").count().collect()),
                    reverse=True)
    draws = sum(n for _, n in counts) * percent // 100
    begins, before = [], 0
    for score, n in counts:
        if before >= draws:
            break
        begins.append((score, before))
        before += n
    lowest = begins[-1][0] if begins else None
    likely = fits & (F.col("score") >= lowest) if begins else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col(key).asc_nulls_last()))
    ranked = (scored.filter(likely).withColumn("place", place.cast("long"))
              .join(F.broadcast(spark.createDataFrame(begins, "score long, before long")), "score")
              .withColumn("rank", F.col("before") + F.col("place"))
              .withColumn("rank", F.when(F.col("rank") <= draws, F.col("rank"))))
    return (ranked.select(*scored.columns, "rank")
            .union(scored.filter(~likely).withColumn("rank", F.lit(None).cast("long"))))


def resample_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw the tenth of all documents that is most like the benchmark, by single words."""
    docs, target = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    scored = stored(score_by_target(docs, target, longest=1), f"{new_job_folder(spark, 'resampling')}/scored")
    return draw_highest(scored).select("doc_id", "n_features", "weight", "score", "rank")
