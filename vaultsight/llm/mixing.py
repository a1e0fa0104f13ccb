"""Mix the texts of several sources to target weights.

The words of each source, document after document, are cut into blocks of fixed
length, which is shorter for very small sources. The mix is a sequence of slots
in output shards. How many slots of a shard each source gets is drawn at random
with fixed totals over all shards, so that every source meets its target. A source's
slots take its blocks in a pseudorandom order, a new one for each repetition,
and blocks are joined to slots by index. The same input gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder, stored, write_table
from vaultsight.llm.rewriting import NO_KEY
from vaultsight.llm.words import mix, text_chunks
from vaultsight.sources import table_path

WORD = r"[^\x20\x09-\x0D]+"

#: Documents whose places in their source are found together.
BUCKET_ROWS = 2_000

#: A source's target is at least so many blocks, or one word is a block.
LEAST_BLOCKS = 200


def target_sizes(sizes: list[int], weights: list[float], most_repeats: int = 3) -> list[float]:
    """Share the total size by weight, but no more than ``most_repeats`` times a source's size.

    What a source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), [k for k, n in enumerate(sizes) if n]
    while open_sources:
        unit = left / sum(weights[k] for k in open_sources)
        full = [k for k in open_sources if weights[k] * unit > most_repeats * sizes[k]]
        for k in full or open_sources:
            targets[k] = float(most_repeats * sizes[k]) if full else weights[k] * unit
            left -= targets[k]
        open_sources = [k for k in open_sources if k not in full] if full else []
    return targets


@dataclass(frozen=True)
class MixPlan:
    """Sources in order with their sizes, targets and slots, and where documents lie in them."""

    sources: DataFrame       # source, number, source_size, target, block_words
    places: DataFrame        # number, id, body, size, start (words before the document in its source)
    sizes: np.ndarray
    slots: np.ndarray
    block_words: np.ndarray  # words in a block of each source
    seed: int

    @property
    def blocks(self) -> np.ndarray:
        """Blocks of each source; the last may be shorter."""
        return -(-self.sizes // self.block_words)


def plan_mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
             weights: tuple[float, ...] = (5, 2, 1), most_repeats: int = 3, block_words: int = 256,
             seed: int = 7) -> MixPlan:
    """Measure all sources, set their targets and lay their documents out in order.

    Sources are ordered by code point, a missing source last, and take the
    weights in turn. Size is the number of words; a missing text has none.
    Repeated rows (equal key, source and text) count once.
    """
    spark, location = docs.sparkSession, new_job_folder(docs.sparkSession, "mixing")
    sizes = stored(docs.select(
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
        F.xxhash64(F.col(text).cast("string")).alias("body"),
        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).distinct(), f"{location}/sizes")
    totals = sorted(sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("docs"))
                    .collect(), key=lambda r: (r.source is None, r.source or ""))
    words = [r["size"] for r in totals]
    targets = target_sizes(words, [weights[k % len(weights)] for k in range(len(totals))], most_repeats)
    lengths = np.clip(np.array(targets) // LEAST_BLOCKS, 1, block_words).astype(np.int64)
    sources = spark.createDataFrame(
        [(r.source, k, r["size"], t, n) for k, (r, t, n) in enumerate(zip(totals, targets, lengths.tolist()))],
        "source string, number int, source_size long, target double, block_words long")

    buckets = sum(r.docs for r in totals) // BUCKET_ROWS + 1
    rows = (sizes.join(sources.select(F.col("source").alias("name"), "number"),
                       F.col("source").eqNullSafe(F.col("name")))
            .select("number", "id", "body", "size", F.pmod(F.xxhash64("id", "body"), F.lit(buckets)).alias("bucket")))
    in_order = lambda by, order: F.coalesce(F.sum("size").over(
        Window.partitionBy(*by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    buckets_before = (rows.groupBy("number", "bucket").agg(F.sum("size").alias("size"))
                      .select("number", "bucket", in_order(["number"], ["bucket"]).alias("earlier")))
    places = stored(
        rows.withColumn("start", in_order(["number", "bucket"], ["id", "body"]))
        .join(buckets_before, ["number", "bucket"])
        .select("number", "id", "body", "size", (F.col("start") + F.col("earlier")).alias("start")),
        f"{location}/places")

    size, target = np.array(words, np.int64), np.array(targets)
    rounds = np.floor_divide(target, np.maximum(size, 1)).astype(np.int64)
    rest = np.rint((target - rounds * size) / lengths).astype(np.int64)
    blocks = -(-size // lengths)
    return MixPlan(sources, places, size, rounds * blocks + np.minimum(rest, blocks), lengths, seed)


def _draw(slots: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """Draw how many of ``size`` places go to each source, none getting more than its slots."""
    drawn, rest = np.zeros_like(slots), int(slots.sum())
    for k, n in enumerate(slots.tolist()):
        wanted = rng.binomial(n, size / rest) if rest else 0
        rest -= n
        drawn[k] = min(max(int(wanted), size - rest), n, size)
        size -= int(drawn[k])
    return drawn


def shard_slots(slots: np.ndarray, shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First slot and number of slots of each source in one output shard.

    Halves the range of shards again and again and draws how many slots of each
    source fall into either half, so every shard finds its own share alone.
    """
    first, here = np.zeros_like(slots), slots
    low, high, total = 0, shards, int(slots.sum())
    while high - low > 1:
        middle = (low + high) // 2
        size = total * middle // shards - total * low // shards
        left = _draw(here, size, np.random.default_rng([seed, low, high]))
        if shard < middle:
            here, high = left, middle
        else:
            first, here, low = first + left, here - left, middle
    return first, here


def permuted(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Pseudorandom one-to-one mapping of 0 .. size-1 onto itself."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    values, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = values[outside] >> shift, values[outside] & mask
        for step in range(4):
            left, right = right, left ^ (mix(right + np.uint64((seed * 4 + step) % 2**63 + 1)) & mask)
        values[outside] = left << shift | right
        outside = values >= size
    return values.astype(np.int64)


def mix_slots(spark: SparkSession, plan: MixPlan, shard_slots_most: int = 4096) -> DataFrame:
    """Every slot of the mix: shard, place in the shard, source number and block."""
    slots, blocks, seed = plan.slots, plan.blocks, plan.seed
    shards = max(1, -(-int(slots.sum()) // shard_slots_most))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                first, counts = shard_slots(slots, shards, shard, seed)
                number = np.repeat(np.arange(len(slots)), counts)
                slot = np.concatenate([np.arange(a, a + n) for a, n in zip(first, counts)]
                                      or [np.zeros(0, np.int64)])
                block = np.zeros(len(slot), np.int64)
                for k in np.flatnonzero(counts):
                    for repeat in np.unique(slot[number == k] // blocks[k]):
                        own = (number == k) & (slot // blocks[k] == repeat)
                        block[own] = permuted(slot[own] % blocks[k], int(blocks[k]),
                                              seed + 1_000_003 * int(k) + int(repeat))
                place = np.random.default_rng([seed, shard]).permutation(len(slot))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(slot), shard)), pa.array(place),
                     pa.array(number, pa.int32()), pa.array(block)],
                    names=["shard", "place", "number", "block"])
    return spark.range(shards).mapInArrow(draw, "shard long, place long, number int, block long")


def words_taken(spark: SparkSession, plan: MixPlan) -> DataFrame:
    """How many words the mix takes of each document, repeats counted."""
    times = mix_slots(spark, plan).groupBy("number", "block").agg(F.count("*").alias("times"))
    n = F.col("block_words")
    pieces = (plan.places.filter("size > 0").join(F.broadcast(plan.sources.select("number", "block_words")), "number")
              .withColumn("block", F.explode(F.expr("sequence(start div block_words, (start + size - 1) div block_words)")))
              .withColumn("words", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * n)
                          - F.greatest("start", F.col("block") * n)))
    taken = (pieces.join(times, ["number", "block"]).groupBy("number", "id", "body")
             .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    return (plan.places.join(taken, ["number", "id", "body"], "left").join(F.broadcast(plan.sources), "number")
            .select("id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(docs: DataFrame, plan: MixPlan, key: str = "doc_id", text: str = "text",
                source: str = "source") -> DataFrame:
    """The mix itself: shard, place, source and the text of each block, words joined by spaces.

    Documents find their places in a memory-mapped table; their words are
    shuffled once, by block.
    """
    spark, block_words = docs.sparkSession, plan.block_words.tolist()
    name = F.xxhash64("number", "id", "body")
    starts = write_table(plan.places.filter("size > 0").select(name, "start"), new_job_folder(spark, "mixing"))
    rows = (docs.select(F.col(source).cast("string").alias("from"),
                        F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
                        F.col(text).cast("string").alias("text"))
            .filter(F.col("text").rlike(WORD)).withColumn("body", F.xxhash64("text"))
            .join(F.broadcast(plan.sources), F.col("from").eqNullSafe(F.col("source")))
            .select(name.alias("name"), "number", "text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, start = starts.look_up(batch.column(0).to_numpy().view(np.uint64), "start")
            numbers = batch.column(1).to_pylist()
            for row, texts in text_chunks(batch, "text"):
                pieces = []
                for k, body in enumerate(texts, row):
                    words, at, n = body.split(), int(start[k]), block_words[numbers[k]]
                    for block in range(at // n, (at + len(words) - 1) // n + 1):
                        a, b = max(0, block * n - at), (block + 1) * n - at
                        pieces.append((numbers[k], block, at + a, b" ".join(words[a:b])))
                number, block, at, words = zip(*pieces)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(number, pa.int32()), pa.array(block, pa.int64()), pa.array(at, pa.int64()),
                     pa.array(words, pa.binary()).cast(pa.string())],
                    names=["number", "block", "start", "words"])

    blocks = (rows.mapInArrow(cut, "number int, block long, start long, words string")
              .groupBy("number", "block")
              .agg(F.array_sort(F.collect_set(F.struct("start", "words"))).alias("pieces")))
    return (blocks.join(mix_slots(spark, plan), ["number", "block"])
            .join(F.broadcast(plan.sources), "number")
            .select("shard", "place", "source", F.array_join("pieces.words", " ").alias("text")))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of each document."""
    plan = plan_mix(spark.read.parquet(table_path(tables_dir, "documents")))
    return words_taken(spark, plan).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source")
