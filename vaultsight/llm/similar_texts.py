"""Groups of texts whose sets of word n-grams overlap strongly (Jaccard similarity).

The join is exact. Two sets can only be similar enough if their prefixes, the
few rarest n-grams of each, share an n-gram. N-grams are ordered by the corpus
count of their rarest word, so passages that many documents share come last and
create no candidates, and an n-gram with a word that occurs once has no partner.

Documents with equal sets count as one class, classes with equal prefixes and
sizes as one group. Prefixes are joined between groups; lists of groups that
several n-grams have in common are looked at once, and long lists are parted by
size. In blocks of bounded size, pairs of groups are then filtered by what their
prefixes have in common, which is little work, and only the members of groups
that pass are compared in full. Prefixes and sets are read from memory-mapped
files in the shared folder.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.components import connected_components
from vaultsight.llm.hash_tables import (
    HashTable,
    broadcast_if_small,
    mounted_path,
    new_file,
    new_job_folder,
    pack_shards,
    packed_schema,
    shard_count,
    stored,
    write_packed,
)
from vaultsight.llm.words import hash_words, join_hashes, mix, text_chunks
from vaultsight.sources import table_path

#: Sets compared with each other at once.
BLOCK = 1024

_SKETCH = ("id long, size long, set_a long, set_b long, prefix array<long>, prefix_key long, "
           "part int, start long")


def _count_hashes(rows: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], location: str,
                  at_least: int = 1) -> HashTable:
    """How often each hash occurs in all rows; rarer ones than ``at_least`` are left out."""
    shards = shard_count(rows.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for found in hashes(batch):
                held.append(found)
                if sum(map(len, held)) > 2_000_000:
                    yield packed(held)
                    held.clear()
        if held:
            yield packed(held)

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held), return_counts=True)
        return pack_shards({"keys": keys, "count": counts.astype(np.uint64)}, shards)

    return write_packed(rows.mapInArrow(count, packed_schema(["keys", "count"])), location,
                        add_up=True, at_least=at_least)


def count_words(docs: DataFrame, text: str, location: str) -> HashTable:
    """Occurrences of every word in all texts."""
    return _count_hashes(
        docs.select(F.col(text).cast("string").alias("text")),
        lambda batch: (hash_words(texts)[0] for _, texts in text_chunks(batch, "text")), location)


def _keep_shared(shared: HashTable):
    """Take n-grams that no other row has out of the prefixes."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("prefix")
            lists = batch.column(at)
            tokens = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            found, = shared.look_up(tokens.view(np.uint64))
            ends = np.cumsum(np.bincount(owner[found], minlength=len(lists)))
            yield batch.set_column(at, "prefix", pa.ListArray.from_arrays(
                pa.array(np.append(0, ends), pa.int32()), pa.array(tokens[found])))
    return keep


def _ngrams(words: np.ndarray, counts: np.ndarray, rarity: np.ndarray,
            n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, hash and rarity of each document's distinct n-grams, by document and hash.

    A document with fewer than n words has its whole sequence as one n-gram.
    """
    doc = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the end
    whole = (np.repeat(counts, counts) < n) & (left == np.repeat(counts, counts))
    starts = np.flatnonzero((left >= n) | whole)
    hashes, rare = words[starts], rarity[starts]
    for k in range(1, n):
        more = left[starts] > k
        at = starts[more] + k
        hashes[more] = join_hashes(hashes[more], words[at])
        rare[more] = np.minimum(rare[more], rarity[at])
    doc = doc[starts]
    order = np.lexsort((hashes, doc))
    doc, hashes, rare = doc[order], hashes[order], rare[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    return doc[new], hashes[new], rare[new]


def _prefix_length(sizes: np.ndarray, percent: int) -> np.ndarray:
    """So many of its rarest n-grams must a set search to meet every similar one."""
    return sizes - -(-sizes * percent // 100) + 1


def _sketch(folder: str, word_counts: HashTable, n: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        known: dict[tuple[int, int], int] = {}
        written = 0
        with new_file(folder, str(part)) as out:
            for batch in batches:
                for row, texts in text_chunks(batch, "text"):
                    words, counts = hash_words(texts)
                    _, rarity = word_counts.look_up(words, "count")
                    doc, hashes, rare = _ngrams(words, counts, rarity, n)
                    sizes = np.bincount(doc, minlength=len(texts))
                    ends = np.cumsum(sizes)
                    starts = ends - sizes
                    length = _prefix_length(sizes, percent)
                    order = np.lexsort((hashes, rare, doc))
                    ranked = hashes[order]
                    rank = np.arange(len(doc)) - starts[doc]
                    in_prefix = (rank < length[doc]) & (rare[order] > 1)
                    prefix, owner = ranked[in_prefix], doc[in_prefix]
                    prefix_sizes = np.bincount(owner, minlength=len(texts))
                    set_a, set_b = (_sums(mix(hashes ^ np.uint64(s)), ends) for s in (1, 2))
                    places = np.zeros(len(texts), np.int64)
                    for k in np.flatnonzero(prefix_sizes):
                        name = (int(set_a[k]), int(set_b[k]))
                        if name not in known:
                            if len(known) > 100_000:
                                known.clear()
                            known[name] = written
                            out.write(ranked[starts[k]:ends[k]].tobytes())
                            written += int(sizes[k])
                        places[k] = known[name]
                    prefix_key = mix(_sums(mix(prefix), np.cumsum(prefix_sizes)) + sizes.astype(np.uint64))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).slice(row, len(texts)), pa.array(sizes, pa.int64()),
                        pa.array(set_a.view(np.int64)), pa.array(set_b.view(np.int64)),
                        pa.ListArray.from_arrays(
                            pa.array(np.append(0, np.cumsum(prefix_sizes)), pa.int32()),
                            pa.array(prefix.view(np.int64))),
                        pa.array(prefix_key.view(np.int64)),
                        pa.array(np.full(len(texts), part), pa.int32()), pa.array(places),
                    ], names=[c.split()[0] for c in _SKETCH.split(", ")])
    return sketch


def _sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums, modulo 2**64, of consecutive slices that end at ``ends``."""
    return np.diff(np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))[ends],
                   prepend=np.uint64(0))


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two of the given sets share, as a square matrix."""
    owner = np.repeat(np.arange(len(sets)), np.fromiter(map(len, sets), np.int64, len(sets)))
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], number[column[keep]]
    common = np.zeros((len(sets), len(sets)), np.float64)
    width = max(64, (1 << 22) // len(sets))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, (first, first + width))
        present = np.zeros((len(sets), min(width, int(shared.sum()) - first)), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        common += present @ present.T
    return common


def _similar(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which of the given sets are similar enough."""
    common = _common(sets)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def _may_be_similar(prefixes: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets can be similar enough, by their prefixes.

    Of two sets, what the one whose prefix ends first shares beyond its prefix is at
    most the rest of it; all else that they share is in both prefixes.
    """
    needed = -(-percent * (sizes[:, None] + sizes[None, :]) // (100 + percent))
    rest = sizes - _prefix_length(sizes, percent)
    return _common(prefixes) >= needed - np.maximum(rest[:, None], rest[None, :])


def _least_connected(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that chains of links reach from each row of a square matrix."""
    least = ids
    while True:
        around = np.minimum(least, np.where(linked, least[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (around == least).all():
            return least
        least = around


def _split(values: np.ndarray) -> list[np.ndarray]:
    """Positions of equal values, for values that occur more than once."""
    order = np.argsort(values, kind="stable")
    return [at for at in np.split(order, np.flatnonzero(np.diff(values[order])) + 1) if len(at) > 1]


def _compare(folder: str, percent: int):
    """Links from each set of a block to the smallest document it is connected to there.

    A set is only similar to sets of nearly its size, so a larger step between the
    ordered sizes parts the block before any set is read. Groups whose prefixes rule
    similar members out part it further before whole sets are read.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files: dict[int, np.ndarray] = {}

        def read(parts: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
            for part in set(parts.tolist()) - set(files):
                files[part] = np.memmap(f"{folder}/{part}", np.uint64, "r")
            return [files[p][s:s + n] for p, s, n in zip(parts.tolist(), starts.tolist(), lengths.tolist())]

        def candidates(sizes: np.ndarray, parts: np.ndarray, starts: np.ndarray,
                       groups: np.ndarray) -> Iterator[np.ndarray]:
            """Positions of sets that must be compared with each other."""
            order = np.argsort(sizes, kind="stable")
            steps = sizes[order]
            for near in np.split(order, np.flatnonzero(100 * steps[:-1] < percent * steps[1:]) + 1):
                if len(near) > 1:
                    _, first, member_of = np.unique(
                        np.stack([groups[near], sizes[near]]), axis=1, return_index=True, return_inverse=True)
                    one = near[first]
                    possible = _may_be_similar(
                        read(parts[one], starts[one], _prefix_length(sizes[one], percent)), sizes[one], percent)
                    connected = _least_connected(possible, np.arange(len(one)))
                    yield from (near[at] for at in _split(connected[member_of.ravel()]))

        for batch in batches:
            left, right = [], []
            for members in batch.column(0):
                ids, sizes, parts, starts, groups = (members.values.field(n).to_numpy() for n in range(5))
                for near in candidates(sizes, parts, starts, groups):
                    similar = _similar(read(parts[near], starts[near], sizes[near]), sizes[near], percent)
                    least = _least_connected(similar, ids[near])
                    linked = least < ids[near]
                    left.append(ids[near][linked])
                    right.append(least[linked])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in (left, right)], names=["a", "b"])
    return compare


def similar_text_groups(docs: DataFrame, key: str, text: str = "text", ngram: int = 5,
                        percent: int = 80) -> DataFrame:
    """Group documents that chains of similar pairs connect.

    Two documents are linked when their sets of distinct word n-grams have at
    least ``percent`` hundredths of their union in common. Returns one row per
    input row: the key (a whole number), n_ngrams (size of its set) and
    group_id, the smallest key in its group. Documents without words, or with a
    missing text, have size 0 and are linked with nothing. Rows whose key is
    null are linked with nothing either, and their group_id is null.
    """
    spark = docs.sparkSession
    location = new_job_folder(spark, "similar-texts")
    sets = mounted_path(f"{location}/sets")
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    word_counts = count_words(rows, "text", f"{location}/words")
    sketches = stored(rows.mapInArrow(_sketch(sets, word_counts, ngram, percent), _SKETCH),
                      f"{location}/sketches")
    # Most n-grams of the prefixes occur in one text only; they are left out before rows are shuffled.
    shared = _count_hashes(sketches.select("prefix"), lambda batch: iter(
        [batch.column(0).flatten().to_numpy().view(np.uint64)]), f"{location}/tokens", at_least=2)
    classes = stored(
        sketches.filter("size > 0 and id is not null").mapInArrow(_keep_shared(shared), _SKETCH).groupBy("set_a", "set_b")
        .agg(F.min(F.struct("id", "size", "part", "start", "prefix_key", "prefix")).alias("one"))
        .select("set_a", "set_b", "one.*"), f"{location}/classes")

    group = ["prefix_key", "size"]
    groups = (classes.filter(F.size("prefix") > 0).groupBy(*group)
              .agg(F.count("*").alias("members"), F.min(F.struct("id", "prefix")).alias("one"))
              .select(*group, "members", "one.prefix"))
    prefixes = stored(groups.select(*group, "members", F.explode("prefix").alias("token")),
                      f"{location}/prefixes")
    # Similar sets are at most one band of sizes apart. Long lists are parted into pairs of neighbouring bands.
    long_lists = stored(prefixes.groupBy("token").agg(F.sum("members").alias("listed")).filter(F.col("listed") > BLOCK)
                        .select("token", F.lit(True).alias("long_list")), f"{location}/long-lists")
    band = F.floor(F.log("size") / math.log(101 / percent)).cast("int")
    prefixes = (prefixes.join(broadcast_if_small(long_lists), "token", "left")
                .select(*group, "members", "token", F.explode(
                    F.when(F.col("long_list"), F.array(band, band + 1)).otherwise(F.array(F.lit(-1)))).alias("band")))
    lists = stored(
        prefixes.groupBy("token", "band")
        .agg(F.sum("members").alias("members"), F.min("size").alias("least"),
             F.bit_xor(F.xxhash64(*group)).alias("fingerprint"))
        .filter("members > 1")
        .groupBy("members", "least", "fingerprint").agg(F.min(F.struct("token", "band")).alias("one"))
        .select("one.*", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")), f"{location}/lists")
    block, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    blocks = (prefixes.drop("members").join(broadcast_if_small(lists), ["token", "band"])
              .join(classes.select(*group, "id", "part", "start"), group)
              .select("token", "band", "id", "size", "part", "start", "prefix_key", block.alias("block"),
                      F.explode(F.expr("sequence(0, blocks - 1)")).alias("other"))
              .groupBy("token", "band", F.least("block", other).alias("x"), F.greatest("block", other).alias("y"))
              .agg(F.collect_list(F.struct("id", "size", "part", "start", "prefix_key")).alias("sets"))
              .filter("size(sets) > 1"))
    # Blocks are few bytes but much work, so they are dealt out to all workers.
    links = blocks.select("sets").repartition(shard_count(spark)).mapInArrow(_compare(sets, percent), "a long, b long")
    roots = connected_components(links, f"{location}/components")

    found = (classes.select("set_a", "set_b", F.col("id").alias("a")).join(roots, "a", "left")
             .select("set_a", "set_b", F.coalesce("b", "a").alias("group_id")))
    return (sketches.select("id", "size", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_ngrams"),
                    F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("group_id"))
                    .otherwise(F.col("id")).alias("group_id")))


def link_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word sequences."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return similar_text_groups(docs, "doc_id", ngram=3, percent=90).select(
        "doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group_id").alias("component_id"))
