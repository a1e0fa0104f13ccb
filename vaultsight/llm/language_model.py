"""N-gram language model with interpolated modified Kneser-Ney smoothing.

Spark counts the n-grams of the training texts; the model is stored as sorted
hash arrays in the shared folder and memory-mapped by the workers that score
texts. Nothing is pruned, so the model grows with the corpus.

A text is its words (see ``words``) followed by one end token. Missing and
empty texts hold the end token alone. Repeated texts count as often as they
occur. An empty training set gives every text the same probability per token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.compact_tables import CompactTable, write_compact
from vaultsight.llm.hash_tables import (
    HashTable,
    mounted_path,
    new_job_folder,
    shard_count,
    shard_of,
    sum_by_key,
    write_arrays,
)
from vaultsight.llm.words import hash_words, join_hashes, mix, text_chunks
from vaultsight.sources import table_path

#: Tokens that a worker counts in memory before it hands the counts to Spark. At order 3 a word's
#: place among them must fit into 21 bits, so 2,097,000 is the most.
TOKENS_AT_ONCE = 2_000_000

#: Bytes of text whose n-grams are merged in one task's memory.
SHARD_BYTES = 1 << 24

#: Three words in a row. Each higher order adds about one table row per distinct n-gram of the corpus.
DEFAULT_ORDER = 3

END = np.uint64(0x454E44)

# Words are numbered from 1, frequent ones first. Nothing stands before a text, and an unknown word is in no n-gram.
START, UNKNOWN = np.uint64(0), ~np.uint64(0)

# Counts of one shard on their way to its table. `parts` is what ``_pack_ngrams`` makes of them.
# Once the table is written, `sizes` alone goes on, with the level as _DONE less its number.
_COUNTS = "level int, shard int, parts array<binary>, sizes array<bigint>"
_SCHEMA = pa.schema([("level", pa.int32()), ("shard", pa.int32()), ("parts", pa.list_(pa.binary())),
                     ("sizes", pa.list_(pa.int64()))])
_RAW_WORDS, _DONE = 0, -1


@dataclass(frozen=True)
class LanguageModel:
    """Where the tables lie, and the few totals that scoring needs."""

    order: int
    words: HashTable                       # word -> occurrences, number
    endings: HashTable                     # word -> distinct words before it
    levels: tuple[CompactTable, ...]       # n-gram -> count, for n from 2
    contexts: tuple[CompactTable, ...]     # words before -> total, once, twice, more, for n from 2
    discounts: tuple[tuple[float, ...], ...]
    tokens: int
    types: int
    continuations: int
    unigram_weight: float


def _tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens with ends, and the position of each token in its text."""
    words, counts = hash_words(texts)
    tokens = np.insert(words, np.cumsum(counts), END)
    lengths = counts + 1
    return tokens, np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _before(tokens: np.ndarray, position: np.ndarray, back: int, start: np.uint64 = START) -> np.ndarray:
    """The token ``back`` places before each one in its text, or ``start``."""
    if not back:
        return tokens
    shifted = np.full(len(tokens), start, tokens.dtype)
    shifted[back:] = tokens[:max(len(tokens) - back, 0)]
    shifted[position < back] = start
    return shifted


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """Hash of each sequence of words."""
    return reduce(join_hashes, words[1:], mix(words[0]))


def _squeezed(values: np.ndarray) -> bytes:
    """Numbers in as few bytes as the largest needs, compressed byte position by byte position."""
    values = values.astype(np.min_scalar_type(values.max(initial=0)))
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return bytes([values.itemsize]) + zstandard.ZstdCompressor(1).compress(planes.tobytes())


def _unsqueezed(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed[1:]), np.uint8)
    return planes.reshape(packed[0], -1).T.copy().view(f"u{packed[0]}").ravel().astype(np.uint64)


def _pack_ngrams(level: int, vocabulary: np.ndarray, ngram: list[np.ndarray], shards: int) -> list[dict]:
    """Count n-grams, given by places in a sorted vocabulary, and pack them by shard.

    The words before the last one decide the shard, so that all that follows them meets there.
    """
    size = len(ngram)
    bits = np.uint64(64 // size % 64)
    keys, counts = np.unique(reduce(lambda key, word: key << bits | word, ngram), return_counts=True)
    last = ~np.uint64(0) if size == 1 else (np.uint64(1) << bits) - np.uint64(1)
    words = [vocabulary[keys >> np.uint64(int(bits) * n) & last] for n in range(size - 1, -1, -1)]
    shard = shard_of(_joined(words[:-1] or words), shards)
    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
    cuts = np.searchsorted(shard[order], np.arange(shards + 1))
    rows = []
    for k in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[k]:cuts[k + 1]]
        first, *others = (w[part] for w in words)
        columns = counts[part], np.diff(first, prepend=np.uint64(0)), *others
        rows.append({"level": level, "shard": int(k), "parts": [_squeezed(c) for c in columns], "sizes": []})
    return rows


def _unpack_ngrams(parts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Counts, then each word of the n-grams."""
    counts, first, *others = map(_unsqueezed, parts)
    return counts, np.cumsum(first, dtype=np.uint64), *others


def _count_texts(level: int, shards: int, numbers: HashTable | None = None):
    """Count the words of all texts, or their n-grams once words have numbers."""
    order = max(level, 1)

    def pack(tokens: np.ndarray, position: np.ndarray) -> pa.RecordBatch:
        words, places = np.unique(tokens, return_inverse=True)
        if numbers is not None:
            _, words = numbers.look_up(mix(words), "number")
        vocabulary, of_word = np.unique(np.append(words, START), return_inverse=True)
        places = of_word[places].astype(np.uint64)
        return pa.RecordBatch.from_pylist(_pack_ngrams(level, vocabulary, [
            _before(places, position, back)[order - 1:] for back in range(order - 1, -1, -1)], shards), _SCHEMA)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            # The first tokens of a part only stand before others; they were counted with the part before.
            outside = np.zeros(order - 1, np.int64)
            tokens, position = map(np.concatenate, zip((outside.astype(np.uint64) + END, outside), *held))
            held.clear()
            for at in range(0, len(tokens) - order + 1, TOKENS_AT_ONCE):
                part = slice(at, at + TOKENS_AT_ONCE + order - 1)
                yield pack(tokens[part], position[part])

        for batch in batches:
            for _, texts in text_chunks(batch, batch.schema.names[0]):
                held.append(_tokens(texts))
                if sum(len(t) for t, _ in held) >= TOKENS_AT_ONCE:
                    yield from flush()
        if held:
            yield from flush()
    return count


def _merge_counts(folder: str, shards: int):
    """Write one shard of one level; hand on what the next lower level counts."""

    def merge(key, group: pd.DataFrame) -> pd.DataFrame:
        level, shard = int(key[0]), int(key[1])
        if level < 0:
            return group
        counts, *words = map(np.concatenate, zip(*map(_unpack_ngrams, group["parts"])))
        keys = _joined(words)
        order = np.argsort(keys)
        first = order[np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)]
        keys, counts = sum_by_key(keys, counts)
        words = [w[first] for w in words]
        rows = []
        if level == _RAW_WORDS:
            rank = np.argsort(np.argsort(~counts, kind="stable"))
            write_arrays(f"{folder}/{level}", shard, keys=keys, count=counts,
                         number=(rank * shards + shard + 1).astype(np.uint64))
        elif level == 1:
            write_arrays(f"{folder}/{level}", shard, keys=keys, count=counts)
        else:
            write_compact(f"{folder}/{level}", shard, keys, counts)
            write_compact(f"{folder}/{level}-contexts", shard, *sum_by_key(_joined(words[:-1]), counts, *(
                chosen.astype(np.uint64) for chosen in (counts == 1, counts == 2, counts > 2))))
            vocabulary, places = np.unique(np.concatenate(words[1:]), return_inverse=True)
            rows = _pack_ngrams(level - 1, vocabulary, np.split(places.astype(np.uint64), level - 1), shards)
        sizes = [int(counts.sum()), len(counts), *(int((counts == k).sum()) for k in range(1, 5))]
        return pd.DataFrame([{"level": _DONE - level, "shard": shard, "parts": [], "sizes": sizes}, *rows])
    return merge


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Discounts of counts 1, 2 and more; fixed ones where a small corpus leaves them undefined."""
    if min(n1, n2, n3, n4) == 0:
        return 0.0, 0.5, 1.0, 1.5
    share = n1 / (n1 + 2 * n2)
    found = (1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3)
    return 0.0, *(d if 0 < d < k else k / 2 for k, d in enumerate(found, 1))


def train_language_model(docs: DataFrame, text: str = "text",
                         order: int = DEFAULT_ORDER) -> LanguageModel:
    """Count the n-grams of every text and write the model's tables."""
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    spark, text_column = docs.sparkSession, F.col(text).cast("string")
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    shards = max(shard_count(spark), size // SHARD_BYTES)
    folder = mounted_path(new_job_folder(spark, "language-model"))
    texts, summary = docs.select(text_column), {}
    words = HashTable(f"{folder}/{_RAW_WORDS}", shards)
    for level, numbers in ((_RAW_WORDS, None), (order, words)):
        counts = texts.mapInArrow(_count_texts(level, shards, numbers), _COUNTS)
        for _ in range(max(level, 1)):
            counts = counts.groupBy("level", "shard").applyInPandas(_merge_counts(folder, shards), _COUNTS)
        totals = counts.groupBy("level").agg(F.array(*(F.sum(F.col("sizes")[n]) for n in range(6))).alias("sizes"))
        summary |= {_DONE - row.level: row.sizes for row in totals.collect()}
    nothing = [0] * 6
    tokens, types, *_ = summary.get(_RAW_WORDS, nothing)
    discounts = tuple(_discounts(*summary.get(n, nothing)[2:]) for n in range(1, order + 1))
    continuations, kinds, once, twice, *_ = summary.get(1, nothing)
    freed = sum(d * n for d, n in zip(discounts[0][1:], (once, twice, kinds - once - twice)))
    return LanguageModel(
        order, words,
        HashTable(f"{folder}/1", shards),
        tuple(CompactTable(HashTable(f"{folder}/{n}", shards)) for n in range(2, order + 1)),
        tuple(CompactTable(HashTable(f"{folder}/{n}-contexts", shards), 4) for n in range(2, order + 1)),
        discounts, tokens, types, continuations,
        (freed / continuations if continuations else 1.0) / (types + 1))


def _token_scores(model: LanguageModel, words: np.ndarray, place: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Log10 probability of each token after those before it in its text.

    Tokens are places in a list of distinct word numbers, the last of which is ``START``.
    """
    _, count = model.endings.look_up(mix(words), "count")
    less = np.array(model.discounts[0])[np.minimum(count, 3).astype(np.int64)]
    chance = ((count - less) / max(model.continuations, 1) + model.unigram_weight)[place]
    tokens = words[place]
    for n, (ngrams, contexts) in enumerate(zip(model.levels, model.contexts), 2):
        context = _joined([_before(tokens, position, back) for back in range(n - 1, 0, -1)])
        if n == 2:
            last = _before(place, position, 1, len(words) - 1)
            seen, total, *sizes = (v[last] for v in contexts.look_up(mix(words), mix(words)))
        else:
            seen, total, *sizes = contexts.look_up(context, context)
        _, count = ngrams.look_up(join_hashes(context, tokens), context)
        discounts = np.array(model.discounts[n - 1])
        less = discounts[np.minimum(count, 3).astype(np.int64)]
        freed = sum(d * s for d, s in zip(discounts[1:], sizes))
        total = np.where(seen, total, 1)
        chance = np.where(seen, (count - less + freed * chance) / total, chance)
    return np.log10(chance)


def score_texts(docs: DataFrame, model: LanguageModel, key: str, text: str = "text") -> DataFrame:
    """Score every whole text with the model.

    Returns the key, n_tokens, n_known (tokens seen in training), base_score
    (log10 probability under add-one word frequencies), score (under the model)
    and perplexity per token.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_chunks(batch, "text"):
                tokens, position = _tokens(texts)
                first = np.flatnonzero(position == 0)
                words, place = np.unique(tokens, return_inverse=True)
                known, count, number = model.words.look_up(mix(words), "count", "number")
                numbers = np.append(np.where(known, number, UNKNOWN), START)
                known, count = known[place], count[place]
                base = np.log10((count + 1.0) / (model.tokens + model.types + 1.0))
                size = np.diff(first, append=len(tokens))
                total = np.add.reduceat(_token_scores(model, numbers, place, position), first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(size),
                     pa.array(np.add.reduceat(known.astype(np.int64), first)),
                     pa.array(np.add.reduceat(base, first)), pa.array(total),
                     pa.array(10.0 ** (-total / size))],
                    ["key", "n_tokens", "n_known", "base_score", "score", "perplexity"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(score, f"key {kind}, n_tokens long, n_known long, base_score double, "
                               "score double, perplexity double")
            .withColumnRenamed("key", key))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them; the rest are held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model, "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score", "perplexity")
