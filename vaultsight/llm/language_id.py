"""Tell the language of texts from their words, and from parts of words that are new.

A text's words are looked up first: each known one adds its log frequency in
every language. A word that training has not seen is judged by its runs of five
characters, or, if none of these is known, by ever shorter ones.

The model is fitted on a bounded sample of labelled texts, so it can be broadcast
whatever the size of the corpus. Spark counts the sample; words are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.words import mix, span_hashes, text_chunks
from vaultsight.sources import table_path

#: So many labelled texts of each language are learned from, none longer than so many characters.
TRAINING_TEXTS, TRAINING_CHARS = 4_000, 100_000

#: The most frequent languages are learned, so that faulty labels cannot make the model large.
MOST_LANGUAGES = 200

#: Longest run of characters of an unknown word, its edges included.
LONGEST_RUN = 5

#: A word or run must occur this often in the sample to be known.
LEAST_COUNT = 2

#: Added to each count of a known word or run.
_SMOOTHING = 0.5
_CHUNK_BYTES = 1 << 19
_WORD = 0
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_codes() -> np.ndarray:
    """A number for each letter of Unicode; 0 for every other character."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    return np.where(letters, mix(np.arange(1, 0x110001, dtype=np.uint64)), np.uint64(0))


@dataclass(frozen=True)
class _LetterRuns:
    """The words of several texts, which are runs of letters without case."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray  # text of each word

    def words(self) -> np.ndarray:
        return span_hashes(self.codes, self.starts, self.ends)

    def parts(self, chosen: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of so many characters in some words, and the place of each run's word.

        The edges of a word count as one character each, but are no run by themselves.
        """
        edge = int(length > 1)
        starts = self.starts[chosen] - edge
        number = np.maximum(self.ends[chosen] + edge - starts - length + 1, 0)
        word = np.repeat(np.arange(len(chosen)), number)
        at = np.arange(len(word)) - np.repeat(np.cumsum(number) - number, number) + starts[word]
        return span_hashes(self.codes, at, at + length), word


def _letter_runs(texts: list[bytes]) -> _LetterRuns:
    lowered = [t.decode(errors="replace").lower() for t in texts]
    points = np.frombuffer(f" {' '.join(lowered)} ".encode("utf-32-le", "replace"), np.uint32)
    codes = _letter_codes()[points]
    edges = np.flatnonzero(np.diff(codes != 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in lowered])
    return _LetterRuns(codes, starts, ends, np.searchsorted(text_ends, starts, "right"))


@dataclass(frozen=True)
class LanguageIdModel:
    """Languages by code point, how common each is, and the log frequencies by level.

    Level 0 has words, level n runs of n characters: sorted hashes, and a row of
    log frequencies, one for each language.
    """

    languages: tuple[str, ...]
    prior: np.ndarray
    levels: tuple[tuple[np.ndarray, np.ndarray], ...]

    def look_up(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the log frequencies of those."""
        keys, values = self.levels[level]
        if not len(keys):
            return np.zeros(len(hashes), bool), values[:0]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, values[at[known]]


def _count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words and runs of characters of each language, counted for some texts at a time."""
    for batch in batches:
        languages = batch.column(0).to_numpy()
        for start, texts in text_chunks(batch, "text", _CHUNK_BYTES):
            runs = _letter_runs(texts)
            language = languages[start:start + len(texts)][runs.owner]
            hashes = runs.words()
            first, counts = _first_and_count(hashes, language)
            found = [(_WORD, hashes[first], language[first], counts)]
            for length in range(1, LONGEST_RUN + 1):
                parts, word = runs.parts(first, length)
                found.append((length, parts, language[first][word], counts[word]))
            for level, keys, language, counts in found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), level, np.int32)), pa.array(keys.view(np.int64)),
                     pa.array(language), pa.array(counts)], names=["level", "hash", "language", "n"])


def _first_and_count(hashes: np.ndarray, language: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct pair of hash and language is first found, and how often it occurs."""
    _, first, counts = np.unique(mix(hashes + language.astype(np.uint64)), return_index=True, return_counts=True)
    return first, counts


def train_language_id(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      language: str = "lang") -> LanguageIdModel:
    """Learn from labelled texts; rows without a label or text teach nothing.

    The key only decides which rows are in the sample.
    """
    rows = docs.select(F.xxhash64(F.col(key)).alias("hash"), F.col(language).cast("string").alias("name"),
                       F.col(text).cast("string").alias("text")).filter(
        F.col("name").isNotNull() & F.length("text").between(1, TRAINING_CHARS))
    sizes = sorted(rows.groupBy("name").count().orderBy(F.desc("count"), "name").limit(MOST_LANGUAGES).collect())
    if not sizes:
        return LanguageIdModel((), np.zeros(0), ())
    chosen = F.broadcast(docs.sparkSession.createDataFrame(
        [(r.name, k, min(1.0, TRAINING_TEXTS / r["count"])) for k, r in enumerate(sizes)],
        "name string, language int, share double"))
    sample = (rows.join(chosen, "name").filter(F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000)
              .select("language", "text"))
    by_language = [F.sum(F.when(F.col("language") == k, F.col("n")).otherwise(0)).alias(f"n{k}")
                   for k in range(len(sizes))]
    counted = (sample.mapInArrow(_count_parts, "level int, hash long, language int, n long")
               .groupBy("level", "hash").agg(F.sum("n").alias("n"), *by_language)
               .filter(F.col("n") >= LEAST_COUNT).drop("n").toArrow())
    level, hashes = counted["level"].to_numpy(), counted["hash"].to_numpy().view(np.uint64)
    counts = np.column_stack([counted[f"n{k}"].to_numpy() for k in range(len(sizes))]).astype(np.float64)
    levels = []
    for n in range(LONGEST_RUN + 1):
        own = np.flatnonzero(level == n)
        own = own[np.argsort(hashes[own])]
        smoothed = counts[own] + _SMOOTHING
        levels.append((hashes[own], np.log(smoothed / np.maximum(smoothed.sum(axis=0), 1)).astype(np.float32)))
    total = np.array([r["count"] for r in sizes], np.float64)
    return LanguageIdModel(tuple(r.name for r in sizes), np.log(total / total.sum()), tuple(levels))


def language_scores(model: LanguageIdModel, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each language for each text, and each text's number of words."""
    runs = _letter_runs(texts)
    scores = np.tile(model.prior, (len(texts), 1))

    def add(owner: np.ndarray, values: np.ndarray) -> None:
        for k in range(len(model.languages)):
            scores[:, k] += np.bincount(owner, values[:, k], len(texts))

    hashes = runs.words()
    known, values = model.look_up(_WORD, hashes)
    add(runs.owner[known], values)
    # Each new word is judged once, however often it occurs.
    new = np.flatnonzero(~known)
    _, first, again = np.unique(hashes[new], return_index=True, return_inverse=True)
    left, judged = new[first], np.zeros((len(first), len(model.languages)))
    places = np.arange(len(left))
    for length in range(LONGEST_RUN, 0, -1):
        parts, word = runs.parts(left[places], length)
        known, values = model.look_up(length, parts)
        number = np.bincount(word[known], minlength=len(places))
        for k in range(len(model.languages)):
            judged[places, k] += np.bincount(word[known], values[:, k], len(places)) / np.maximum(number, 1)
        places = places[number == 0]
    add(runs.owner[new], judged[again])
    return scores - scores.max(axis=1, keepdims=True), np.bincount(runs.owner, minlength=len(texts))


def identify_languages(docs: DataFrame, model: LanguageIdModel, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """The most likely language of every whole text.

    Returns the key, lang_pred and score, the probability of that language (0 to
    1). Missing texts and those without a letter, or all texts if the model has
    learned nothing, are ``und`` with score 0. Ties go to the first language by
    code point.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            for start, texts in text_chunks(batch, "text", _CHUNK_BYTES):
                best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
                if len(names) > 1:
                    scores, words = language_scores(shared.value, texts)
                    best = np.where(words > 0, scores.argmax(axis=1), best)
                    score = np.where(words > 0, 1 / np.exp(scores).sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(names[best], pa.string()), pa.array(score)],
                    names=["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(identify, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key))


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of all documents; a fifth of them is held out from training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_id(docs.filter(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
