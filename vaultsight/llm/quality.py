"""Text quality from weak labels.

Several rough labellers vote on every document: measures of its style, insults,
and reviewers' labels where there are any. Which words are insults is learned from
the documents that reviewers found toxic. Their votes overlap and
disagree. Expectation-maximisation over the counts of all vote patterns
estimates how reliable each labeller is, and with that how likely a document is
bad. These probabilities train a linear scorer of hashed features, which then
judges every document, also those on which no labeller has an opinion.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import HashTable, broadcast_if_small, new_job_folder, sum_by_key, write_table
from vaultsight.llm.rewriting import keyed_texts, rewrite_texts
from vaultsight.llm.words import Words, find_words, hash_words, text_chunks
from vaultsight.sources import table_path

#: An insult is in at least this share of the toxic documents and of three, and so many times rarer in others.
INSULT_SHARE, LEAST_INSULTED, INSULT_RATIO = 0.05, 3, 20

#: So many insults are learned at most, the most frequent ones.
MOST_INSULTS = 1_000

#: Style measures: a text above the second limit is voted bad, one below the first good.
STYLE_LIMITS = {
    "repeats the word before": (0.05, 0.2),
    "repeats its words": (0.6, 0.8),
    "capital letters": (0.15, 0.5),
    "symbols": (0.05, 0.15),
    "lone symbols": (0.03, 0.15),
}

#: The scorer is trained on at most so many documents, chosen by a hash of the key.
TRAINING_DOCS = 20_000

#: How often reviewers call a good and a bad document bad.
REVIEWED_BAD = (0.001, 0.95)

#: Share of good documents that a labeller calls bad, at most.
FALSE_ALARMS = 0.01

#: Hashed features; the first are for style and count in full, those of words by the text's length.
FEATURES, STYLE_FEATURES = 1 << 18, 1 << 10
GOOD, BAD, NO_VOTE = 0, 1, 2
BADLY_WRITTEN, INSULTING = 1, 2
_LABELLERS = len(STYLE_LIMITS) + 2
_PLACES = 3 ** np.arange(_LABELLERS)
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_PLAIN = np.array([chr(b).isalnum() or b > 127 or chr(b) in " \t\n\v\f\r.,;:'\"()-" for b in range(256)])


def _by_text(words: Words, values: np.ndarray) -> np.ndarray:
    """Sum of a value of each word over each text."""
    sums = np.append(0, np.cumsum(values))[np.append(0, np.cumsum(words.counts))]
    return np.diff(sums)


def _style(texts: list[bytes], words: Words, hashes: np.ndarray) -> np.ndarray:
    """The style measures of each text, one column each, between 0 and 1."""
    owner = np.repeat(np.arange(len(texts)), words.counts)
    again = np.append(False, (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1]))[:len(hashes)]
    order = np.lexsort((hashes, owner))
    distinct = np.ones(len(order), bool)
    distinct[1:] = (np.diff(hashes[order]) != 0) | (np.diff(owner[order]) != 0)
    sizes = np.maximum(words.counts, 1)
    odd = np.append(0, np.cumsum(~_PLAIN[words.raw]))
    odd = odd[words.ends] - odd[words.starts]
    length = words.ends - words.starts
    raw = [np.frombuffer(t, np.uint8) for t in texts]
    capitals = np.array([((r >= 65) & (r <= 90)).sum() / max(1, _LETTER[r].sum()) for r in raw])
    return np.stack([
        _by_text(words, again) / sizes, 1 - np.bincount(owner[distinct], minlength=len(texts)) / sizes
        - (words.counts == 0), capitals, _by_text(words, odd) / np.maximum(_by_text(words, length), 1),
        _by_text(words, odd == length) / sizes], axis=1)


def _votes(words: Words, hashes: np.ndarray, style: np.ndarray, review: np.ndarray,
           insults: np.ndarray) -> np.ndarray:
    """Vote pattern of each text as one number. Without known insults nobody votes on them."""
    low, high = np.array(list(STYLE_LIMITS.values())).T
    votes = np.where(style > high, BAD, np.where(style < low, GOOD, NO_VOTE))
    number = _by_text(words, np.isin(hashes, insults))
    toxic = np.where(number > 1, BAD, np.where((number == 0) & (len(insults) > 0), GOOD, NO_VOTE))
    return np.column_stack([votes, toxic, review]) @ _PLACES


def _features(words: Words, hashes: np.ndarray, style: np.ndarray,
              insults: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed features of each text: words, their beginnings and the style in steps."""
    owner = np.repeat(np.arange(len(style)), words.counts)
    number = np.minimum(_by_text(words, np.isin(hashes, insults)), 2) / 20  # none, one or more
    style = np.column_stack([style, number])
    steps = np.rint(style * 20).astype(np.int64).clip(0, 20) + 21 * np.arange(style.shape[1])
    words_only = np.concatenate([hashes, words.hashes(7) + np.uint64(1)]) % np.uint64(FEATURES - STYLE_FEATURES)
    buckets = np.concatenate([words_only.astype(np.int64) + STYLE_FEATURES, steps.ravel()])
    owner = np.concatenate([owner, owner, np.repeat(np.arange(len(style)), style.shape[1])])
    pairs = np.unique(owner * FEATURES + buckets)
    return pairs // FEATURES, pairs % FEATURES


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Probability that a document with each vote pattern is bad.

    Bad texts are of two kinds, badly written or insulting, as an insult tells
    nothing of the style. Labellers are taken as independent given the kind,
    and as rarely wrong about good texts; how much of each kind they find is
    estimated. One that never votes tells nothing. Reviewers anchor the kinds: how often they are wrong is given.
    """
    votes = patterns[:, None] // _PLACES % 3
    one_hot = np.eye(3)[votes] * (votes != NO_VOTE).any(axis=0)[:, None]
    prior = np.tile([97.0, 0.3, 2.7], (3, _LABELLERS, 1))
    prior[BADLY_WRITTEN, :len(STYLE_LIMITS)] = 8.0, 1.5, 0.5
    prior[INSULTING, len(STYLE_LIMITS)] = 1.0, 8.0, 1.0
    reviewed = (counts * (votes[:, -1] != NO_VOTE)).sum() / max(counts.sum(), 1)
    review = np.array([[reviewed * (1 - REVIEWED_BAD[kind > 0]), reviewed * REVIEWED_BAD[kind > 0], 1 - reviewed]
                       for kind in range(3)]) + 1e-9
    chances, shares = prior / prior.sum(axis=2, keepdims=True), np.array([0.9, 0.05, 0.05])
    chances[:, -1] = review
    kinds = np.zeros((3, len(patterns)))
    for _ in range(rounds):
        log = np.stack([(one_hot * np.log(c)).sum(axis=(1, 2)) for c in chances]) + np.log(shares)[:, None]
        kinds = np.exp(log - log.max(axis=0))
        kinds /= kinds.sum(axis=0)
        weights = counts * kinds
        seen = np.einsum("cp,plv->clv", weights, one_hot) + prior
        chances = seen / seen.sum(axis=2, keepdims=True)
        chances[GOOD, :, BAD] = np.minimum(chances[GOOD, :, BAD], FALSE_ALARMS)
        chances[:, -1] = review
        shares = (weights.sum(axis=1) + 1) / (counts.sum() + 3)
    return 1 - kinds[GOOD]


def fit_scorer(owner: np.ndarray, feature: np.ndarray, bad: np.ndarray, rounds: int = 12,
               batch: int = 128) -> np.ndarray:
    """Weights of a logistic scorer of feature sets, the last one its constant.

    Stochastic gradient steps adapt to each feature, so rare words learn fast.
    ``owner`` is sorted.
    """
    weights, past = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    cuts = np.searchsorted(owner, np.arange(0, len(bad) + batch, batch, dtype=owner.dtype))
    order = np.random.default_rng(1)
    for _ in range(rounds):
        for k in order.permutation(len(cuts) - 1):
            rows = slice(cuts[k], cuts[k + 1])
            own, seen, truth = owner[rows] - k * batch, feature[rows], bad[k * batch:(k + 1) * batch]
            error = 1 / (1 + np.exp(-_linear(weights, own, seen, len(truth)))) - truth
            slope = np.bincount(seen, error[own] * _values(own, seen, len(truth)), FEATURES + 1)
            slope[-1] = error.sum()
            past += slope ** 2
            weights -= 0.3 * slope / np.sqrt(past)
    return weights


def _values(owner: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    """Value of each feature in its text."""
    sizes = np.maximum(np.bincount(owner, minlength=n), 1)
    return np.where(feature < STYLE_FEATURES, 1.0, 1 / np.sqrt(sizes)[owner])


def _linear(weights: np.ndarray, owner: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    sums = np.bincount(owner, weights[feature] * _values(owner, feature, n), n)
    return np.clip(sums + weights[-1], -500, 500)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the scorer, hashes of the insults, and the probability of a bad text for each vote pattern."""

    weights: np.ndarray
    insults: np.ndarray
    patterns: dict[int, float]


def _reviews(table: HashTable, ids: np.ndarray) -> np.ndarray:
    found, vote = table.look_up(ids.view(np.uint64), "vote")
    return np.where(found, vote, NO_VOTE).astype(np.int64)


def learn_insults(docs: DataFrame, reviews: DataFrame, key: str, text: str) -> np.ndarray:
    """Hashes of words that toxic documents have in common and others hardly ever use.

    Counts the reviewed documents that hold each word, whole texts of all of them.
    """
    toxic = (reviews.select(F.col(key).cast("long").alias("id"), F.col("toxic").cast("int").alias("toxic"))
             .dropna().groupBy("id").agg(F.max("toxic").alias("toxic")))
    rows = keyed_texts(docs, key, text).join(broadcast_if_small(toxic), "id").select("toxic", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy()
            for start, texts in text_chunks(batch, "text"):
                hashes, sizes = hash_words(texts)
                owner = np.repeat(np.arange(len(texts)), sizes)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(order), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                words, *counts = sum_by_key(hashes[new], marks[start + owner[new]].astype(np.int64),
                                            np.ones(int(new.sum()), np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *map(pa.array, counts)],
                                                 names=["word", "toxic", "docs"])

    n_toxic, n_docs = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    least = max(LEAST_INSULTED, math.ceil(INSULT_SHARE * n_toxic))
    rarer = (F.col("docs") - F.col("toxic")) * F.lit(INSULT_RATIO * n_toxic) <= F.col("toxic") * F.lit(n_docs - n_toxic)
    found = (rows.mapInArrow(count, "word long, toxic long, docs long").groupBy("word")
             .agg(F.sum("toxic").alias("toxic"), F.sum("docs").alias("docs"))
             .filter((F.col("toxic") >= least) & rarer).orderBy(F.desc("toxic"), "word").limit(MOST_INSULTS).collect())
    return np.sort(np.array([r.word for r in found], np.int64).view(np.uint64))


def train_quality_model(docs: DataFrame, reviews: DataFrame, key: str = "doc_id",
                        text: str = "text") -> QualityModel:
    """Estimate the labellers from all documents and train the scorer.

    ``reviews`` has the key, ``bad`` and ``toxic`` (true, false or null: no
    opinion); a document reviewed more than once is bad, or toxic, if any review
    says so.
    """
    spark = docs.sparkSession
    insults = learn_insults(docs, reviews, key, text)
    known = (reviews.select(F.col(key).cast("long").alias("id"), F.col("bad").cast("int").alias("vote"))
             .dropna().groupBy("id").agg(F.max("vote").alias("vote")))
    table = write_table(known, new_job_folder(spark, "quality"))

    def judge(with_features: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column(0).to_numpy()
                for start, texts in text_chunks(batch, "text"):
                    words = find_words(texts)
                    hashes = words.hashes()
                    style = _style(texts, words, hashes)
                    columns = [pa.array(_votes(words, hashes, style, _reviews(table, ids[start:start + len(texts)]), insults))]
                    if with_features:
                        owner, feature = _features(words, hashes, style, insults)
                        cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                        columns.append(pa.array([f.astype(np.int32).tobytes() for f in np.split(feature, cuts)]))
                    yield pa.RecordBatch.from_arrays(columns, ["pattern", "features"][:len(columns)])
        return run

    rows = keyed_texts(docs, key, text)
    counted = rows.mapInArrow(judge(False), "pattern long").groupBy("pattern").count().collect()
    patterns = np.array([r["pattern"] for r in counted], np.int64)
    counts = np.array([r["count"] for r in counted], np.float64)
    bad = dict(zip(patterns.tolist(), estimate_accuracies(patterns, counts).tolist())) if len(counted) else {}
    share = min(1.0, TRAINING_DOCS / max(counts.sum(), 1))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = rows.filter(chosen).mapInArrow(judge(True), "pattern long, features binary").limit(TRAINING_DOCS).toArrow()
    truth = np.array([bad[p] for p in sample["pattern"].to_pylist()])
    # One buffer holds the features of all documents, one after the other.
    packed = pa.concat_arrays([*sample["features"].chunks, pa.array([], sample["features"].type)]).cast(pa.large_binary())
    del sample
    ends, values = (np.frombuffer(b or b"", t) for b, t in zip(packed.buffers()[1:], (np.int64, np.int32)))
    owner = np.repeat(np.arange(len(truth), dtype=np.int32), np.diff(ends[:len(truth) + 1]) // 4)
    weights = fit_scorer(owner, values[:len(owner)], truth)
    return QualityModel(weights.astype(np.float32), insults, bad)


def score_quality(docs: DataFrame, model: QualityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Probability that each text is bad, by the trained scorer.

    Returns ``row`` (a struct of the other columns), text (null: empty) and
    bad_probability. A text without words is judged by its style alone.
    """
    weights, insults = docs.sparkSession.sparkContext.broadcast(model.weights), model.insults

    def score(ids: np.ndarray, texts: list[bytes]):
        words = find_words(texts)
        hashes = words.hashes()
        owner, feature = _features(words, hashes, _style(texts, words, hashes), insults)
        return texts, 1 / (1 + np.exp(-_linear(weights.value, owner, feature, len(texts))))
    return rewrite_texts(docs, key, text, "bad_probability double", score)


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers' labels: a document is bad if its quality is low or it is toxic."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"),
                         (F.col("toxic") == 1).alias("toxic"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents and decide which to keep for training."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    model = train_quality_model(docs, read_reviews(spark, tables_dir))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "row.doc_id", "bad_probability", (F.col("bad_probability") < 0.5).alias("keep"))
