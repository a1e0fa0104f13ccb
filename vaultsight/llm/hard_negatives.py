"""Mine hard negatives: vectors of another label that are nearly as close as a positive.

Each anchor has a few positives, the closest vectors of its own label. For each
positive the negatives wanted are the closest ones whose score lies within given
shares of the positive's score. These ranges overlap, but their upper limits cut
the scores into disjoint slots. It is enough to keep the best few negatives of
each slot, first in every block of vectors and then over all blocks: reading the
slots downwards from a positive's limit answers its whole range.

Vectors and anchors meet in blocks of bounded size, so every anchor sees every
vector, no vector table is broadcast, and a frequent label is no larger a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder, stored

#: Vectors and anchors that one task compares at once.
BLOCK, ANCHORS = 8192, 1024

_FOUND = "anchor long, slot int, id long, score long"


def whole_vectors(rows: DataFrame, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """Key, label and vector (each component times ``scale``, rounded down) of the usable rows.

    Left out are rows with a missing key, label or component, components that
    are not finite, vectors of another length than most, and vectors too long for
    exact products (a length of 2**26 or more after scaling). Of rows with equal
    keys only the first by label, then vector, counts.
    """
    values = F.col(vector).cast("array<double>")
    usable = rows.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                         values.alias("v")).filter(
        "id is not null and label is not null and size(v) > 0 and forall(v, x -> x is not null and not isnan(x))")
    usable = usable.filter(F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x * scale * scale) < 2.0 ** 52)
    sizes = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return (usable.filter(F.size("v") == (sizes.n if sizes else 0))
            .groupBy("id").agg(F.min(F.struct("label", F.transform("v", lambda x: F.floor(x * scale).cast("double"))
                                              .alias("v"))).alias("one")).select("id", "one.*"))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _best(scores: np.ndarray, ids: np.ndarray, slots: np.ndarray, n: int) -> np.ndarray:
    """Positions of the n highest scores in each slot, ties to smaller ids."""
    order = np.lexsort((ids, -scores, slots))
    slots = slots[order]
    return order[np.arange(len(order)) - np.searchsorted(slots, slots) < n]


def _meet(vectors: DataFrame, anchors: DataFrame, choose) -> DataFrame:
    """Compare every anchor with every vector and keep what ``choose`` picks from each block.

    ``choose`` gets the scores, ids and labels of a block and one anchor's row,
    and returns positions and their slots.
    """
    blocks, chunks = (max(1, -(-df.count() // size)) for df, size in ((vectors, BLOCK), (anchors, ANCHORS)))
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = vectors.withColumn("x", part(blocks)).withColumn("y", every(chunks))
    right = anchors.withColumn("y", part(chunks)).withColumn("x", every(blocks))

    def compare(block: pa.Table, chunk: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(block) and len(chunk):
            ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
            turned, queries = _matrix(block["v"]).T, _matrix(chunk["v"])
            others = chunk.drop_columns(["v"]).to_pylist()
            for start in range(0, len(queries), 128):
                # Products of whole numbers below 2**53 are exact as doubles.
                for scores, anchor in zip((queries[start:start + 128] @ turned).astype(np.int64), others[start:]):
                    at, slots = choose(scores, ids, labels, anchor)
                    found.append((np.full(len(at), anchor["id"]), slots, ids[at], scores[at]))
        columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * 4
        return pa.table([pa.array(np.concatenate(c).astype(t)) for c, t in
                         zip(columns, (np.int64, np.int32, np.int64, np.int64))],
                        names=[c.split()[0] for c in _FOUND.split(", ")])
    return left.groupBy("x", "y").cogroup(right.groupBy("x", "y")).applyInArrow(compare, _FOUND)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", positives: int = 5, negatives: int = 10,
                        range_percent: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """The closest negatives in range for each positive of each anchor.

    ``is_anchor`` tells anchors by the key (as ``id``) and ``label``. A score is the
    inner product of the whole-numbered vectors (see ``whole_vectors``, also for
    rows that take no part); ties go to smaller keys. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. A
    positive without negatives in range, also one with a score below 0, has no rows.
    """
    location = new_job_folder(rows.sparkSession, "hard-negatives")
    low, high = range_percent
    vectors = stored(whole_vectors(rows, key, vector, label, scale), f"{location}/vectors")
    anchors = stored(vectors.filter(is_anchor), f"{location}/anchors")

    def same_label(scores, ids, labels, anchor):
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        own = own[_best(scores[own], ids[own], np.zeros(len(own), np.int32), positives)]
        return own, np.zeros(len(own), np.int32)

    first = lambda *by: F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id"))
    chosen = stored(
        _meet(vectors, anchors, same_label).withColumn("place", first("anchor"))
        .filter((F.col("place") <= positives) & (F.col("score") >= 0))
        .select("anchor", F.col("id").alias("positive"), "score",
                F.expr(f"score * {high} div 100").alias("most"), F.expr(f"(score * {low} + 99) div 100").alias("least")),
        f"{location}/positives")
    limits = chosen.groupBy("anchor").agg(F.sort_array(F.collect_set("most")).alias("limits"),
                                          F.min("least").alias("least"))

    def in_slots(scores, ids, labels, anchor):
        limits = np.array(anchor["limits"])
        fits = np.flatnonzero((labels != anchor["label"]) & (scores <= limits[-1]) & (scores >= anchor["least"]))
        slots = np.searchsorted(limits, scores[fits])
        best = _best(scores[fits], ids[fits], slots, negatives)
        return fits[best], slots[best]

    slots = (_meet(vectors, stored(anchors.join(limits, anchors["id"] == limits["anchor"]).drop("anchor"),
                                   f"{location}/limits"), in_slots)
             .withColumn("place", first("anchor", "slot")).filter(F.col("place") <= negatives)
             .groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
                 (-F.col("score")).alias("order"), "id", "score"))).alias("best")))
    below = F.slice(F.filter("best", lambda x: x["score"] <= F.col("most")), 1, negatives)
    return (chosen.withColumnRenamed("score", "positive_score").join(slots, "anchor")
            .select("anchor", "positive", "positive_score",
                    F.posexplode(F.filter(below, lambda x: x["score"] >= F.col("least"))).alias("at", "negative"))
            .select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"),
                    (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"), "positive_score",
                    F.col("negative.score").alias("negative_score")))
