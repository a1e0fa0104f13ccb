"""Approximate nearest neighbours by Euclidean distance.

Vectors are divided into lists around centres, and a query searches the lists
whose centres are nearest. How many lists that takes depends on how clustered
the vectors are, so it is measured: some queries are compared with all vectors,
and enough lists are searched to hold nearly all of their true neighbours.

Inside a list vectors are rotated at random and
compared a few columns at a time: the partial distance predicts the whole one,
and a test abandons candidates that are very unlikely to be near enough. The
survivors' distances are computed in full from the original vectors.

Of equal vectors only the smallest keys can be among the nearest, so copies
beyond those are left out before the search without changing its result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder, stored
from vaultsight.sources import table_path

#: Centres are fitted on so many vectors each at most.
SAMPLE_PER_LIST = 64
MOST_LISTS = 4096

#: Queries that are compared with all vectors, and the share of their neighbours that searched lists must hold.
CHECKED_QUERIES, RECALL = 200, 0.95

#: Vectors of a list, and queries, that one task compares at once.
BLOCK = 4096

#: Columns added to the partial distance at a time.
COLUMNS = 16

#: How far a partial distance may exceed its expectation; 2.1 loses about one true neighbour in 1000.
TOLERANCE = 2.1


def usable_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Keys and finite, non-zero vectors of the table's most common length."""
    values = F.col(vector).cast("array<double>")
    usable = rows.select(F.col(key).cast("long").alias("id"), values.alias("v")).filter(
        "id is not null and v is not null and size(v) > 0 and exists(v, x -> x != 0)"
        " and forall(v, x -> x is not null and abs(x) < double('Infinity') and not isnan(x))")
    sizes = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return usable.filter(F.size("v") == (sizes.n if sizes else 0))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of a sample by k-means; fewer than asked for if the sample has fewer vectors."""
    distinct = np.unique(sample, axis=0)
    centres = distinct[np.random.default_rng(1).permutation(len(distinct))[:lists]]
    for _ in range(rounds):
        nearest = _nearest_centres(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        counts = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def _nearest_centres(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    distance = (centres ** 2).sum(1) - 2 * vectors @ centres.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def _assign(centres: np.ndarray, n: int):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                lists = _nearest_centres(vectors, centres, n)
                row = np.repeat(np.arange(len(batch)), lists.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                     pa.array(lists.ravel(), pa.int32())], names=["id", "v", "list"])
    return assign


def _lists_to_search(placed: DataFrame, aims: DataFrame, centres: np.ndarray, n: int, least: int) -> int:
    """How many of the nearest lists hold the share ``RECALL`` of the true neighbours of some queries."""
    if least >= len(centres):
        return len(centres)
    checked = aims.orderBy(F.xxhash64("id"), "id").limit(CHECKED_QUERIES).collect()
    if not checked:
        return least
    own, queries = np.array([r.id for r in checked]), np.array([r.v for r in checked])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(own), n), np.inf)
        lists = np.full((len(own), n), -1, np.int32)
        for batch in batches:
            if len(batch):
                vectors = np.stack(batch.column(1).to_numpy(zero_copy_only=False))
                distance = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1) - 2 * queries @ vectors.T
                distance[own[:, None] == batch.column(0).to_numpy()] = np.inf
                distance = np.hstack([best, distance])
                nearest = np.argpartition(distance, n - 1, axis=1)[:, :n]
                best = np.take_along_axis(distance, nearest, 1)
                of_batch = np.broadcast_to(batch.column(2).to_numpy(), (len(own), len(batch)))
                lists = np.take_along_axis(np.hstack([lists, of_batch]), nearest, 1)
        found = np.isfinite(best)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.nonzero(found)[0]), pa.array(best[found]), pa.array(lists[found])],
            names=["query", "score", "list"])

    nearest = Window.partitionBy("query").orderBy("score", "list")
    true = (placed.mapInArrow(compare, "query long, score double, list int")
            .withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= n).collect())
    places = np.argsort(_nearest_centres(queries, centres, len(centres)), axis=1)
    needed = np.sort([places[r.query, r.list] + 1 for r in true])
    return max(least, int(needed[int(np.ceil(RECALL * len(needed))) - 1])) if len(needed) else least


def scan_block(vectors: np.ndarray, keys: np.ndarray, queries: np.ndarray, n: int,
               rotation: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions and exact distances of the n nearest vectors to each query, ties to smaller keys."""
    turned, width = vectors @ rotation, vectors.shape[1]
    results = []
    for query, aim in zip(queries, queries @ rotation):
        partial = ((turned[:, :COLUMNS] - aim[:COLUMNS]) ** 2).sum(1)
        alive = np.arange(len(vectors))
        if len(vectors) > n:
            first = np.argpartition(partial, n - 1)[:n]
            limit = np.sqrt(((vectors[first] - query) ** 2).sum(1)).max()
            limit += 1e-9 * (1 + np.abs(query).sum())  # room for rounding
            for seen in range(COLUMNS, width, COLUMNS):
                near = np.sqrt(partial * width / seen) <= limit * (1 + TOLERANCE / np.sqrt(seen))
                alive, partial = alive[near], partial[near]
                stop = min(seen + COLUMNS, width)
                partial = partial + ((turned[alive, seen:stop] - aim[seen:stop]) ** 2).sum(1)
        distance = np.sqrt(((vectors[alive] - query) ** 2).sum(1))
        best = np.lexsort((keys[alive], distance))[:n]
        results.append((alive[best], distance[best]))
    return results


def nearest_vectors(rows: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    n: int = 10, probes: int = 24) -> DataFrame:
    """The n nearest vectors found for each query, without the query's own key.

    Returns query_id, rank (from 1), the key and score (the distance). Rows and
    queries without a usable vector (see ``usable_vectors``) take no part. A
    query searches ``probes`` lists, or more if its neighbours lie in more.
    """
    spark = rows.sparkSession
    location = new_job_folder(spark, "nearest-vectors")
    usable = stored(usable_vectors(rows, key, vector), f"{location}/vectors")
    asked = stored(usable_vectors(queries, key, vector).distinct(), f"{location}/queries")
    total = usable.count()
    lists = min(MOST_LISTS, int(total ** 0.5) // 2 + 1)
    wanted = SAMPLE_PER_LIST * lists
    sample = usable.select("v").sample(min(1.0, 1.2 * wanted / max(total, 1)), seed=1).limit(wanted).collect()
    sample = sample or usable.select("v").limit(wanted).collect()
    result = f"query_id long, rank int, `{key}` long, score double"
    if not sample:
        return spark.createDataFrame([], result)
    centres = fit_centres(np.array([r.v for r in sample]), lists)
    width = centres.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(2).normal(size=(width, width)))[0]

    same = Window.partitionBy("v").orderBy("id")
    copies = usable.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= n + 1).drop("copy")
    aims = asked.groupBy("v").agg(F.min("id").alias("id")).select("id", "v")
    schema = "id long, v array<double>, list int"
    placed = stored(copies.mapInArrow(_assign(centres, 1), schema), f"{location}/placed")
    probes = _lists_to_search(placed, aims, centres, n, probes)
    probing = stored(aims.mapInArrow(_assign(centres, probes), schema), f"{location}/probing")
    parts = (placed.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
             .join(probing.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks")), "list"))
    spread = lambda df, own, other: (
        df.join(parts, "list").withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        .withColumn("other", F.explode(F.expr(f"sequence(0, {other} - 1)"))))
    left = spread(placed, "blocks", "chunks").select("list", F.col("own").alias("x"), F.col("other").alias("y"), "id", "v")
    right = spread(probing, "chunks", "blocks").select("list", F.col("other").alias("x"), F.col("own").alias("y"), "id", "v")

    def scan(block: pd.DataFrame, chunk: pd.DataFrame) -> pd.DataFrame:
        if block.empty or chunk.empty:
            return pd.DataFrame({"aim": [], "id": [], "score": []})
        keys = block["id"].to_numpy()
        found = scan_block(np.stack(block["v"]), keys, np.stack(chunk["v"]), n + 1, rotation)
        return pd.DataFrame({"aim": np.repeat(chunk["id"].to_numpy(), [len(a) for a, _ in found]),
                             "id": np.concatenate([keys[a] for a, _ in found]),
                             "score": np.concatenate([d for _, d in found])})

    cell = ["list", "x", "y"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(scan, "aim long, id long, score double")
    best = Window.partitionBy("aim").orderBy("score", "id")
    found = found.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= n + 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    same_aim = asked.select(F.col("id").alias("query_id"), "v").join(aims.withColumnRenamed("id", "aim"), "v")
    return (same_aim.select("query_id", "aim").join(found, "aim").filter("query_id != id")
            .withColumn("rank", rank).filter(F.col("rank") <= n)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def search_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = spark.read.parquet(table_path(tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
