"""Change the texts of a table and keep its other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vaultsight.llm.words import text_chunks

#: A row without a key counts as having the smallest one.
NO_KEY = -2**63


def keyed_texts(docs: DataFrame, key: str, text: str, *more: Column) -> DataFrame:
    """The columns ``id`` (whole number) and ``text`` of every row, after ``more``."""
    return docs.select(*more, F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("id"),
                       F.col(text).cast("string").alias("text"))


def rewrite_texts(docs: DataFrame, key: str, text: str, columns: str,
                  change: Callable[[np.ndarray, list[bytes]], tuple]) -> DataFrame:
    """Apply ``change`` to ids and UTF-8 texts (null: empty), some texts at a time.

    ``change`` returns the new texts and an array for each of ``columns`` (names
    and types). The result has ``row`` (a struct of the other columns), ``text``
    and these columns, so columns of the input cannot clash with them.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(1).to_numpy()
            for start, texts in text_chunks(batch, "text"):
                changed, *numbers = change(ids[start:start + len(texts)], texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)),
                     pa.array(changed, pa.binary()).cast(pa.string()),
                     *map(pa.array, numbers)], names=["row", "text", *more.names])

    more = StructType.fromDDL(columns)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text)).alias("row")
    rows = keyed_texts(docs, key, text, others)
    return rows.mapInArrow(rewrite, StructType(
        [rows.schema["row"], StructField("text", StringType()), *more.fields]))
