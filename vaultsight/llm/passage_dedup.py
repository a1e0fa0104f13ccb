"""Remove passages that were seen before, found as runs of consecutive sentences.

At every sentence starts a run and ends another: the fewest sentences from there
on, or up to there, that have ``min_words`` words. One long sentence is a run of
its own. So the runs inside a repeated passage cover it from its first sentence
to its last. Runs are hashed and counted over all documents. The first
document (smallest key) that holds a repeated run keeps its first copy, and
sentences covered by any other copy are removed. Case (A-Z) and the amount of
white space do not count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultsight.llm.hash_tables import new_job_folder, write_table
from vaultsight.llm.rewriting import keyed_texts, rewrite_texts
from vaultsight.llm.words import hash_words, join_hashes, span_hashes, text_chunks
from vaultsight.sources import table_path

#: A sentence ends at a stop before white space, or at a line end.
_SENTENCE_END = re.compile(rb"[.!?]+[ \t\r]+|\s*\n\s*")
_SECOND = np.uint64(0x9E6C63D0876A9A99)


def _sentences(texts: list[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All sentences with the white space after them, and their number in each text."""
    found: list[bytes] = []
    counts = np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        ends = [m.end() for m in _SENTENCE_END.finditer(text)]
        if not ends or ends[-1] < len(text):
            ends.append(len(text))
        found += [text[a:b] for a, b in zip([0, *ends], ends)]
        counts[k] = len(ends)
    return found, counts


def _runs(texts: list[bytes], min_words: int):
    """Sentences, their number by text, and start, end, text and 128-bit hash of each run."""
    sentences, counts = _sentences(texts)
    words, sizes = hash_words(sentences)
    ends = np.cumsum(sizes)
    codes = span_hashes(words, ends - sizes, ends)
    before = np.append(0, ends)
    text = np.repeat(np.arange(len(texts)), counts)
    text_stops = np.cumsum(counts)
    here = np.flatnonzero(sizes > 0)
    ahead = np.searchsorted(before, before[here] + min_words)
    back = np.searchsorted(before, before[here + 1] - min_words, "right") - 1
    from_here = ahead <= text_stops[text[here]]
    to_here = back >= (text_stops - counts)[text[here]]
    # Many runs are the shortest in both directions; each counts once.
    to_here[to_here] = ahead[np.searchsorted(here, back[to_here])] != here[to_here] + 1
    starts = np.concatenate([here[from_here], back[to_here]])
    stops = np.concatenate([ahead[from_here], here[to_here] + 1])
    return (sentences, counts, starts, stops, text[starts], span_hashes(codes, starts, stops),
            span_hashes(join_hashes(codes, np.full(len(codes), _SECOND)), starts, stops))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             min_words: int = 25) -> DataFrame:
    """Remove every copy but the first of passages that occur again anywhere.

    Returns ``row`` (a struct of the other columns), text, n_sentences (before)
    and n_removed. Missing and empty texts have one empty sentence, which stays.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for start, texts in text_chunks(batch, "text"):
                _, _, _, _, owner, a, b = _runs(texts, min_words)
                order = np.lexsort((a, owner))
                first = np.flatnonzero(np.append(True, (np.diff(a[order]) != 0) | (np.diff(owner[order]) != 0))
                                       [:len(a)])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[order[first]].view(np.int64)), pa.array(b[order[first]].view(np.int64)),
                     pa.array(ids[start + owner[order[first]]]),
                     pa.array(np.diff(first, append=len(a)))], names=["a", "b", "id", "n"])

    runs = keyed_texts(docs, key, text).mapInArrow(count, "a long, b long, id long, n long")
    repeated = write_table(
        runs.groupBy("a", "b").agg(F.min("id").alias("first"), F.sum("n").alias("n"))
        .filter("n > 1").select("a", "b", "first"),
        new_job_folder(docs.sparkSession, "passage-dedup"))

    def change(ids: np.ndarray, texts: list[bytes]):
        sentences, counts, starts, stops, owner, a, b = _runs(texts, min_words)
        found, same, keeper = repeated.look_up(a, "b", "first")
        found &= same == b
        starts, stops, owner, a = starts[found], stops[found], owner[found], a[found]
        first = np.zeros(len(a), bool)
        order = np.lexsort((starts, a, owner))
        first[order] = np.append(True, (np.diff(a[order]) != 0) | (np.diff(owner[order]) != 0))[:len(a)]
        again = ~(first & (keeper[found].view(np.int64) == ids[owner]))
        depth = np.zeros(len(sentences) + 1, np.int64)
        np.add.at(depth, starts[again], 1)
        np.add.at(depth, stops[again], -1)
        gone = np.cumsum(depth[:-1]) > 0
        ends = np.cumsum(counts)
        removed = np.add.reduceat(gone.astype(np.int64), ends - counts)
        kept = [t if not n else b"".join(s for s, g in zip(sentences[e - c:e], gone[e - c:e]) if not g)
                for t, n, e, c in zip(texts, removed, ends, counts)]
        return kept, counts, removed
    return rewrite_texts(docs, key, text, "n_sentences long, n_removed long", change)


def remove_repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document or paragraph has."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return remove_repeated_passages(docs).select("row.doc_id", "n_sentences", "n_removed", "text")
