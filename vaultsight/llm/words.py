"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a maximal run of characters other than ASCII white space (space and
code points 9 to 13), with A-Z lower-cased. Hashing works on the UTF-8 bytes
of whole batches, so no Python object is made for a single word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are hashed in chunks of about this many bytes, which bounds a worker's memory.
CHUNK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Translation of bytes that lower-cases A-Z.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ROOT = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20240531).integers(0, 2**64, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; a one-to-one function."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def join_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a sequence extended by one more word."""
    return mix(left * np.uint64(0xA24BAED4963EE407) + right)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the odd root and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        inverse = pow(_ROOT, -1, 2**64)
        _powers = tuple(
            np.concatenate([np.ones(1, np.uint64),
                            np.cumprod(np.full(size, r, np.uint64), dtype=np.uint64)])
            for r in (_ROOT, inverse))
    return _powers


def span_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice of a sequence of 64-bit codes; equal slices have equal hashes.

    It is a polynomial in the codes modulo 2**64, taken from running sums.
    """
    powers, inverses = _powers_up_to(len(codes) + 1)
    sums = np.append(np.uint64(0), np.cumsum(codes * powers[:len(codes)], dtype=np.uint64))
    return mix((sums[ends] - sums[starts]) * inverses[starts])


@dataclass(frozen=True)
class Words:
    """The words of several texts as slices of their lower-cased UTF-8 bytes."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  # words of each text

    def hashes(self, most_bytes: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first bytes."""
        ends = self.ends if most_bytes is None else np.minimum(self.ends, self.starts + most_bytes)
        return span_hashes(_BYTE_CODES[self.raw], self.starts, ends)


def find_words(texts: list[bytes]) -> Words:
    """All words in order."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    raw = np.frombuffer(b" " + b" ".join(texts).translate(LOWER) + b" ", np.uint8)
    space = _SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    before = np.searchsorted(starts, np.cumsum(lengths + 1) + 1)
    return Words(raw, starts, ends, np.diff(before, prepend=0))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and each text's number of words."""
    words = find_words(texts)
    return words.hashes(), words.counts


def text_chunks(batch: pa.RecordBatch, column: str,
                limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Row offset and UTF-8 texts (null: empty) of consecutive rows.

    A chunk ends before ``limit`` bytes; a longer text is a chunk of its own.
    """
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    sizes = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset:texts.offset + len(texts) + 1]) if len(texts) else np.zeros(0, np.int64)
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if row > start and total + size > limit:
            yield start, [t or b"" for t in texts[start:row].to_pylist()]
            start, total = row, 0
        total += int(size)
    if start < len(texts):
        yield start, [t or b"" for t in texts[start:].to_pylist()]
