"""Sorted hash arrays that keep only part of each key, for tables larger than their corpus.

Keys are spread over buckets of about eight. The position of a bucket stands for
the upper bits of its keys, so 32 more bits tell them apart: about one absent key
in 500 million is taken for another one. Values are stored once for each distinct
combination. Shards and files are those of ``hash_tables``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from vaultsight.llm.hash_tables import HashTable, shard_of, write_arrays
from vaultsight.llm.words import join_hashes, mix

_KEYS_IN_A_BUCKET = 8


def _bucket_and_rest(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Upper bits of the spread keys, and the 32 bits that follow them."""
    spread = mix(keys)
    return ((spread >> np.uint64(32)) >> np.uint64(32 - bits)).astype(np.int64), (
        (spread << np.uint64(bits)) >> np.uint64(32)).astype(np.uint32)


def write_compact(folder: str, shard: int, keys: np.ndarray, *values: np.ndarray) -> None:
    """Write one shard of distinct keys in any order, with their values."""
    if not len(keys):
        return
    bits = min(32, max(0, (len(keys) // _KEYS_IN_A_BUCKET).bit_length()))
    order = np.argsort(mix(keys))
    bucket, rest = _bucket_and_rest(keys[order], bits)
    combined = values[0]
    for column in values[1:]:
        combined = join_hashes(combined, column)
    _, first, code = np.unique(combined, return_index=True, return_inverse=True)
    write_arrays(folder, shard, starts=np.searchsorted(bucket, np.arange((1 << bits) + 1)), rest=rest,
                 code=code[order], **{f"value{n}": column[first] for n, column in enumerate(values)})


@dataclass(frozen=True)
class CompactTable:
    """A table written by ``write_compact``; files stay mapped as long as the object lives."""

    files: HashTable
    columns: int = 1

    def look_up(self, keys: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, ...]:
        """Whether each key is in the table, then its values (absent: 0); ``near`` decides the shards."""
        found = np.zeros(len(keys), bool)
        values = [np.zeros(len(keys), np.uint64) for _ in range(self.columns)]
        shard = shard_of(near, self.files.shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(self.files.shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            starts = self.files.column("starts", k)
            if starts is None:
                continue
            rows, stored = order[cuts[k]:cuts[k + 1]], self.files.column("rest", k)
            bucket, rest = _bucket_and_rest(keys[rows], (len(starts) - 1).bit_length() - 1)
            low, high = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
            end = high
            while (low < high).any():
                middle = (low + high) >> 1
                below = (stored[np.minimum(middle, len(stored) - 1)] < rest) & (low < high)
                low, high = np.where(below, middle + 1, low), np.where(below, high, middle)
            hit = low < end
            hit[hit] = stored[low[hit]] == rest[hit]
            found[rows] = hit
            code = self.files.column("code", k)[low[hit]]
            for n, out in enumerate(values):
                out[rows[hit]] = self.files.column(f"value{n}", k)[code]
        return found, *values
