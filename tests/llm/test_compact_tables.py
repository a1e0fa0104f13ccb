"""Tables with shortened keys against dictionaries."""

import numpy as np
import pytest

from vaultsight.llm.compact_tables import CompactTable, write_compact
from vaultsight.llm.hash_tables import HashTable, shard_of


@pytest.mark.parametrize("size", [1, 7, 8, 50_000])
def test_values_are_found_again(tmp_path, size):
    rng = np.random.default_rng(size)
    keys = rng.integers(0, 2**64, size, np.uint64)
    values = rng.integers(0, 300, (2, size)).astype(np.uint64)
    shard = shard_of(keys, 3)
    for k in range(3):
        write_compact(str(tmp_path), k, keys[shard == k], *values[:, shard == k])
    table = CompactTable(HashTable(str(tmp_path), 3), 2)
    absent = rng.integers(0, 2**64, 1000, np.uint64)
    asked = np.concatenate([absent, keys[::-1], keys[:5]])
    found, *got = table.look_up(asked, asked)
    assert found[1000:].all() and not found[:1000].any()
    expected = np.concatenate([np.zeros((2, 1000), np.uint64), values[:, ::-1], values[:, :5]], axis=1)
    assert (np.array(got) == expected).all()


def test_empty_table(tmp_path):
    write_compact(str(tmp_path), 0, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    found, values = CompactTable(HashTable(str(tmp_path), 1)).look_up(*[np.arange(3, dtype=np.uint64)] * 2)
    assert not found.any() and not values.any()
