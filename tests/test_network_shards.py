"""Tests that the shard count for network training scales with the size of the history."""

from dataclasses import replace
from wakeline.settings import NetworkSettings


def test_shard_count_increases_only_for_large_history():
    sizes = (0, 1_000_000, 1_000_001, 16_000_000)
    assert [NetworkSettings().shards_for(size) for size in sizes] == [4, 4, 8, 64]
