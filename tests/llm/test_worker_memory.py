"""Tests for Python worker memory usage during and after a task. All n-grams are synthetic."""

import subprocess
import sys
import tracemalloc
from collections.abc import Callable
from pathlib import Path

import numpy as np

from strongroom.llm.frames import SharedBroadcast
from strongroom.llm.kneser_ney import _NgramTable
from strongroom.llm.packing import pack, unpack

FULL_SHARD_SIZE = 500_000
# The last array stays allocated above the freed ones, so trimming the heap top can't release them.
MEMORY_RELEASE_SCRIPT = """
import mmap
from pathlib import Path
import numpy as np
from strongroom.llm.texts import blocks

def resident():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

arrays = [np.ones(8_000) for _ in range(1_000)]
during = resident()
del arrays[:-1]
list(blocks([]))
print(during - resident())
"""


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_shard_indexing_peak_memory_is_under_twice_input_size():
    row_ids = np.arange(FULL_SHARD_SIZE)
    ngrams = np.stack([row_ids // 400, (1 << 62) + row_ids // 4, row_ids % 1_000])
    counts = row_ids % 4 + 1
    discounts = np.array([0, 0.5, 1, 1.5])
    # Row order is not guaranteed, so n-grams with the same context may not be contiguous.
    rotated_inputs = np.roll(ngrams, 93_750, axis=1), np.roll(counts, 93_750)
    table, peak_bytes = measure_peak_memory(
        lambda: _NgramTable(*rotated_inputs, discounts)
    )

    discounted_probs, backoffs = table.terms(ngrams)
    assert np.array_equal(
        discounted_probs, np.tile([0.05, 0.1, 0.15, 0.25], FULL_SHARD_SIZE // 4)
    )
    assert set(backoffs) == {0.45}
    unseen = np.array([[0, 1 << 62, 4], [1, 1 << 62, 0]]).T
    assert [list(terms) for terms in table.terms(unseen)] == [[0, 0], [0.45, 1]]
    assert peak_bytes < 2 * (ngrams.nbytes + counts.nbytes)


def test_pack_peak_memory_is_under_twice_input_size():
    row_ids = np.arange(FULL_SHARD_SIZE)
    shards = row_ids % 7
    columns = np.stack([row_ids, row_ids % 1_000, row_ids * 31 % 70_000, row_ids % 3])
    (_, blobs), peak_bytes = measure_peak_memory(lambda: pack(shards, columns))
    for shard in range(7):
        assert np.array_equal(unpack(blobs[shard : shard + 1], 4), columns[:, shard::7])
    assert peak_bytes < 2 * columns.nbytes


def test_worker_reuses_single_copy_of_broadcast_array(spark):
    broadcast = SharedBroadcast(spark, {"counts": np.arange(1_000)})

    def read_twice(_):
        first = broadcast.get()["counts"]
        second = broadcast.get()["counts"]
        return int(first.sum()), np.shares_memory(first, second), first is second

    actual = spark.sparkContext.parallelize([0], 1).map(read_twice).collect()
    assert actual == [(499_500, True, True)]


def test_freed_memory_is_released_to_os_after_last_block():
    command = [sys.executable, "-c", MEMORY_RELEASE_SCRIPT]
    repo_root = Path(__file__).parents[2]
    assert (
        int(subprocess.check_output(command, cwd=repo_root, timeout=120)) > 48_000_000
    )
