"""Packing of small integer records into binary blobs to reduce shuffle overhead.

Shuffling a Spark row costs about 40 bytes and a microsecond, too much for one row per word.
Instead, each task sends one blob of varint-encoded records to each shard.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from strongroom.llm.arrays import chunk_slices, lengths_to_offsets, runs
from strongroom.llm.texts import to_binary_array, flatten_bytes

# Unpacking needs about 20x the blob size in memory, so packed blocks are smaller than text blocks.
PACKED_BLOCK_BYTES = 1 << 18
_MORE, _SEVEN = np.uint8(0x80), np.uint64(7)


def pack(
    shards: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct shards and one blob of records per shard, preserving record order.

    The first column is delta-encoded, so it compresses best when sorted in ascending order.
    """
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    shards = shards[order]
    starts, _ = runs(shards)
    shards = shards[starts]
    deltas = columns[0][order].astype(np.uint64)
    base_values = deltas[starts]
    deltas[1:] = np.diff(deltas)
    deltas[starts] = base_values
    buffers = [np.empty(0, np.uint8)]
    bounds = np.zeros(len(order) + 1, np.int64)
    for chunk in chunk_slices(len(order)):
        fields = [
            deltas[chunk],
            *(column[order[chunk]].astype(np.uint64) for column in columns[1:]),
        ]
        data, offsets = _to_varints(np.column_stack(fields).ravel())
        buffers.append(data)
        bounds[1:][chunk] = bounds[chunk.start] + offsets[len(columns) :: len(columns)]
    return shards, to_binary_array(
        np.concatenate(buffers), bounds[np.append(starts, len(order))]
    )


def unpack(blobs: pa.Array, n_columns: int) -> list[np.ndarray]:
    """Decode all records in the blobs into ``n_columns`` arrays of signed 64-bit integers."""
    data, byte_offsets = flatten_bytes(blobs)
    values, value_ends = _from_varints(data)
    columns = list(values.view(np.int64).reshape(-1, n_columns).T)
    offsets = np.searchsorted(value_ends, byte_offsets) // n_columns
    prefix_sums = lengths_to_offsets(columns[0])
    columns[0] = prefix_sums[1:] - np.repeat(
        prefix_sums[offsets[:-1]], np.diff(offsets)
    )
    return columns


def count_records(blobs: pa.Array, n_columns: int) -> int:
    """Count the records that ``unpack`` would return, without decoding them."""
    return int(np.count_nonzero(flatten_bytes(blobs)[0] < _MORE)) // n_columns


def iter_key_slices(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield ``(key values, slice)`` for each run of equal keys in each sorted batch."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, length in zip(*runs(*columns), strict=True):
            yield tuple(column[start].item() for column in columns), batch.slice(
                start, length
            )


def _to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode varints: seven bits per byte, least significant first, plus a continuation bit."""
    lengths = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        lengths += values >= np.uint64(1 << bits)
    offsets = lengths_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _MORE
        pending = np.flatnonzero(values >= _MORE)
        values = values[pending] >> _SEVEN
        positions = positions[pending] + 1
    data[offsets[1:] - 1] &= ~_MORE
    return data, offsets


def _from_varints(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints, returning the values and the position of each one's last byte."""
    ends = np.flatnonzero(data < _MORE)
    values = data[ends].astype(np.uint64)
    pending = np.flatnonzero(data[ends - 1] >= _MORE)
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << _SEVEN | data[positions] & ~_MORE
        remaining = np.flatnonzero(data[positions - 1] >= _MORE)
        pending = pending[remaining]
        positions = positions[remaining] - 1
    return values, ends
