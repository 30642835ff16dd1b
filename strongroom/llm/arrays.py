"""NumPy helpers for runs and ranges in flat arrays."""

import numpy as np

# SplitMix64 finalizer multipliers, and 2**64 divided by the golden ratio.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_ROWS = 1 << 15


def chunk_slices(num_rows: int) -> list[slice]:
    """Split ``num_rows`` rows into slices to bound the size of temporary arrays."""
    return [
        slice(start, start + _CHUNK_ROWS) for start in range(0, num_rows, _CHUNK_ROWS)
    ]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    lengths = np.empty_like(starts)
    lengths[:-1] = starts[1:]
    lengths[-1:] = len(columns[0])
    lengths -= starts
    return starts, lengths


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order and the sum of values for each key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(run_start_mask(keys))
    return keys[starts], np.add.reduceat(values[order], starts)


def sum_by_row(
    columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate like ``sum_by_key``, using a composite key of non-negative integer columns."""
    order, starts = _sorted_runs(columns)
    sums = np.add.reduceat(values[order], starts)
    order = order[starts]
    return columns.take(order, axis=1), sums


def _sorted_runs(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row sort order and the start of each run of equal rows in that order."""
    keys = np.zeros(columns.shape[1], np.int64)
    rank_threshold = 1 << 20
    for column in columns:
        # Replace large values with dense ranks, which preserves ordering and equality.
        column, large_idx = column.copy(), np.flatnonzero(column >= rank_threshold)
        column[large_idx] = (
            rank_threshold + np.unique(column[large_idx], return_inverse=True)[1]
        )
        radix = int(column.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + column
    order = np.argsort(keys)
    return order, np.flatnonzero(run_start_mask(keys[order]))


class KeyIndex:
    """Hash index from distinct 64-bit keys to their positions, for bulk random lookups.

    Uses open addressing with a load factor of at most 0.25, so most lookups need a single probe.
    """

    def __init__(self, keys: np.ndarray):
        self._keys = np.append(keys.astype(np.uint64), np.uint64(0))
        self._bits = max(4 * len(keys) - 1, 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        pending = np.arange(len(keys))
        slot = self._home(self._keys[:-1])
        while len(pending):
            is_empty = self._slots[slot] < 0
            self._slots[slot[is_empty]] = pending[is_empty]
            has_collision = self._slots[slot] != pending
            pending = pending[has_collision]
            slot = (slot[has_collision] + 1) % len(self._slots)

    def find(self, query_keys: np.ndarray) -> np.ndarray:
        """Return the position of each query key, or -1 if not found."""
        query_keys = query_keys.view(np.uint64)
        slot = self._home(query_keys)
        positions = self._slots[slot]
        pending = np.flatnonzero(
            (positions >= 0) & (self._keys[positions] != query_keys)
        )
        while len(pending):
            slot[pending] = (slot[pending] + 1) % len(self._slots)
            positions[pending] = probed = self._slots[slot[pending]]
            pending = pending[
                (probed >= 0) & (self._keys[probed] != query_keys[pending])
            ]
        return positions

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> np.uint64(64 - self._bits)).view(np.int64)


class RowIndex:
    """Hash index from rows of 64-bit integers to their positions. Input columns are not copied.

    Uses open addressing with a load factor of at most 0.5. Duplicate rows share a single entry.
    Rows are compared in full, so hash collisions never cause false matches.
    """

    def __init__(self, columns: np.ndarray):
        self._columns = columns
        is_run_start = run_start_mask(*columns)
        self._bits = max(2 * int(is_run_start.sum()) - 1, 1).bit_length()
        self._slots = np.full(1 << self._bits, -1, np.int32)
        for chunk in chunk_slices(len(is_run_start)):
            pending = chunk.start + np.flatnonzero(is_run_start[chunk])
            slot = self._home(columns[:, chunk])[is_run_start[chunk]]
            while len(pending):
                is_empty = self._slots[slot] < 0
                self._slots[slot[is_empty]] = pending[is_empty]
                pending, slot = self._displaced(columns, pending, slot)

    def find(self, query_columns: np.ndarray) -> np.ndarray:
        """Return the position of each query row, or -1 if not found."""
        positions = np.empty(query_columns.shape[1], np.int64)
        for chunk in chunk_slices(len(positions)):
            slot = self._home(query_columns[:, chunk])
            pending = chunk.start + np.arange(len(slot))
            while len(pending):
                positions[pending] = probed = self._slots[slot]
                occupied = np.flatnonzero(probed >= 0)
                pending, slot = self._displaced(
                    query_columns, pending[occupied], slot[occupied]
                )
        return positions

    def _displaced(
        self, columns: np.ndarray, row_ids: np.ndarray, slot: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``row_ids`` whose slot holds a different row, and the next slots to probe."""
        stored_ids = self._slots[slot].astype(np.int64)
        has_collision = np.zeros(len(row_ids), bool)
        for indexed_column, column in zip(self._columns, columns, strict=True):
            has_collision |= indexed_column[stored_ids] != column[row_ids]
        collisions = np.flatnonzero(has_collision)
        return row_ids[collisions], (slot[collisions] + 1) & (len(self._slots) - 1)

    def _home(self, columns: np.ndarray) -> np.ndarray:
        keys = np.zeros(columns.shape[1], np.uint64)
        for column in columns:
            keys = keys * GOLDEN_RATIO_64 + column.view(np.uint64)
        return (mix64(keys) >> np.uint64(64 - self._bits)).view(np.int64)
