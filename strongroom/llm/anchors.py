"""Find candidate duplicate byte ranges using minimizers, so only those need a suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the smallest
hash among its substrings of half that length, so identical windows share an anchor. Consecutive
windows with the same anchor form a *segment*. Segments are shuffled by anchor, without their bytes:

* A segment with a unique anchor contains no duplicate and is dropped.
* The rest are assigned to a comparison group (``home``), keyed by the position of the anchor's
  first segment. This keeps a long duplicate contiguous even though it spans many anchors.
* Hot anchors are pruned before and after the shuffle to prevent task skew. Later copies of an
  entire segment are marked as duplicates immediately. If many distinct segments remain, a second
  pass uses each of their windows as its own anchor.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strongroom.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    mix64,
    lengths_to_segment_ids,
    ranges,
    runs,
)
from strongroom.llm.packing import pack, iter_key_slices, unpack
from strongroom.llm.texts import blocks, sliding_uint64, flatten_bytes

# Segment statuses. A MARKER only signals that its anchor needs refinement.
UNDECIDED, COMPARE, REPEAT, REFINE, MARKER = range(5)
# Row indices of a segment array. For COMPARE segments, the key is the comparison group ID.
_DOC, _START, _WINDOWS, _VERDICT, _KEY, _DIGEST = range(6)
_PACKED = "shard long, segments binary"
_HOME_WINDOWS = 512
_HASHED_BYTES = 1 << 16
_HELD_SEGMENTS = 250_000


@dataclass(frozen=True)
class AnchorSearch:
    """A single pass of the candidate search.

    An anchor is hot if it has more than ``crowd`` segments. In the ``last`` pass, each window is
    its own anchor.
    """

    window: int
    crowd: int
    last: bool
    n_bytes: int

    @property
    def shards(self) -> int:
        """Number of shards for each to fit in memory, at about ``window / 4`` windows per segment."""
        estimated_segments = self.n_bytes // (
            1 if self.last else max(self.window // 4, 1)
        )
        return estimated_segments // _HELD_SEGMENTS + 1

    def verdicts(self, chunks_df: DataFrame, max_tasks: int) -> DataFrame:
        """Classify ``doc_id, start, data`` chunks into ``doc_id, start, windows, verdict, home`` runs.

        Pruning depends on segment order, so each task's input is sorted. This ensures that a
        retried task sends exactly the same output to each shard.
        """
        num_tasks = min(self.shards, max_tasks)
        chunks_df = chunks_df.sortWithinPartitions("doc_id", "start")
        segments_df = chunks_df.mapInArrow(self._send_segments, _PACKED)
        classified_df = _partition_by_shard(segments_df, num_tasks).mapInArrow(
            self._judge_anchors, _PACKED
        )
        return _partition_by_shard(classified_df, num_tasks).mapInArrow(
            _merge_segment_batches,
            "doc_id long, start long, windows long, verdict long, home long",
        )

    def _send_segments(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        segment_arrays = (
            array
            for block in blocks(batches, "data")
            for array in self._segments(block)
        )
        for segments in _rebatch_arrays(segment_arrays):
            self._thin(segments)
            is_classified = (segments[_VERDICT] == REPEAT) | (
                segments[_VERDICT] == REFINE
            )
            classified = _merge_adjacent_segments(segments[:, is_classified])
            yield self._packed(classified, classified[_DOC])
            pending = np.hstack([segments[:, ~is_classified], _build_markers(segments)])
            yield self._packed(pending, pending[_KEY])

    def _judge_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for shard_arrays in _iter_shards(batches):
            buffer, buffer_limit = [], 4 * _HELD_SEGMENTS
            for segments in shard_arrays:
                buffer.append(segments)
                if sum(array.shape[1] for array in buffer) > buffer_limit:
                    buffer = [(yield from self._send_decided(buffer))]
                    buffer_limit = max(buffer_limit, 2 * buffer[0].shape[1])
            pending = yield from self._send_decided(buffer)
            candidates = _assign_anchor_groups(pending)
            yield self._packed(candidates, candidates[_DOC])

    def _send_decided(self, buffer: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Prune the buffered segments, yield the classified ones and return the rest."""
        segments = np.hstack(buffer)
        buffer.clear()
        is_pending = (segments[_VERDICT] == UNDECIDED) | (segments[_VERDICT] == MARKER)
        passthrough = segments[:, ~is_pending]
        segments = segments[:, is_pending]
        self._thin(segments)
        is_classified = (segments[_VERDICT] == REPEAT) | (segments[_VERDICT] == REFINE)
        classified = _merge_adjacent_segments(
            np.hstack([passthrough, segments[:, is_classified]])
        )
        yield self._packed(classified, classified[_DOC])
        return np.hstack(
            [segments[:, segments[_VERDICT] == UNDECIDED], _build_markers(segments)]
        )

    def _segments(self, block: pa.RecordBatch) -> Iterator[np.ndarray]:
        data, offsets = flatten_bytes(block["data"])
        doc_ids = block["doc_id"].to_numpy()
        shifts = block["start"].to_numpy() - offsets[:-1]
        anchor_length = (self.window + 1) // 2
        max_anchor_offset = self.window - anchor_length
        for low in range(0, len(data) - self.window + 1, _HASHED_BYTES):
            high = low + _HASHED_BYTES
            hashes = _substring_hashes(
                data[low : high + self.window - 1], anchor_length
            )
            row_starts = offsets[:-1].clip(low, high)
            row_ends = (offsets[1:] - self.window + 1).clip(low, high)
            counts = np.maximum(row_ends - row_starts, 0)
            windows = ranges(row_starts - low, counts)
            row_ids = lengths_to_segment_ids(counts)

            anchor_positions = (
                windows
                if self.last
                else _minimizer_positions(hashes, max_anchor_offset + 1)[windows]
            )
            starts, counts = runs(anchor_positions, row_ids)
            first_pos = windows[starts]
            anchor_pos = anchor_positions[starts]
            row_ids = row_ids[starts]
            tail_hash = hashes[first_pos + counts - 1 + max_anchor_offset]
            anchor = mix64(
                hashes[anchor_pos] * GOLDEN_RATIO_64 + tail_hash
                if self.last
                else hashes[anchor_pos]
            )
            layout = (counts << 32 | anchor_pos - first_pos).view(np.uint64)
            digest = mix64(
                mix64(mix64(hashes[first_pos] + layout) + hashes[anchor_pos])
                + tail_hash
            )
            key = (anchor >> np.uint64(15)).view(np.int64)
            doc_offset = first_pos + low + shifts[row_ids]
            status = np.full(len(row_ids), UNDECIDED)
            yield np.stack(
                [
                    doc_ids[row_ids],
                    doc_offset,
                    counts,
                    status,
                    key,
                    digest.view(np.int64),
                ]
            )

    def _thin(self, segments: np.ndarray) -> None:
        """Classify the segments of hot anchors in place. Safe to apply to any subset."""
        order = np.argsort(segments[_KEY])
        order = order[self._is_crowded(segments, order)]
        order = order[np.lexsort(segments[:, order][[_START, _DOC, _DIGEST, _KEY]])]
        doc_id, start, _, status, key, digest = segments[:, order]
        first_idx = np.repeat(*runs(key, digest))
        is_duplicate = (status != MARKER) & (
            (doc_id != doc_id[first_idx]) | (start != start[first_idx])
        )
        segments[_VERDICT, order[is_duplicate]] = REPEAT
        if not self.last:
            order = order[~is_duplicate]
            order = order[self._is_crowded(segments, order)]
            segments[_VERDICT, order[segments[_VERDICT, order] != MARKER]] = REFINE

    def _is_crowded(self, segments: np.ndarray, anchor_order: np.ndarray) -> np.ndarray:
        starts, counts = runs(segments[_KEY, anchor_order])
        has_marker = np.logical_or.reduceat(
            segments[_VERDICT, anchor_order] == MARKER, starts
        )
        return np.repeat((counts > self.crowd) | has_marker, counts)

    def _packed(self, segments: np.ndarray, shard_keys: np.ndarray) -> pa.RecordBatch:
        shard_ids = (mix64(shard_keys.view(np.uint64)) % np.uint64(self.shards)).view(
            np.int64
        )
        return pa.record_batch(list(pack(shard_ids, segments)), ["shard", "segments"])


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of the given length using prefix doubling."""
    span = min(length, 8)
    hashes = mix64(sliding_uint64(data) << np.uint64(64 - 8 * span))
    while span < length:
        step = min(span, length - span)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        hashes ^= hashes >> np.uint64(29)
        span += step
    return hashes[: len(data) - length + 1]


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of the upper 32 bits in each window of ``width`` hashes."""
    minima = hashes.view(np.int64) >> 32 << 32 | np.arange(len(hashes))
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima & 0xFFFFFFFF


def _build_markers(segments: np.ndarray) -> np.ndarray:
    keys = np.unique(segments[_KEY, segments[_VERDICT] >= REFINE])
    markers = np.zeros((len(segments), len(keys)), np.int64)
    markers[_VERDICT], markers[_KEY] = MARKER, keys
    return markers


def _assign_anchor_groups(segments: np.ndarray) -> np.ndarray:
    """Return the segments that share an anchor, each assigned to its comparison group."""
    order = np.argsort(segments[_KEY])
    _, counts = runs(segments[_KEY, order])
    candidates = segments[:, order[np.repeat(counts > 1, counts)]]
    candidates = candidates[:, np.lexsort(candidates[[_START, _DOC, _KEY]])]
    starts, counts = runs(candidates[_KEY])
    doc_id = candidates[_DOC, starts].view(np.uint64)
    start = candidates[_START, starts].view(np.uint64)
    group_ids = mix64(mix64(doc_id) + start // np.uint64(_HOME_WINDOWS)) >> np.uint64(
        15
    )
    candidates[_VERDICT], candidates[_KEY], candidates[_DIGEST] = (
        COMPARE,
        np.repeat(group_ids, counts),
        0,
    )
    return candidates


def _merge_adjacent_segments(segments: np.ndarray) -> np.ndarray:
    """Merge adjacent segments with the same status and comparison group."""
    segments = segments[:, np.lexsort(segments[[_START, _DOC]])]
    segments[_KEY, segments[_VERDICT] != COMPARE] = segments[_DIGEST] = 0
    is_run_start = run_start_mask(segments[_DOC], segments[_VERDICT], segments[_KEY])
    is_run_start[1:] |= (
        segments[_START, 1:] != segments[_START, :-1] + segments[_WINDOWS, :-1]
    )
    merged = segments[:, is_run_start]
    merged[_WINDOWS] = np.add.reduceat(segments[_WINDOWS], np.flatnonzero(is_run_start))
    return merged


def _merge_segment_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard_arrays in _iter_shards(batches):
        for segments in _rebatch_arrays(shard_arrays, 4 * _HELD_SEGMENTS):
            names = ["doc_id", "start", "windows", "verdict", "home"]
            yield pa.record_batch(
                list(_merge_adjacent_segments(segments)[:_DIGEST]), names
            )


def _partition_by_shard(packed_df: DataFrame, num_partitions: int) -> DataFrame:
    partitioned_df = packed_df.repartitionById(
        num_partitions, packed_df["shard"].cast("int")
    )
    return partitioned_df.sortWithinPartitions("shard", "segments")


def _iter_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of bounded-size segment arrays for each shard."""
    for _, slices in groupby(iter_key_slices(batches, "shard"), itemgetter(0)):
        shard_blocks = blocks(map(itemgetter(1), slices), "segments")
        yield (
            np.stack(unpack(block["segments"], _DIGEST + 1)) for block in shard_blocks
        )


def _rebatch_arrays(
    arrays: Iterable[np.ndarray], size: int = _HELD_SEGMENTS
) -> Iterator[np.ndarray]:
    buffer, count = [], 0
    for array in arrays:
        buffer.append(array)
        count += array.shape[1]
        if count >= size:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)
