"""Executor-side text utilities: size-bounded batching, UTF-8 byte buffers and tokenization."""

import ctypes
import re
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strongroom.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets, ranges

BLOCK_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first matching pattern, or 0 if none matches."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


# Tokenization tables for lowercased text: a word is a maximal run of bytes in the same class.
ALPHANUMERIC = byte_classes(rb"[0-9a-z\x80-\xff]")
NON_SPACE = byte_classes(rb"[^\x20\x09-\x0d]")
WORDS_AND_PUNCTUATION = byte_classes(rb"[0-9a-z\x80-\xff]", rb"[^\x20\x09-\x0d]")


def split_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size is at most ``limit``.

    An item larger than ``limit`` gets its own range.
    """
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        yield start, (start := max(end, start + 1))


def blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into blocks of about ``limit`` bytes to bound intermediate array sizes."""
    row_overhead = 64
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy() + row_overhead
        for start, end in split_ranges_by_size(sizes, limit):
            yield batch.slice(start, end - start)
    _release_freed_memory()


def _release_freed_memory() -> None:
    """Return unused memory to the OS.

    Workers are reused across tasks, and Arrow and glibc would otherwise retain a task's peak usage.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with A-Z lowercased and words stored as spans of ``data``.

    Text ``i`` contains the words from ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: pa.Array, class_table: bytes) -> "Words":
        data, text_offsets = flatten_bytes(texts)
        lowercased = data.tobytes().lower()
        class_ids = np.frombuffer(
            b"\0" + lowercased.translate(class_table) + b"\0", np.uint8
        )
        is_boundary = class_ids[1:] != class_ids[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_indices = np.flatnonzero(class_ids[1:][boundaries] > 0)
        starts = boundaries[word_indices]
        offsets = np.searchsorted(starts, text_offsets)
        return Words(
            np.frombuffer(lowercased, np.uint8),
            starts,
            boundaries[word_indices + 1] - starts,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = sliding_uint64(self.data)
        hashes = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes += self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) >> 3
        word_indices = np.repeat(long_words, tail_counts)
        tail_offsets = 8 * ranges(1, tail_counts)
        tail_chunks = chunks[self.starts[word_indices] + tail_offsets]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(self.lengths[word_indices] - tail_offsets, 8)
        ]
        tail_chunks = mix64(
            tail_chunks + tail_offsets.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_words] += np.add.reduceat(
            tail_chunks, lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by a space, and their start offsets."""
        offsets = lengths_to_offsets(self.lengths + 1)
        joined = self.data.take(ranges(self.starts, self.lengths + 1), mode="clip")
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the space-joined words in each range. Ranges must be non-empty."""
        if not len(starts):
            return []
        joined, offsets = self.spaced()
        spans = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist(), strict=True)
        return [joined[start:stop] for start, stop in spans]
