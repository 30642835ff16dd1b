"""Sharded n-gram counting that co-locates all counts for a context on one shard.

All n-grams and contexts needed to score a word share the same last context word, so that word is
the shard key. A word too frequent for one shard is split across several by the preceding word, and
its bigrams are replicated to each. A unigram is stored in the first shard of its own word.
See Brants et al., "Large language models in machine translation" (EMNLP 2007).

Each n-gram is an array column of word ids: the context, nearest word first, then the target word.
Sorting therefore keeps all continuations of a context together.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.arrays import (
    KeyIndex,
    run_start_mask,
    lengths_to_offsets,
    ranges,
    runs,
    sum_by_row,
)
from strongroom.llm.frames import SharedBroadcast, checkpoint_and_release
from strongroom.llm.packing import (
    PACKED_BLOCK_BYTES,
    count_records,
    pack,
    iter_key_slices,
    unpack,
)
from strongroom.llm.texts import WORDS_AND_PUNCTUATION, Words, blocks

BEGIN, END, TAIL, FIRST_WORD = range(4)
_MAX_BUFFERED_KEYS = 750_000
_PARTIAL_COUNTS_SCHEMA = "shard long, copies long, records binary"


class Vocabulary:
    """Maps words to ids. The most frequent words (the head) get small ids, which pack compactly.

    All other words (the tail) use 63 bits of their hash as an id, so they need no lookup entry.
    """

    def __init__(self, hashes: np.ndarray, frequencies: np.ndarray):
        """``frequencies`` is indexed by head word id, with the total for the tail at ``TAIL``."""
        self._index = KeyIndex(hashes)
        self.frequencies = frequencies
        self.head_size = len(frequencies)

    def ngrams(self, texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count, and the n-gram for each word and end token."""
        words = Words.of(texts, WORDS_AND_PUNCTUATION)
        hashes = words.hashes()
        head_indices = self._index.find(hashes)
        tail_ids = np.maximum((hashes >> np.uint64(1)).view(np.int64), self.head_size)
        offsets = lengths_to_offsets(words.counts + order)
        ids = np.full(offsets[-1], BEGIN)
        word_positions = ranges(offsets[:-1] + order - 1, words.counts)
        ids[word_positions] = np.where(
            head_indices < 0, tail_ids, head_indices + FIRST_WORD
        )
        ids[offsets[1:] - 1] = END
        target_positions = np.flatnonzero(ids != BEGIN)
        return words.counts, np.stack(
            [ids[target_positions - lag] for lag in (*range(1, order), 0)]
        )


@dataclass(frozen=True)
class NgramLayout:
    """Assigns n-grams to shards. Tail words are hash-partitioned across ``tail_shards``."""

    order: int
    shards: int
    first_shard: np.ndarray
    splits: np.ndarray
    tail_shards: range

    @staticmethod
    def balanced(
        order: int, frequencies: np.ndarray, words_per_shard: int
    ) -> "NgramLayout":
        """Range-partition words into equal-sized shards by cumulative frequency."""
        offsets = lengths_to_offsets(frequencies)
        first = (offsets[:-1] // words_per_shard).astype(np.int32)
        last = (np.maximum(offsets[1:] - 1, offsets[:-1]) // words_per_shard).astype(
            np.int32
        )
        splits = last - first + 1 if order > 2 else np.ones_like(first)
        splits[TAIL] = 1
        tail_shards = range(first[TAIL], last[TAIL] + 1)
        return NgramLayout(order, int(last[-1]) + 1, first, splits, tail_shards)

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        entries = self._entries(ngrams[0])
        shards = self.first_shard[entries].astype(np.int64)
        tail = np.flatnonzero(entries == TAIL)
        shards[tail] += ngrams[0][tail] % len(self.tail_shards)
        return shards + ngrams[1] % self.splits[entries] if len(ngrams) > 2 else shards

    def packed(self, ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        """Pack sorted counts into one blob per shard and replication factor."""
        copies = (
            self.splits[self._entries(ngrams[0])].astype(np.int64)
            if len(ngrams) == 2
            else 1
        )
        keys, blobs = pack(
            self.shard_of(ngrams) + self.shards * (copies - 1), [*ngrams, counts]
        )
        return pa.record_batch(
            {
                "shard": keys % self.shards,
                "copies": keys // self.shards + 1,
                "records": blobs,
            }
        )

    def _entries(self, ids: np.ndarray) -> np.ndarray:
        return np.where(ids < len(self.splits), ids, TAIL)


@dataclass(frozen=True)
class NgramEncoding:
    """A ``Vocabulary`` and ``NgramLayout``, broadcast separately as only tokenising needs both."""

    vocabulary: SharedBroadcast
    layout: SharedBroadcast

    def get(self) -> tuple[Vocabulary, NgramLayout]:
        return self.vocabulary.get(), self.layout.get()


def shortened(ngrams: np.ndarray) -> np.ndarray:
    """Drop the most distant context word from each n-gram."""
    return np.delete(ngrams, -2, axis=0)


def build_vocabulary(texts: DataFrame, max_head_words: int) -> Vocabulary:
    """Build a vocabulary with the lowest frequency cutoff that keeps at most ``max_head_words``."""
    partials = texts.mapInArrow(_count_words, "word long, frequency long")
    words = checkpoint_and_release(
        partials.groupBy("word").agg(F.sum("frequency").alias("frequency"))
    )
    n_texts = words.filter("word IS NULL").agg(F.sum("frequency")).first()[0] or 0
    words = words.filter("word IS NOT NULL")

    # Safe to collect: frequencies that sum to n have fewer than sqrt(2n) distinct values.
    histogram = (
        words.groupBy("frequency")
        .count()
        .toArrow()
        .sort_by([("frequency", "descending")])
    )
    frequency = histogram["frequency"].to_numpy()
    n_words = histogram["count"].to_numpy()
    is_tail = np.cumsum(n_words) > max_head_words
    head = words.filter(F.col("frequency") > int(frequency[is_tail].max(initial=0)))
    head = head.toArrow().sort_by([("frequency", "descending"), ("word", "ascending")])
    special_counts = [n_texts, n_texts, (frequency * n_words)[is_tail].sum()]
    frequencies = np.concatenate([special_counts, head["frequency"].to_numpy()])
    return Vocabulary(head["word"].to_numpy(), frequencies)


def count_ngrams(texts: DataFrame, encoding: NgramEncoding) -> dict[int, DataFrame]:
    """Compute Kneser-Ney counts, returning one sharded table per order, starting at 1.

    The highest order has raw counts; lower orders have continuation counts (distinct preceding
    words). Each row holds packed ``records`` of n-grams and counts, plus their ``spectrum``: the
    counts of counts for 1, 2, 3, 4 and 5 or more.
    """

    def count_highest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, layout = encoding.get()
        ngrams = (
            vocabulary.ngrams(block["text"], layout.order)[1]
            for block in blocks(batches)
        )
        return _emit_partial_counts(ngrams, layout)

    max_order = encoding.layout.get().order
    tables = {
        max_order: _merged(
            texts.mapInArrow(count_highest, _PARTIAL_COUNTS_SCHEMA), max_order
        )
    }
    for order in range(max_order - 1, 0, -1):
        count_lower = partial(_count_lower_order, encoding.layout, order)
        tables[order] = _merged(
            tables[order + 1].mapInArrow(count_lower, _PARTIAL_COUNTS_SCHEMA), order
        )
    return tables


def collect_head_counts(unigrams: DataFrame, head_size: int) -> np.ndarray:
    """Collect the unigram counts of head words into an array indexed by word id."""

    def filter_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "records"):
            ids, counts = unpack(block["records"], 2)
            yield pa.record_batch(
                {"id": ids[ids < head_size], "count": counts[ids < head_size]}
            )

    head = unigrams.mapInArrow(filter_head, "id long, count long").toArrow()
    counts_by_id = np.zeros(head_size, np.int64)
    counts_by_id[head["id"].to_numpy()] = head["count"].to_numpy()
    return counts_by_id


def _rebatch_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate word or n-gram arrays into batches sized to fit in task memory."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(array.size for array in buffer) >= _MAX_BUFFERED_KEYS:
            batch, buffer = np.hstack(buffer), []
            yield batch
    if buffer:
        batch, buffer = np.hstack(buffer), []
        yield batch


def _emit_partial_counts(
    chunks: Iterable[np.ndarray], layout: NgramLayout
) -> Iterator[pa.RecordBatch]:
    for ngrams in _rebatch_arrays(chunks):
        yield layout.packed(*sum_by_row(ngrams, np.ones_like(ngrams[0])))


def _count_lower_order(
    layout: SharedBroadcast, order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    higher_order_ngrams = (
        ngrams for ngrams, _ in _decode_table_rows(batches, order + 1)
    )
    return _emit_partial_counts(map(shortened, higher_order_ngrams), layout.get())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts, plus a row with a null word that holds the number of texts."""
    block_sizes = []

    def hash_words(block: pa.RecordBatch) -> np.ndarray:
        block_sizes.append(len(block))
        return Words.of(block["text"], WORDS_AND_PUNCTUATION).hashes()

    for hashes in _rebatch_arrays(map(hash_words, blocks(batches))):
        words, counts = np.unique(hashes, return_counts=True)
        yield pa.record_batch({"word": words.view(np.int64), "frequency": counts})
    yield pa.record_batch(
        {"word": pa.nulls(1, pa.int64()), "frequency": [sum(block_sizes)]}
    )


def _merged(partials: DataFrame, order: int) -> DataFrame:
    partitioned = partials.repartition("shard").sortWithinPartitions("shard", "copies")
    merge = partial(_merge_shards, order=order)
    return checkpoint_and_release(
        partitioned.mapInArrow(merge, f"{_PARTIAL_COUNTS_SCHEMA}, spectrum array<long>")
    )


def _merge_shards(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    keys_per_row = _MAX_BUFFERED_KEYS // 8
    for (shard, copies), slices in groupby(
        iter_key_slices(batches, "shard", "copies"), itemgetter(0)
    ):
        # A hot context receives n-grams from every task, so aggregate them incrementally.
        ngrams = np.empty((order, 0), np.int64)
        counts = np.empty(0, np.int64)
        packed = blocks(map(itemgetter(1), slices), "records", PACKED_BLOCK_BYTES)
        for batch in _rebatch_arrays(
            np.stack(unpack(block["records"], order + 1)) for block in packed
        ):
            ngrams = np.hstack([ngrams, batch[:-1]])
            counts = np.append(counts, batch[-1])
            ngrams, counts = sum_by_row(ngrams, counts)
        for start in range(0, len(counts), keys_per_row):
            chunk = slice(start, start + keys_per_row)
            _, blob = pack(
                np.zeros_like(counts[chunk]),
                [*_delta_encode(ngrams[:, chunk]), counts[chunk]],
            )
            spectrum = [np.bincount(np.minimum(counts[chunk], 5), minlength=6)[1:]]
            yield pa.record_batch(
                {
                    "shard": [shard],
                    "copies": [copies],
                    "records": blob,
                    "spectrum": spectrum,
                }
            )


def _unpack_block_counts(
    block: pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    *ngrams, counts = unpack(block["records"], order + 1)
    return np.stack(ngrams), counts.copy()


def _delta_encode(ngrams: np.ndarray) -> np.ndarray:
    """Compress sorted n-grams by delta-encoding ids whose prefix matches the previous n-gram's."""
    deltas = ngrams.copy()
    for n in range(1, len(ngrams)):
        deltas[n, 1:] -= ngrams[n, :-1] * ~run_start_mask(*ngrams[:n])[1:]
    return deltas


def _decode_table_rows(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-grams and counts of each table row, reversing ``_delta_encode``."""
    for row in blocks(batches, "records", limit=0):
        ngrams, counts = _unpack_block_counts(row, order)
        for n in range(1, order):
            (starts, lengths), prefix_sums = runs(*ngrams[:n]), lengths_to_offsets(
                ngrams[n]
            )
            ngrams[n] = prefix_sums[1:] - np.repeat(prefix_sums[starts], lengths)
        yield ngrams, counts


def unpack_counts(
    batches: Iterable[pa.RecordBatch], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode batches of table rows into one array of n-grams and one of counts."""
    batches = list(batches)
    size = sum(count_records(batch["records"], order + 1) for batch in batches)
    ngrams = np.empty((order, size), np.int64)
    counts = np.empty(size, np.int64)
    end = 0
    for row_ngrams, row_counts in _decode_table_rows(batches, order):
        chunk = slice(end, end := end + len(row_counts))
        ngrams[:, chunk], counts[chunk] = row_ngrams, row_counts
    return ngrams, counts
