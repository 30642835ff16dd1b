"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus won't fit on one machine, so ``anchors`` first finds candidate
substrings and partitions them into small groups (the ``home`` column) such that equal strings share
a group. Equal strings are adjacent in the group's suffix array, where they are compared byte by
byte and all but the first occurrence are removed.
See Lee et al., "Deduplicating training data makes language models better" (ACL 2022).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.anchors import COMPARE, REFINE, REPEAT, AnchorSearch
from strongroom.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
)
from strongroom.llm.frames import (
    distinct_documents,
    select_documents,
    checkpoint_and_release,
)
from strongroom.llm.suffix_array import build_suffix_arrays
from strongroom.llm.texts import blocks, split_ranges_by_size, flatten_bytes
from strongroom.operators.combine import union_by_name
from strongroom.session import get_shuffle_partitions

_HELD_BYTES = 16 << 20
_SORTED_BYTES = 1 << 19
_RESULT = """doc_id long, n_bytes long, n_removed long,
    spans array<struct<start: long, stop: long>>, kept binary"""


def remove_repeated_substrings(
    docs: DataFrame, *, min_bytes: int = 100, crowd: int = 64
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller ID, or at a lower offset in the same one.
    Substrings may overlap but never cross documents, and are matched against the original input.
    Returns ``doc_id, n_bytes, n_removed``, the maximal removed ``spans`` as byte offsets, and the
    ``kept`` bytes, which may be split mid-character. Null text is treated as empty, and short
    texts are unchanged. Passages with more than ``crowd`` copies are pre-filtered by hash, which
    doesn't affect the result.

    Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text, extra
    columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1 or crowd < 1:
        raise ValueError("min_bytes and crowd must be at least 1")
    texts = distinct_documents(docs).select(
        "doc_id", F.col("text").cast("binary").alias("data")
    )

    duplicates = []
    pending = texts.withColumn("start", F.lit(0).cast("long"))
    for is_final_pass in (False, True):
        n_bytes = pending.agg(F.sum(F.length("data"))).first()[0] or 0
        if is_final_pass and not n_bytes:
            break
        search = AnchorSearch(min_bytes, crowd, is_final_pass, n_bytes)
        classified_runs = checkpoint_and_release(
            search.verdicts(pending, get_shuffle_partitions(docs.sparkSession))
        )
        substrings = checkpoint_and_release(
            _extract_substrings(
                texts, classified_runs.filter(F.col("verdict") != REPEAT), min_bytes
            )
        )
        duplicates.append(
            classified_runs.filter(F.col("verdict") == REPEAT).drop("verdict", "home")
        )
        duplicates.append(
            _find_repeats_in_groups(
                substrings.filter(F.col("verdict") == COMPARE), min_bytes
            )
        )
        pending = substrings.filter(F.col("verdict") == REFINE)

    byte_span = F.struct(
        "start", (F.col("start") + F.col("windows") + min_bytes - 1).alias("stop")
    )
    spans = checkpoint_and_release(
        union_by_name(duplicates)
        .groupBy("doc_id")
        .agg(F.collect_list(byte_span).alias("spans"))
    )
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove_spans, _RESULT)


def _extract_substrings(
    texts: DataFrame, wanted: DataFrame, window_size: int
) -> DataFrame:
    """Extract each run of windows in ``wanted`` as ``doc_id, start, verdict, home, data``."""

    def slice_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "data"):
            doc_bytes = block["data"].to_pylist()
            rows = lengths_to_segment_ids(block["runs"].value_lengths().to_numpy())
            starts, window_counts, verdicts, group_ids = (
                block["runs"].flatten().flatten()
            )
            slices = zip(
                rows.tolist(),
                starts.to_pylist(),
                window_counts.to_pylist(),
                strict=True,
            )
            data = [
                doc_bytes[row][start : start + count + window_size - 1]
                for row, start, count in slices
            ]
            doc_ids = block["doc_id"].take(rows)
            columns = [
                doc_ids,
                starts,
                verdicts,
                group_ids,
                pa.array(data, pa.binary()),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "verdict", "home", "data"]
            )

    runs_by_doc = wanted.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "windows", "verdict", "home")).alias("runs")
    )
    return (
        select_documents(texts, wanted.select("doc_id").distinct())
        .join(runs_by_doc, "doc_id")
        .mapInArrow(
            slice_documents,
            "doc_id long, start long, verdict long, home long, data binary",
        )
    )


def _find_repeats_in_groups(substrings: DataFrame, window_size: int) -> DataFrame:
    """Return ``doc_id, start, windows`` for runs of windows seen earlier in the same group."""

    def search_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches):
            # Groups of similar size need a similar number of iterations, so sort them together.
            starts, counts = runs(batch["home"].to_numpy())
            sizes = np.add.reduceat(
                pc.binary_length(batch["data"]).to_numpy(), starts, dtype=int
            )
            size_order = np.argsort(sizes)
            for low, high in split_ranges_by_size(sizes[size_order], _SORTED_BYTES):
                group_indices = size_order[low:high]
                group_substrings = batch.take(
                    ranges(starts[group_indices], counts[group_indices])
                )
                yield _find_duplicate_windows(
                    group_substrings, sizes[group_indices], window_size
                )

    partitioned = substrings.drop("verdict").repartition(
        get_shuffle_partitions(substrings.sparkSession), "home"
    )
    partitioned = partitioned.sortWithinPartitions("home")
    return partitioned.mapInArrow(
        search_groups, "doc_id long, start long, windows long"
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``home`` into size-bounded batches without splitting a group."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) > _HELD_BYTES:
            combined = pa.concat_batches(buffer)
            last_group_start = runs(combined["home"].to_numpy())[0][-1]
            yield combined.slice(0, last_group_start)
            buffer = [combined.slice(last_group_start)]
    if buffer:
        yield pa.concat_batches(buffer)


def _find_duplicate_windows(
    substrings: pa.RecordBatch, group_sizes: np.ndarray, window_size: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(substrings["data"])
    doc_ids = substrings["doc_id"].to_numpy()
    starts = substrings["start"].to_numpy()
    byte_to_row = lengths_to_segment_ids(np.diff(offsets))
    suffixes = build_suffix_arrays(data, group_sizes)
    suffixes = suffixes[suffixes + window_size <= offsets[1:][byte_to_row[suffixes]]]

    windows = sliding_window_view(np.pad(data, (0, window_size)), window_size).view(
        f"S{window_size}"
    )[:, 0]
    is_new_value = np.ones(len(suffixes), bool)
    for low in range(
        0, len(suffixes), chunk_size := max(_SORTED_BYTES // window_size, 1)
    ):
        sorted_windows = windows[suffixes[low : low + chunk_size + 1]]
        is_new_value[low + 1 : low + chunk_size + 1] = (
            sorted_windows[1:] != sorted_windows[:-1]
        )

    # Pack a single sort key that orders windows by document, then by start offset.
    base_keys = (
        (np.unique(doc_ids, return_inverse=True)[1] << 32) + starts - offsets[:-1]
    )
    sort_keys = base_keys[byte_to_row[suffixes]] + suffixes
    min_keys = np.minimum.reduceat(sort_keys, np.flatnonzero(is_new_value))
    duplicates = np.sort(suffixes[sort_keys > min_keys[np.cumsum(is_new_value) - 1]])

    run_starts, counts = runs(
        duplicates - np.arange(len(duplicates)), byte_to_row[duplicates]
    )
    rows = byte_to_row[duplicates[run_starts]]
    doc_offsets = duplicates[run_starts] - offsets[rows] + starts[rows]
    return pa.record_batch(
        {"doc_id": doc_ids[rows], "start": doc_offsets, "windows": counts}
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "data"):
        rows, starts, stops = _merge_spans(block["spans"])
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
        doc_bytes = block["data"].to_pylist()
        for row in np.unique(rows).tolist():
            row_spans = slice(offsets[row], offsets[row + 1])
            gaps = zip(
                [0, *stops[row_spans].tolist()],
                [*starts[row_spans].tolist(), None],
                strict=True,
            )
            doc_bytes[row] = b"".join(
                doc_bytes[row][start:stop] for start, stop in gaps
            )
        spans = pa.StructArray.from_arrays([starts, stops], ["start", "stop"])
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_bytes": pc.binary_length(block["data"]).cast(pa.int64()),
                "n_removed": np.diff(lengths_to_offsets(stops - starts)[offsets]),
                "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
                "kept": pa.array(doc_bytes, pa.binary()),
            }
        )


def _merge_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans in each row and return row indices, starts and stops."""
    rows = lengths_to_segment_ids(spans.value_lengths().fill_null(0).to_numpy())
    starts, stops = (
        np.sort(rows << 32 | bounds.to_numpy()) for bounds in spans.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > stops[:-1]
    starts = starts[is_gap[:-1]]
    stops = stops[is_gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, stops & 0xFFFFFFFF
