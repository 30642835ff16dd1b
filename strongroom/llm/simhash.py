"""Cluster near-duplicate documents by joining SimHash fingerprints on Golay-code keys.

Only distinct fingerprints are keyed and joined, so a group of exact duplicates costs one row.
Buckets too large to self-join are split without losing matches: two fingerprints within Hamming
distance 2 have a *midpoint* within distance 1 of both, and at most 65 fingerprints can share one.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from strongroom.llm.arrays import lengths_to_segment_ids, ranges
from strongroom.llm.frames import (
    distinct_documents,
    select_id_and_text,
    lookup_join,
    checkpoint_and_release,
)
from strongroom.llm.golay import TOLERATED_ERRORS, fuzzy_keys
from strongroom.llm.texts import NON_SPACE, Words, blocks
from strongroom.operators.combine import with_group_aggregates
from strongroom.operators.components import connected_components

SEED = 42
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_bucket: int = 64,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every document.

    Fingerprints are connected if their Hamming distance is at most ``max_distance`` (0, 1 or 2),
    and ``component_id`` is the smallest document ID in the connected component. Null texts and
    texts with no words get fingerprint 0, which is matched like any other. ``max_bucket`` limits
    the size of self-joined buckets and doesn't affect the result.

    Rows with a null ID are dropped, duplicate IDs keep the lexicographically greatest text, extra
    columns are ignored, and empty input returns no rows.
    """
    fingerprints = checkpoint_and_release(
        compute_fingerprints(distinct_documents(docs), shingle_words)
    )
    aggregates = F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    groups = checkpoint_and_release(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )
    edges = find_fingerprint_edges(
        groups.select("fingerprint"), max_distance, max_bucket
    )

    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    connected_groups = with_group_aggregates(
        checkpoint_and_release(groups.join(components, "fingerprint")),
        ["component"],
        "fingerprint",
        {"least_id": ("min", "first_id")},
    )
    # Most documents are singletons, so they can be left out of the label lookup.
    labels = groups.join(
        connected_groups.select("fingerprint", "least_id"), "fingerprint", "left"
    )
    labels = labels.filter("copies > 1 OR least_id IS NOT NULL").drop("copies")
    return lookup_join(
        fingerprints, labels, ["fingerprint"], "doc_id", "left"
    ).selectExpr(
        "doc_id", "fingerprint", "coalesce(least_id, first_id, doc_id) AS component_id"
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the document's shingle hashes.
    Text is split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time,
    and a text with too few words for a full shingle is treated as a single shingle.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            fingerprints = _simhash(Words.of(block["text"], NON_SPACE), shingle_words)
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "fingerprint": fingerprints}
            )

    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    return select_id_and_text(docs).mapInArrow(
        fingerprint_batches, "doc_id long, fingerprint long"
    )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Return verified edges ``a, b`` that connect all fingerprints within ``max_distance``.

    ``fingerprints`` must already be deduplicated.
    """
    if not 0 <= max_distance <= TOLERATED_ERRORS:
        raise ValueError(f"Golay keys tolerate 0 to {TOLERATED_ERRORS} differing bits")
    with_keys = checkpoint_and_release(
        fingerprints.mapInArrow(_emit_fuzzy_keys, "fingerprint long, key long")
    )
    with_sizes = with_group_aggregates(
        with_keys, ["key"], "fingerprint", {"size": ("sum", "1")}
    )
    candidate_buckets = checkpoint_and_release(with_sizes.filter("size > 1"))

    small_buckets = candidate_buckets.filter(F.col("size") <= max_bucket)
    pairs = small_buckets.selectExpr("key", "fingerprint AS a").join(
        small_buckets.selectExpr("key", "fingerprint AS b"), "key"
    )
    hot_key_fingerprints = (
        candidate_buckets.filter(F.col("size") > max_bucket)
        .select("fingerprint")
        .distinct()
    )
    candidates = (
        pairs.filter("a < b")
        .select("a", "b")
        .union(_build_midpoint_edges(hot_key_fingerprints))
    )
    return candidates.filter(F.bit_count(F.expr("a ^ b")).between(1, max_distance))


def _build_midpoint_edges(fingerprints: DataFrame) -> DataFrame:
    """Connect fingerprints sharing a midpoint to the one nearest it, using the smallest on ties."""
    masks_sql = (
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    with_masks = fingerprints.selectExpr("fingerprint", f"explode({masks_sql}) AS flip")
    groups = with_masks.groupBy(F.expr("fingerprint ^ flip AS midpoint")).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return groups.filter("size(members) > 1").selectExpr(
        "if(array_contains(members, midpoint), midpoint, array_min(members)) AS a",
        "explode(members) AS b",
    )


def _emit_fuzzy_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints, keys = fuzzy_keys(batch["fingerprint"].to_numpy())
        yield pa.record_batch({"fingerprint": fingerprints, "key": keys})


def _simhash(words: Words, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = ranges(words.offsets[:-1], shingle_counts)
    text_ids = lengths_to_segment_ids(shingle_counts)
    shingles = words.phrases(starts, starts + widths[text_ids])
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
    )

    # Building a histogram per byte takes an eighth as many passes as counting each bit.
    bin_offsets, bit_counts = text_ids * 256, []
    for byte_values in hashes.view(np.uint8).reshape(-1, 8).T:
        histogram = np.bincount(
            bin_offsets + byte_values, minlength=256 * len(shingle_counts)
        )
        bit_counts.append(histogram.reshape(-1, 256) @ _BYTE_TO_BITS)
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
