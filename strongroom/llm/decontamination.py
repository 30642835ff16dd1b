"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each benchmark item is split into sliding windows, represented as sets of (shingle, offset) pairs.
A document span of the same length *contains* a window if enough shingles match at the same offsets.
If ``needed`` of ``n`` shingles must match, any ``n - needed + 1`` of them must include a match, so
only a prefix of that size is joined, ordered by ascending corpus frequency. Candidate pairs are
pruned with length and positional filters, then verified by comparing their words.
See Xiao et al., "Efficient similarity joins for near duplicate detection" (WWW 2008).

The corpus is scanned once and never shuffled: a size-bounded Bloom filter drops shingles that are
not in the benchmark before the join. There is no limit on the benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.arrays import GOLDEN_RATIO_64, lengths_to_segment_ids, ranges
from strongroom.llm.frames import distinct_documents, salt, checkpoint_and_release
from strongroom.llm.texts import ALPHANUMERIC, Words, blocks

_ABSENT = 255
_SLOTS_PER_SHINGLE = 64
_PAGE_BITS = 16
_OCCURRENCE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "n_words", "shingle", "position")]
    + [
        (name, pa.int64())
        for name in ("passed_before", "passed_after", "context_start")
    ]
    + [("context", pa.string())]
)


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    shingle_words: int = 5,
    min_containment: Fraction = Fraction(1),
    min_share: Fraction = Fraction(1, 20),
    max_sieve_bits: int = 27,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than ``window_words`` forms a single window,
    and an item with no words matches nothing. A ``min_containment`` of 1 requires an exact match.

    Returns ``doc_id, n_words, n_hit``, the matched ``spans`` as word offsets, the sorted non-null
    ``item_ids``, and ``contaminated``, which is true if the fraction of matched words is nonzero
    and at least ``min_share``. The broadcast Bloom filter uses at most ``2 ** max_sieve_bits``
    bytes. An undersized filter increases shuffle volume but does not change the result.

    Null text has no words, and duplicate items count once. Documents with a null id are dropped,
    and the rest are deduplicated by id, keeping the lexicographically greatest text. Extra columns
    are ignored. An empty corpus returns no rows, and an empty benchmark matches nothing.
    """
    if not (1 <= shingle_words <= window_words < _ABSENT and 0 < min_containment <= 1):
        raise ValueError(
            "needs 1 <= shingle_words <= window_words < 255, and 0 < containment <= 1"
        )
    windows = checkpoint_and_release(
        _build_benchmark_windows(
            benchmark, window_words, shingle_words, min_containment
        )
    )
    bloom_filter = _Sieve.of(windows, window_words, max_sieve_bits)
    schema = (
        ", ".join(f"{name} long" for name in _OCCURRENCE_SCHEMA.names[:-1])
        + ", context string"
    )
    scanned_df = checkpoint_and_release(
        distinct_documents(docs).mapInArrow(bloom_filter.sightings, schema)
    )

    occurrences = scanned_df.filter("shingle IS NOT NULL").withColumn(
        "salt", salt(docs, "doc_id")
    )
    matches = _verify_candidates(
        occurrences.join(
            _select_prefix_shingles(windows, occurrences), ["shingle", "salt"]
        )
    )
    doc_lengths = scanned_df.filter("shingle IS NULL").select("doc_id", "n_words")
    return _aggregate_by_document(
        doc_lengths.unionByName(matches, allowMissingColumns=True), min_share
    )


def _shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[offset : offset + count]
    return hashes.view(np.int64)


def _build_benchmark_windows(
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: Fraction,
) -> DataFrame:
    """Return each item's distinct windows with ``words, length, shingles, needed, width``."""

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            words = Words.of(block["text"], ALPHANUMERIC)
            hashes = words.hashes()
            lengths = np.minimum(words.counts, window_words)
            for length in np.unique(lengths[lengths > 0]).tolist():
                width = min(length, shingle_words)
                counts = np.where(lengths == length, words.counts - length + 1, 0)
                starts = ranges(words.offsets[:-1], counts)
                n_shingles = length - width + 1
                shingles = _shingle_hashes(hashes, width)[
                    starts[:, None] + np.arange(n_shingles)
                ]
                offsets = np.arange(0, shingles.size + 1, n_shingles, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "item_id": block["item_id"].take(
                            lengths_to_segment_ids(counts)
                        ),
                        "words": pa.array(
                            words.phrases(starts, starts + length), pa.string()
                        ),
                        "length": np.full(len(starts), length),
                        "shingles": pa.ListArray.from_arrays(offsets, shingles.ravel()),
                    }
                )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    windows = benchmark.select("item_id", F.col("text").cast("string")).mapInArrow(
        extract_windows,
        f"item_id {id_type}, words string, length long, shingles array<long>",
    )
    threshold = Fraction(min_containment).limit_denominator()
    min_matches = F.ceil(
        F.size("shingles") * threshold.numerator / threshold.denominator
    )
    return windows.distinct().withColumns(
        {"needed": min_matches, "width": F.col("length") - F.size("shingles") + 1}
    )


@dataclass(frozen=True)
class _Sieve:
    """Bloom filter of benchmark shingles whose slots store the minimum required match count."""

    slots: np.ndarray
    bits: int
    widths: list[int]
    window_words: int

    @staticmethod
    def of(windows: DataFrame, window_words: int, max_bits: int) -> "_Sieve":
        shingles = windows.select(
            F.explode("shingles").alias("shingle"), "needed", "width"
        )
        summary = shingles.agg(
            F.approx_count_distinct("shingle"), F.collect_set("width")
        )
        n_distinct, widths = summary.first()
        bits = max(min((n_distinct * _SLOTS_PER_SHINGLE).bit_length(), max_bits), 1)
        hashes_sql = f"array(shiftright(shingle, {64 - bits}), shingle)"
        entries = shingles.selectExpr(f"explode({hashes_sql}) AS slot", "needed")
        entries = entries.groupBy(F.expr(f"slot & {(1 << bits) - 1} AS slot")).agg(
            F.min("needed").alias("needed")
        )
        by_page = entries.withColumn("page", F.shiftright("slot", _PAGE_BITS)).groupBy(
            "page"
        )
        slots = np.full(
            (max((1 << bits) >> _PAGE_BITS, 1), 1 << _PAGE_BITS), _ABSENT, np.uint8
        )
        for page, data in by_page.applyInArrow(
            _build_dense_page, "page long, data binary"
        ).collect():
            slots[page] = np.frombuffer(data, np.uint8)
        return _Sieve(slots.ravel(), bits, widths, window_words)

    def sightings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one word-count row per document and one row per candidate shingle occurrence."""
        for block in blocks(batches):
            words = Words.of(block["text"], ALPHANUMERIC)
            doc_ids = block["doc_id"].to_numpy()
            null_columns = [
                pa.nulls(len(block), dtype) for dtype in _OCCURRENCE_SCHEMA.types[2:]
            ]
            yield pa.record_batch(
                [doc_ids, words.counts, *null_columns], _OCCURRENCE_SCHEMA
            )
            hashes = words.hashes()
            for width in self.widths:
                yield self._passing(
                    doc_ids, words, _shingle_hashes(hashes, width), width
                )

    def _passing(
        self, doc_ids: np.ndarray, words: Words, shingles: np.ndarray, width: int
    ) -> pa.RecordBatch:
        mask = (1 << self.bits) - 1
        max_offset = self.window_words - width
        pos = np.flatnonzero(self.slots[shingles >> 64 - self.bits & mask] != _ABSENT)
        hashes = shingles[pos]
        min_matches = np.maximum(
            self.slots[hashes >> 64 - self.bits & mask], self.slots[hashes & mask]
        )
        pos = pos[min_matches != _ABSENT]
        min_matches = min_matches[min_matches != _ABSENT]

        n_before = np.arange(len(pos)) - np.searchsorted(pos, pos - max_offset)
        n_after = (
            np.searchsorted(pos, pos + max_offset, side="right")
            - np.arange(len(pos))
            - 1
        )
        row = np.searchsorted(words.offsets, pos, side="right") - 1
        viable = (n_before + 1 + n_after >= min_matches) & (
            pos + width <= words.offsets[row + 1]
        )
        pos = pos[viable]
        n_before = n_before[viable]
        n_after = n_after[viable]
        row = row[viable]

        doc_start = words.offsets[row]
        context_start = np.maximum(pos - max_offset, doc_start)
        context = words.phrases(
            context_start, np.minimum(pos + self.window_words, words.offsets[row + 1])
        )
        int_columns = [
            doc_ids[row],
            words.counts[row],
            shingles[pos],
            pos - doc_start,
            n_before,
            n_after,
        ]
        columns = [
            *int_columns,
            context_start - doc_start,
            pa.array(context, pa.string()),
        ]
        return pa.record_batch(columns, _OCCURRENCE_SCHEMA)


def _build_dense_page(entries: pa.Table) -> pa.Table:
    page = np.full(1 << _PAGE_BITS, _ABSENT, np.uint8)
    page[entries["slot"].to_numpy() % len(page)] = entries["needed"].to_numpy()
    return pa.table({"page": entries["page"][:1], "data": [page.tobytes()]})


def _select_prefix_shingles(windows: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Select each window's rarest shingles, replicated for each salt they have in the corpus."""
    frequencies = (
        occurrences.groupBy("shingle", "salt")
        .count()
        .groupBy("shingle")
        .agg(F.sum("count").alias("occurrences"), F.collect_list("salt").alias("salts"))
    )
    shingles = windows.select("*", F.posexplode("shingles").alias("offset", "shingle"))
    shingles = shingles.drop("shingles").join(frequencies, "shingle", "left")
    rarest_first = Window.partitionBy("item_id", "words").orderBy(
        F.asc_nulls_first("occurrences"), "shingle", "offset"
    )
    ranked_df = shingles.withColumn("rank", F.row_number().over(rarest_first))
    prefix_df = ranked_df.filter("rank <= (length - width + 1) - needed + 1")
    return prefix_df.withColumn("salt", F.explode("salts")).drop(
        "salts", "occurrences", "rank"
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    in_bounds = "position >= offset AND position - offset + length <= n_words"
    max_overlap = "least(passed_before, offset) + 1 + least(passed_after, length - width - offset)"
    pruned_df = candidates.filter(f"{in_bounds} AND {max_overlap} >= needed")
    start = F.expr("position - offset - context_start + 1")
    aligned_df = pruned_df.withColumns(
        {
            "found": F.slice(F.split("context", " "), start, F.col("length")),
            "wanted": F.split("words", " "),
        }
    )
    overlap = """size(filter(sequence(1, length - width + 1),
        i -> slice(found, i, width) = slice(wanted, i, width)))"""
    return aligned_df.filter(f"found = wanted OR {overlap} >= needed").selectExpr(
        "doc_id",
        "n_words",
        "item_id",
        "struct(position - offset AS start, length) AS stretch",
    )


def _aggregate_by_document(df: DataFrame, min_share: Fraction) -> DataFrame:
    expand_span_sql = "s -> sequence(s.start, s.start + s.length - 1)"
    hit_positions_sql = f"flatten(transform(collect_set(stretch), {expand_span_sql}))"
    totals = df.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"),
        F.sort_array(F.array_distinct(F.expr(hit_positions_sql))).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    spans_sql = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (low, high) -> named_struct('start', low, 'stop', high + 1))"""
    threshold = Fraction(min_share).limit_denominator()
    n_hit = F.size("hit").cast("long")
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return totals.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.expr(spans_sql).alias("spans"),
        "item_ids",
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )
