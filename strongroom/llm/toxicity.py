"""Score toxicity with a positive-unlabelled classifier, which needs only confirmed toxic examples.

Features record the presence of words and word prefixes anywhere in a document, so no amount of
harmless text can dilute a slur. Spark computes document frequencies over a bounded sample and
selects the features that are significantly more common in confirmed toxic documents. Their
weights are fitted by ``pu_learning``. Scoring takes a single pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_columns
from strongroom.llm import pu_learning
from strongroom.llm.arrays import (
    KeyIndex,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from strongroom.llm.frames import (
    distinct_documents,
    select_id_and_text,
    select_documents,
    checkpoint_and_release,
)
from strongroom.llm.texts import ALPHANUMERIC, Words, blocks, sliding_uint64

_STEM_BYTES = 4
_MIN_PRIOR = 1e-6


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    @staticmethod
    def train(
        docs: DataFrame,
        confirmed_ids: DataFrame,
        prior: float,
        *,
        max_confirmed: int = 10_000,
        max_unlabelled: int = 40_000,
        max_features: int = 2048,
        min_evidence: float = 6.0,
    ) -> "ToxicityModel":
        """Train a model on ``docs``, using ``confirmed_ids`` as the positive examples.

        ``prior`` is the fraction of ``docs`` that is toxic, including the confirmed documents.
        Training uses deterministic samples of at most ``max_confirmed`` positives and
        ``max_unlabelled`` of all documents, with at most ``max_features`` features. A feature needs
        a log-likelihood ratio of at least ``min_evidence``, computed on deduplicated texts. If
        there are no positives or no qualifying features, every score equals the prior.
        """
        if not 0 <= prior <= 1:
            raise ValueError("the prior must be from 0 to 1")
        prior = min(max(prior, _MIN_PRIOR), 1 - _MIN_PRIOR)
        texts = distinct_documents(docs)
        ids = texts.select("doc_id")
        positive_ids = _sample_ids(
            select_documents(ids, confirmed_ids), max_confirmed, "is_positive"
        )
        labels = positive_ids.join(
            _sample_ids(ids, max_unlabelled, "is_unlabelled"), "doc_id", "full"
        )
        sample = checkpoint_and_release(
            texts.join(
                F.broadcast(checkpoint_and_release(labels.fillna(False))), "doc_id"
            )
        )

        features = _select_features(
            _deduplicate_by_text(sample), max_features, min_evidence
        )
        weights, bias = pu_learning.fit(_build_examples(sample, features), prior)
        return ToxicityModel(features, weights, float(bias))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with a ``score`` from 0 to 1. Null or empty text scores lowest.

        Rows with a null ID are dropped, duplicate rows are preserved, extra columns are ignored,
        and empty input returns no rows.
        """
        index = KeyIndex(self.features)
        weights = self.weights
        bias = self.bias

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                rows, columns = _lookup_features(block["text"], index)
                logits = np.bincount(rows, weights[columns], len(block)) + bias
                scores = pu_learning.sigmoid(logits)
                yield pa.record_batch({"doc_id": block["doc_id"], "score": scores})

        return select_id_and_text(docs).mapInArrow(
            score_batches, "doc_id long, score double"
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every occurrence of a word or a long word's prefix."""
    words = Words.of(texts, ALPHANUMERIC)
    rows = lengths_to_segment_ids(words.counts)
    long_words = np.flatnonzero(words.lengths > _STEM_BYTES)
    prefixes = sliding_uint64(words.data)[words.starts[long_words]] << np.uint64(
        64 - 8 * _STEM_BYTES
    )
    hashes = np.concatenate([words.hashes(), mix64(prefixes)])
    return np.concatenate([rows, rows[long_words]]), hashes.view(np.int64)


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns)
    pairs = pairs[run_start_mask(pairs)]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _lookup_features(texts: pa.Array, index: KeyIndex) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row, feature index) pairs for features in ``index``, sorted by row."""
    rows, hashes = _extract_features(texts)
    columns = index.find(hashes)
    return _distinct_pairs(rows[columns >= 0], columns[columns >= 0])


def _sample_ids(ids: DataFrame, sample_size: int, label_col: str) -> DataFrame:
    """Sample the IDs with the smallest hashes, pre-filtering so few rows reach the final task."""
    sample_key = F.pmod(F.xxhash64(F.lit(label_col), "doc_id"), F.lit(1 << 53)) / (
        1 << 53
    )
    candidates = ids.filter(sample_key < (2 * sample_size + 100) / max(ids.count(), 1))
    return (
        candidates.orderBy(sample_key, "doc_id")
        .limit(sample_size)
        .withColumn(label_col, F.lit(True))
    )


def _deduplicate_by_text(sample: DataFrame) -> DataFrame:
    """Keep one row per distinct text, preferring a positive example.

    Duplicates would otherwise make every word in the text look significant.
    """
    preferred_id = F.max(F.struct("is_positive", "doc_id"))["doc_id"].alias("doc_id")
    selected_ids = sample.groupBy(F.xxhash64("text")).agg(preferred_id).select("doc_id")
    return select_documents(sample, selected_ids)


def _select_features(
    sample: DataFrame, max_features: int, min_evidence: float
) -> np.ndarray:
    """Select features whose positive rate is significantly above the sample's overall rate."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, limit=4 << 20):
            rows, hashes = _extract_features(block["text"])
            features, columns = np.unique(hashes, return_inverse=True)
            rows, columns = _distinct_pairs(rows, columns)
            is_positive = block["is_positive"].to_numpy(zero_copy_only=False)[rows]
            positive_counts = np.bincount(columns[is_positive], minlength=len(features))
            totals = np.bincount(columns)
            yield pa.record_batch(
                {"feature": features, "hits": positive_counts, "total": totals}
            )

    base_rate = sample.agg(F.avg(F.col("is_positive").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.int64)
    counts = sample.mapInArrow(count_documents, "feature long, hits long, total long")
    counts = counts.groupBy("feature").agg(*sum_columns("hits", "total"))
    n_positive = F.col("hits")
    n_total = F.col("total")
    n_unlabelled = n_total - n_positive
    log_likelihood_ratio = n_positive * F.log(
        n_positive / n_total / base_rate
    ) + F.coalesce(
        n_unlabelled * F.log(n_unlabelled / n_total / (1 - base_rate)), F.lit(0.0)
    )
    significant = counts.filter(
        (n_positive > n_total * base_rate) & (log_likelihood_ratio >= min_evidence)
    )
    top_features = significant.orderBy(log_likelihood_ratio.desc(), "feature").limit(
        max_features
    )
    return top_features.toArrow()["feature"].to_numpy()


def _build_examples(
    sample: DataFrame, features: np.ndarray
) -> pu_learning.TrainingExamples:
    index = KeyIndex(features)

    def encode_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, columns = _lookup_features(block["text"], index)
            offsets = lengths_to_offsets(
                np.bincount(rows, minlength=len(block))
            ).astype(np.int32)
            feature_lists = pa.ListArray.from_arrays(offsets, columns.astype(np.int32))
            yield block.drop_columns("text").append_column("has", feature_lists)

    schema = "doc_id long, is_positive boolean, is_unlabelled boolean, has array<int>"
    table = sample.mapInArrow(encode_features, schema).toArrow().sort_by("doc_id")
    feature_lists = table["has"].combine_chunks()
    return pu_learning.TrainingExamples(
        lengths_to_segment_ids(feature_lists.value_lengths().to_numpy()),
        feature_lists.flatten().to_numpy(),
        len(features),
        table["is_positive"].to_numpy().astype(bool),
        table["is_unlabelled"].to_numpy().astype(bool),
    )
