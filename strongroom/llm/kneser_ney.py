"""An interpolated modified Kneser-Ney language model with sharded n-gram counts.

To score a corpus, each word and its context are shuffled to the shard that holds their counts. The
shard computes the probabilities and returns a partial sum per document. Only the discounts and the
unigram counts of the most frequent (head) words are collected to the driver; the remaining (tail)
words are forwarded to their unigram shard. See Chen and Goodman, "An empirical study of smoothing
techniques for language modeling" (1998).
"""

from collections.abc import Iterator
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
    RowIndex,
    chunk_slices,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    runs,
    sum_by_key,
)
from strongroom.llm.frames import (
    SharedBroadcast,
    distinct_documents,
    checkpoint_and_release,
)
from strongroom.llm.ngram_counts import (
    NgramEncoding,
    NgramLayout,
    count_ngrams,
    build_vocabulary,
    collect_head_counts,
    shortened,
    unpack_counts,
)
from strongroom.llm.packing import PACKED_BLOCK_BYTES, pack, iter_key_slices, unpack
from strongroom.llm.texts import blocks
from strongroom.operators.combine import union_by_name
from strongroom.session import get_shuffle_partitions

# Costs (negative log probabilities) are fixed-point integers, so their sums are order-independent.
_UNITS_PER_NAT = 1 << 20
_FALLBACK_DISCOUNTS = np.array([0, 0.5, 1, 1.5])
_LOAD_SAMPLE = 50
# A count blob's kind is its n-gram order. Scoring requests and summed costs sort after the counts.
_REQUESTS, _COSTS = 99, 100
_PACKED_SCHEMA = "lane long, kind long, records binary"
_COST_SUMS_SCHEMA = "doc_id long, cost long, events long"


def estimate_discounts(spectrum: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 through 4.

    Falls back to standard defaults when there is too little data for a usable estimate.
    """
    if not spectrum.all():
        return _FALLBACK_DISCOUNTS
    k = np.arange(1, 4)
    discounts = (
        k
        - (k + 1)
        * spectrum[0]
        / (spectrum[0] + 2 * spectrum[1])
        * spectrum[1:]
        / spectrum[:-1]
    )
    return np.append(0, discounts) if (discounts > 0).all() else _FALLBACK_DISCOUNTS


class _NgramTable:
    """Discounted probabilities and backoff weights for one n-gram order within a shard."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, discounts: np.ndarray):
        self.ngrams = RowIndex(ngrams)
        self.contexts = RowIndex(ngrams[:-1])
        # A context's statistics use the slot of one of its n-grams. The last slot is for misses.
        contexts = self.contexts.find(ngrams[:-1])
        size = len(counts) + 1
        totals = np.bincount(contexts, counts, size)
        levels = np.minimum(counts, 3).astype(np.uint8)
        self.backoffs = np.zeros(size)
        for level in (1, 2, 3):
            self.backoffs += discounts[level] * np.bincount(
                contexts[levels == level], None, size
            )
        np.divide(self.backoffs, totals, out=self.backoffs, where=totals > 0)
        self.backoffs[-1], self.shares = 1, np.zeros(size)
        for chunk in chunk_slices(len(counts)):
            self.shares[:-1][chunk] = (
                counts[chunk] - discounts[levels[chunk]]
            ) / totals[contexts[chunk]]

    def terms(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight."""
        return (
            self.shares[self.ngrams.find(ngrams)],
            self.backoffs[self.contexts.find(ngrams[:-1])],
        )


@dataclass(frozen=True)
class _UnigramTable:
    """Head word counts by ID, and the totals needed to convert any word's count to a probability."""

    head: np.ndarray
    spectrum: np.ndarray
    total: int

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        # The EOS and unknown tokens are possible outcomes even without any training text.
        uniform_prob = 1 / (max(self.spectrum.sum(), 1) + 1)
        if not self.total:
            return np.full(len(counts), uniform_prob)
        discounts = estimate_discounts(self.spectrum[:4])
        backoff_mass = self.spectrum @ discounts[[1, 2, 3, 3, 3]]
        return (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * uniform_prob
        ) / self.total


@dataclass(frozen=True)
class KneserNeyModel:
    """A word-level n-gram language model with modified Kneser-Ney smoothing.

    Words are runs of alphanumeric characters or of punctuation, with A-Z lowercased. Each document
    is one sequence between BOS and EOS tokens. The vocabulary is not pruned, so only words absent
    from the training text are unknown.
    """

    coding: NgramEncoding
    shards: int
    counts: DataFrame
    discounts: dict[int, np.ndarray]
    unigrams: SharedBroadcast
    tail_counts: DataFrame

    @staticmethod
    def train(
        train_df: DataFrame,
        *,
        order: int = 3,
        head_words: int = 500_000,
        words_per_shard: int = 500_000,
    ) -> "KneserNeyModel":
        """Train on all of ``train_df``. At most ``head_words`` frequent words are broadcast and
        the rest are joined; this cutoff doesn't affect the result."""
        if not 2 <= order <= 5:
            raise ValueError("the order must be from 2 to 5")
        texts_df = distinct_documents(train_df).select("text")
        vocabulary = build_vocabulary(texts_df, head_words)
        layout = NgramLayout.balanced(order, vocabulary.frequencies, words_per_shard)
        coding = NgramEncoding(
            *(
                SharedBroadcast(train_df.sparkSession, part)
                for part in (vocabulary, layout)
            )
        )
        tables = count_ngrams(texts_df, coding)
        counts_df = union_by_name(
            df.selectExpr("*", f"{n}L AS kind") for n, df in tables.items()
        )

        spectra = dict.fromkeys(tables, np.zeros(5, np.int64))
        spectra_df = counts_df.groupBy("kind").agg(
            *(F.sum(F.col("spectrum")[i]) for i in range(5))
        )
        spectra |= {n: np.array(sums) for n, *sums in spectra_df.collect()}
        discounts = {n: estimate_discounts(spectra[n][:4]) for n in range(2, order + 1)}
        # Each distinct bigram adds one to the continuation count of its last word.
        head_counts = collect_head_counts(tables[1], vocabulary.head_size)
        total = int(spectra[2].sum())
        unigrams = SharedBroadcast(
            train_df.sparkSession, _UnigramTable(head_counts, spectra[1], total)
        )
        counts_df = counts_df.drop("spectrum")
        tail_shards = layout.tail_shards
        tail_counts_df = counts_df.filter(
            f"kind = 1 AND shard BETWEEN {tail_shards[0]} AND {tail_shards[-1]}"
        )
        return KneserNeyModel(
            coding,
            layout.shards,
            counts_df.filter("kind > 1"),
            discounts,
            unigrams,
            tail_counts_df,
        )

    def perplexities(
        self, docs_df: DataFrame, *, waves: int = 4, words_per_task: int = 4_000_000
    ) -> DataFrame:
        """Return ``doc_id, n_words, perplexity``, with perplexity computed over all words and EOS.

        Shards are joined in ``waves`` passes. Each pass scans the corpus and shuffles only the
        words for its shards, so more waves need less disk. To handle skew, a shard that receives
        more than ``words_per_task`` words is replicated across several lanes (salted join keys).
        Neither setting affects the result.
        """
        texts_df = distinct_documents(docs_df)
        waves = min(waves, self.shards)
        context_lanes, tail_lanes = self._lanes(texts_df, words_per_task)
        n_partitions = get_shuffle_partitions(docs_df.sparkSession)
        scorer = _Scorer(
            self.coding.layout, self.discounts, self.unigrams, tail_lanes, n_partitions
        )
        tail_counts_df = self.tail_counts.mapInArrow(
            partial(_route_counts, tail_lanes), _PACKED_SCHEMA
        )
        replicated_df = self.counts.withColumn(
            "shard", F.expr("explode(sequence(shard, shard + copies - 1))")
        )
        partial_sums = []
        for wave in range(waves):
            lanes = np.where(np.arange(self.shards) % waves == wave, context_lanes, 0)
            requests_df = texts_df.mapInArrow(
                partial(_route_words, self.coding, lanes), _PACKED_SCHEMA
            )
            counts_df = replicated_df.filter(F.col("shard") % waves == wave)
            routed_df = requests_df.union(
                counts_df.mapInArrow(partial(_route_counts, lanes), _PACKED_SCHEMA)
            )
            routed_df = routed_df.repartitionById(
                min(int(lanes.sum()), n_partitions), F.col("lane").cast("int")
            )
            routed_df = routed_df.sortWithinPartitions("lane", "kind")
            scored_df = routed_df.mapInArrow(scorer.answer, _PACKED_SCHEMA).union(
                tail_counts_df
            )
            scored_df = scored_df.repartition("lane").sortWithinPartitions(
                "lane", "kind"
            )
            partial_sums.append(
                checkpoint_and_release(
                    scored_df.mapInArrow(scorer.add_up, _COST_SUMS_SCHEMA)
                )
            )

        n_words = F.expr("sum(events) - 1 AS n_words")
        perplexity = F.expr(
            f"exp(sum(cost) / sum(events) / {_UNITS_PER_NAT}) AS perplexity"
        )
        return union_by_name(partial_sums).groupBy("doc_id").agg(n_words, perplexity)

    def _lanes(self, texts_df: DataFrame, words_per_task: int) -> np.ndarray:
        """Sample the documents to estimate how many tasks each shard needs for context lookups
        and how many for tail unigram lookups."""
        coding = self.coding

        def count_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            vocabulary, layout = coding.get()
            loads = np.zeros(2 * layout.shards, np.int64)
            for block in blocks(batches):
                _, ngrams = vocabulary.ngrams(block["text"], layout.order)
                np.add.at(loads, layout.shard_of(ngrams), _LOAD_SAMPLE)
                tail_unigrams = ngrams[-1:, ngrams[-1] >= vocabulary.head_size]
                np.add.at(
                    loads, layout.shards + layout.shard_of(tail_unigrams), _LOAD_SAMPLE
                )
            yield pa.record_batch(
                {"shard": np.flatnonzero(loads), "load": loads[loads > 0]}
            )

        sample_df = texts_df.sample(1 / _LOAD_SAMPLE, seed=0)
        loads_df = sample_df.mapInArrow(count_requests, "shard long, load long")
        loads_df = loads_df.groupBy("shard").agg(F.sum("load").alias("load"))
        lanes = np.ones(2 * self.shards, np.int64)
        for shard, load in loads_df.filter(F.col("load") > words_per_task).collect():
            lanes[shard] = -(-load // words_per_task)
        return lanes.reshape(2, -1)


def _pack_records(
    kind: int, lanes: np.ndarray, columns: list[np.ndarray]
) -> pa.RecordBatch:
    lane_ids, blobs = pack(lanes, columns)
    return pa.record_batch(
        {"lane": lane_ids, "kind": np.full_like(lane_ids, kind), "records": blobs}
    )


def _pack_requests(
    lanes: np.ndarray, shards: np.ndarray, doc_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Pack each request for one of its shard's ``lanes``, salting by a hash of the document ID."""
    salts = (mix64(doc_ids.view(np.uint64)) >> np.uint64(33)).view(np.int64)
    lane_ids = lengths_to_offsets(lanes)[shards] + salts % lanes[shards]
    return _pack_records(_REQUESTS, lane_ids, [doc_ids, *columns])


def _route_words(
    coding: NgramEncoding, lanes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Route each word to one of its shard's ``lanes``. Shards outside this wave have no lanes."""
    vocabulary, layout = coding.get()
    for block in blocks(batches):
        n_words, ngrams = vocabulary.ngrams(block["text"], layout.order)
        shards = layout.shard_of(ngrams)
        doc_ids = block["doc_id"].to_numpy()
        active = np.flatnonzero(lanes[shards] > 0)
        yield _pack_requests(
            lanes,
            shards[active],
            doc_ids[lengths_to_segment_ids(n_words + 1)[active]],
            *ngrams[:, active],
        )


def _route_counts(
    lanes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    lane_offsets = lengths_to_offsets(lanes)
    for (shard,), rows in iter_key_slices(batches, "shard"):
        for lane in range(lane_offsets[shard], lane_offsets[shard + 1]):
            yield rows.select(["kind", "records"]).add_column(
                0, "lane", np.full(len(rows), lane)
            )


@dataclass(frozen=True)
class _Scorer:
    layout: SharedBroadcast
    discounts: dict[int, np.ndarray]
    unigrams: SharedBroadcast
    tail_lanes: np.ndarray
    buckets: int

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge join requests with counts: buffer each lane's counts, then stream its requests.

        Head words are fully scored here. Tail words are forwarded to their unigram shard with
        their higher-order interpolation terms.
        """
        layout = self.layout.get()
        unigrams = self.unigrams.get()
        head_probs = unigrams.probabilities(unigrams.head)
        current_lane, tables_by_order = None, {}
        for (lane, kind), slices in groupby(
            iter_key_slices(batches, "lane", "kind"), itemgetter(0)
        ):
            rows = map(itemgetter(1), slices)
            if lane != current_lane:
                current_lane, tables_by_order = lane, {}
            if kind != _REQUESTS:
                tables_by_order[kind] = _NgramTable(
                    *unpack_counts(rows, kind), self.discounts[kind]
                )
                continue
            for block in blocks(rows, "records", PACKED_BLOCK_BYTES):
                doc_ids, *ngrams = unpack(block["records"], layout.order + 1)
                word_ids = ngrams[-1]
                terms = _interpolate_orders(np.stack(ngrams), tables_by_order)
                if len(idx := np.flatnonzero(word_ids < len(head_probs))):
                    yield self._sums(
                        doc_ids[idx],
                        _negative_log_probs(*terms[:, idx], head_probs[word_ids[idx]]),
                    )
                if len(idx := np.flatnonzero(word_ids >= len(head_probs))):
                    shards = layout.shard_of(word_ids[None, idx])
                    term_bits = terms.view(np.int64)[:, idx]
                    yield _pack_requests(
                        self.tail_lanes, shards, doc_ids[idx], word_ids[idx], *term_bits
                    )

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge join tail words with their unigram counts and yield partial sums per document."""
        unigrams, current_lane = self.unigrams.get(), None
        for (lane, kind), slices in groupby(
            iter_key_slices(batches, "lane", "kind"), itemgetter(0)
        ):
            rows = map(itemgetter(1), slices)
            if lane != current_lane:
                (known_word_ids,), counts = unpack_counts(rows if kind == 1 else [], 1)
                current_lane = lane
                index = KeyIndex(known_word_ids)
                tail_probs = unigrams.probabilities(np.append(counts, 0))
            if kind == 1:
                continue
            for block in blocks(rows, "records", limit=2 << 20):
                if kind == _COSTS:
                    doc_ids, costs, token_counts = unpack(block["records"], 3)
                else:
                    doc_ids, word_ids, *term_bits = unpack(block["records"], 4)
                    costs = _negative_log_probs(
                        *np.stack(term_bits).view(np.float64),
                        tail_probs[index.find(word_ids)],
                    )
                    token_counts = np.ones_like(costs)
                doc_ids, sums = sum_by_key(
                    doc_ids, np.column_stack([costs, token_counts])
                )
                yield pa.record_batch([doc_ids, *sums.T], ["doc_id", "cost", "events"])

    def _sums(self, doc_ids: np.ndarray, costs: np.ndarray) -> pa.RecordBatch:
        """Sum costs per document, using negative lane IDs to avoid collisions with tail lanes."""
        starts, token_counts = runs(doc_ids)
        doc_ids = doc_ids[starts]
        buckets = (mix64(doc_ids.view(np.uint64)) % np.uint64(self.buckets)).view(
            np.int64
        )
        return _pack_records(
            _COSTS,
            -1 - buckets,
            [doc_ids, np.add.reduceat(costs, starts), token_counts],
        )


def _interpolate_orders(
    ngrams: np.ndarray, tables_by_order: dict[int, _NgramTable]
) -> np.ndarray:
    """Return each n-gram's probability term from orders 2 and up, and its unigram backoff weight."""
    probs = np.zeros(ngrams.shape[1])
    weights = np.ones(ngrams.shape[1])
    for order in range(len(ngrams), 1, -1):
        if order in tables_by_order:
            discounted_probs, backoffs = tables_by_order[order].terms(ngrams)
            probs = probs + weights * discounted_probs
            weights = weights * backoffs
        ngrams = shortened(ngrams)
    return np.stack([probs, weights])


def _negative_log_probs(
    probs: np.ndarray, weights: np.ndarray, unigram_probs: np.ndarray
) -> np.ndarray:
    return np.rint(-np.log(probs + weights * unigram_probs) * _UNITS_PER_NAT).astype(
        np.int64
    )
