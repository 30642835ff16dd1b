"""Tests for benchmark decontamination. All benchmark items are synthetic."""

from fractions import Fraction

import pytest

from strongroom.llm.decontamination import detect_contamination
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples

BENCHMARK_ITEM = " ".join(f"q{n}" for n in range(15))
ITEM_IDS_HASH = (
    "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256)"
)
COLUMNS = [
    "doc_id",
    "n_words",
    "n_hit",
    "size(item_ids)",
    ITEM_IDS_HASH,
    "contaminated",
]


def test_matches_13_grams_and_flags_five_percent_overlap(spark):
    words = BENCHMARK_ITEM.split()
    texts = {
        1: " ".join(words[:12]),
        2: "So: " + ", ".join(words[1:]).upper(),
        3: " ".join(words[:13]) + " x" * 247,
        4: " ".join(words[:13]) + " x" * 248,
        5: " ".join(reversed(words)),
    }
    result = detect_contamination(
        documents(spark, texts),
        documents(spark, {9: BENCHMARK_ITEM, 10: BENCHMARK_ITEM}, "item_id"),
    )
    assert tuples(
        result, "doc_id", "spans.start", "spans.stop", "item_ids", "contaminated"
    ) == [
        (1, [], [], [], False),
        (2, [1], [15], [9, 10], True),
        (3, [0], [13], [9, 10], True),
        (4, [0], [13], [9, 10], False),
        (5, [], [], [], False),
    ]


@pytest.mark.parametrize("max_sieve_bits", [1, 27])
def test_matches_brute_force_across_item_lengths(
    spark, rng, as_if_huge, max_sieve_bits
):
    items = {n: generate_text(rng, n, vocabulary=6) for n in range(2, 24)}
    items |= {100: None, 101: "?!", 102: "ONE", 103: "w1 " * 20, 104: items[20]}
    texts = dict(EDGE_CASE_TEXTS)
    for doc_id in range(80):
        excerpts = (
            items[rng.randrange(2, 24)][rng.choice([0, 3, 6]) :]
            for _ in range(doc_id % 4)
        )
        texts[doc_id] = (
            generate_text(rng, rng.randrange(3) * 9, 6).center(40).join(["", *excerpts])
        )
    texts[80] = "w1 " * 500
    benchmark = documents(spark, items, "item_id")
    result = detect_contamination(
        make_dirty_docs(spark, texts),
        benchmark.union(benchmark),
        max_sieve_bits=max_sieve_bits,
    )
    assert tuples(result, *COLUMNS) == brute_force.benchmark_overlap(texts, items)


def test_lower_containment_threshold_matches_window_with_substituted_word(spark):
    words = BENCHMARK_ITEM.split()[:13]
    texts = {n: " ".join([*words[:n], "other", *words[n + 1 :]]) for n in range(13)}
    benchmark = documents(spark, {1: " ".join(words)}, "item_id")
    result = detect_contamination(
        documents(spark, texts), benchmark, min_containment=Fraction(2, 3)
    )
    assert tuples(result.filter("n_hit = 13"), "doc_id") == [
        (n,) for n in (0, 1, 2, 10, 11, 12)
    ]


def test_item_with_null_id_matches_but_is_omitted_from_item_ids(spark):
    benchmark = spark.createDataFrame(
        [(None, BENCHMARK_ITEM), ("b", "q3")], "item_id string, text string"
    )
    result = detect_contamination(documents(spark, {1: BENCHMARK_ITEM}), benchmark)
    assert tuples(result, "n_hit", "item_ids") == [(15, ["b"])]


def test_handles_empty_corpus_or_benchmark(spark):
    non_empty, empty = {1: BENCHMARK_ITEM}, {}
    result = detect_contamination(
        documents(spark, non_empty), documents(spark, empty, "item_id")
    )
    assert tuples(result) == [(1, 15, 0, [], [], False)]
    assert (
        tuples(
            detect_contamination(
                documents(spark, empty), documents(spark, non_empty, "item_id")
            )
        )
        == []
    )
