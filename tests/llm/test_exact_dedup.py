"""Tests for exact deduplication of frequent and rare texts."""

import pytest

from strongroom.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    find_frequent_digests,
)
from strongroom.session import settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    NO_COALESCE_CONF,
    documents,
    largest_task_share,
    make_dirty_docs,
)
from tests.support import tuples

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "lower(hex(digest))"]


def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(spark):
    docs = documents(spark, {1: "a b", 2: "a  b", 3: "ab\t\n", 4: "A b", 5: "a\xa0b"})
    result = tuples(find_exact_duplicates(docs), "doc_id", "keep_id", "group_size")
    assert result == [(1, 2, 3), (2, 2, 3), (3, 2, 3), (4, 4, 1), (5, 5, 1)]


@pytest.mark.parametrize("counters", [1, 4, 10_000])
def test_duplicate_groups_do_not_depend_on_number_of_counters(spark, rng, counters):
    frequent_texts = ["hot", "h ot", "h o t", "warm", "wa rm"]
    texts = EDGE_CASE_TEXTS | {
        n: rng.choice([*frequent_texts, f"rare {n // 9}"]) for n in range(300)
    }
    result = find_exact_duplicates(make_dirty_docs(spark, texts), counters=counters)
    assert tuples(result, *COLUMNS) == brute_force.exact_copies(texts)


def test_finds_heavy_hitters_with_few_counters(spark):
    digest_expr = "binary(if(id % 7 = 0, 'spread', if(id > 60000, 'late', string(id))))"
    df = spark.range(70_000, numPartitions=3).selectExpr(f"{digest_expr} AS digest")
    result = tuples(find_frequent_digests(df, counters=8))
    assert len(result) <= 8 and {(b"spread",), (b"late",)} <= set(result)


def test_large_duplicate_group_does_not_skew_partitions(spark):
    docs = spark.range(8000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    with settings(spark, NO_COALESCE_CONF):
        assert largest_task_share(find_exact_duplicates(docs, counters=10)) < 0.3


def test_drop_duplicates_keeps_one_full_row_per_group(spark):
    docs = make_dirty_docs(spark, {1: "a ", 2: "a", 3: None, 4: "", 5: "b"})
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert tuples(deduplicated, "doc_id", "text", "kept") == [
        (1, "a ", "x"),
        (3, None, "x"),
        (5, "b", "x"),
    ]


def test_empty_input_returns_no_groups(spark):
    assert tuples(find_exact_duplicates(documents(spark, {})), *COLUMNS) == []
