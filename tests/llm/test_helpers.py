"""Tests for the array, text, packing and join helpers."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom import session
from strongroom.llm.arrays import KeyIndex, RowIndex
from strongroom.llm.frames import lookup_join, select_documents, exclude_documents
from strongroom.llm.packing import pack, unpack
from strongroom.llm.texts import ALPHANUMERIC, Words, blocks
from tests.llm.brute_force import alphanumeric_words
from tests.llm.support import NO_COALESCE_CONF, largest_task_share, make_dirty_docs
from tests.support import tuples

LONGS = st.integers(-(2**63), 2**63 - 1)
ROWS = st.lists(st.tuples(st.integers(0, 3) | LONGS, st.integers(0, 3) | LONGS))
quick_settings = settings(deadline=None, database=None, derandomize=True)


@quick_settings
@given(st.lists(LONGS, unique=True), st.lists(LONGS))
def test_key_index_finds_only_indexed_keys(keys, extra_keys):
    positions = KeyIndex(np.array(keys, np.int64)).find(
        np.array([*keys, *extra_keys, 0], np.int64)
    )
    assert list(positions) == [
        keys.index(key) if key in keys else -1 for key in (*keys, *extra_keys, 0)
    ]


@quick_settings
@given(ROWS, ROWS)
def test_row_index_finds_only_indexed_rows_and_maps_duplicates_to_one_position(
    rows, extra_rows
):
    indexed, queries = (
        np.array(part, np.int64).reshape(-1, 2).T for part in (rows, rows + extra_rows)
    )
    positions = RowIndex(indexed).find(queries)
    expected = [row if row in rows else None for row in rows + extra_rows]
    assert [rows[pos] if pos >= 0 else None for pos in positions] == expected
    assert len(set(positions)) == len(set(expected))


@quick_settings
@given(st.lists(st.tuples(st.sampled_from([0, 3, 70_000]), LONGS, LONGS)))
def test_pack_round_trip_groups_by_shard_and_preserves_order(records):
    shards, *columns = np.array(records, np.int64).reshape(-1, 3).T
    distinct_shards, blobs = pack(shards, columns)
    assert list(distinct_shards) == sorted(set(shards))
    unpacked = list(zip(*unpack(blobs, 2), strict=True))
    assert unpacked == [
        record[1:] for record in sorted(records, key=lambda record: record[0])
    ]


@quick_settings
@given(st.lists(st.none() | st.text("aAb É\x00-\U0001f31f", max_size=40), min_size=1))
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], ALPHANUMERIC)
    expected = [word for text in texts for word in alphanumeric_words(text)]
    indices = np.arange(len(expected))
    assert list(words.counts) == [len(alphanumeric_words(text)) for text in texts]
    assert [word.decode() for word in words.phrases(indices, indices + 1)] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(expected))
        == len(set(zip(hashes, expected, strict=True)))
    )


def test_blocks_apply_size_limit_without_splitting_texts():
    batch = pa.record_batch({"text": ["a" * 400, "b" * 400, "c" * 5000, None, "d"]})
    assert [len(block) for block in blocks([batch], limit=1000)] == [2, 1, 2]


def test_large_lookup_join_avoids_broadcast_and_hot_key_skew(spark):
    df = spark.range(9000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    lookup = spark.range(100).selectExpr("id AS key", "id + 1 AS value")
    with session.settings(spark, NO_COALESCE_CONF):
        joined = lookup_join(df, lookup, ["key"], "id", "left")
        assert largest_task_share(joined) < 0.3
        assert not re.search(
            "Broadcast", joined._jdf.queryExecution().executedPlan().toString()
        )
        assert tuples(joined, "id", "value") == tuples(
            df.join(lookup, "key", "left"), "id", "value"
        )


def test_document_filters_preserve_all_columns_in_order(spark):
    docs = make_dirty_docs(spark, {1: "a", 2: "b"}).select("text", "score", "doc_id")
    filter_df = spark.sql("SELECT 1L AS doc_id, 'other' AS text")
    assert tuples(exclude_documents(docs, filter_df)) == [("b", "x", 2)]
    assert tuples(select_documents(docs, filter_df)) == [("a", "x", 1)] * 2
