"""Tests for suffix arrays and substring deduplication."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm import anchors, substring_dedup
from strongroom.llm.substring_dedup import remove_repeated_substrings
from strongroom.llm.suffix_array import build_suffix_arrays
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples

COLUMNS = ["doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"]
SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff"]), max_size=60
).map(b"".join)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(SMALL_ALPHABET_BYTES | st.binary(max_size=30), max_size=6))
def test_suffix_arrays_sort_the_suffixes_of_each_text(texts):
    expected = []
    for text in texts:
        expected += [
            len(expected) + i for i in sorted(range(len(text)), key=lambda i: text[i:])
        ]
    lengths = np.array(list(map(len, texts)), np.int64)
    assert (
        list(build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), lengths))
        == expected
    )


def test_removes_later_occurrences_including_overlaps(spark):
    docs = documents(
        spark, {2: "..abcd--bcde..", 1: "abcde", 3: "zzzzzz", 4: "bcd", 5: "e..a"}
    )
    assert tuples(
        remove_repeated_substrings(docs, min_bytes=4), "doc_id", "spans.start", "kept"
    ) == [
        (1, [], b"abcde"),
        (2, [2, 8], b"..--.."),
        (3, [1], b"z"),
        (4, [], b"bcd"),
        (5, [], b"e..a"),
    ]


@pytest.mark.parametrize("crowd", [1, 3, 64])
def test_shared_passage_dedup_matches_reference_for_any_hot_key_threshold(
    spark, rng, crowd
):
    passages = [generate_text(rng, n) + "é" for n in (14, 24, 26, 60, 300)]
    texts = EDGE_CASE_TEXTS | {500: generate_text(rng, 40_000), 501: "abc" * 2000}
    texts[502] = texts[500][60_000:70_000]
    for doc_id in rng.sample(range(120), 120):
        parts = (
            rng.choice([*passages, generate_text(rng, rng.randrange(9), 4)])
            for _ in range(4)
        )
        texts[doc_id] = " ".join(part[rng.choice([0, 0, 3, 17]) :] for part in parts)
    actual = remove_repeated_substrings(make_dirty_docs(spark, texts), crowd=crowd)
    assert tuples(actual, *COLUMNS) == brute_force.without_repeated_strings(texts)


@pytest.mark.parametrize("size", [1, 13, 20])
def test_small_buffers_and_many_shards_do_not_change_result(
    spark, rng, monkeypatch, as_if_huge, size
):
    monkeypatch.setattr(anchors, "_HELD_SEGMENTS", 150)
    monkeypatch.setattr(anchors, "_HASHED_BYTES", 500)
    monkeypatch.setattr(substring_dedup, "_HELD_BYTES", 2000)
    monkeypatch.setattr(substring_dedup, "_SORTED_BYTES", 3000)
    texts = {n: "".join(rng.choices("aaab", k=rng.randrange(200))) for n in range(60)}
    actual = remove_repeated_substrings(
        documents(spark, texts), min_bytes=size, crowd=5
    )
    assert tuples(actual, *COLUMNS) == brute_force.without_repeated_strings(texts, size)


def test_empty_input_returns_no_rows(spark):
    assert tuples(remove_repeated_substrings(documents(spark, {})), *COLUMNS) == []
