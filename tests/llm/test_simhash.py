"""Tests for SimHash fingerprints, Golay keys and near-duplicate clustering."""

from itertools import combinations

import numpy as np
import pytest

from strongroom.llm import golay
from strongroom.llm.simhash import find_fingerprint_edges, find_near_duplicates
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_each_word_has_one_or_six_codewords_within_hamming_distance_four(rng):
    words = np.array([rng.getrandbits(golay.WORD_BITS) for _ in range(2000)])
    rows, indices = golay.nearby_indices(words)
    shifted = indices << golay.CHECK_BITS
    assert set(np.bincount(rows)) == {1, 6}
    assert (
        np.bitwise_count(shifted ^ golay.compute_syndromes(shifted) ^ words[rows]).max()
        == 4
    )


def test_fingerprints_within_hamming_distance_two_share_a_key(rng):
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(3)
        for bits in combinations(range(64), n)
    ]
    for centre in (0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(40))):
        fingerprints, keys = golay.fuzzy_keys(
            np.array([to_signed_int64(centre ^ mask) for mask in masks])
        )
        candidates = fingerprints[
            np.isin(keys, keys[fingerprints == to_signed_int64(centre)])
        ]
        assert len(set(candidates)) == len(masks)


@pytest.mark.parametrize(
    ("distance", "max_bucket"), [(2, 1000), (2, 1), (2, 6), (1, 3), (0, 3)]
)
def test_bucket_splitting_preserves_connected_components(
    spark, rng, distance, max_bucket
):
    centres = [rng.getrandbits(64) for _ in range(4)]
    noisy_bits = [0, 63, *rng.sample(range(1, 63), 12)]
    fingerprints = {
        c ^ sum(1 << b for b in rng.sample(noisy_bits, rng.randrange(7)))
        for c in centres * 50
    }
    df = spark.createDataFrame(
        [(to_signed_int64(fp),) for fp in fingerprints], "fingerprint long"
    ).coalesce(2)
    labels = {fp: fp for fp in fingerprints}
    for a, b in tuples(find_fingerprint_edges(df, distance, max_bucket).distinct()):
        assert ((a ^ b) % 2**64).bit_count() <= distance
        low, high = sorted((labels[a % 2**64], labels[b % 2**64]))
        labels = {fp: low if label == high else label for fp, label in labels.items()}
    assert labels == brute_force.connected_components(
        {fp: fp for fp in fingerprints}, distance
    )


def test_assigns_fingerprint_and_min_doc_id_of_connected_component(
    spark, rng, as_if_huge
):
    texts = EDGE_CASE_TEXTS | {1000: "Two words", 1001: "two\nWORDS ", 1002: "a b c d"}
    for start_id in range(0, 60, 20):
        words = generate_text(rng, 400).split()
        for doc_id in rng.sample(range(start_id, start_id + 20), 20):
            words[rng.randrange(len(words))] = "changed"
            texts[doc_id] = " ".join(words)
    fingerprints = {
        doc_id: brute_force.fingerprint(text) for doc_id, text in texts.items()
    }
    components = brute_force.connected_components(fingerprints)
    assert len(set(components.values())) < len(set(fingerprints.values()))
    expected = sorted(
        (n, to_signed_int64(fingerprints[n]), components[n]) for n in texts
    )
    assert tuples(find_near_duplicates(make_dirty_docs(spark, texts))) == expected


def test_empty_input_returns_no_rows(spark):
    assert tuples(find_near_duplicates(documents(spark, {}))) == []


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="0 to 2"):
        find_fingerprint_edges(spark.range(0).toDF("fingerprint"), 3, 64)
