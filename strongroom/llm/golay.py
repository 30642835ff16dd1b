"""Generate fuzzy match keys for 64-bit fingerprints using the binary (23, 12) Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4096
codewords. A word's *indices* identify the codewords that it and its 23 neighbours decode to; there
are either one or six. Two words within Hamming distance 2 are neighbours or have a common
neighbour, so they share an index. See Berkovich and El-Qawasmeh, "Reversing the error-correction
scheme for a fault-tolerant indexing" (The Computer Journal, 2000).
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, CHECK_BITS = 23, 12, 11
TOLERATED_ERRORS = 2
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b1100_0111_0101
# Bit offset and width of each fingerprint segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each word modulo the generator polynomial."""
    for bit in range(WORD_BITS - 1, CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (GENERATOR << bit - CHECK_BITS)
    return words


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks for its one or six nearby codewords, padded with -1."""
    patterns = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in patterns])
    errors = errors[np.argsort(compute_syndromes(errors))]
    flips = np.append(0, 1 << np.arange(WORD_BITS))
    masks = np.sort(
        flips ^ errors[np.arange(len(errors))[:, None] ^ compute_syndromes(flips)]
    )
    masks[:, 1:][masks[:, 1:] == masks[:, :-1]] = -1
    return np.sort(masks)[:, -6:].astype(np.int32)


_CORRECTIONS = _build_correction_table()


def nearby_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in ``words`` and their nearby codeword indices."""
    corrections = _CORRECTIONS[compute_syndromes(words)]
    rows, columns = np.nonzero(corrections >= 0)
    return rows, (words[rows] ^ corrections[rows, columns]) >> CHECK_BITS


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fingerprints and their fuzzy match keys.

    Fingerprints within Hamming distance 2 share a key: two bit errors leave at least one of the
    three segments intact, with at most two errors in the next. Each key combines an exact segment
    with a codeword index of the next, giving at most 18 keys of about 33 bits per fingerprint.
    """
    segments = [fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS]
    key_fingerprints, keys = [], []
    for segment_id, segment in enumerate(segments):
        rows, indices = nearby_indices(segments[(segment_id + 1) % len(segments)])
        key_fingerprints.append(fingerprints[rows])
        keys.append((segment_id << WORD_BITS | segment[rows]) << INDEX_BITS | indices)
    return np.concatenate(key_fingerprints), np.concatenate(keys)
