"""Brute-force reference implementations that compute expected results from ``{doc_id: text}``."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256

from xxhash import xxh64_intdigest

WHITESPACE = " \t\n\x0b\x0c\r"


def digest(value: str | bytes) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def exact_copies(docs: dict) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs.items():
        groups[re.sub(f"[{WHITESPACE}]", "", text or "")].append(
            (-len(text or ""), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest(normalised))
        for normalised, group in groups.items()
        for _, doc_id in group
    )


def remove_frequent_lines(docs: dict, min_docs: int = 10) -> list[tuple]:
    lines_by_doc = {doc_id: (text or "").split("\n") for doc_id, text in docs.items()}
    doc_freq = Counter(
        key
        for lines in lines_by_doc.values()
        for key in {ascii_lower(x).strip(WHITESPACE) for x in lines}
    )
    del doc_freq[""]
    rows = []
    for doc_id, lines in sorted(lines_by_doc.items()):
        retained_lines = [
            line
            for line in lines
            if doc_freq[ascii_lower(line).strip(WHITESPACE)] < min_docs
        ]
        rows.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    return rows


def without_repeated_strings(docs: dict, window_size: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id in sorted(docs):
        data = (docs[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                duplicate_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        rows.append(
            (
                doc_id,
                len(data),
                sum(duplicate_mask),
                len(re.findall(b"\1+", duplicate_mask)),
                digest(deduplicated),
            )
        )
    return rows


def alphanumeric_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def benchmark_overlap(docs: dict, items: dict, ngram_size: int = 13) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item_id, text in items.items():
        words = alphanumeric_words(text)
        for start in range(max(len(words) - ngram_size + 1, 1) if words else 0):
            ngram_index[tuple(words[start : start + ngram_size])].add(item_id)
    lengths, rows = set(map(len, ngram_index)), []
    for doc_id in sorted(docs):
        words = alphanumeric_words(docs[doc_id])
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        ids_hash = digest(",".join(sorted(map(str, matched_ids))))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                ids_hash,
                20 * len(hit_positions) >= len(words) > 0,
            )
        )
    return rows


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(f"[^{WHITESPACE}]+", ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int = 2
) -> dict[int, int]:
    """Cluster fingerprints by Hamming distance and map each id to its component's minimum id."""
    labels = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in labels else [root_id]
        while frontier:
            labels.update(dict.fromkeys(frontier, root_id))
            frontier_hashes = {fingerprints[i] for i in frontier}
            unvisited = fingerprints.keys() - labels.keys()
            frontier = [
                i
                for i in unvisited
                if any(
                    (fingerprints[i] ^ h).bit_count() <= max_distance
                    for h in frontier_hashes
                )
            ]
    return labels


class KneserNey:
    """Reference modified Kneser-Ney model, using the standard recursion over dictionaries."""

    def __init__(self, texts: list[str], order: int, max_words: int = 10**9):
        frequencies = Counter(word for text in texts for word in self.words(text))
        cutoff = [*sorted(frequencies.values(), reverse=True), 0][
            min(max_words, len(frequencies))
        ]
        self.known = {
            word for word, frequency in frequencies.items() if frequency > cutoff
        }
        self.order, self.left_out = order, len(frequencies) - len(self.known)
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for length in range(order, 0, -1):
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            self.discounts[length] = self.estimate(Counter(counts.values()))
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff \t-\r]+", ascii_lower(text).encode()
        )

    @staticmethod
    def estimate(n: Counter) -> list[float]:
        if all(n[count] for count in (1, 2, 3, 4)):
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        words = [word if word in self.known else "?" for word in self.words(text)]
        padded = ["^"] * (self.order - 1) + words + ["$"]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.known) + 2)
        )
        if not (counts := self.following.get(ngram[:-1])):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        ngram_count = counts.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            ngram_count - discounts[min(ngram_count, 3)] + discount_mass * backoff_prob
        ) / sum(counts.values())

    def perplexity(self, text: str | None) -> float:
        ngrams = self.ngrams(text)
        neg_log_likelihood = sum(-math.log(self.probability(ngram)) for ngram in ngrams)
        neg_log_likelihood += sum(ngram[-1] == "?" for ngram in ngrams) * math.log(
            self.left_out + 1
        )
        return math.exp(neg_log_likelihood / len(ngrams))
