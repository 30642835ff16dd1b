"""SentencePiece encoding and decoding using vectorised BPE merges over flat arrays.

Each task splits a block of texts into words, deduplicates them and stores their symbols in one
array. Each round finds every word's lowest merge rank with a segmented minimum, merges the
leftmost such pair in all words at once, and compacts the array, until no merges remain.
No shuffle is needed, and the token ids match those of the ``sentencepiece`` library.
"""

import heapq
import re
from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.llm.arrays import lengths_to_offsets, ranges
from strongroom.llm.frames import select_id_and_text
from strongroom.llm.piece_model import SPACE_MARK, PieceModel, pair_keys
from strongroom.llm.texts import (
    to_binary_array,
    blocks,
    split_ranges_by_size,
    flatten_bytes,
)

OUTPUT_TYPES = {"ids": "array<int>", "packed_ids": "binary", "decoded": "string"}
_DECODE_BLOCK_IDS = 1 << 19
# Vectorised merging is quadratic in word length, so longer words use a heap-based merge.
_MAX_VECTORIZED_WORD_LENGTH = 1024
_POSITION_BITS = 32
_INVALID_BYTE = re.compile("[\udc80-\udcff]")


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    *,
    outputs: Sequence[str] = ("ids",),
    framed: bool = True,
) -> DataFrame:
    """Tokenise each document, adding BOS and EOS tokens if ``framed``.

    Returns ``doc_id``, ``n_tokens`` and the requested ``outputs``: ``ids``, ``packed_ids`` (the
    ids as little-endian 32-bit integers) and ``decoded`` (the text decoded from the ids).
    Null or empty text has no tokens besides BOS and EOS. Control strings are encoded as plain text.

    Rows with a null id are skipped, duplicate rows are preserved, other columns are ignored,
    and empty input returns no rows.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ids = encode(model, block["text"], framed)
            offsets = ids.offsets.to_numpy().astype(np.int64)
            columns = {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
            if "packed_ids" in outputs:
                flat_ids = ids.values.to_numpy().astype("<u4")
                columns["packed_ids"] = to_binary_array(
                    flat_ids, flat_ids.itemsize * offsets
                )
            if "decoded" in outputs:
                columns["decoded"] = decode(model, ids)
            yield pa.record_batch(columns).select(["doc_id", "n_tokens", *outputs])

    output_ddl = "".join(f", {name} {OUTPUT_TYPES[name]}" for name in outputs)
    return select_id_and_text(docs).mapInArrow(
        encode_blocks, f"doc_id long, n_tokens long{output_ddl}"
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``doc_id, ids`` into ``doc_id, text``.

    A null list decodes to empty text. Null or out-of-vocabulary ids decode to the unknown piece.
    Byte pieces that aren't valid UTF-8 are replaced with one U+FFFD per byte.
    """

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in split_ranges_by_size(
                _list_lengths(batch["ids"]), _DECODE_BLOCK_IDS
            ):
                block = batch.slice(start, end - start)
                texts = decode(model, block["ids"])
                yield pa.record_batch({"doc_id": block["doc_id"], "text": texts})

    docs = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return docs.filter("doc_id IS NOT NULL").mapInArrow(
        decode_blocks, "doc_id long, text string"
    )


def encode(model: PieceModel, texts: pa.Array, framed: bool = True) -> pa.ListArray:
    """Encode each text as a list of token ids."""
    data, text_offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
    if model.dummy_prefix:
        has_text = np.diff(text_offsets) > 0
        data = np.insert(data, text_offsets[:-1][has_text], ord(" "))
        text_offsets = text_offsets + lengths_to_offsets(has_text)

    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = to_binary_array(data, word_offsets).dictionary_encode()

    ids_by_word = _encode_words(model, words.dictionary).take(words.indices)
    ids = ids_by_word.values.to_numpy()
    offsets = ids_by_word.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]
    if framed:
        insert_positions = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
        ids = np.insert(
            ids, insert_positions, np.tile([model.begin_id, model.end_id], len(texts))
        )
        offsets = offsets + 2 * np.arange(len(offsets))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids)


def decode(model: PieceModel, id_lists: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to text."""
    bounds = lengths_to_offsets(_list_lengths(id_lists))
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids < 0) | (ids >= model.size), model.unknown_id, ids)
    data, offsets = flatten_bytes(model.surfaces.take(ids))
    texts = to_binary_array(data, offsets[bounds]).to_pylist()

    # A control token produces no text, but still terminates a run of byte pieces.
    control_positions = np.flatnonzero(model.is_control[ids[1:-1]]) + 1
    byte_run_breaks = control_positions[model.is_byte[ids[control_positions + 1]]]
    rows_with_breaks = set(
        (np.searchsorted(bounds, byte_run_breaks, side="right") - 1).tolist()
    )
    for row, (start, end) in enumerate(
        zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)
    ):
        tokens = ids[start:end]
        text = (
            _decode_in_runs(model, tokens)
            if row in rows_with_breaks
            else _decode_utf8_lossy(texts[row])
        )
        first = next(
            (piece for piece in tokens if not model.is_control[piece]), model.unknown_id
        )
        texts[row] = (
            text[1:] if model.dummy_prefix and model.starts_word[first] else text
        )
    return pa.array(texts, pa.string())


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def _decode_utf8_lossy(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE.sub("�", data.decode(errors="surrogateescape"))


def _decode_in_runs(model: PieceModel, ids: np.ndarray) -> str:
    runs = (
        list(run) for _, run in groupby(ids.tolist(), key=model.is_byte.__getitem__)
    )
    return "".join(
        _decode_utf8_lossy(b"".join(model.surfaces.take(run).to_pylist()))
        for run in runs
    )


def _encode_words(model: PieceModel, words: pa.Array) -> pa.ListArray:
    symbols, word_offsets = _initial_symbols(model, words)
    # Characters that are never adjacent in any piece can't merge, so split words there too.
    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = model.neighbours.find(pair_keys(symbols[:-1], symbols[1:])) < 0
    is_boundary[word_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary)
    starts = segment_offsets[:-1]
    lengths = np.diff(segment_offsets)

    is_long = lengths > _MAX_VECTORIZED_WORD_LENGTH
    is_short = (lengths > 1) & ~is_long
    _merge_in_rounds(model, symbols, starts[is_short], lengths[is_short])
    for start, length in zip(starts[is_long], lengths[is_long], strict=True):
        _merge_by_heap(model, symbols[start : start + length])
    is_token = symbols >= 0
    offsets = pa.array(lengths_to_offsets(is_token)[word_offsets], pa.int32())
    return pa.ListArray.from_arrays(offsets, symbols[is_token])


def _initial_symbols(
    model: PieceModel, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return character ids, with byte fallback for unknown characters, and the word offsets."""
    data, byte_offsets = flatten_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<i4")
    is_lead_byte = data & 0xC0 != 0x80
    symbols = model.character_ids.take(code_points, mode="clip")[
        np.cumsum(is_lead_byte) - 1
    ]
    is_unknown = symbols < 0
    symbols[is_unknown] = model.byte_ids[data[is_unknown]]
    is_symbol = is_lead_byte | is_unknown
    return symbols[is_symbol], lengths_to_offsets(is_symbol)[byte_offsets]


def _merge_in_rounds(
    model: PieceModel, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> None:
    """Apply BPE merges in place: the merged id replaces the left symbol, and -1 the right."""
    indices = ranges(starts, lengths)
    pairs = np.full(len(indices), -1, np.int32)
    pairs[:-1] = model.merges.find(
        pair_keys(symbols[indices[:-1]], symbols[indices[1:]])
    )
    pairs[np.cumsum(lengths) - 1] = -1
    while len(lengths):
        offsets = lengths_to_offsets(lengths)
        rank_keys = model.merge_ranks[pairs] << _POSITION_BITS | np.arange(len(pairs))
        min_keys = np.minimum.reduceat(rank_keys, offsets[:-1])
        can_merge = min_keys >> _POSITION_BITS != model.no_merge
        merge_positions = min_keys[can_merge] & ((1 << _POSITION_BITS) - 1)
        symbols[indices[merge_positions]] = model.merged_ids[pairs[merge_positions]]
        symbols[indices[merge_positions + 1]] = -1

        pairs[merge_positions] = -1
        before = merge_positions[merge_positions > offsets[:-1][can_merge]] - 1
        after = merge_positions[merge_positions + 2 < offsets[1:][can_merge]]
        left = np.concatenate([before, after])
        right = np.concatenate([before + 1, after + 2])
        pairs[left] = model.merges.find(
            pair_keys(symbols[indices[left]], symbols[indices[right]])
        )

        active = np.repeat(can_merge, lengths)
        active[merge_positions + 1] = False
        active = np.flatnonzero(active)
        indices = indices[active]
        pairs = pairs[active]
        lengths = lengths[can_merge] - 1


def _merge_by_heap(model: PieceModel, symbols: np.ndarray) -> None:
    """Merge one very long word (e.g. a line of dashes) in the order ``_merge_in_rounds`` would."""
    size = len(symbols)
    next_index = list(range(1, size + 1))
    prev_index = list(range(-1, size))
    pieces = symbols.tolist()
    merge_cache = {}
    heap = []

    def push_candidate(left: int) -> None:
        if left < 0 or next_index[left] == size:
            return
        pair = pieces[left], pieces[next_index[left]]
        if pair not in merge_cache:
            merge = model.merges.find(pair_keys(*np.array(pair)[:, None]))[0]
            merge_cache[pair] = int(model.merge_ranks[merge]), int(
                model.merged_ids[merge]
            )
        if merge_cache[pair][0] != model.no_merge:
            heapq.heappush(heap, (merge_cache[pair][0], left, pair))

    for left in range(size):
        push_candidate(left)
    while heap:
        _, left, pair = heapq.heappop(heap)
        right = next_index[left]
        if right < size and (pieces[left], pieces[right]) == pair:
            pieces[left], pieces[right] = merge_cache[pair][1], -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    symbols[:] = pieces
