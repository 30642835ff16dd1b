"""Tests for SentencePiece encoding and decoding against the reference library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strongroom.llm.inputs import read_piece_model
from strongroom.llm.piece_model import PieceModel
from strongroom.llm.pieces import decode, decode_documents, encode, encode_documents
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, make_dirty_docs
from tests.support import tuples

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "a",
    "the",
    "ing",
    "=",
    "-",
    "<s>",
    "é",
    "世",
    "\U0001f9ec",
    "<0x41>",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
# Token IDs of control, unknown, byte, whitespace and word pieces.
IDS = st.sampled_from(
    [0, 1, 2, 35, 131, 153, 198, 229, 243, 259, 264, 28705]
) | st.integers(0, 31_999)
thorough_settings = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return read_piece_model()


@thorough_settings
@given(texts=st.lists(TEXTS, max_size=5), add_bos_eos=st.booleans())
def test_encode_matches_sentencepiece(model, library, texts, add_bos_eos):
    expected = [
        library.encode(text, add_bos=add_bos_eos, add_eos=add_bos_eos) for text in texts
    ]
    assert (
        encode(model, pa.array(texts, pa.string()), add_bos_eos).to_pylist() == expected
    )


@thorough_settings
@given(id_lists=st.lists(st.lists(IDS, max_size=12), max_size=5))
def test_decode_matches_sentencepiece(model, library, id_lists):
    decoded = decode(model, pa.array(id_lists, pa.list_(pa.int32()))).to_pylist()
    assert decoded == [library.decode(ids) if ids else "" for ids in id_lists]


def test_encode_matches_sentencepiece_for_very_long_words(model, library, rng):
    texts = [
        " " * 50_001 + "x",
        "=" * 20_003,
        "ab" * 9000,
        "".join(rng.choices("etaoin", k=30_000)),
    ]
    texts += [
        char * count for char in " -" for count in (*range(1, 40), 1023, 1024, 1025)
    ]
    assert encode(model, pa.array(texts), framed=False).to_pylist() == library.encode(
        texts
    )


def test_document_encode_decode_round_trip(spark, model, library, rng):
    docs = make_dirty_docs(
        spark, EDGE_CASE_TEXTS | {n: generate_text(rng, 50) for n in range(20)}
    )
    expected = tuples(docs.filter("doc_id IS NOT NULL"), "doc_id", "coalesce(text, '')")
    encoded = encode_documents(docs, model, outputs=("ids", "packed_ids", "decoded"))
    assert (
        tuples(decode_documents(encoded, model))
        == tuples(encoded, "doc_id", "decoded")
        == expected
    )
    for _, n_tokens, ids, packed_ids, text in tuples(encoded):
        assert ids == library.encode(
            text, add_bos=True, add_eos=True
        ) and n_tokens == len(ids)
        assert packed_ids == b"".join(
            token_id.to_bytes(4, "little") for token_id in ids
        )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model):
    rows = [(1, None), (2, [264, None, 10**12, -1])]
    encoded = spark.createDataFrame(rows, "doc_id long, ids array<long>")
    assert tuples(decode_documents(encoded, model)) == [(1, ""), (2, "a" + " ⁇ " * 3)]


def test_empty_input_returns_no_rows(spark, model):
    assert (
        tuples(decode_documents(encode_documents(documents(spark, {}), model), model))
        == []
    )


def test_rejects_non_bpe_model(library):
    # Append a synthetic trainer spec that sets the model type to unigram.
    with pytest.raises(ValueError, match="must use BPE"):
        PieceModel(library.serialized_model_proto() + b"\x12\x02\x18\x01")
