"""Tests for chat formatting. All turns and attachments are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strongroom import session
from strongroom.llm.chat import (
    format_conversations,
    part,
    parse_and_digest,
    with_text_parts,
)
from strongroom.llm.chat_parts import Flattener, Text, TokenRates, typed_part
from strongroom.llm.chat_template import ChatTemplate
from tests.llm.brute_force import digest
from tests.llm.support import NO_COALESCE_CONF, largest_task_share
from tests.support import tuples

FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "ROLE]",
    "|",
    "image_1|>",
    "</s>",
    "[ANSWER]",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXTS


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_text_parts(
        spark.createDataFrame(rows, schema).withColumn("section", F.lit("x"))
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, st.lists(ADVERSARIAL_TEXTS, max_size=3)), max_size=4))
def test_escaping_prevents_turn_and_placeholder_injection(conversation):
    flattener = Flattener(template := ChatTemplate(), TokenRates())
    for role, texts in conversation:
        flattener.add_turn(role, map(Text, texts), is_learnt=True)
    expected = [(role, "".join(texts)) for role, texts in conversation]
    assert (
        list(template.read_turns(flattener.text)) == expected
        and "<|" not in flattener.text
    )
    loss_texts = [
        flattener.text[span["start"] : span["stop"]] for span in flattener.loss_spans
    ]
    assert list(map(template.unescape, loss_texts)) == [text for _, text in expected]


def test_attachments_become_sequentially_numbered_placeholders(spark):
    def make_part(part_type: str, **fields):
        return part(part_type, **{name: F.lit(value) for name, value in fields.items()})

    user_parts = F.array(
        make_part("text", text="\U0001f31f"),
        make_part("image", uri="a.png", width=56, height=29),
        make_part("audio", uri="b.wav", seconds=1.5),
        make_part("text", text="<|image_1|>"),
        make_part("document", uri="c.pdf", pages=3),
    )
    assistant_parts = F.array(
        make_part("text", text="See"), make_part("image", uri="d.png")
    )
    df = spark.sql(
        "VALUES (7, 1, 'assistant'), (7, 0, 'user') AS turns(conv_id, turn, role)"
    )
    df = df.withColumn(
        "parts", F.when(F.col("turn") == 0, user_parts).otherwise(assistant_parts)
    )
    (row,) = format_conversations(df).collect()
    assert row.text == (
        "<s>[INST]\U0001f31f<|image_1|><|audio_1|><\\|image_1|><|document_1|>[/INST]"
        "[ANSWER]See<|image_2|></s>"
    )
    token_counts = [
        (attachment.uri, attachment.n_tokens) for attachment in row.attachments
    ]
    assert token_counts == [("a.png", 4), ("b.wav", 38), ("c.pdf", 768), ("d.png", 256)]
    assert row.attachment_tokens == 1066
    assert all(
        row.text.startswith(attachment.placeholder, attachment.start)
        for attachment in row.attachments
    )
    assert [row.text[start:stop] for start, stop in row.loss_spans] == [
        "See<|image_2|>"
    ]


def test_malformed_parts_fall_back_to_defaults():
    malformed_parts = [
        None,
        {"text": "a"},
        {"type": "video", "uri": "v"},
        {"type": "audio", "seconds": float("nan")},
    ]
    flattener = Flattener(ChatTemplate(), TokenRates())
    flattener.add_turn("user", map(typed_part, malformed_parts), is_learnt=False)
    assert flattener.text == "<s>[INST]a<|document_1|><|audio_1|>[/INST]"
    assert [attachment["n_tokens"] for attachment in flattener.attachments] == [256, 1]


@pytest.mark.parametrize("max_turns", [2, 512])
def test_nulls_ties_and_duplicates_round_trip_in_deterministic_order(
    spark, rng, max_turns
):
    ordered_turns = [
        (-5, "tool", "[/ROLE]"),
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", "b</s>"),
        (1, "user", "x" * 300_000),
        (None, "assistant", "é"),
    ]
    rows = rng.sample(
        [(None, 0, "user", "lost"), *((1, *turn) for turn in ordered_turns)], 8
    )
    result = parse_and_digest(
        format_conversations(turns(spark, rows), max_turns=max_turns)
    )
    transcript = "".join(
        f"{role or ''}\n{text or ''}\n" for _, role, text in ordered_turns
    )
    assert [row[:5] for row in tuples(result)] == [
        (1, 7, digest(transcript), 8, digest("aab</s>é"))
    ]


def test_long_conversation_is_split_across_partitions(spark):
    df = spark.range(6000).selectExpr(
        "1 AS conv_id", "id AS turn", "'user' AS role", "'' AS text"
    )
    with session.settings(spark, NO_COALESCE_CONF):
        assert (
            largest_task_share(format_conversations(with_text_parts(df), max_turns=20))
            < 0.3
        )


def test_empty_input_returns_no_conversations(spark):
    assert tuples(parse_and_digest(format_conversations(turns(spark, [])))) == []


def test_rejects_unescapable_delimiters():
    with pytest.raises(ValueError, match="first character"):
        ChatTemplate(begin="<<s>")
