"""Format conversations for fine-tuning as a single string with a loss mask and attachments.

Spark sorts the turns, and each task flattens them in a streaming pass. Conversations are split into
sections by turn number before the shuffle, so a very long one spans multiple tasks and output rows.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.llm.chat_parts import PART_FIELDS, Flattener, TokenRates, typed_part
from strongroom.llm.chat_template import ChatTemplate

type _RowStep = Callable[[Iterator[dict]], Iterator[dict]]

_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = """conv_id long, section long, piece long, n_turns long, text string,
    loss_spans array<struct<start: long, stop: long>>,
    attachments array<struct<
        placeholder: string, start: long, type: string, uri: string, n_tokens: long>>,
    attachment_tokens long"""
_PARSED_SCHEMA = """conv_id long, n_turns long, turns_sha256 string, loss_chars long,
    loss_sha256 string, formatted_chars long, n_attachments long, attachment_tokens long"""


def part(kind: str, **fields: Column) -> Column:
    """Build a ``parts`` element of type ``text``, ``image``, ``audio`` or ``document``."""
    values = {"type": F.lit(kind), **fields}
    if unknown := values.keys() - PART_FIELDS.keys():
        raise ValueError(f"parts have no field {', '.join(sorted(unknown))}")
    return F.struct(
        *(values.get(n, F.lit(None)).cast(t).alias(n) for n, t in PART_FIELDS.items())
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Add a ``parts`` column to text-only turns, built from their ``text`` column."""
    return turns.withColumn("parts", F.array(part("text", text=F.col("text"))))


def format_conversations(
    turns: DataFrame,
    *,
    template: ChatTemplate | None = None,
    rates: TokenRates | None = None,
    learnt_roles: Sequence[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Flatten ``conv_id, turn, role, parts`` rows into one row per conversation.

    Each row has the formatted ``text``, the ``loss_spans`` covering the content of
    ``learnt_roles``, and the ``attachments`` its placeholders refer to, with their token counts.
    Conversations longer than ``max_turns`` are split into rows ordered by ``section, piece``.

    Null roles, texts and parts are treated as empty. Null turn numbers sort last, and ties are
    broken by role and then content. Duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` are dropped, extra columns are ignored, and empty input returns no rows.
    """
    template, rates = template or ChatTemplate(), rates or TokenRates()

    def flatten_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, section), group in groupby(
            rows, itemgetter("conv_id", "section")
        ):
            for chunk_index, chunk in enumerate(batched(group, max_turns)):
                flattener = Flattener(template, rates)
                for turn in chunk:
                    parts = map(typed_part, turn["parts"] or ())
                    flattener.add_turn(
                        turn["role"], parts, turn["role"] in learnt_roles
                    )
                yield {
                    "conv_id": conv_id,
                    "section": section,
                    "piece": chunk_index,
                    "n_turns": flattener.n_turns,
                    "text": flattener.text,
                    "loss_spans": flattener.loss_spans,
                    "attachments": flattener.attachments,
                    "attachment_tokens": sum(
                        a["n_tokens"] for a in flattener.attachments
                    ),
                }

    sectioned_df = turns.where("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        f"coalesce(bigint(turn) div {max_turns}, {2**63 - 1}) AS section",
        "turn",
        "coalesce(role, '') AS role",
        "parts",
    )
    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        "conv_id", "section", F.asc_nulls_last("turn"), "role", "parts"
    )
    return _map_rows(sorted_df, flatten_partition, _FORMATTED_SCHEMA)


def parse_and_digest(
    formatted: DataFrame, *, template: ChatTemplate | None = None
) -> DataFrame:
    """Parse formatted conversations and hash the training content of each one.

    ``turns_sha256`` covers every role and content, each followed by a newline. ``loss_sha256``
    and ``loss_chars`` cover the unescaped text in the loss spans. Hashing is sequential, so a
    conversation's rows stream through a single task, with only a few in memory at a time.
    """
    template = template or ChatTemplate()

    def hash_conversations(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, chunks in groupby(rows, itemgetter("conv_id")):
            turns_hash, loss_hash = sha256(), sha256()
            totals = Counter(n_turns=0, loss_chars=0)
            for chunk in chunks:
                for role, content in template.read_turns(chunk["text"]):
                    turns_hash.update(f"{role}\n{content}\n".encode())
                    totals["n_turns"] += 1
                for span in chunk["loss_spans"]:
                    loss_text = template.unescape(
                        chunk["text"][span["start"] : span["stop"]]
                    )
                    loss_hash.update(loss_text.encode())
                    totals["loss_chars"] += len(loss_text)
                totals["formatted_chars"] += len(chunk["text"])
                totals["n_attachments"] += len(chunk["attachments"])
                totals["attachment_tokens"] += chunk["attachment_tokens"]
            digests = {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }
            yield {"conv_id": conv_id, **totals, **digests}

    sorted_df = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "piece"
    )
    return _map_rows(sorted_df, hash_conversations, _PARSED_SCHEMA)


def _map_rows(df: DataFrame, transform: _RowStep, schema_ddl: str) -> DataFrame:
    """Apply ``transform`` to each partition's rows as dicts, transferred in Arrow batches."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def iter_records(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for results in batched(transform(iter_records(batches)), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return df.mapInArrow(map_partition, schema)
