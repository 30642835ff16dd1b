"""Exact deduplication that avoids shuffle skew by handling heavy hitters separately.

Misra-Gries summaries find every digest that accounts for more than ``1 / (counters + 1)`` of the
rows. These are counted exactly and their retained ids broadcast, so their duplicates are resolved
map-side. All other groups are guaranteed not to exceed that fraction and are shuffled by digest.
The text itself is never shuffled. See Agarwal et al., "Mergeable summaries" (PODS 2012).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.llm.frames import (
    distinct_documents,
    deduplicate_by_id,
    checkpoint_and_release,
    exclude_documents,
)

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def find_exact_duplicates(
    docs: DataFrame, *, ignore: str | None = WHITE_SPACE, counters: int = 10_000
) -> DataFrame:
    """Group documents whose texts are identical after removing all matches of ``ignore``.

    Returns ``doc_id, keep_id, group_size, kept, digest`` for every document. Each group keeps the
    document with the longest original text in code points, breaking ties by smallest id. ``digest``
    is the SHA-256 of the normalised text. Null, empty and blank texts form one group. At most
    ``counters`` digests are broadcast.

    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the
    lexicographically greatest text. Extra columns are ignored, and empty input returns no rows.
    """
    normalised = F.regexp_replace("text", ignore, "") if ignore else F.col("text")
    digest = F.unhex(F.sha2(normalised, 256)).alias("digest")
    hashed_df = checkpoint_and_release(
        distinct_documents(docs).select(
            "doc_id", digest, F.length("text").alias("size")
        )
    )
    sort_key = F.struct((-F.col("size")).alias("shortness"), "doc_id")

    candidates = find_frequent_digests(hashed_df, counters)
    heavy_hitters = (
        hashed_df.join(F.broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min(sort_key)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
        )
        .filter(F.col("group_size") > max(hashed_df.count() // (counters + 1), 1))
    )
    heavy_hitters = F.broadcast(checkpoint_and_release(heavy_hitters))

    window = Window.partitionBy("digest")
    infrequent_df = hashed_df.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min(sort_key).over(window)["doc_id"],
            "group_size": F.count("*").over(window),
        }
    )
    frequent_df = hashed_df.join(heavy_hitters, "digest")
    return frequent_df.unionByName(infrequent_df).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, *, ignore: str | None = WHITE_SPACE
) -> DataFrame:
    """Return one row per group of exact duplicates, preserving all columns."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_exact_duplicates(docs, ignore=ignore).filter("NOT kept")
    )


def find_frequent_digests(df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` heavy-hitter candidates.

    The result includes every digest that accounts for more than ``1 / (counters + 1)`` of the rows.
    """
    summaries = df.select("digest").mapInArrow(
        partial(_misra_gries, counters=counters), "digest binary, weight long"
    )
    merged_df = summaries.groupBy("digest").agg(F.sum("weight").alias("weight"))
    return (
        merged_df.orderBy(F.desc("weight"), "digest").limit(counters).select("digest")
    )


def _misra_gries(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    """Merge each batch into the summary, then decrement all counts by the largest evicted count."""
    summary = pa.table(
        {"digest": pa.array([], pa.binary()), "weight": pa.array([], pa.int64())}
    )
    for batch in batches:
        updates = pa.table(
            [batch["digest"], np.ones(len(batch), np.int64)], schema=summary.schema
        )
        sums = pa.concat_tables([summary, updates]).group_by(
            "digest", use_threads=False
        )
        sums = sums.aggregate([("weight", "sum")])
        weights = sums["weight_sum"].to_numpy()
        if len(weights) > counters:
            weights = weights - np.partition(weights, -counters - 1)[-counters - 1]
        summary = pa.table([sums["digest"], weights], schema=summary.schema).filter(
            weights > 0
        )
    yield from summary.to_batches()
