"""Shared DataFrame helpers for document selection, checkpointing and skew-safe joins."""

import pickle
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.session import (
    settings,
    get_shuffle_partitions,
    apply_preferred_settings,
)
from strongroom.sources.scratch import materialize

BROADCAST_ROWS = "spark.strongroom.broadcastRows"
DEFAULT_BROADCAST_ROWS = 1_000_000
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class SharedBroadcast:
    """A size-bounded value that is broadcast once and reused across stages.

    Otherwise Spark would rebroadcast it, and store a copy on every disk, for each closure that
    captures it. All tasks on a worker share one instance, so they must not mutate it.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(_SelfContainedPickle(value))

    def get(self):
        return self._broadcast.value


class _SelfContainedPickle:
    """Wrapper that unpickles to the original value, even where its classes aren't installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids and treating null text as empty."""
    apply_preferred_settings(docs.sparkSession)
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).filter("doc_id IS NOT NULL")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Apply ``select_id_and_text`` and deduplicate by ``doc_id``."""
    return deduplicate_by_id(select_id_and_text(docs))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the lexicographically greatest text.

    Full rows are shuffled only for duplicated ids.
    """
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1")
    if duplicate_ids.isEmpty():
        return docs
    max_text_row = F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias("row")
    deduped_df = (
        select_documents(docs, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("row.*")
    )
    return exclude_documents(docs, duplicate_ids).union(
        checkpoint_and_release(deduped_df)
    )


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files.

    Those files are never read again, so a multi-step job only needs disk for its largest step.
    """
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def salt(df: DataFrame, *salt_cols: str) -> Column:
    """Return a deterministic salt that distributes a key's rows across all shuffle partitions."""
    return F.pmod(
        F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df.sparkSession))
    ).cast("int")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow lookup table to ``df``, whose join keys may be arbitrarily skewed.

    The lookup is broadcast if its row count is within the threshold. Otherwise ``df`` is salted by
    hashing ``salt_col``, and each lookup row is replicated only to the salts its key occurs with.
    """
    lookup_df = checkpoint_and_release(lookup_df)
    if _fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn("_salt", salt(df, salt_col))
    salted_lookup_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how).drop("_salt")


def select_documents(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is in ``ids_df``, preserving all columns."""
    return _filter_by_id(docs, ids_df, "left_semi")


def exclude_documents(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Drop rows of ``docs`` whose ``doc_id`` is null or in ``ids_df``, preserving all columns."""
    return _filter_by_id(docs.filter("doc_id IS NOT NULL"), ids_df, "left_anti")


def _filter_by_id(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    join_keys = checkpoint_and_release(ids_df.select("doc_id"))
    join_keys = F.broadcast(join_keys) if _fits_broadcast(join_keys) else join_keys
    return docs.join(join_keys, docs["doc_id"] == join_keys["doc_id"], how)


def _fits_broadcast(narrow_df: DataFrame) -> bool:
    max_rows = narrow_df.sparkSession.conf.get(
        BROADCAST_ROWS, str(DEFAULT_BROADCAST_ROWS)
    )
    return narrow_df.count() <= int(max_rows)
