"""Legacy reload logic: end-date every row of an incoming link, then insert only changed members.

This loses unchanged members, which are end-dated but not reinserted, and overwrites the end date
of rows that were already closed. It exists so that a migrated warehouse can be reconciled with one
loaded this way; regular loads use ``detect_changed_versions``.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.hashing import hash_diff
from strongroom.model import VaultModel
from strongroom.operators.combine import union_by_name
from strongroom.operators.satellite import (
    close_members,
    join_members,
    get_latest_load,
    open_members,
    restore_hash_diff,
    strip_hash_diff,
    sub_id_range,
)
from strongroom.session import get_rows_per_task
from strongroom.sources.scratch import materialize

# Each load of a link that is replayed within one task adds two windows to the query plan.
MAX_SINGLE_SHUFFLE_LOADS = 8


def close_delivered_links(
    satellite: DataFrame, incoming: DataFrame, link_hash: str
) -> DataFrame:
    """End-date rows, even closed ones, at their link's latest incoming load if it is newer."""
    last_loads = incoming.groupBy(link_hash).agg(F.max("s_load_dts").alias("last_load"))
    id_ranges = satellite.groupBy(link_hash).agg(sub_id_range())
    joined = join_members(
        satellite, id_ranges.join(last_loads, link_hash), [link_hash], "left"
    )
    closed = close_members(joined, "if(last_load > s_load_dts, last_load, NULL)")
    return closed.select(satellite.columns)


def compute_member_delta(
    members: DataFrame, satellite: DataFrame, link_hash: str
) -> DataFrame:
    """Return members with no match on position and payload in their link's latest stored load."""
    join_keys = [link_hash, "sub_id", "hash_diff"]
    return members.join(get_latest_load(satellite, link_hash), join_keys, "left_anti")


def apply_legacy_reload(
    members: DataFrame, existing: DataFrame, model: VaultModel
) -> DataFrame:
    """Return the satellite after applying all loads in ``members``.

    The loads must be later than the existing ones. Each load's inserts depend on those of the
    link's previous load, so loads are replayed in order: every link's first load, then every
    link's second, and so on. A link that fits in one task is replayed entirely within that task.
    Other links need one pass per load.
    """
    link_hash = model.link_hash
    members = materialize(members.drop("hash_diff"))
    links = union_by_name(
        [members.select(link_hash, "s_load_dts"), existing.select(link_hash)]
    )
    links = links.groupBy(link_hash).agg(
        F.count("*").alias("size"),
        F.size(F.collect_set("s_load_dts")).alias("turns"),
        F.max("s_load_dts").alias("s_load_dts"),
    )
    is_small = F.expr(
        f"size <= {get_rows_per_task(links.sparkSession)} AND turns <= {MAX_SINGLE_SHUFFLE_LOADS}"
    )
    links = materialize(links.filter(F.expr("turns > 0") | ~is_small))
    large_links = materialize(links.filter(~is_small).select(link_hash))
    max_loads = links.filter(is_small).agg(F.max("turns")).first()[0] or 0

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame]:
        return members.join(large_links, link_hash, how), existing.join(
            large_links, link_hash, how
        )

    deltas = [
        _compute_deltas_single_shuffle(*filter_inputs("left_anti"), model, max_loads)
    ]
    if not large_links.isEmpty():
        deltas += _compute_deltas_iteratively(*filter_inputs("left_semi"), model)
    closed = close_delivered_links(strip_hash_diff(existing, model), links, link_hash)
    dfs = [open_members(df, closed_at="nullif(last_load, s_load_dts)") for df in deltas]
    dfs.append(restore_hash_diff(closed, model))
    return union_by_name(df.select(existing.columns) for df in dfs)


def _compute_deltas_single_shuffle(
    members: DataFrame, existing: DataFrame, model: VaultModel, max_loads: int
) -> DataFrame:
    """Compute the equivalent of ``compute_member_delta`` for all loads in one shuffle by link."""
    member_key = [model.link_hash, "sub_id", "hash_diff"]
    link_window = Window.partitionBy(model.link_hash)
    member_window = Window.partitionBy(*member_key)
    load_dts = F.col("s_load_dts")
    written_at = F.col("_written_at")
    diff = F.when(load_dts.isNotNull(), hash_diff(model.payload)).otherwise(
        F.col("hash_diff")
    )
    df = (
        union_by_name(
            [members, existing.selectExpr(*member_key, "s_load_dts AS _written_at")]
        )
        .repartition(model.link_hash)
        .withColumn("hash_diff", diff)
        .sortWithinPartitions(*member_key)
        .withColumn("_loads", F.sort_array(F.collect_set(load_dts).over(link_window)))
    )
    for load_index in range(max_loads):
        is_unchanged = F.max(written_at).over(member_window) == F.max(written_at).over(
            link_window
        )
        is_insert = (load_dts == F.get("_loads", load_index)) & ~F.coalesce(
            is_unchanged, F.lit(False)
        )
        df = df.withColumn(
            "_written_at", F.when(is_insert, load_dts).otherwise(written_at)
        )
    return df.filter(written_at == load_dts).withColumn(
        "last_load", F.array_max("_loads")
    )


def _compute_deltas_iteratively(
    members: DataFrame, existing: DataFrame, model: VaultModel
) -> Iterator[DataFrame]:
    """Yield ``compute_member_delta`` per load, for links with any number of members and loads."""
    link_hash = model.link_hash
    schedule = materialize(_build_load_schedule(members, link_hash))
    max_loads = schedule.agg(F.max("turn")).first()[0] or 0
    scheduled = materialize(join_members(members, schedule, [link_hash, "s_load_dts"]))
    scheduled = scheduled.withColumn("hash_diff", hash_diff(model.payload))

    history_columns = [link_hash, "sub_id", "hash_diff", "s_load_dts", "turns"]
    incoming_links = schedule.filter("turn = 1").select(link_hash, "turns")
    history = materialize(
        existing.join(incoming_links, link_hash).select(history_columns)
    )
    for load_num in range(1, max_loads + 1):
        batch = scheduled.filter(f"turn = {load_num}")
        prior = history.filter(f"turns >= {load_num}")
        delta = materialize(compute_member_delta(batch, prior, link_hash))
        history = history.union(delta.select(history_columns))
        yield delta


def _build_load_schedule(members: DataFrame, link_hash: str) -> DataFrame:
    """Number each link's loads (``turn``) and add its load count (``turns``) and ``last_load``."""
    link_window = Window.partitionBy(link_hash)
    versions = members.groupBy(link_hash, "s_load_dts").agg(sub_id_range())
    return versions.withColumns(
        {
            "turn": F.row_number().over(link_window.orderBy("s_load_dts")),
            "turns": F.count("*").over(link_window),
            "last_load": F.max("s_load_dts").over(link_window),
        }
    )
