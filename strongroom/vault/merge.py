"""Merge staged rows into each type of vault table within a transaction.

Sharded links and satellites have one partition per hash of the sharding hub. Imported rows whose
shard can't be verified are stored in the null partition, which every merge also reads. A member is
always in either its link row's partition or the null partition.

Each merge returns the number of rows it added or closed, for the load log.
"""

from collections import Counter
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType

from strongroom.functions.hashing import hash_diff, concat_business_key
from strongroom.model import CONTROL_LAYER, LOAD_FIELDS, Hub, VaultModel
from strongroom.operators.keys import (
    with_combination_hashes,
    key_combinations,
    filter_and_hash_keys,
    link_fingerprint,
    get_new_link_rows,
    get_new_keys,
    with_shard,
)
from strongroom.operators.ranking import build_large_group_filter
from strongroom.operators.satellite import (
    HASH_DIFF_OVERRIDE,
    apply_versions,
    detect_changed_versions,
    build_members,
    build_initial_history,
    join_members,
    open_members,
    restore_hash_diff,
    strip_hash_diff,
    sub_id_range,
    with_slice,
)
from strongroom.session import get_rows_per_task, run_concurrently
from strongroom.sources.layout import repartition_for_write
from strongroom.sources.records import partition_values, to_records
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.sources.warehouse import Transaction
from strongroom.vault.intake import LoadBatch
from strongroom.vault.load_log import Counts

HASH_COLLISIONS = Table(
    CONTROL_LAYER,
    "hash_collisions",
    "Business keys that got no hub row because another key has their hash",
    (
        column("hub_name", StringType(), "The hub"),
        column("hub_hash", BinaryType(), "The shared hash"),
        column(
            "dropped_key", ArrayType(StringType()), "The key without a row of its own"
        ),
        column(
            "kept_key",
            ArrayType(StringType()),
            "The key that the hub holds under the hash",
        ),
        *LOAD_FIELDS,
    ),
)


def merge_hubs(
    tx: Transaction, model: VaultModel, rows: DataFrame, hubs: Sequence[Hub]
) -> Counts:
    """Insert new hash keys into the hubs and record colliding keys in ``HASH_COLLISIONS``."""
    new_keys = materialize(
        get_new_keys(rows, model, {hub: tx.read(hub.table) for hub in hubs})
    )
    insert_conditions = {hub: f"is_new AND hub_name = '{hub.name}'" for hub in hubs}
    counts = _count_by_load(
        new_keys,
        keys_dropped="count_if(NOT is_new)",
        **{
            f"hub_{hub.name}_added": f"count_if({insert_conditions[hub]})"
            for hub in hubs
        },
    )
    nonzero_metrics = {name for _, name in counts}

    writes = {
        hub.table: new_keys.filter(insert_conditions[hub]).withColumnRenamed(
            "hub_hash", hub.hash_key
        )
        for hub in hubs
        if f"hub_{hub.name}_added" in nonzero_metrics
    }
    if "keys_dropped" in nonzero_metrics:
        dropped = new_keys.filter("NOT is_new")
        recorded = tx.read(HASH_COLLISIONS)
        writes[HASH_COLLISIONS] = dropped.join(
            recorded, ["hub_name", "dropped_key"], "left_anti"
        )
    run_concurrently(tx.spark, (partial(tx.append, *write) for write in writes.items()))
    return counts


def merge_link(
    tx: Transaction,
    model: VaultModel,
    combinations: DataFrame,
    shards: Collection[str | None],
    may_repeat: bool = True,
) -> Counts:
    """Insert the link hashes from ``key_combinations`` that aren't in the link table yet.

    If ``may_repeat`` is false (no duplicate hashes), loading an empty link skips the
    deduplication shuffle.
    """
    if may_repeat or tx.before.has_files(model.link_table, [*shards, None]):
        new_rows = get_new_link_rows(
            combinations, tx.read(model.link_table, [*shards, None]), model
        )
    else:
        new_rows = with_combination_hashes(combinations, model)
    added = tx.append(
        model.link_table, repartition_by_shard(with_shard(new_rows, model), shards)
    )
    return _count_by_load(added, links_added="count(*)")


def merge_keys(tx: Transaction, intake: LoadBatch) -> tuple[Counts, list[str]]:
    """Merge the batch's business keys into all hubs and the link.

    Returns the row counts and the sharding hub hashes referenced by the incoming links' rows.
    """
    model = intake.model
    combinations = key_combinations(intake.sound_rows, model)
    if model.shard_by is not None:
        combinations = materialize(combinations)
    steps = [
        partial(merge_hubs, tx, model, intake.sound_rows, model.hubs),
        partial(
            merge_link,
            tx,
            model,
            combinations,
            intake.shards,
            _may_have_duplicate_links(intake),
        ),
        partial(_resolve_target_shards, tx, intake, combinations),
    ]
    hubs_added, links_added, shards = run_concurrently(tx.spark, steps)
    return hubs_added + links_added, sorted(filter(None, shards))


def merge_satellite(tx: Transaction, intake: LoadBatch) -> Counts:
    """Insert versions that differ from their link's active members, and close the old members.

    A shard is rewritten only if it has members to close. A reload with no changes writes nothing,
    and the first load of a month is appended without reading the satellite.
    """
    model = intake.model
    new_shards = _find_new_shards(tx, intake)
    if not new_shards:
        return _merge_versions(tx, intake, intake.sound_rows)

    if len(intake.sound_portions) == len(new_shards):
        members = _delivered_members_with_shard(tx, intake, intake.sound_rows)
        tx.append(
            model.satellite_table,
            repartition_by_shard(open_members(members), intake.shards),
        )
        counts = Counter()
        for portion in intake.sound_portions:
            counts[portion.s_load_dts, "members_added"] += portion.rows
        return counts

    rows = intake.sound_rows.withColumn("_tag", link_fingerprint(model))
    is_new = _in_shards(intake, new_shards)
    is_large = None
    if sum(portion.rows for portion in intake.sound_portions) > get_rows_per_task(
        tx.spark
    ):
        is_large = build_large_group_filter(rows.filter(is_new), ["_tag"])
    is_appendable = is_new if is_large is None else is_new & ~is_large
    counts = Counter()
    # Merge first, because it overwrites partitions that the append may also write to.
    if is_large is not None or new_shards != intake.shards:
        counts = _merge_versions(tx, intake, rows.filter(~is_appendable))
    return counts + _append_initial_history(
        tx, model, rows.filter(is_appendable), new_shards
    )


def repartition_by_shard(
    rows: DataFrame, shards: Collection[str | None] | None = None
) -> DataFrame:
    """Repartition link or satellite rows by shard, splitting very large links by member."""
    if "shard" not in rows.columns:
        return rows
    if "sub_id" in rows.columns:
        return repartition_for_write(
            with_slice(rows), "shard", "_slice", partitions=shards
        ).drop("_slice")
    return repartition_for_write(rows, "shard", partitions=shards)


def _may_have_duplicate_links(intake: LoadBatch) -> bool:
    """Return whether multiple loads or key collisions could produce duplicate link hashes."""
    keys = (hub.key for hub in intake.model.hubs)
    all_numeric = all(
        len(key) == 1 and isinstance(key[0].dataType, NumericType) for key in keys
    )
    return (
        not all_numeric
        or len({portion.s_load_dts for portion in intake.sound_portions}) > 1
    )


def _resolve_target_shards(
    tx: Transaction, intake: LoadBatch, keys: DataFrame
) -> Collection[str | None]:
    """Return the batch's shards, following imported link rows edited to reference another shard."""
    model = intake.model
    if model.shard_by is None or not tx.before.has_files(model.link_table, [None]):
        return intake.shards
    overrides = with_shard(tx.read(model.link_table, [None]), model)
    overrides = overrides.selectExpr(model.link_hash, "shard AS named")
    links = with_shard(with_combination_hashes(keys, model), model)
    links = links.join(overrides, model.link_hash, "left")
    return partition_values(
        links.selectExpr("coalesce(named, shard) AS shard"), "shard"
    )


def _merge_versions(tx: Transaction, intake: LoadBatch, rows: DataFrame) -> Counts:
    """Merge the batch's ``rows`` into the satellite, for new or existing links of any size."""
    model = intake.model
    table = model.satellite_table
    link_hash = model.link_hash
    members = materialize(
        _delivered_members_with_shard(tx, intake, rows).drop("hash_diff")
    )
    hashed = members.withColumn("hash_diff", hash_diff(model.payload))
    stored = tx.read(table, [*intake.shards, None])
    versions = materialize(detect_changed_versions(hashed, stored, link_hash))
    aggregates = {
        "members_added": "sum(members)",
        "members_closed": "sum(members_closed)",
    }
    affected = versions.filter("stored_sub_ids IS NOT NULL").selectExpr(
        "explode(stored_shards) AS s"
    )
    counts, shards_to_rewrite = run_concurrently(
        tx.spark,
        [
            partial(_count_by_load, versions, **aggregates),
            partial(partition_values, affected, "s"),
        ],
    )
    if counts:
        existing = tx.read(table, shards_to_rewrite)
        if None in shards_to_rewrite and model.shard_by is not None:
            backfilled = _backfill_null_shards(
                tx.read(table, [None]), members, link_hash
            )
            existing = tx.read(table, set(shards_to_rewrite) - {None}).unionByName(
                backfilled
            )
        members = members.withColumn(HASH_DIFF_OVERRIDE, F.lit(None))
        merged = apply_versions(
            members, strip_hash_diff(existing, model), versions, link_hash
        )
        tx.replace(
            table,
            restore_hash_diff(repartition_by_shard(merged, intake.shards), model),
            shards_to_rewrite,
        )
    return counts


def _append_initial_history(
    tx: Transaction, model: VaultModel, rows: DataFrame, shards: Collection[str | None]
) -> Counts:
    """Append the initial history for small links that have no members yet."""
    history = _with_stored_shard(tx, model, build_initial_history(rows, model))
    added = tx.append(model.satellite_table, repartition_by_shard(history, shards))
    closed = added.filter("NOT is_active").selectExpr("valid_to", "true")
    events = added.selectExpr("s_load_dts", "false AS closes").union(closed)
    aggregates = {
        "members_added": "count_if(NOT closes)",
        "members_closed": "count_if(closes)",
    }
    return _count_by_load(events, **aggregates)


def _delivered_members_with_shard(
    tx: Transaction, intake: LoadBatch, rows: DataFrame
) -> DataFrame:
    model = intake.model
    max_rows = max(portion.rows for portion in intake.sound_portions)
    return _with_stored_shard(
        tx, model, build_members(rows, model, size_bound=max_rows)
    )


def _with_stored_shard(
    tx: Transaction, model: VaultModel, members: DataFrame
) -> DataFrame:
    """Set the shard to null for members whose link row is in the null partition."""
    if model.shard_by is None or not tx.before.has_files(model.link_table, [None]):
        return members
    unsharded = tx.read(model.link_table, [None]).selectExpr(
        model.link_hash, "true AS _unplaced"
    )
    members = members.join(unsharded, model.link_hash, "left")
    return members.withColumn("shard", F.expr("if(_unplaced, NULL, shard)")).drop(
        "_unplaced"
    )


def _backfill_null_shards(
    unsharded: DataFrame, members: DataFrame, link_hash: str
) -> DataFrame:
    """Backfill the shard for rows of incoming links, so reloads don't rewrite the null partition."""
    link_shards = members.groupBy(link_hash, F.col("shard").alias("_home")).agg(
        sub_id_range()
    )
    joined = join_members(unsharded, link_shards, [link_hash], "left")
    return joined.withColumn("shard", F.col("_home")).drop("_home")


def _find_new_shards(tx: Transaction, intake: LoadBatch) -> set[str | None]:
    """Return the batch's shards in which no link has members yet, such as a new month's."""
    model = intake.model
    table = intake.model.satellite_table
    empty_shards = {
        shard for shard in intake.shards if not tx.before.has_files(table, [shard])
    }
    if not empty_shards or not tx.before.has_files(table, [None]):
        return empty_shards
    incoming = filter_and_hash_keys(
        intake.sound_rows.filter(_in_shards(intake, empty_shards)), model
    )
    matched = incoming.join(tx.read(table, [None]), model.link_hash, "left_semi")
    return empty_shards - set(partition_values(with_shard(matched, model), "shard"))


def _in_shards(intake: LoadBatch, shards: Collection[str | None]) -> Column:
    """Build a predicate that matches valid rows in ``shards`` without hashing their keys."""
    if intake.model.shard_by is None:
        return F.lit(None in shards)
    keys = {
        portion.shard_key
        for portion in intake.sound_portions
        if portion.shard in shards
    }
    return concat_business_key(intake.model.shard_by.columns).isin(sorted(keys))


def _count_by_load(rows: DataFrame, **aggregates: str) -> Counts:
    """Compute the named SQL aggregates per ``s_load_dts``, omitting zero counts."""
    totals = rows.groupBy("s_load_dts").agg(
        *(F.expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items())
    )
    return Counter(
        {
            (record["s_load_dts"], name): record[name]
            for record in to_records(totals)
            for name in aggregates
            if record[name]
        }
    )
