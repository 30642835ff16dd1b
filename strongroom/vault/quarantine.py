"""Identify staged rows that must be quarantined instead of loaded into the vault."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.model import CONTROL_LAYER, LOAD_COLUMNS, VaultModel
from strongroom.operators.keys import (
    HUB_KEY,
    has_null,
    get_incoming_keys,
    get_existing_keys,
)
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction

NULL_KEY = "null_key"
HASH_COLLISION = "hash_collision"


def quarantine_table(model: VaultModel) -> Table:
    description = (
        "Staged rows that were not loaded, unchanged, with their load and reason"
    )
    return Table(CONTROL_LAYER, f"quarantine_{model.link.name}", description)


def null_key_table(model: VaultModel) -> Table:
    description = "Staged rows that were set aside because a key column is null"
    return Table(
        CONTROL_LAYER, f"null_keys_{model.link.name}", description, (), "delivery_id"
    )


def set_aside_table(satellite: Table) -> Table:
    description = (
        "Rows that a load of this satellite alone couldn't take, with the reason"
    )
    return Table(CONTROL_LAYER, f"set_aside_{satellite.name}", description)


def find_colliding_keys(
    tx: Transaction, model: VaultModel, rows: DataFrame
) -> DataFrame | None:
    """Return business keys that share a hash, with the first colliding load time as ``since``.

    Every key from an earlier load is in its hub or in quarantine, so earlier loads don't need to be
    reread. Returns None if the model's keys can't collide.
    """
    hubs = model.composite_hubs
    if not hubs:
        return None
    key_columns = [name for hub in hubs for name in hub.columns]
    candidates = rows.filter(~has_null(model.key_columns)).select(
        *key_columns, *LOAD_COLUMNS
    )
    if tx.before.has_files(quarantine_table(model)):
        quarantined = tx.read(quarantine_table(model)).filter(
            F.col("reason") == HASH_COLLISION
        )
        candidates = candidates.union(quarantined.select(candidates.columns))

    first_seen = (
        get_incoming_keys(candidates, model, hubs)
        .unionByName(get_existing_keys({hub: tx.read(hub.table) for hub in hubs}))
        .repartition(*HUB_KEY)
        .groupBy(*HUB_KEY, *key_columns)
        .agg(F.min("s_load_dts").alias("arrival"))
    )
    hash_window = (
        Window.partitionBy(HUB_KEY)
        .orderBy("arrival")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_collision_time = first_seen.withColumn(
        "since", F.nth_value("arrival", 2).over(hash_window)
    )
    return materialize(with_collision_time.filter("since IS NOT NULL"))


def with_quarantine_reason(
    rows: DataFrame, model: VaultModel, colliding_keys: DataFrame | None
) -> DataFrame:
    """Add a quarantine ``reason`` to rows with load metadata. It is null for valid rows."""
    columns = rows.columns
    reason = F.when(has_null(model.key_columns), NULL_KEY)
    if colliding_keys is not None:
        for hub in model.composite_hubs:
            since_column = f"_{hub.name}_since"
            keys = colliding_keys.filter(F.col("hub_name") == hub.name)
            keys = keys.select(*hub.columns, F.col("since").alias(since_column))
            rows = rows.join(keys, hub.columns, "left")
            reason = reason.when(
                F.col("s_load_dts") >= F.col(since_column), HASH_COLLISION
            )
    return rows.select(*columns, reason.alias("reason"))
