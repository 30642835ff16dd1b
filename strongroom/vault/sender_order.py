"""Build satellite history in source export order, regardless of arrival order.

A late-arriving export can fall between two identical exports, turning the second into a change.
The history table doesn't retain that second delivery, so every delivery of each link is recorded
as a single *occurrence* row with a fingerprint of its members.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.hashing import set_fingerprint
from strongroom.functions.times import END_OF_TIME
from strongroom.model import CONTROL_LAYER, VAULT_LAYER, VaultModel
from strongroom.operators.satellite import build_members, join_members, sub_id_range
from strongroom.operators.staging import add_delivery_metadata
from strongroom.session import run_concurrently
from strongroom.sources.records import partition_values
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction
from strongroom.vault.loader import Vault
from strongroom.vault.merge import repartition_by_shard

EXPORTED_AT = "coalesce(extracted_at, load_ts)"
DELIVERY_COLUMNS = ["delivery_id", "valid_from", "s_load_dts"]


def history_table(model: VaultModel) -> Table:
    name = f"{model.satellite_table.name}_by_export"
    return Table(
        VAULT_LAYER, name, "Versions in the order of their export", (), "shard"
    )


def link_occurrences_table(model: VaultModel) -> Table:
    name = f"sightings_{model.link.name}"
    return Table(
        CONTROL_LAYER, name, "Every delivery of every link, in brief", (), "shard"
    )


def merged_deliveries_table(model: VaultModel) -> Table:
    name = f"sighted_deliveries_{model.link.name}"
    return Table(
        CONTROL_LAYER, name, "Deliveries that are merged into the history by export"
    )


def filter_in_order_deliveries(deliveries: DataFrame) -> DataFrame:
    """Drop deliveries that arrived after a newer export for the same report period."""
    latest_export = (
        f"max({EXPORTED_AT}) OVER (PARTITION BY report_period ORDER BY load_ts)"
    )
    flagged = deliveries.withColumn(
        "_is_newest", F.expr(f"{EXPORTED_AT} = {latest_export}")
    )
    return flagged.filter("_is_newest").drop("_is_newest")


def load_in_export_order(
    vault: Vault, staged: DataFrame, deliveries: DataFrame
) -> None:
    """Merge unprocessed deliveries into the history, rewriting only their shards.

    A delivery is effective from ``extracted_at``, falling back to ``load_ts`` if that is null. Rows
    with a null key column are skipped.
    """
    model = vault.model
    with vault.loading() as tx:
        if tx.before.has_files(merged_deliveries_table(model)):
            deliveries = deliveries.join(
                tx.read(merged_deliveries_table(model)), "delivery_id", "left_anti"
            )
            if deliveries.isEmpty():
                return
        rows = add_delivery_metadata(staged, deliveries, f"{EXPORTED_AT} AS valid_from")
        mark_merged = partial(
            tx.append, merged_deliveries_table(model), deliveries.select("delivery_id")
        )
        run_concurrently(
            tx.spark, [partial(_merge_history, tx, model, rows), mark_merged]
        )


def _merge_history(tx: Transaction, model: VaultModel, rows: DataFrame) -> None:
    version_key = [model.link_hash, "shard", *DELIVERY_COLUMNS]
    members = materialize(build_members(rows, model, "delivery_id", "valid_from"))
    fingerprint = set_fingerprint(["sub_id", "hash_diff"]).alias("fingerprint")
    occurrences = members.groupBy(*version_key).agg(fingerprint, sub_id_range())
    occurrences = tx.append(
        link_occurrences_table(model), repartition_by_shard(occurrences)
    )
    shards = partition_values(occurrences, "shard")

    member_columns = [
        model.link_hash,
        "delivery_id AS donor",
        "sub_id",
        *model.payload,
        "hash_diff",
    ]
    all_members = members.selectExpr(*member_columns)
    if tx.before.has_files(history_table(model), shards):
        occurrences = occurrences.unionByName(
            tx.read(link_occurrences_table(model), shards)
        )
        all_members = all_members.union(
            tx.read(history_table(model), shards).selectExpr(*member_columns)
        )
    versions = _find_version_starts(occurrences, model.link_hash)
    history = join_members(all_members, versions, [model.link_hash, "donor"]).drop(
        "donor"
    )
    tx.replace(history_table(model), repartition_by_shard(history, shards), shards)


def _find_version_starts(occurrences: DataFrame, link_hash: str) -> DataFrame:
    """Return the occurrences that start a version, with the delivery to read their members from.

    That delivery, ``donor``, is the first occurrence with the same fingerprint. It is either being
    merged now or has already started a version, so its members are always available.
    """
    order_by = "ORDER BY valid_from, s_load_dts"
    link_window = f"OVER (PARTITION BY {link_hash} {order_by})"
    return (
        occurrences.selectExpr(
            "*", f"fingerprint <=> lag(fingerprint) {link_window} AS is_repeat"
        )
        .filter("NOT is_repeat")
        .withColumn("next_from", F.expr(f"lead(valid_from) {link_window}"))
        .selectExpr(
            link_hash,
            "shard",
            "sub_ids",
            *DELIVERY_COLUMNS,
            f"coalesce(next_from, {END_OF_TIME}) AS valid_to",
            "next_from IS NULL AS is_active",
            f"first(delivery_id) OVER (PARTITION BY {link_hash}, fingerprint {order_by}) AS donor",
        )
    )
