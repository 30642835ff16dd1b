"""Reopen members wrongly closed by legacy reloads, when past deliveries confirm they exist."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampType

from strongroom.functions.times import END_OF_TIME
from strongroom.model import CONTROL_LAYER, VaultModel
from strongroom.operators.satellite import build_members, join_members, sub_id_range
from strongroom.sources.records import partition_values
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.vault.loader import Vault
from strongroom.vault.maintenance import read_tiers, replace_tiers


def repair_log_table(model: VaultModel) -> Table:
    return Table(
        CONTROL_LAYER,
        f"repair_log_{model.link.name}",
        "Closed members that might have been lost, and what the deliveries say of each",
        (
            *(model.satellite_table.schema[name] for name in model.member_key),
            column("outcome", StringType(), "restored, removed or unknown"),
            column("former_valid_to", TimestampType(), "Its end before the repair"),
        ),
    )


def restore_lost_members(vault: Vault, delivered_rows: DataFrame) -> None:
    """Reconcile the latest member of each (link, ``sub_id``) with no active row; log the outcome.

    ``delivered_rows`` holds the previously loaded rows with their load metadata. Each member is
    compared with its link's latest delivery: it is *restored* if that delivery contains it with the
    same payload, and *removed* otherwise. The outcome is *unknown* if the link has no delivery or a
    later delivery closed the member. All restored members are reopened in a single commit that
    rewrites only their shards.
    """
    model = vault.model
    log = repair_log_table(vault.model)
    with vault.warehouse.transaction() as tx:
        outcomes = materialize(
            _with_repair_outcome(read_tiers(tx.before, model), delivered_rows, model)
        )
        retained_entries = tx.read(log).join(outcomes, model.member_key, "left_anti")
        tx.replace(
            log, retained_entries.unionByName(outcomes.select(retained_entries.columns))
        )

        restored = outcomes.filter("outcome = 'restored'")
        if restored.isEmpty():
            return
        shards = partition_values(restored, "shard") if model.shard_by else None
        members = read_tiers(tx.before, model, shards).join(
            restored.select(*model.member_key, "outcome"), model.member_key, "left"
        )
        column_updates = {
            "valid_to": F.expr(f"if(outcome IS NULL, valid_to, {END_OF_TIME})"),
            "is_active": F.expr("is_active OR outcome IS NOT NULL"),
        }
        replace_tiers(tx, model, members.withColumns(column_updates), shards)


def _with_repair_outcome(
    members: DataFrame, delivered_rows: DataFrame, model: VaultModel
) -> DataFrame:
    link_hash = model.link_hash
    member_window = Window.partitionBy(link_hash, "sub_id")
    is_latest = F.col("valid_from") == F.max("valid_from").over(member_window)
    flagged = members.withColumn(
        "_is_lost", is_latest & ~F.bool_or("is_active").over(member_window)
    )
    candidates = materialize(flagged.filter("_is_lost").drop("s_load_dts"))

    payload = f"struct({', '.join(model.payload)})"
    delivered_members = build_members(delivered_rows, model)
    delivered_members = materialize(
        delivered_members.selectExpr(
            link_hash, "s_load_dts", "sub_id", f"{payload} AS _sent"
        )
    )
    latest_loads = delivered_members.groupBy(link_hash).agg(
        F.max("s_load_dts").alias("s_load_dts")
    )
    candidate_links = (
        candidates.groupBy(link_hash).agg(sub_id_range()).join(latest_loads, link_hash)
    )
    outcome = f"""CASE WHEN s_load_dts IS NULL OR valid_to > s_load_dts THEN 'unknown'
        WHEN _sent <=> {payload} THEN 'restored' ELSE 'removed' END"""
    return (
        join_members(candidates, candidate_links, [link_hash], "left")
        .join(delivered_members, [link_hash, "s_load_dts", "sub_id"], "left")
        .withColumns({"outcome": F.expr(outcome), "former_valid_to": F.col("valid_to")})
        .drop("_sent", *model.payload)
    )
