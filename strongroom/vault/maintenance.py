"""Maintain a satellite's history: fix overlapping intervals and archive old closed rows."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.times import timestamp_literal
from strongroom.model import VaultModel
from strongroom.operators.satellite import close_members
from strongroom.session import run_concurrently
from strongroom.sources.records import partition_values
from strongroom.sources.warehouse import Partitions, Snapshot, Transaction
from strongroom.vault.load_log import REWRITTEN_MARK
from strongroom.vault.loader import Vault
from strongroom.vault.merge import repartition_by_shard


def fix_overlapping_intervals(vault: Vault) -> None:
    """End-date each satellite row no later than the start of the next row for its member position.

    The legacy reload rule updated the end date of already closed rows, causing time travel queries
    to double-count a position. Non-overlapping rows are left unchanged.
    """
    member_window = Window.partitionBy(vault.model.link_hash, "sub_id").orderBy(
        "valid_from"
    )
    with vault.warehouse.transaction() as tx:
        members = read_tiers(tx.before, vault.model)
        members = members.withColumn(
            "next_from", F.lead("valid_from").over(member_window)
        )
        end_dated = close_members(members, "if(valid_to <= next_from, NULL, next_from)")
        replace_tiers(tx, vault.model, end_dated)


def archive_closed(vault: Vault, before: datetime) -> None:
    """Move inactive members that ended before the cutoff to the archive, in one commit.

    Only the affected shards are rewritten.
    """
    live = vault.model.satellite_table
    archive = vault.model.archive_table
    is_archivable = ~F.col("is_active") & F.coalesce(
        F.col("valid_to") < timestamp_literal(before), F.lit(False)
    )
    with vault.warehouse.transaction() as tx:
        to_archive = tx.read(live).filter(is_archivable)
        shards = partition_values(to_archive, "shard") if vault.model.shard_by else None
        writes = [
            partial(tx.append, archive, to_archive),
            partial(
                tx.replace, live, tx.read(live, shards).filter(~is_archivable), shards
            ),
        ]
        run_concurrently(tx.spark, writes)


def read_full_history(vault: Vault) -> DataFrame:
    """Read all members, each tagged with its storage ``tier``: ``live`` or ``archive``."""
    return read_tiers(vault.warehouse.snapshot(), vault.model).drop("shard")


def read_tiers(
    snapshot: Snapshot, model: VaultModel, shards: Partitions = None
) -> DataFrame:
    """Read the members in the given shards (all by default), each tagged with its ``tier``."""
    live = snapshot.read(model.satellite_table, shards).withColumn(
        "tier", F.lit("live")
    )
    archived = snapshot.read(model.archive_table, shards).withColumn(
        "tier", F.lit("archive")
    )
    return live.unionByName(archived)


def replace_tiers(
    tx: Transaction, model: VaultModel, members: DataFrame, shards: Partitions = None
) -> None:
    """Write back members read by ``read_tiers``. Reactivated members move to the live tier."""
    is_live = F.expr("tier = 'live' OR is_active")
    tiers = {model.satellite_table: members.filter(is_live)}
    if tx.before.has_files(model.archive_table, shards):
        tiers[model.archive_table] = members.filter(~is_live)
    writes = (
        partial(tx.replace, table, repartition_by_shard(df, shards), shards)
        for table, df in tiers.items()
    )
    run_concurrently(tx.spark, writes)
    tx.marks[REWRITTEN_MARK] = tx.version


def tier_manifest(vault: Vault, *totals: Column) -> DataFrame:
    """Return row counts and additional control ``totals`` per tier and load month."""
    load_month = F.expr("trunc(s_load_dts, 'month') AS load_month")
    return (
        read_full_history(vault)
        .groupBy("tier", load_month)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(vault.model.link_hash).alias("link_hashes"),
            F.count_if("is_active").alias("active_rows"),
            *totals,
        )
    )
