"""Roll back the loads after a cutoff timestamp."""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.times import END_OF_TIME, timestamp_literal, micros
from strongroom.model import HubSatellite, VaultModel
from strongroom.operators.satellite import with_next_version
from strongroom.session import run_concurrently
from strongroom.sources.records import partition_values
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Transaction
from strongroom.vault.bookkeeping import control_tables
from strongroom.vault.hub_satellite import end_date_versions, latest_export_mark
from strongroom.vault.load_log import (
    REWRITTEN_MARK,
    UNDONE,
    latest_load_mark,
    log_table,
)
from strongroom.vault.loader import Vault
from strongroom.vault.merge import repartition_by_shard


def roll_back(vault: Vault, cutoff: datetime, for_good: bool = False) -> None:
    """Roll back all loads after ``cutoff`` in a single commit and reopen the versions they closed.

    Only affected partitions are rewritten. The loads are also removed from the quarantine and the
    load log, so their deliveries will be reloaded. If ``for_good`` is set, they stay in the log with
    status ``UNDONE`` and future runs skip them.
    """
    model = vault.model
    log = log_table(vault.model)
    cutoff_ts = timestamp_literal(cutoff)
    insert_only = {
        *(hub.table for hub in model.hubs),
        model.link_table,
        *control_tables(model),
    }
    with vault.warehouse.transaction() as tx:
        steps = [
            partial(_roll_back_satellite, tx, model, cutoff_ts),
            partial(_roll_back_log, tx, log, cutoff_ts, for_good),
            *(
                partial(_roll_back_hub_satellite, tx, satellite, cutoff_ts)
                for satellite in model.hub_satellites
            ),
            *(
                partial(_remove_later_rows, tx, table, cutoff_ts)
                for table in insert_only - {log}
            ),
        ]
        run_concurrently(tx.spark, steps)
        tx.marks[REWRITTEN_MARK] = tx.version
        watermarks = {
            latest_load_mark(model),
            *map(latest_export_mark, model.hub_satellites),
        }
        for watermark in watermarks & tx.marks.keys():
            tx.marks[watermark] = min(tx.marks[watermark], micros(cutoff))


def _roll_back_log(tx: Transaction, log: Table, cutoff: Column, for_good: bool) -> None:
    if not tx.before.has_files(log):
        return
    entries = tx.read(log)
    is_after_cutoff = F.col("s_load_dts") > cutoff
    if for_good:
        entries = entries.withColumn(
            "status", F.when(is_after_cutoff, UNDONE).otherwise(F.col("status"))
        )
    tx.replace(log, entries.filter(~is_after_cutoff | (F.col("status") == UNDONE)))


def _roll_back_hub_satellite(
    tx: Transaction, satellite: HubSatellite, cutoff: Column
) -> None:
    if tx.before.has_files(satellite.table):
        retained_versions = tx.read(satellite.table).filter(
            F.col("s_load_dts") <= cutoff
        )
        tx.replace(satellite.table, end_date_versions(retained_versions, satellite))


def _remove_later_rows(tx: Transaction, table: Table, cutoff: Column) -> None:
    if not tx.before.has_files(table):
        return
    is_after_cutoff = F.col("s_load_dts") > cutoff
    partitions = None
    if table.partition_by:
        partitions = partition_values(
            tx.read(table).filter(is_after_cutoff), table.partition_by
        )
    tx.replace(table, tx.read(table, partitions).filter(~is_after_cutoff), partitions)


def _roll_back_satellite(tx: Transaction, model: VaultModel, cutoff: Column) -> None:
    """Delete rows loaded after the cutoff and recompute end dates for rows open at the cutoff.

    Those rows stay valid until their link's next version. Any that were archived move back to the
    satellite.
    """
    satellite = model.satellite_table
    archive = model.archive_table
    flags = {
        "is_later": F.col("s_load_dts") > cutoff,
        "had_ended": F.coalesce(F.col("valid_to") <= cutoff, F.lit(False)),
    }
    shards = None
    if model.shard_by:
        all_members = (
            tx.read(satellite).unionByName(tx.read(archive)).withColumns(flags)
        )
        shards = _affected_shards(all_members, model.link_hash)

    archived = tx.read(archive, shards).withColumns(flags).filter("NOT is_later")
    members = tx.read(satellite, shards).withColumns(flags).filter("NOT is_later")
    members = members.unionByName(archived.filter("NOT had_ended"))
    restored = with_next_version(
        members, model.link_hash, archived.filter("had_ended")
    ).withColumns(
        {
            "valid_to": F.expr(
                f"if(had_ended, valid_to, coalesce(next_from, {END_OF_TIME}))"
            ),
            "is_active": F.expr("if(had_ended, is_active, next_from IS NULL)"),
        }
    )
    tx.replace(satellite, repartition_by_shard(restored, shards), shards)
    if tx.before.has_files(archive, shards):
        tx.replace(archive, archived.filter("had_ended"), shards)


def _affected_shards(members: DataFrame, link_hash: str) -> list[str | None]:
    """Return the shards of the links that the rollback changes.

    A link is unaffected if it has no rows loaded after the cutoff, and all rows that hadn't ended
    by then are open and belong to its latest version. The null partition is always included, since
    it may also hold some of a link's rows.
    """
    is_open = f"is_active AND valid_to <=> {END_OF_TIME}"
    links = members.groupBy(link_hash).agg(
        F.expr("max(shard) AS shard"),
        F.expr(
            f"bool_or(is_later OR NOT (had_ended OR {is_open})) AS has_row_to_change"
        ),
        F.expr(
            "min(if(had_ended, NULL, valid_from)) < max(valid_from) AS has_version_to_close"
        ),
    )
    affected = links.filter("has_row_to_change OR has_version_to_close")
    return [*partition_values(affected, "shard"), None]
