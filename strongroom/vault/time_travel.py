"""Point-in-time queries over the vault.

A link's effective version at a timestamp is the latest one that started at or before it. Only
that version's unexpired members are active. Older versions are superseded, even if their stored
validity intervals are still open.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.model import VAULT_LAYER, VaultModel
from strongroom.operators.intervals import join_snapshots
from strongroom.sources.layout import repartition_for_write
from strongroom.sources.records import partition_values
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.tables import VaultTables


def members_as_of(satellite: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the rows whose stored validity interval covers each snapshot, including overlaps."""
    return join_snapshots(satellite, snapshots, "valid_from", "valid_to")


def effective_intervals(vault: VaultTables, *aggregates: Column) -> DataFrame:
    """Aggregate members by link and stored interval, adding the effective end time ``until``.

    ``until`` is the earlier of ``valid_to`` and the start of the link's next version, or null if
    neither exists. Each link has roughly one interval per load.
    """
    link_hash = vault.model.link_hash
    later_versions = (
        Window.partitionBy(link_hash)
        .orderBy(F.unix_micros("valid_from").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    intervals = vault.history.groupBy(link_hash, "valid_from", "valid_to").agg(
        *aggregates
    )
    return intervals.withColumn(
        "until", F.least("valid_to", F.min("valid_from").over(later_versions))
    )


def point_in_time(vault: VaultTables, snapshots: DataFrame) -> DataFrame:
    """Return the effective version and active member count of each link loaded by each snapshot."""
    link_hash = vault.model.link_hash
    version_no = F.dense_rank().over(
        Window.partitionBy(link_hash).orderBy("valid_from")
    )
    intervals = effective_intervals(vault, F.count("*").alias("size")).withColumn(
        "version_no", version_no
    )
    links = vault.link.select(link_hash, "s_load_dts").join(
        intervals, link_hash, "left"
    )
    has_started = "valid_from <= as_of"
    not_expired = "(until IS NULL OR until > as_of)"
    return (
        join_snapshots(links, snapshots, "s_load_dts")
        .groupBy("snapshot_id", link_hash)
        .agg(
            F.expr(f"max(if({has_started}, valid_from, NULL)) AS version_from"),
            F.expr(f"max(if({has_started}, version_no, 0L)) AS versions_so_far"),
            F.expr(f"sum(if({has_started} AND {not_expired}, size, 0)) AS members"),
        )
    )


def point_in_time_table(model: VaultModel) -> Table:
    description = "The satellite version that applied to each link at each snapshot"
    return Table(
        VAULT_LAYER, f"pit_{model.link.name}", description, partition_by="snapshot_id"
    )


def write_point_in_time(
    vault: VaultTables, snapshots: DataFrame, target: Warehouse
) -> DataFrame:
    """Add or overwrite the point-in-time partitions for these snapshots and return their rows."""
    snapshot_ids = partition_values(snapshots, "snapshot_id")
    pit_df = repartition_for_write(
        point_in_time(vault, snapshots), "snapshot_id", partitions=snapshot_ids
    )
    return target.publish(
        point_in_time_table(vault.model), pit_df, partitions=snapshot_ids
    )
