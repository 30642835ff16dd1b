"""Jobs that roll back, repair, archive, rekey and export a copy of the stored vault."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.display import format_for_display
from strongroom.functions.measures import total
from strongroom.functions.times import timestamp_literal
from strongroom.operators.staging import add_delivery_metadata
from strongroom.plans.workspace import (
    copy_vault_to_output,
    get_or_create_output_vault,
    open_output_warehouse,
)
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import (
    PAST_DELIVERIES,
    PAST_SALES,
    RETAIL,
    SATELLITE_COLUMNS,
)
from strongroom.sources.warehouse import Warehouse
from strongroom.vault.loader import BadKeys, Vault
from strongroom.vault.maintenance import (
    archive_closed,
    fix_overlapping_intervals,
    tier_manifest,
)
from strongroom.vault.rekeying import KEY_MAP, rekey, rekey_in_place
from strongroom.vault.restoring import repair_log_table, restore_lost_members
from strongroom.vault.rollback import roll_back
from strongroom.vault.star_schema import export_star

ROLLBACK_CUTOFF = datetime(2025, 1, 15, tzinfo=UTC)
ARCHIVE_BEFORE = datetime(2025, 6, 1, tzinfo=UTC)
MAINTENANCE_PAUSE = datetime(2025, 11, 20, tzinfo=UTC)
MAINTENANCE_CUTOFF = datetime(2025, 11, 10, tzinfo=UTC)
COMPLETED_STAGES_KEY = "lifecycle_stages_done"


def vault_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = ROLLBACK_CUTOFF,
) -> DataFrame:
    """Roll back all loads after ``cutoff``, e.g. to undo a bad delivery, and return the satellite.

    Their rows are deleted from all seven tables in one commit, and the versions that they closed
    are reactivated.
    """
    vault = copy_vault_to_output(RetailData(spark, data_dir), output_dir)
    roll_back(vault, cutoff)
    return format_for_display(vault.tables().history, *SATELLITE_COLUMNS)


def sat_repair_overlaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """End-date rows that overlap the next version of their position, and return the satellite.

    This prevents time travel queries from double-counting a member position.
    """
    vault = copy_vault_to_output(
        RetailData(spark, data_dir), output_dir, [RETAIL.satellite_table]
    )
    fix_overlapping_intervals(vault)
    return format_for_display(vault.tables().history, *SATELLITE_COLUMNS)


def sat_restore_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reactivate members lost by legacy reloads, where historical deliveries confirm them.

    Returns the satellite. For each position that had no active member, the latest member gets an
    ``outcome``: restored, removed (by the source) or unknown (insufficient evidence).
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir, [RETAIL.satellite_table])
    restore_lost_members(
        vault, add_delivery_metadata(data.read(PAST_SALES), data.read(PAST_DELIVERIES))
    )
    repair_log_df = vault.warehouse.read(repair_log_table(RETAIL))
    members_df = vault.tables().history.join(repair_log_df, RETAIL.member_key, "left")
    return format_for_display(members_df, *SATELLITE_COLUMNS, "outcome")


def sat_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime = ARCHIVE_BEFORE,
) -> DataFrame:
    """Archive the members closed earlier than ``before``, so that reads scan less data.

    Returns control totals for the live and archived rows by load month. They are computed from the
    written tables to verify that every row is in exactly one of them.
    """
    vault = copy_vault_to_output(
        RetailData(spark, data_dir), output_dir, [RETAIL.satellite_table]
    )
    archive_closed(vault, before)
    return tier_manifest(vault, total("sales").alias("sales"))


def vault_rekey(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the vault with SHA-256 hash keys, escaping the delimiter so it can't cause collisions.

    Links with a missing hub row get no new key and are quarantined with their members. The archive
    and logs are migrated too. Returns the old-to-new hash mapping for systems that store old hashes.
    """
    rekeyed_vault = rekey(
        RetailData(spark, data_dir).vault, open_output_warehouse(spark, output_dir)
    )
    return format_for_display(rekeyed_vault.warehouse.read(KEY_MAP))


def vault_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pause_at: datetime = MAINTENANCE_PAUSE,
    undo_after: datetime = MAINTENANCE_CUTOFF,
) -> DataFrame:
    """Simulate a maintenance window on a new warehouse, and return the full satellite history.

    Loads the deliveries before ``pause_at``, archives all closed members, rekeys the vault,
    permanently rolls back the loads after ``undo_after``, then resumes loading. Each stage
    reopens the warehouse, and a rerun resumes from the first incomplete stage.
    """
    data = RetailData(spark, data_dir)
    root = get_or_create_output_vault(spark, output_dir).warehouse.root
    load = partial(
        Vault.load_deliveries, staged=data.staged, bad_keys=BadKeys.SET_ASIDE
    )
    stages = [
        partial(
            load,
            deliveries=data.deliveries.filter(
                F.col("load_ts") < timestamp_literal(pause_at)
            ),
        ),
        partial(archive_closed, before=pause_at),
        rekey_in_place,
        partial(roll_back, cutoff=undo_after, for_good=True),
        partial(load, deliveries=data.deliveries),
    ]
    for stage_number, stage in enumerate(stages, 1):
        warehouse = Warehouse(spark, root)
        if warehouse.snapshot().marks.get(COMPLETED_STAGES_KEY, 0) < stage_number:
            stage(Vault.open(warehouse, RETAIL))
            with warehouse.transaction() as tx:
                tx.marks[COMPLETED_STAGES_KEY] = stage_number
    history_df = RetailData(spark, root).vault.history
    return format_for_display(
        history_df, *RETAIL.member_key, *RETAIL.payload, "valid_to", "is_active"
    )


def star_schema_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write five dimensions and a fact table with small integer surrogate keys for BI tools.

    Surrogate keys are assigned in business key order, with 0 reserved for unknown. Returns the
    fact table, which holds the totals of each link's active members.
    """
    facts_df = export_star(
        RetailData(spark, data_dir).vault,
        open_output_warehouse(spark, output_dir),
        F.count("*").alias("members"),
        total("sales").alias("sales"),
        F.sum("quantity").alias("quantity"),
        total("profit").alias("profit"),
    )
    return format_for_display(facts_df)
