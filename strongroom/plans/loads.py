"""Jobs that load all tables of a vault together."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strongroom.functions.display import format_for_display
from strongroom.model import LOAD_COLUMNS
from strongroom.plans.workspace import copy_vault_to_output, get_or_create_output_vault
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import (
    DEFAULT_SOURCE,
    LOCATION,
    STORE_DETAILS,
    STORE_RECORDS,
)
from strongroom.vault.audit import build_row_inventory
from strongroom.vault.hub_satellite import load_hub_satellite
from strongroom.vault.loader import BadKeys

FIRST_LOAD = datetime(2025, 12, 1, tzinfo=UTC)


def vault_first_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ts: datetime = FIRST_LOAD,
    source: str = DEFAULT_SOURCE,
    bad_keys: BadKeys = BadKeys.SET_ASIDE,
) -> DataFrame:
    """Create a vault and load all staged rows, regardless of delivery, in a single commit.

    Rows with a null key column are excluded; with ``BadKeys.FAIL`` they fail the entire load.
    Returns one row for each row read back from the seven vault tables.
    """
    vault = get_or_create_output_vault(spark, output_dir)
    vault.load(RetailData(spark, data_dir).staged, load_ts, source, bad_keys)
    return format_for_display(build_row_inventory(vault.tables()))


def vault_incremental_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the listed deliveries into a copy of the stored vault, in arrival order.

    A delivery with a null key column is rejected entirely, and colliding keys are reported in
    ``hash_collisions``. Returns the load log, with each delivery's status and its counts of
    inserted and end-dated rows.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir)
    vault.load_deliveries(data.staged, data.deliveries, BadKeys.REJECT_DELIVERY)
    return vault.log().selectExpr(
        "load_id AS delivery_id",
        "status",
        "staged_rows",
        "hub_location_added AS locations_added",
        "hub_product_category_added AS product_categories_added",
        "hub_segment_added AS segments_added",
        "hub_ship_mode_added AS ship_modes_added",
        "hub_calendar_added AS months_added",
        "links_added",
        "members_added",
        "members_closed",
    )


def vault_load_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load deliveries into a new vault, quarantining bad rows so they do not block a whole month.

    Rows with a null key or a hash collision are quarantined with a reason. Returns per-delivery
    counts of staged, quarantined and loaded rows, and of inserted links and members.
    """
    data = RetailData(spark, data_dir)
    vault = get_or_create_output_vault(spark, output_dir)
    vault.load_deliveries(data.staged, data.deliveries, BadKeys.QUARANTINE)
    return vault.log().selectExpr(
        "load_id AS delivery_id",
        "staged_rows",
        "null_key_rows",
        "collision_rows",
        "loaded_rows",
        "links_added",
        "members_added",
    )


def vault_second_satellite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load store master data history into a copy of the vault, as a satellite of the location hub.

    Backfills the historical exports first, then merges the latest export as an incremental load.
    Stores with no sales yet also get a hub row. Returns every version with the load timestamp of
    its hub row.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir)
    column_mapping = {"load_ts": "s_load_dts", "load_source": "s_load_source"}
    records = data.read(STORE_RECORDS).withColumnsRenamed(column_mapping)
    load_micros = F.unix_micros("s_load_dts")
    for batch in (
        records.filter(load_micros < records.agg(F.max(load_micros)).first()[0]),
        records,
    ):
        load_hub_satellite(vault, STORE_DETAILS, batch, edit="record_id")

    hub = (
        vault.tables()
        .hub(LOCATION)
        .selectExpr(LOCATION.hash_key, "s_load_dts AS hub_load_dts")
    )
    versions = vault.warehouse.read(STORE_DETAILS.table).join(hub, LOCATION.hash_key)
    columns = [
        *STORE_DETAILS.columns,
        "hash_diff",
        "valid_to",
        "is_active",
        *LOAD_COLUMNS,
    ]
    return format_for_display(
        versions, LOCATION.hash_key, "valid_from", *columns, "hub_load_dts"
    )
