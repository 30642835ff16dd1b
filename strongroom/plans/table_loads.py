"""Jobs that load the hubs, link or satellite independently, each into a copy of the stored table.

They read the staged rows of registered deliveries. Each new row gets the load timestamp and record
source of the first delivery that contained it.
"""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import LOAD_COLUMNS, Hub
from strongroom.operators.combine import union_by_name
from strongroom.plans.workspace import (
    copy_vault_to_output,
    get_or_create_output_vault,
    open_output_warehouse,
)
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import (
    CALENDAR,
    LOCATION,
    PRODUCT,
    RETAIL,
    SATELLITE_COLUMNS,
    SEGMENT,
    SHIP_MODE,
)
from strongroom.vault.sender_order import (
    history_table,
    load_in_export_order,
    filter_in_order_deliveries,
)
from strongroom.vault.single_table import (
    load_hubs,
    load_legacy_satellite,
    load_link,
    load_satellite,
)
from strongroom.vault.tables import VaultTables


def hub_location_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new stores into the location hub, which grows with the business, and return it.

    A location whose hash collides with a different business key is written to ``hash_collisions``
    instead.
    """
    return format_for_display(
        _load_hubs(spark, data_dir, output_dir, LOCATION).hub(LOCATION)
    )


def hub_product_category_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new category and sub-category pairs into the product hub and return it.

    A pair whose hash collides with another pair is written to ``hash_collisions`` instead.
    """
    return format_for_display(
        _load_hubs(spark, data_dir, output_dir, PRODUCT).hub(PRODUCT)
    )


def hub_single_keys_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new segments, ship modes and months into their hubs in a single scan of staging.

    Returns the union of the three hubs, with business keys cast to strings.
    """
    hubs = (SEGMENT, SHIP_MODE, CALENDAR)
    tables = _load_hubs(spark, data_dir, output_dir, *hubs)
    hub_dfs = (
        tables.hub(hub).selectExpr(
            f"'{hub.name}' AS hub_name",
            f"{hub.hash_key} AS hash_key",
            f"CAST({hub.columns[0]} AS STRING) AS business_key",
            *LOAD_COLUMNS,
        )
        for hub in hubs
    )
    return format_for_display(union_by_name(hub_dfs))


def link_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new combinations of the five business keys into the link and return it.

    Hashes are computed from the staged values, so this load doesn't depend on the hub loads. Rows
    with a null key column are quarantined.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir, [RETAIL.link_table])
    load_link(vault, data.stamped)
    return format_for_display(vault.tables().link)


def sat_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all deliveries to the satellite as SCD Type 2 changes and return its full history.

    If a link's incoming members differ from its active members, all active members are end-dated
    and all incoming members are inserted. Reloading identical data is a no-op. Rows with a null key
    column are quarantined, as are deliveries older than one already loaded into the satellite.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir, [RETAIL.satellite_table])
    load_satellite(vault, data.stamped)
    return format_for_display(vault.tables().history, *SATELLITE_COLUMNS)


def sat_reload_literal(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the legacy reload logic to the satellite and write the result to a separate table.

    The legacy logic end-dates every row of an incoming link and reinserts only changed members, so
    unchanged members are lost. Use the result to reconcile a migrated warehouse with the old one.
    """
    data = RetailData(spark, data_dir)
    target = open_output_warehouse(spark, output_dir)
    return format_for_display(
        load_legacy_satellite(target, data.vault, data.stamped), *SATELLITE_COLUMNS
    )


def sat_out_of_order_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build satellite history in export order so late-arriving data can't override newer data.

    In-order deliveries are loaded first, then late-arriving ones are merged into the history.
    Returns the members of each version along with the delivery that created it.
    """
    data = RetailData(spark, data_dir)
    vault = get_or_create_output_vault(spark, output_dir)
    load_in_export_order(
        vault, data.staged, filter_in_order_deliveries(data.deliveries)
    )
    load_in_export_order(vault, data.staged, data.deliveries)
    columns = [
        "delivery_id",
        "sub_id",
        "hash_diff",
        "valid_from",
        "valid_to",
        "is_active",
    ]
    return format_for_display(
        vault.warehouse.read(history_table(RETAIL)), RETAIL.link_hash, *columns
    )


def _load_hubs(
    spark: SparkSession, data_dir: str, output_dir: str | None, *hubs: Hub
) -> VaultTables:
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir, [hub.table for hub in hubs])
    load_hubs(vault, data.stamped, hubs)
    return vault.tables()
