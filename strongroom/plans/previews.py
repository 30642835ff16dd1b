"""Jobs that preview individual load steps on the staged data without writing any tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import LOAD_COLUMNS
from strongroom.operators.keys import HUB_KEY, filter_and_hash_keys, get_incoming_keys
from strongroom.operators.legacy_reload import (
    close_delivered_links,
    compute_member_delta,
)
from strongroom.operators.satellite import build_members, open_members
from strongroom.operators.staging import (
    cast_to_schema,
    add_load_metadata,
    add_report_period,
)
from strongroom.plans.loads import FIRST_LOAD
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import (
    CSV_SCHEMA,
    DEFAULT_SOURCE,
    RETAIL,
    SATELLITE_COLUMNS,
)

FIRST_MONTH = date(2025, 11, 1)
DELIVERED_COLUMNS = [
    RETAIL.link_hash,
    "s_load_dts",
    "sub_id",
    *RETAIL.payload,
    "hash_diff",
]


def stage_period_stamp(
    spark: SparkSession,
    data_dir: str,
    month: date = FIRST_MONTH,
    load_ts: datetime = FIRST_LOAD,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Cast all staged sales to the CSV schema, and add one report period, load time and source."""
    typed_df = cast_to_schema(RetailData(spark, data_dir).staged, CSV_SCHEMA)
    return add_load_metadata(add_report_period(typed_df, month), load_ts, source)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's distinct incoming business keys, with the earliest load time per source."""
    data = RetailData(spark, data_dir)
    keys_df = get_incoming_keys(data.stamped, data.vault.model, RETAIL.hubs)
    return format_for_display(keys_df, *HUB_KEY, *RETAIL.key_columns, *LOAD_COLUMNS)


def sat_member_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's rows with their position within the link and their hash diff."""
    data = RetailData(spark, data_dir)
    return format_for_display(
        build_members(data.stamped, data.vault.model), *DELIVERED_COLUMNS
    )


def sat_initial_load(
    spark: SparkSession,
    data_dir: str,
    load_ts: datetime = FIRST_LOAD,
    source: str = DEFAULT_SOURCE,
) -> DataFrame:
    """Return the active members that one load of all staged rows adds to an empty satellite."""
    data = RetailData(spark, data_dir)
    staged_df = add_load_metadata(data.staged, load_ts, source)
    return format_for_display(
        open_members(build_members(staged_df, data.vault.model)), *SATELLITE_COLUMNS
    )


def sat_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored satellite after the legacy rule end-dates every row of each incoming link."""
    data = RetailData(spark, data_dir)
    incoming_df = filter_and_hash_keys(data.stamped, data.vault.model)
    satellite_df = close_delivered_links(
        data.vault.history, incoming_df, RETAIL.link_hash
    )
    return format_for_display(satellite_df, *SATELLITE_COLUMNS)


def sat_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's new or changed members relative to their link's latest stored load."""
    data = RetailData(spark, data_dir)
    members_df = build_members(data.stamped, data.vault.model)
    delta_df = compute_member_delta(members_df, data.vault.history, RETAIL.link_hash)
    return format_for_display(delta_df, *DELIVERED_COLUMNS)
