"""Jobs that query the current or historical state of the stored vault.

Timestamps and business keys can be passed as ``as_of`` and ``keys``. They default to all rows of
the ``snapshot_times`` and ``key_requests`` tables. Historical queries include archived members.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.functions.measures import row_measures
from strongroom.operators.satellite import (
    get_active_members,
    derive_validity_intervals,
    get_latest_load,
)
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import BusinessKey, RetailData
from strongroom.retail.model import RETAIL
from strongroom.vault import lookups, time_travel

MEMBER_COLUMNS = [*RETAIL.member_key, *RETAIL.payload]


def link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every link with its hash keys resolved to human-readable business keys.

    A link with a missing hub row is retained, with nulls in that hub's columns.
    """
    vault = RetailData(spark, data_dir).vault
    return format_for_display(
        vault.resolve(vault.link, *RETAIL.hubs), RETAIL.link_hash, *RETAIL.key_columns
    )


def link_lookup(
    spark: SparkSession, data_dir: str, keys: Sequence[BusinessKey] = ()
) -> DataFrame:
    """Return the links that reference the requested business keys in any hub.

    Each link appears once per matching hub, with the number of matching requests.
    Requests for unknown hubs or with incomplete keys match nothing.
    """
    data = RetailData(spark, data_dir)
    links_df = lookups.lookup_links(data.vault, data.requests(keys))
    return format_for_display(
        links_df, "hub_name", RETAIL.link_hash, "hub_hash", "requests"
    )


def key_totals_as_of(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[BusinessKey] = (),
    as_of: Sequence[datetime] = (),
) -> DataFrame:
    """Return link and member counts, sales and profit for each requested key as of its timestamp.

    All requests are processed in a single pass over the vault, even if many share a key. Unmatched
    requests get zero counts and null sums.
    """
    data = RetailData(spark, data_dir)
    return lookups.lookup_totals(
        data.vault, data.requests(keys, as_of), ["sales", "profit"]
    )


def active_member_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart's detail rows: active members of stored links, with cost and discount amount.

    The discount amount keeps the ten decimal places used as input to the mart, and is null for a
    100% discount.
    """
    measures = row_measures()
    members_df = (
        RetailData(spark, data_dir).vault.active_members().withColumns(measures)
    )
    return format_for_display(members_df, *MEMBER_COLUMNS, *measures)


def sat_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite's active members, including those with no stored link."""
    members_df = get_active_members(RetailData(spark, data_dir).vault.satellite)
    return format_for_display(
        members_df, *MEMBER_COLUMNS, "hash_diff", "s_load_dts", "s_load_source"
    )


def sat_latest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite rows from each link's latest load, whether active or not.

    The legacy reload rule compares incoming deliveries against these rows.
    """
    latest_df = get_latest_load(
        RetailData(spark, data_dir).vault.history, RETAIL.link_hash
    )
    return format_for_display(
        latest_df, *MEMBER_COLUMNS, "hash_diff", "is_active", "s_load_dts"
    )


def sat_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the satellite with derived validity intervals, for when the stored ones are suspect.

    Each version is valid until the link's next version starts, so intervals have no gaps or
    overlaps, and only the latest version is active.
    """
    history_df = derive_validity_intervals(
        RetailData(spark, data_dir).vault.history, RETAIL.link_hash
    )
    return format_for_display(
        history_df,
        *RETAIL.member_key,
        "version_no",
        *RETAIL.payload,
        "valid_to",
        "is_active"
    )


def sat_as_of(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = ()
) -> DataFrame:
    """Return the satellite rows whose stored validity interval contains each snapshot time.

    ``valid_from`` is inclusive and ``valid_to`` is exclusive. If stored intervals overlap, all
    matching rows are returned.
    """
    data = RetailData(spark, data_dir)
    members_df = time_travel.members_as_of(data.vault.history, data.snapshots(as_of))
    return format_for_display(members_df, "snapshot_id", *MEMBER_COLUMNS)


def pit_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: Sequence[datetime] = (),
) -> DataFrame:
    """Write the point-in-time (PIT) table, which turns time travel queries into equi-joins.

    For each snapshot and each link loaded by then, it records the effective version and its active
    member count. Each snapshot is a partition that can be added or overwritten independently.
    """
    data = RetailData(spark, data_dir)
    target = open_output_warehouse(spark, output_dir)
    return format_for_display(
        time_travel.write_point_in_time(data.vault, data.snapshots(as_of), target)
    )
