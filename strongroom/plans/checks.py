"""Data quality jobs that check staging and the stored vault for constraint violations."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import CONTROL_LAYER
from strongroom.operators.constraints import (
    KeyCheck,
    summarize_key_checks,
    count_nulls,
    repeated_keys,
)
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import RetailData
from strongroom.retail.mart import find_mart_blockers
from strongroom.retail.model import RETAIL, STAGED_SALES
from strongroom.sources.table import Table
from strongroom.vault import audit

REPEATED_KEYS = Table(
    CONTROL_LAYER, "repeated_keys", "Key values that occur more than once"
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per key column and staged delivery, to catch them before a load is rejected.

    ``delivery_ok`` is true when none of the ten columns contains nulls. Empty strings are not null.
    """
    null_counts = count_nulls(
        RetailData(spark, data_dir).staged, "delivery_id", RETAIL.key_columns
    )
    return null_counts.selectExpr(
        "delivery_id",
        "column_name",
        "null_rows",
        "row_count AS staged_rows",
        "is_complete AS delivery_ok",
    )


def check_unique(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that the vault's primary and business keys are unique, which Parquet does not enforce.

    Also counts expected duplicates in member positions, staging keys and full staging rows. All
    duplicate values are written to ``repeated_keys``. Returns one summary row per checked key.
    """
    data = RetailData(spark, data_dir)
    staged = data.staged
    checks = [
        *audit.declared_key_checks(data.vault),
        KeyCheck(
            STAGED_SALES.name, "grain", staged, ["delivery_id", *RETAIL.key_columns]
        ),
        KeyCheck(STAGED_SALES.name, "row", staged, staged.columns),
    ]
    duplicates = open_output_warehouse(spark, output_dir).publish(
        REPEATED_KEYS, repeated_keys(checks)
    )
    return summarize_key_checks(checks, duplicates)


def check_hash_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hash collisions that would silently merge staged or stored locations or products.

    Collisions occur when a value contains the separator or a hub row's business key was edited
    manually. Each colliding key is listed with its staged row count and whether it is in the hub.
    """
    data = RetailData(spark, data_dir)
    return format_for_display(audit.hash_collisions(data.vault, data.staged))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links without a hub row, members without a link and links without members.

    No foreign keys enforce referential integrity. Each unmatched hash key is listed with its
    affected row count and the earliest load that wrote one of those rows.
    """
    return format_for_display(audit.orphans(RetailData(spark, data_dir).vault))


def check_stored_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vault rows whose stored hash differs from the recomputed hash, and report both.

    A few mismatches suggest manual edits. Widespread mismatches mean the vault was loaded with
    different hashing rules, so loading into it would duplicate its keys.
    """
    return format_for_display(audit.wrong_hashes(RetailData(spark, data_dir).vault))


def check_member_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ``sub_id`` gaps and ordering errors, which make an identical reload appear changed."""
    return format_for_display(
        audit.misnumbered_members(RetailData(spark, data_dir).vault)
    )


def check_validity_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping validity intervals for the same member position.

    Overlaps cause double counting in point-in-time queries. Each overlapping pair is listed with
    both start times and the overlap duration.
    """
    return format_for_display(
        audit.validity_overlaps(RetailData(spark, data_dir).vault)
    )


def check_lost_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links with member positions that were end-dated and never reinserted.

    Legacy reloads left positions in this state. Their latest sales and profit values show how much
    is missing from the mart.
    """
    return format_for_display(
        audit.find_lost_members(RetailData(spark, data_dir).vault, ["sales", "profit"])
    )


def check_mart_blockers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether a strict mart build would succeed for each month, before publishing.

    Sales with a discount of 1 and sums that overflow block the build. Members with a missing hub
    row or a null measure are also counted, because they make the totals incomplete.
    """
    return find_mart_blockers(RetailData(spark, data_dir).vault)
