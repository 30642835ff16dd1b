"""Jobs that compute, rebuild and refresh the profit mart.

The mart aggregates profit, cost, sales and discount amount by month, postal code, product, segment
and ship mode. A link with a missing hub row is grouped under null for that hub's columns.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from strongroom.plans.workspace import copy_vault_to_output, open_output_warehouse
from strongroom.retail import mart
from strongroom.retail.dataset import RetailData
from strongroom.retail.publishing import PUBLISHED_TOTALS, run_monthly_loads


def mart_profit(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Return the mart as a view over the vault's active members, without materializing it.

    If ``months`` is given, only the files for those months are read.
    """
    return mart.build_profit_mart(RetailData(spark, data_dir).vault_of(months))


def mart_rebuild(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the entire mart table for BI tools, and return the written table.

    Members with a 100% discount and sums that overflow their column are reported in separate
    tables. If ``strict`` is set, either one fails the build and nothing is published.
    """
    vault = RetailData(spark, data_dir).vault
    return mart.rebuild_mart(vault, open_output_warehouse(spark, output_dir), strict)


def mart_refresh_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly load on a copy of the vault, and recompute only the affected months.

    Months whose links gain a late-arriving hub row are included, so the result matches a full
    rebuild. Files for other months are untouched, so cost scales with the deliveries rather than
    the history. Returns the full mart, with the recomputed rows flagged as ``refreshed``.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir)
    mart.refresh_mart(vault)
    vault.load_deliveries(data.staged, data.deliveries)
    is_refreshed = mart.in_months(mart.refresh_mart(vault))
    return mart.read_mart(vault.warehouse).withColumn("refreshed", is_refreshed)


def mart_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a copy of the vault to the catalog, and load the deliveries in one run per month.

    The mart stays available to BI tools as ``cdm.profit`` throughout. Returns the monthly totals
    read from that table after each run.
    """
    data = RetailData(spark, data_dir)
    vault = copy_vault_to_output(data, output_dir)
    run_monthly_loads(vault, data.staged, data.deliveries)
    return vault.warehouse.read(PUBLISHED_TOTALS)


def mart_as_of(
    spark: SparkSession, data_dir: str, as_of: Sequence[datetime] = ()
) -> DataFrame:
    """Reconstruct the mart as of each snapshot, to show auditors what was reported.

    Each link uses the version in effect at that time. Business keys use their current spelling.
    """
    data = RetailData(spark, data_dir)
    return mart.build_profit_mart_as_of(data.vault, data.snapshots(as_of))
