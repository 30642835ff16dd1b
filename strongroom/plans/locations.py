"""Data stewardship jobs for the location hub."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import VAULT_LAYER
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail import locations
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import LOCATION
from strongroom.sources.table import Table

SAME_AS = Table(
    VAULT_LAYER, "sal_location", "Same-as link from each location to its master"
)


def location_same_as(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a same-as link so that reports can deduplicate stores without changing the hub.

    Locations that differ only in case, whitespace, Unicode normalization or leading zeros in the
    postal code all map to one master record, the earliest loaded.
    """
    same_as_df = locations.build_same_as_link(
        RetailData(spark, data_dir).vault.hub(LOCATION)
    )
    return format_for_display(
        open_output_warehouse(spark, output_dir).publish(SAME_AS, same_as_df)
    )


def location_near_matches(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Return pairs of city names in the same state that are within ``max_distance`` edits.

    The pairs are for a data steward to review. Shared postal codes strongly suggest a misspelling.
    """
    return locations.find_near_matches(
        RetailData(spark, data_dir).vault.hub(LOCATION), max_distance
    )


def location_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each location to the smallest area in which city and postal code reports reconcile.

    Areas are the connected components of locations that share a city or a postal code.
    """
    return format_for_display(
        locations.assign_areas(RetailData(spark, data_dir).vault.hub(LOCATION))
    )


def postal_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postal codes under which the mart aggregates multiple locations.

    Includes both total sales and the top location's sales to show how much detail is lost.
    """
    return format_for_display(
        locations.find_postal_code_conflicts(RetailData(spark, data_dir).vault)
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive months with no data after each store's first report.

    A gap that extends to the vault's latest month is flagged ``is_ongoing``: the store has either
    closed or is late to report.
    """
    return format_for_display(
        locations.find_reporting_gaps(RetailData(spark, data_dir).vault)
    )
