"""BI reports over the active satellite members of the stored vault.

Reports that accept ``months`` filter to those months and skip the files of all other months.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.retail import pricing, reports, stores, trends
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import STORE_RECORDS


def profit_cube(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Build a cube of the mart's measures by month, category, segment and ship mode.

    Dashboards can look up any subtotal instead of summing rounded rows. ``rolled_up`` distinguishes
    a rolled-up dimension from one that is null because its hub row is missing.
    """
    return reports.profit_cube(RetailData(spark, data_dir).vault_of(months))


def profit_geo_rollup(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Roll up monthly sales and profit by country, region, state and city.

    The mart has none of these dimensions. ``geo_level`` ranges from 0 (monthly total) to 4 (city),
    and each row includes its share of the parent level's sales.
    """
    return reports.geo_rollup(RetailData(spark, data_dir).vault_of(months))


def profit_by_store_format(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Aggregate monthly sales, profit and sales per square metre by store format.

    Stores are grouped by both their month-end and current format in the store register, so
    converted stores are reported separately. Sales per area include only stores with a known area.
    """
    data = RetailData(spark, data_dir)
    return stores.profit_by_format(data.vault_of(months), data.read(STORE_RECORDS))


def top_loss_makers(
    spark: SparkSession, data_dir: str, top: int = 10, months: Sequence[date] = ()
) -> DataFrame:
    """Return the postal code and product pairs with the largest losses per month and country."""
    return reports.top_loss_making_products(
        RetailData(spark, data_dir).vault_of(months), top
    )


def postal_code_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank postal codes with positive sales and assign ABC classes to show sales concentration.

    Class A covers the first 80% of sales, class B the next 15%, and class C the rest.
    """
    return reports.postal_code_pareto(RetailData(spark, data_dir).vault)


def profit_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly profit by postal code and category, with period comparisons.

    Includes prior-month, prior-year same-month, year-to-date and trailing three-month profit.
    Windows use calendar months, so a month without sales isn't replaced by an earlier one.
    """
    return trends.month_trend(RetailData(spark, data_dir).vault)


def profit_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each product's month-over-month profit change.

    The volume, list price, discount and cost effects sum to the total change.
    """
    return trends.profit_bridge(RetailData(spark, data_dir).vault)


def loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive loss-making calendar months by postal code and category.

    Each streak includes its length, total and worst month, to distinguish persistent losses from
    one-off losses.
    """
    return trends.loss_streaks(RetailData(spark, data_dir).vault)


def like_for_like_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's same-store sales with the same month of the prior year.

    The ratio includes only stores that traded in both months, so openings don't inflate growth.
    New and lost stores are reported separately.
    """
    return trends.like_for_like(RetailData(spark, data_dir).vault)


def discount_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's margin per discount level, to help set limits for promotions.

    ``past_break_even`` flags a discount level if it and all higher levels are loss-making.
    """
    return pricing.discount_margins(RetailData(spark, data_dir).vault)


def discount_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of quantity on discount for each product and segment.

    Regression statistics are null for groups with only one distinct discount.
    """
    return pricing.discount_sensitivity(RetailData(spark, data_dir).vault)


def unit_price_outliers(
    spark: SparkSession, data_dir: str, factor: int = 4
) -> DataFrame:
    """Find members whose unit list price suggests a data entry error, such as a misplaced decimal.

    Outliers are more than ``factor`` times above or below their product's exact median price.
    """
    return format_for_display(
        pricing.unit_price_outliers(RetailData(spark, data_dir).vault, factor)
    )
