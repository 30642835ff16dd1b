"""Base aggregations shared by the reports.

They build on ``link_totals``, which pre-aggregates members before any join, so even a skewed link
with a third of all members joins to the hubs as a single row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_columns, total, sum_or_zero
from strongroom.retail.model import CALENDAR, LOCATION
from strongroom.vault.tables import VaultTables


def member_count_agg() -> Column:
    return F.expr("count(*) AS members")


def sales_and_profit_aggs() -> list[Column]:
    """Return the final sum expressions for sales and profit, treating nulls as 0."""
    return [sum_or_zero(name).alias(name) for name in ("sales", "profit")]


def location_sales(vault: VaultTables) -> DataFrame:
    """Sum sales for each location hash that has active members."""
    links = vault.link_totals(*sum_columns("sales"))
    return links.groupBy(LOCATION.hash_key).agg(total("sales").alias("sales"))


def store_totals(vault: VaultTables, how: str) -> DataFrame:
    """Sum sales and profit by month and location hash. ``how`` is the calendar hub join type."""
    links = vault.resolve(
        vault.link_totals(*sum_columns("sales", "profit")), CALENDAR, how=how
    )
    return links.groupBy("report_period", LOCATION.hash_key).agg(
        *sum_columns("sales", "profit")
    )
