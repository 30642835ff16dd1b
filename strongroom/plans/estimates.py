"""Jobs that size and profile data using sketches, without shuffling every key."""

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.operators.sketches import pairwise_similarity
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import RetailData
from strongroom.retail.model import CSV_SCHEMA
from strongroom.retail.sizing import (
    KEY_SKETCHES,
    find_hot_links,
    key_counts,
    key_summaries,
    sales_quantiles,
)


def approx_key_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct link and location counts per staged month, for load sizing.

    Stores sketches per delivery and month, then merges them to produce the estimates. The row with
    a null month is the grand total across all months.
    """
    sketches = key_summaries(RetailData(spark, data_dir).staged)
    return key_counts(
        open_output_warehouse(spark, output_dir).publish(KEY_SKETCHES, sketches)
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales amount quantiles per month and category, without a full sort.

    The median, 90th and 99th percentiles are actual amounts at approximately the requested rank.
    """
    return sales_quantiles(RetailData(spark, data_dir).vault)


def approx_hot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged links that account for at least 0.2% of all rows and would skew a regular join.

    A first pass over hash bucket counts prunes most links. Only the remaining ones are counted.
    """
    data = RetailData(spark, data_dir)
    return format_for_display(find_hot_links(data.staged, data.vault.model))


def approx_delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Jaccard similarity (0 to 1) of the rows in each pair of deliveries.

    The month is excluded from the comparison to detect files resent under the wrong month.
    """
    pairs = pairwise_similarity(
        RetailData(spark, data_dir).staged, "delivery_id", CSV_SCHEMA.names
    )
    return pairs.toDF("delivery_a", "delivery_b", "similarity")
