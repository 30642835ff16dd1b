"""K-means clustering of stores by sales mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType

from strongroom.functions.measures import TOTAL, sum_columns, total
from strongroom.operators.kmeans import kmeans
from strongroom.operators.ranking import first_per_key
from strongroom.retail.model import MART_LAYER, PRODUCT, csv_fields
from strongroom.sources.scratch import materialize
from strongroom.sources.table import Table, column
from strongroom.vault.tables import VaultTables

CLUSTER_MIXES = Table(
    MART_LAYER,
    "cluster_mixes",
    "The mean sales mix of each type of store, without the categories that it doesn't sell",
    (
        column("cluster_id", IntegerType(), "The type of store"),
        *csv_fields("category"),
        column(
            "share",
            DoubleType(),
            "The category's mean share in the sales of its stores",
        ),
    ),
)


def cluster_stores(vault: VaultTables, k: int) -> tuple[DataFrame, DataFrame]:
    """Group locations into k clusters by each category's share of their positive sales.

    Returns the cluster assignments and the centroids as ``CLUSTER_MIXES`` rows. Clusters are
    initialized by top-selling category: one for each of the k - 1 most common, and one for the rest.
    """
    sales_mix = materialize(_compute_sales_mix(vault))
    stores = materialize(
        first_per_key(sales_mix, ["point"], F.desc("category_sales"), "axis")
    )
    top_categories = (
        stores.groupBy("axis").count().orderBy(F.desc("count"), "axis").take(k - 1)
    )
    seed_categories = F.lit([row.axis for row in top_categories]).cast("array<string>")
    label = F.array_position(seed_categories, F.col("axis")).cast("int")
    initial_labels = stores.select("point", label.alias("label"))
    assignments, centroids = kmeans(sales_mix.join(initial_labels, "point"), k)
    clustered_stores = stores.join(assignments, "point")
    return (
        clustered_stores.selectExpr(
            "point AS hk_location", "sales", "cluster_id", "distance"
        ),
        centroids.toDF(*CLUSTER_MIXES.schema.names),
    )


def _compute_sales_mix(vault: VaultTables) -> DataFrame:
    """Compute the sales share (``value``) of each category (``axis``) per location (``point``)."""
    links = vault.link_totals(*sum_columns("sales"), where="sales > 0")
    return (
        vault.resolve(links, PRODUCT, how="inner")
        .groupBy(F.col("hk_location").alias("point"), F.col("category").alias("axis"))
        .agg(total("sales").alias("category_sales"))
        .withColumn(
            "sales",
            F.sum("category_sales").over(Window.partitionBy("point")).cast(TOTAL),
        )
        # Scale to integers, which are exact as doubles, so equal mixes yield identical vectors.
        .withColumn(
            "value", F.expr("double(category_sales * 10000) / double(sales * 10000)")
        )
    )
