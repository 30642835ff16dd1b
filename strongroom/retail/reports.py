"""Cubes, rollups and rankings over the active members of the retail vault."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import (
    PROFIT_MEASURES,
    TOTAL,
    profit_sums,
    safe_divide,
    rounded_measures,
    sum_columns,
    total,
)
from strongroom.operators.ranking import running_totals
from strongroom.retail.model import CALENDAR, LOCATION, PRODUCT, SEGMENT, SHIP_MODE
from strongroom.retail.totals import (
    location_sales,
    member_count_agg,
    sales_and_profit_aggs,
    store_totals,
)
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

# A postal code gets the first class whose threshold exceeds the sales share of higher-ranked codes.
ABC_SHARES = {"A": "0.80", "B": "0.95"}


def profit_cube(vault: VaultTables) -> DataFrame:
    """Aggregate mart measures over all 16 grouping sets of month, category, segment and ship mode.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with month as the most significant bit.
    """
    dimensions = ["report_period", "category", "segment", "ship_mode"]
    measure_aggs = sum_columns("members", *PROFIT_MEASURES)
    links = vault.link_totals(member_count_agg(), *profit_sums())
    links = vault.resolve(links, CALENDAR, PRODUCT, SEGMENT, SHIP_MODE)
    base_totals = links.groupBy(dimensions).agg(*measure_aggs)
    cube = base_totals.cube(dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *measure_aggs
    )
    return cube.select("rolled_up", *dimensions, "members", *rounded_measures(TOTAL))


def geo_rollup(vault: VaultTables) -> DataFrame:
    """Roll up monthly measures from city to grand total, with each row's share of parent sales."""
    hierarchy = ["country", "region", "state", "city"]
    stores = vault.resolve(store_totals(vault, "left"), LOCATION)
    grouping_sets = [
        ["report_period", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    rollup = materialize(
        stores.groupingSets(grouping_sets, "report_period", *hierarchy).agg(
            F.expr(f"{len(hierarchy)} - bit_count(grouping_id()) AS geo_level"),
            F.count("*").alias("locations"),
            *sales_and_profit_aggs(),
        )
    )
    parent_exprs = [
        f"if(geo_level > {n}, {name}, NULL) AS {name}"
        for n, name in enumerate(hierarchy, 1)
    ]
    parent_key = (
        f"struct(report_period, geo_level - 1 AS geo_level, {', '.join(parent_exprs)})"
    )
    parents = rollup.filter(f"geo_level < {len(hierarchy)}").selectExpr(
        f"struct(report_period, geo_level, {', '.join(hierarchy)}) AS parent",
        "sales AS parent_sales",
    )
    return (
        rollup.withColumn("parent", F.expr(parent_key))
        .join(parents, "parent", "left")
        .withColumn("parent_share", safe_divide("sales", "parent_sales"))
        .select(
            "report_period",
            "geo_level",
            *hierarchy,
            "locations",
            "sales",
            "profit",
            "parent_share",
        )
    )


def top_loss_making_products(vault: VaultTables, top_n: int) -> DataFrame:
    """Return the ``top_n`` (postal code, product) pairs by loss for each month and country."""
    partition_cols = ["report_period", "country"]
    item_cols = ["postal_code", *PRODUCT.columns]
    links = vault.link_totals(member_count_agg(), *sum_columns("sales", "profit"))
    loss_window = Window.partitionBy(partition_cols).orderBy(
        "profit", *map(F.asc_nulls_last, item_cols)
    )
    # Spark applies the per-group limit in each task before shuffling for this window.
    return (
        vault.resolve(links, LOCATION, PRODUCT, CALENDAR)
        .groupBy(*partition_cols, *item_cols)
        .agg(*sum_columns("members"), *sales_and_profit_aggs())
        .filter("profit < 0")
        .withColumn("loss_rank", F.row_number().over(loss_window))
        .filter(f"loss_rank <= {top_n}")
        .select(*partition_cols, "loss_rank", *item_cols, "members", "sales", "profit")
    )


def postal_code_pareto(vault: VaultTables) -> DataFrame:
    """Rank postal codes with positive sales and assign ABC classes by cumulative sales share."""
    postal_code_sales = materialize(
        vault.resolve(location_sales(vault), LOCATION, how="inner")
        .groupBy("postal_code")
        .agg(total("sales").alias("sales"))
        .filter("sales > 0")
    )
    terms = {"sales_rank": F.lit(1), "cumulative_sales": F.col("sales")}
    ranked = running_totals(
        postal_code_sales, [], [F.desc("sales"), "postal_code"], terms
    )
    when_clauses = " ".join(
        f"WHEN cumulative_sales - sales < {share} * all_sales THEN '{name}'"
        for name, share in ABC_SHARES.items()
    )
    return (
        ranked.withColumn("cumulative_sales", F.col("cumulative_sales").cast(TOTAL))
        .withColumn("all_sales", postal_code_sales.agg(total("sales")).scalar())
        .withColumn("abc_class", F.expr(f"CASE {when_clauses} ELSE 'C' END"))
        .drop("all_sales")
    )
