"""Discount impact analysis and unit price outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import safe_divide, sum_columns
from strongroom.operators.ranking import lower_median
from strongroom.retail.model import PRODUCT, SEGMENT
from strongroom.retail.totals import member_count_agg, sales_and_profit_aggs
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

# Regression results with an absolute value below this threshold are reported as zero.
EPSILON = 1e-9


def discount_margins(vault: VaultTables) -> DataFrame:
    """Compute the margin per product and discount level.

    ``past_break_even`` is true if the product makes a loss at that discount and every higher one.
    """
    links = vault.link_totals(
        member_count_agg(),
        F.expr("count_if(profit < 0) AS loss_members"),
        *sum_columns("sales", "profit"),
        by=["discount"],
        where="sales IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL",
    )
    discount_desc_window = Window.partitionBy(PRODUCT.columns).orderBy(
        F.desc("discount")
    )
    return (
        vault.resolve(links, PRODUCT)
        .groupBy(*PRODUCT.columns, "discount")
        .agg(*sum_columns("members", "loss_members"), *sales_and_profit_aggs())
        .withColumn("margin", safe_divide("profit", "sales"))
        .withColumn("past_break_even", F.max("profit").over(discount_desc_window) < 0)
    )


def discount_sensitivity(vault: VaultTables) -> DataFrame:
    """Fit a least-squares regression of quantity on discount for each product and segment.

    Expressing the discount in percent makes all moments integers. Their sums are exact, so constant
    inputs are detected without a tolerance and the fit is independent of row order.
    """
    group_cols = [*PRODUCT.columns, "segment"]
    x = "CAST(discount * 100 AS BIGINT)"
    y = "CAST(quantity AS BIGINT)"
    terms = {"x": x, "y": y, "xx": f"{x} * {x}", "xy": f"{x} * {y}", "yy": f"{y} * {y}"}
    links = vault.link_totals(
        member_count_agg(),
        *(
            F.expr(f"sum(CAST({term} AS DECIMAL(20, 0))) AS {name}")
            for name, term in terms.items()
        ),
        where="quantity > 0 AND discount IS NOT NULL",
    )
    moments = (
        vault.resolve(links, PRODUCT, SEGMENT)
        .groupBy(group_cols)
        .agg(*sum_columns("members", *terms))
    )
    centered_moments = moments.selectExpr(
        "*",
        "CAST(members * xx - x * x AS DOUBLE) AS sxx",
        "CAST(members * xy - x * y AS DOUBLE) AS sxy",
        "CAST(members * yy - y * y AS DOUBLE) AS syy",
    )
    fit_exprs = {
        "slope": "100 * try_divide(sxy, sxx)",
        "intercept": "(y - x * try_divide(sxy, sxx)) / members",
        "r_squared": "try_divide(sxy * sxy, sxx * syy)",
    }
    output_exprs = (
        f"if(abs({sql}) < {EPSILON}, 0, {sql}) AS {name}"
        for name, sql in fit_exprs.items()
    )
    return centered_moments.selectExpr(*group_cols, "members", *output_exprs)


def unit_price_outliers(vault: VaultTables, factor: int) -> DataFrame:
    """Find members whose unit list price is over ``factor`` times above or below the product median."""
    product_key = PRODUCT.hash_key
    members = vault.active_members("sales > 0 AND quantity > 0 AND discount < 1")
    unit_price_expr = (
        "CAST(sales / ((1 - discount) * quantity) AS DECIMAL(18, 4)) AS unit_price"
    )
    prices = materialize(
        members.selectExpr(
            vault.model.link_hash, "sub_id", "valid_from", product_key, unit_price_expr
        )
    )
    medians = materialize(
        lower_median(prices, [product_key], "unit_price", "median_price")
    )
    return (
        prices.join(medians, product_key)
        .filter(
            f"unit_price > {factor} * median_price OR {factor} * unit_price < median_price"
        )
        .select(*prices.columns, "median_price")
    )
