"""Imputation of missing profit values.

Profit is sales minus cost, and cost is modeled as a fraction of the list price. A ridge regression
predicts this cost ratio from product, segment and ship mode hash keys, so no hub rows are needed.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_columns
from strongroom.operators.regression import fit_and_predict
from strongroom.retail.learning.prediction import (
    Prediction,
    error_report,
    latest_period,
)
from strongroom.retail.model import CALENDAR, PRODUCT, SEGMENT, SHIP_MODE
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

GROUP_KEYS = [hub.hash_key for hub in (PRODUCT, SEGMENT, SHIP_MODE)]
# Higher ratios of cost to list price are treated as data entry errors and clipped to this value.
MAX_COST_RATIO = 3


def impute_profit(vault: VaultTables) -> Prediction:
    """Estimate missing profits, and the latest month's known profits as a holdout set.

    Reports mean absolute error against a baseline of sales times the overall margin.
    """
    is_latest = F.coalesce(F.col("report_period") == latest_period(vault), F.lit(False))
    members = vault.resolve(
        vault.active_members("sales IS NOT NULL"), CALENDAR
    ).withColumns(
        {
            "is_holdout": is_latest & F.col("profit").isNotNull(),
            "list_price": F.expr("if(discount < 1, sales / (1D - discount), NULL)"),
        }
    )
    training_groups = materialize(
        _aggregate_training_groups(
            members.filter("profit IS NOT NULL AND NOT is_holdout")
        )
    )
    global_stats = training_groups.selectExpr(
        "coalesce(sum(weight), 0) AS weight",
        "coalesce(try_divide(1D * sum(profit), sum(sales)), 0) AS margin",
        "coalesce(try_divide(1D * sum(discounts), sum(weight)), 0) AS discount",
    ).first()

    base_columns = [*vault.model.member_key, "is_holdout", "sales", "profit"]
    targets = members.filter("profit IS NULL OR is_holdout")
    targets = materialize(
        targets.select(*base_columns, *GROUP_KEYS, "quantity", "discount", "list_price")
    )
    estimates = materialize(
        _with_estimated_profit(targets, training_groups, global_stats).select(
            *base_columns, "estimated_profit"
        )
    )
    errors = error_report(
        estimates.filter("is_holdout"),
        "count(*)",
        "avg(abs(estimated_profit - profit))",
        f"avg(abs(sales * {global_stats.margin}D - profit))",
    )
    return Prediction(estimates.drop("sales", "profit"), errors)


def _aggregate_training_groups(training_rows: DataFrame) -> DataFrame:
    """Compute each feature group's mean cost ratio (``label``) and the totals for fallbacks."""
    clipped_ratio_sql = f"least(greatest(cost_share, 0), {MAX_COST_RATIO})"
    return (
        training_rows.withColumn(
            "cost_share", F.expr("try_divide(sales - profit, list_price)")
        )
        .groupBy(GROUP_KEYS)
        .agg(
            F.expr(f"avg(nvl2(cost_share, {clipped_ratio_sql}, NULL)) AS label"),
            F.expr("count(cost_share) AS weight"),
            F.expr("sum(nvl2(cost_share, discount, NULL)) AS discounts"),
            F.expr("sum(if(quantity > 0, list_price, NULL)) AS listed"),
            F.expr("sum(if(quantity > 0 AND discount < 1, quantity, NULL)) AS units"),
            *sum_columns("sales", "profit"),
        )
    )


def _with_estimated_profit(
    targets: DataFrame, training_groups: DataFrame, global_stats: Row
) -> DataFrame:
    """Add ``estimated_profit`` to every target row, using fallbacks for missing inputs."""
    cost_ratios = targets.select(GROUP_KEYS).distinct()
    if global_stats.weight:
        reg_param = 0.1 / global_stats.weight
        estimator = LinearRegression(
            weightCol="weight", regParam=reg_param, standardization=False
        )
        cost_ratios = fit_and_predict(
            estimator, training_groups, cost_ratios, GROUP_KEYS
        )
    else:
        cost_ratios = cost_ratios.withColumn(
            "prediction", F.lit(1 - global_stats.margin)
        )
    unit_prices = training_groups.groupBy(PRODUCT.hash_key).agg(
        F.expr("sum(listed) / sum(units) AS unit_price")
    )
    # A null discount defaults to the mean. Fully discounted items use quantity times unit price.
    list_price_sql = f"""coalesce(
        list_price,
        if(discount IS NULL, sales / (1 - {global_stats.discount}D), coalesce(quantity, 1) * unit_price),
        sales)"""
    return (
        targets.join(
            materialize(cost_ratios.select(*GROUP_KEYS, "prediction")), GROUP_KEYS
        )
        .join(unit_prices, PRODUCT.hash_key, "left")
        .withColumn(
            "estimated_profit", F.expr(f"sales - prediction * {list_price_sql}")
        )
    )
