"""Monthly sales and profit trends.

Members are pre-aggregated by month, so a window partition holds only one series' monthly rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strongroom.functions.measures import (
    AMOUNT_DISCOUNT,
    PROFIT_MEASURES,
    TOTAL,
    profit_sums,
    safe_divide,
    sum_columns,
    total,
    sum_or_zero,
)
from strongroom.functions.times import month_number, month_start
from strongroom.retail.model import CALENDAR, LOCATION, PRODUCT
from strongroom.retail.totals import sales_and_profit_aggs, store_totals
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables


def month_trend(vault: VaultTables) -> DataFrame:
    """Compute monthly profit per postal code and category, with prior-period and running totals."""
    series_keys = ["postal_code", "category"]
    monthly_totals = _monthly_totals(vault, series_keys, "left")
    month_window = Window.partitionBy(series_keys).orderBy("month")

    def sum_profit_between(start_offset: int, end_offset: int) -> Column:
        return (
            F.sum("profit")
            .over(month_window.rangeBetween(start_offset, end_offset))
            .cast(TOTAL)
        )

    ytd_window = Window.partitionBy(*series_keys, F.year(month_start("month"))).orderBy(
        "month"
    )
    return monthly_totals.select(
        *series_keys,
        month_start("month").alias("report_period"),
        "sales",
        "profit",
        sum_profit_between(-1, -1).alias("previous_month_profit"),
        sum_profit_between(-12, -12).alias("previous_year_profit"),
        F.sum("profit").over(ytd_window).cast(TOTAL).alias("ytd_profit"),
        sum_profit_between(-2, 0).alias("trailing_profit"),
    )


def loss_streaks(vault: VaultTables) -> DataFrame:
    """Find streaks of consecutive loss-making calendar months per postal code and category."""
    series_keys = ["postal_code", "category"]
    losses = _monthly_totals(vault, series_keys, "inner").filter("profit < 0")
    streak_id = F.col("month") - F.row_number().over(
        Window.partitionBy(series_keys).orderBy("month")
    )
    losses = losses.withColumn("run", streak_id)
    loss_window = Window.partitionBy(*series_keys, "run").orderBy("profit", "month")
    return (
        losses.withColumn("worst", F.first("month").over(loss_window))
        .groupBy(*series_keys, "run")
        .agg(
            month_start("min(month)").alias("first_month"),
            month_start("max(month)").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            total("profit").alias("profit"),
            month_start("min(worst)").alias("worst_month"),
        )
        .drop("run")
    )


def profit_bridge(vault: VaultTables) -> DataFrame:
    """Decompose each product's month-over-month change in profit.

    ``volume_effect`` is the change in units valued at the previous month's profit per unit. The
    per-unit list price, discount and cost effects account for the remainder. Only members with
    non-null measures and a list price, and months with a positive net quantity, are included.
    """
    measures = ["quantity", "list_sales", *PROFIT_MEASURES]
    links = vault.link_totals(
        *sum_columns("quantity"),
        F.expr(f"sum(sales + {AMOUNT_DISCOUNT}) AS list_sales"),
        *profit_sums(),
        where="sales IS NOT NULL AND profit IS NOT NULL AND quantity IS NOT NULL AND discount < 1",
    )
    monthly_totals = (
        vault.resolve(links, PRODUCT, CALENDAR, how="inner")
        .groupBy(*PRODUCT.columns, month_number("report_period").alias("month"))
        .agg(*sum_columns(*measures))
        .filter("quantity > 0")
    )
    previous = F.lag(F.struct("month", *measures))
    previous = previous.over(Window.partitionBy(PRODUCT.columns).orderBy("month"))
    volume_ratio = safe_divide("quantity", "before.quantity")

    def volume_adjusted_change(measure: str) -> Column:
        return F.col(measure) - F.col(f"before.{measure}") * volume_ratio

    return (
        monthly_totals.withColumn("before", previous)
        .filter("before.month = month - 1")
        .select(
            *PRODUCT.columns,
            month_start("month").alias("report_period"),
            F.col("before.profit").cast(TOTAL).alias("previous_profit"),
            (F.col("before.profit") * (volume_ratio - 1)).alias("volume_effect"),
            volume_adjusted_change("list_sales").alias("price_effect"),
            (-volume_adjusted_change("amount_discount")).alias("discount_effect"),
            (-volume_adjusted_change("cost_price")).alias("cost_effect"),
            F.col("profit").cast(TOTAL),
        )
    )


def like_for_like(vault: VaultTables) -> DataFrame:
    """Compare monthly sales year over year, split into continuing, new and lost stores.

    Each store-month is emitted twice, as the current period and as the prior period for the same
    month a year later, so a single aggregation aligns the two.
    """
    stacked_periods = (
        store_totals(vault, "inner")
        .withColumn("traded", month_number("report_period"))
        .selectExpr(
            "*", "stack(2, traded, true, traded + 12, false) AS (month, is_now)"
        )
    )
    stores = stacked_periods.groupBy(LOCATION.hash_key, "month").agg(
        F.expr("sum(if(is_now, coalesce(sales, 0), NULL)) AS now"),
        F.expr("sum(if(is_now, NULL, coalesce(sales, 0))) AS prior"),
    )
    regions = materialize(
        vault.resolve(stores, LOCATION, how="inner")
        .groupBy("month", "country", "region")
        .agg(
            F.expr("count(now, prior) AS continuing_stores"),
            sum_or_zero("nvl2(prior, now, NULL)").alias("continuing_sales"),
            sum_or_zero("nvl2(now, prior, NULL)").alias("continuing_prior_sales"),
            sum_or_zero("nvl2(prior, NULL, now)").alias("new_sales"),
            sum_or_zero("nvl2(now, NULL, prior)").alias("lost_sales"),
            F.expr("count(now) AS stores_now"),
            F.expr("count(prior) AS stores_prior"),
        )
    )
    comparable_months = (
        regions.groupBy("month")
        .agg(*sum_columns("stores_now", "stores_prior"))
        .filter("stores_now > 0 AND stores_prior > 0")
    )
    return (
        regions.join(comparable_months, "month", "left_semi")
        .select(month_start("month").alias("report_period"), "*")
        .withColumn("growth", safe_divide("continuing_sales", "continuing_prior_sales"))
        .withColumn(
            "sales_ratio", F.expr("if(continuing_prior_sales > 0, growth, NULL)")
        )
        .drop("month", "stores_now", "stores_prior", "growth")
    )


def _monthly_totals(vault: VaultTables, series_keys: list[str], how: str) -> DataFrame:
    """Sum sales and profit by series and month. ``how`` is the location and product hub join type."""
    links = vault.resolve(
        vault.link_totals(*sum_columns("sales", "profit")), CALENDAR, how="inner"
    )
    links = vault.resolve(links, LOCATION, PRODUCT, how=how)
    month = month_number("report_period").alias("month")
    return links.groupBy(*series_keys, month).agg(*sales_and_profit_aggs())
