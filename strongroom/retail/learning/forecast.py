"""One-month-ahead sales forecasts per postal code, using exponential smoothing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_columns, sum_or_zero
from strongroom.operators.ranking import number_rows
from strongroom.retail.learning.prediction import (
    Prediction,
    error_report,
    latest_period,
)
from strongroom.retail.model import CALENDAR, LOCATION
from strongroom.retail.totals import member_count_agg
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

# Monthly member count at which a postal code's smoothing weights have a one-month half-life.
# Codes with fewer members are noisier, so their weights decay more slowly.
HALF_WEIGHT_MEMBERS = 50
# Months before the target used to grid search the scale factor, in steps of 5% up to 125%.
VALIDATION_MONTHS = 3
SCALE_GRID = "transform(sequence(0, 25), step -> step * 0.05D)"
# Typical monthly sales are well below the mean for low-volume postal codes, but not for
# high-volume ones, so the scale factor has less effect the faster the weights decay.
SCALED_LEVEL = "level * if(was_silent, scale, 1 + (scale - 1) * decay)"


def forecast_sales(vault: VaultTables) -> Prediction:
    """Backtest the forecast per postal code on the vault's latest month, using prior months.

    Reports total absolute error against a naive baseline that repeats the previous month.
    """
    forecasts = _compute_forecasts(_build_sales_history(vault, months_ahead=0)).select(
        "postal_code",
        latest_period(vault).alias("report_period"),
        "previous_sales",
        "actual_sales",
        "forecast_sales",
    )
    error_exprs = (
        f"sum(abs({name} - actual_sales))"
        for name in ("forecast_sales", "previous_sales")
    )
    return Prediction(forecasts, error_report(forecasts, "count(*)", *error_exprs))


def forecast_next_month(vault: VaultTables) -> DataFrame:
    """Forecast sales per postal code for the month after the vault's latest month."""
    return _compute_forecasts(_build_sales_history(vault, months_ahead=1)).select(
        "postal_code",
        F.add_months(latest_period(vault), 1).alias("report_period"),
        "previous_sales",
        "forecast_sales",
    )


def _build_sales_history(vault: VaultTables, months_ahead: int) -> DataFrame:
    """Aggregate member counts and sales by postal code and ``age`` (months before the target)."""
    months = number_rows(vault.hub(CALENDAR), [], [F.desc("report_period")], "recency")
    months = months.selectExpr(
        CALENDAR.hash_key, f"recency - 1 + {months_ahead} AS age"
    )
    links = vault.link_totals(
        member_count_agg(), *sum_columns("sales"), where="sales IS NOT NULL"
    )
    return (
        vault.resolve(links.join(months, CALENDAR.hash_key), LOCATION, how="inner")
        .groupBy("postal_code", "age")
        .agg(*sum_columns("members", "sales"))
    )


def _compute_forecasts(history: DataFrame) -> DataFrame:
    """Compute ``forecast_sales`` per postal code as its smoothed level times a tuned scale factor.

    The scale factor minimizes error over the validation months. It is tuned separately for codes
    with no sales in the previous month, whose stores may have closed. Errors are normalized by
    the level, so all codes have equal weight and an outlier in a large one can't dominate.
    """
    levels = materialize(_compute_smoothed_levels(history))
    best_scales = materialize(
        levels.filter("origin > 0 AND level > 0")
        .selectExpr("*", f"explode({SCALE_GRID}) AS scale")
        .groupBy("was_silent", "scale")
        .agg(F.expr(f"sum(abs({SCALED_LEVEL} - actual_sales) / level) AS error"))
        .groupBy("was_silent")
        .agg(F.expr("min_by(scale, struct(error, abs(scale - 1))) AS scale"))
    )
    target_levels = (
        levels.filter("origin = 0")
        .join(best_scales, "was_silent", "left")
        .fillna({"scale": 1})
    )
    return target_levels.withColumn("forecast_sales", F.expr(SCALED_LEVEL))


def _compute_smoothed_levels(history: DataFrame) -> DataFrame:
    """Compute each postal code's exponentially weighted mean sales before each ``origin``.

    An origin is the target month (0) or a validation month. Ages are based on the calendar hub:
    months missing from the hub are skipped, and hub months in which a code has no sales count as 0.
    """
    window_sql = "OVER (PARTITION BY postal_code, origin)"
    avg_members_sql = f"avg(if(lag > 0, members, NULL)) {window_sql}"
    return (
        history.selectExpr(
            "*", f"explode(sequence(0, least(age, {VALIDATION_MONTHS}))) AS origin"
        )
        .selectExpr("*", "age - origin AS lag")
        .selectExpr(
            "*", f"1 / (1 + {avg_members_sql} / {HALF_WEIGHT_MEMBERS}) AS decay"
        )
        .filter("decay IS NOT NULL")
        .groupBy("postal_code", "origin", "decay")
        .agg(
            sum_or_zero("if(lag = 0, sales, NULL)").alias("actual_sales"),
            sum_or_zero("if(lag = 1, sales, NULL)").alias("previous_sales"),
            F.expr("count_if(lag = 1) = 0 AS was_silent"),
            F.expr("sum(if(lag > 0, sales * pow(decay, lag - 1), 0)) AS weighted"),
            F.expr("(1 - pow(decay, max(lag))) / (1 - decay) AS weights"),
        )
        .withColumn("level", F.expr("greatest(weighted / weights, 0)"))
    )
