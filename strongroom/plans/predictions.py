"""ML jobs on the stored vault. Evaluated models write error metrics alongside their predictions."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strongroom.functions.display import format_for_display
from strongroom.model import CONTROL_LAYER
from strongroom.plans.workspace import open_output_warehouse
from strongroom.retail.dataset import RetailData
from strongroom.retail.learning.forecast import forecast_next_month, forecast_sales
from strongroom.retail.learning.imputation import impute_profit
from strongroom.retail.learning.loss_risk import loss_risk
from strongroom.retail.learning.prediction import Prediction
from strongroom.retail.learning.store_types import CLUSTER_MIXES, cluster_stores
from strongroom.retail.model import MART_LAYER
from strongroom.session import run_concurrently
from strongroom.sources.table import Table
from strongroom.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STORE_TYPES = Table(
    MART_LAYER, "store_types", "The cluster of each store, by its sales mix"
)
LOSS_RISKS = Table(
    MART_LAYER, "loss_risks", "The chance that a newly delivered offer loses money"
)
IMPUTED_PROFITS = Table(
    MART_LAYER, "imputed_profits", "Estimates of missing and held-out profits"
)
SALES_FORECASTS = Table(
    MART_LAYER, "sales_forecasts", "Each postal code's sales one month ahead"
)


def location_mix_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster stores by each category's share of their sales, for assortment planning.

    Returns each store's cluster and its squared distance from the centroid. The centroids are
    written to ``cluster_mixes``.
    """
    with open_output_warehouse(spark, output_dir).transaction() as tx:
        assignments_df, centroids_df = cluster_stores(
            RetailData(spark, data_dir).vault, clusters
        )
        tx.replace(CLUSTER_MIXES, centroids_df)
        return format_for_display(tx.replace(STORE_TYPES, assignments_df))


def loss_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a loss risk model, and score the offers delivered for months after the vault's latest.

    An offer consists of the features known before the sale: product, segment, ship mode and
    discount. Offers that don't appear in the vault are scored too.
    """
    data = RetailData(spark, data_dir)
    predict = partial(loss_risk, data.vault, data.staged)
    return _publish_predictions(
        open_output_warehouse(spark, output_dir), LOSS_RISKS, predict
    )


def profit_imputation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing profit values, which cause the mart to understate both profit and cost.

    The latest month's known profits are held out and predicted too, for evaluation. Estimates are
    written to a separate table, so the satellite contains only source data.
    """
    predict = partial(impute_profit, RetailData(spark, data_dir).vault)
    return format_for_display(
        _publish_predictions(
            open_output_warehouse(spark, output_dir), IMPUTED_PROFITS, predict
        )
    )


def sales_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast by predicting each postal code's latest month from earlier months.

    Each forecast is returned with the actual and the previous month's sales, to indicate how
    reliable a forecast of the next month would be.
    """
    predict = partial(forecast_sales, RetailData(spark, data_dir).vault)
    return _publish_predictions(
        open_output_warehouse(spark, output_dir), SALES_FORECASTS, predict
    )


def sales_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each postal code's sales for the month after the vault's latest, for planning.

    Applies the method that ``sales_forecast`` backtests to all months in the vault.
    """
    return forecast_next_month(RetailData(spark, data_dir).vault)


def _publish_predictions(
    warehouse: Warehouse, table: Table, predict: Callable[[], Prediction]
) -> DataFrame:
    """Write predictions to ``table``, and error metrics to ``<table>_errors`` and the log."""
    metrics_table = Table(
        CONTROL_LAYER, f"{table.name}_errors", "Errors of model and simple answer"
    )
    with warehouse.transaction() as tx:
        prediction = predict()
        writes = ((table, prediction.answers), (metrics_table, prediction.errors))
        predictions_df, metrics_df = run_concurrently(
            tx.spark, (partial(tx.replace, *write) for write in writes)
        )
    logger.info("%s: %s", table.name, metrics_df.first().asDict())
    return predictions_df
