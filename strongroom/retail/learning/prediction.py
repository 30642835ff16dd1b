"""Shared helpers for evaluating predictions on a holdout month against a baseline."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strongroom.retail.model import CALENDAR
from strongroom.vault.tables import VaultTables


@dataclass(frozen=True)
class Prediction:
    """A model's predictions and their evaluation metrics from ``error_report``."""

    answers: DataFrame
    errors: DataFrame


def latest_period(vault: VaultTables) -> Column:
    """Return the vault's latest report period as a scalar subquery."""
    return vault.hub(CALENDAR).agg(F.max("report_period")).scalar()


def error_report(
    df: DataFrame, count_sql: str, model_error_sql: str, baseline_error_sql: str
) -> DataFrame:
    """Aggregate to a single row of ``tested_rows``, ``model_error`` and ``baseline_error``."""
    return df.selectExpr(
        f"{count_sql} AS tested_rows",
        f"CAST({model_error_sql} AS DOUBLE) AS model_error",
        f"CAST({baseline_error_sql} AS DOUBLE) AS baseline_error",
    )
