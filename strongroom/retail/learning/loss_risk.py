"""Loss probability of offers, using logistic regression on features known before a sale."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strongroom.functions.measures import sum_columns
from strongroom.operators.regression import fit_and_predict
from strongroom.retail.learning.prediction import (
    Prediction,
    error_report,
    latest_period,
)
from strongroom.retail.model import PRODUCT, SEGMENT, SHIP_MODE
from strongroom.sources.scratch import materialize
from strongroom.vault.tables import VaultTables

OFFER_KEYS = [*PRODUCT.columns, "segment", "ship_mode", "discount"]
OUTCOME_AGGREGATES = ["count(profit) AS known", "count_if(profit < 0) AS losses"]
# Product is less predictive when the discount is missing, so it is crossed with a null indicator.
CATEGORICAL_FEATURES = [
    "category, sub_category, discount IS NULL",
    "discount IS NULL",
    "segment",
    "ship_mode",
]
DISCOUNT_IN_TENTHS = "least(greatest(coalesce(discount, 0), 0), 1) * 10"


def loss_risk(vault: VaultTables, staged: DataFrame) -> Prediction:
    """Predict ``loss_probability`` for each offer staged for a month after the vault's latest.

    Staged profits are used only for evaluation. Reports the Brier score (mean squared error)
    against a baseline that always predicts the vault's overall loss rate.
    """
    links = vault.link_totals(
        *map(F.expr, OUTCOME_AGGREGATES), by=["discount"], where="profit IS NOT NULL"
    )
    links = vault.resolve(links, PRODUCT, SEGMENT, SHIP_MODE)
    history = materialize(
        links.groupBy(OFFER_KEYS).agg(*sum_columns("known", "losses"))
    )
    labeled_count, loss_count = (
        value or 0 for value in history.agg(*sum_columns("known", "losses")).first()
    )
    loss_rate = loss_count / labeled_count if labeled_count else 0.5

    offers = (
        staged.filter(F.col("report_period") > latest_period(vault))
        .groupBy(OFFER_KEYS)
        .agg(F.count("*").alias("staged_rows"), *map(F.expr, OUTCOME_AGGREGATES))
    )
    if 0 < loss_count < labeled_count:
        scored = materialize(_score_offers(offers, history, labeled_count))
    else:
        scored = offers.withColumn("loss_probability", F.lit(loss_rate))
    errors = error_report(
        scored,
        "sum(known)",
        _brier_score_sql("loss_probability"),
        _brier_score_sql(f"{loss_rate}D"),
    )
    return Prediction(scored.drop("known", "losses"), errors)


def _score_offers(
    offers: DataFrame, history: DataFrame, labeled_count: int
) -> DataFrame:
    """Fit on a count-weighted loss and non-loss row per historical offer, then score ``offers``."""
    training_rows = history.selectExpr(
        "*", "stack(2, 1D, losses, 0D, known - losses) AS (label, weight)"
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / labeled_count,
        standardization=False,
        maxIter=40,
        tol=1e-4,
    )
    scored = fit_and_predict(
        estimator, training_rows, offers, CATEGORICAL_FEATURES, [DISCOUNT_IN_TENTHS]
    )
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*offers.columns, probability.alias("loss_probability"))


def _brier_score_sql(probability: str) -> str:
    squared_error_sql = (
        f"losses * pow(1 - {probability}, 2) + (known - losses) * pow({probability}, 2)"
    )
    return f"try_divide(sum({squared_error_sql}), sum(known))"
