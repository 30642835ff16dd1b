"""Fit Spark ML linear models on categorical and numeric features."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_and_predict(
    estimator: Estimator,
    training_df: DataFrame,
    scoring_df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str] = (),
) -> DataFrame:
    """Fit a model on training data with ``label`` and ``weight`` columns, and score ``scoring_df``.

    ``categorical`` and ``numeric`` are SQL feature expressions. A categorical feature may list
    several expressions to form a feature cross. Null is treated as its own category, and categories
    unseen in training contribute nothing to the prediction.
    """
    cat_features = {
        f"level_{i}": f"to_json(struct({expr}))" for i, expr in enumerate(categorical)
    }
    num_features = {
        f"number_{i}": f"CAST({expr} AS DOUBLE)" for i, expr in enumerate(numeric)
    }
    index_columns = [f"{name}_index" for name in cat_features]
    vector_columns = [f"{name}_vector" for name in cat_features]
    stages = [
        StringIndexer(
            inputCols=list(cat_features), outputCols=index_columns, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_columns, outputCols=vector_columns),
        VectorAssembler(
            inputCols=[*vector_columns, *num_features], outputCol="features"
        ),
        estimator,
    ]
    columns = {name: F.expr(sql) for name, sql in (cat_features | num_features).items()}
    model = Pipeline(stages=stages).fit(
        training_df.filter("weight > 0").withColumns(columns)
    )
    return model.transform(scoring_df.withColumns(columns))
