"""Linear models trained with Spark ML and applied as native column expressions.

Training data is scanned several times, so derive it from a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, exp, lit

# A small ridge penalty keeps the fit well-defined when features are collinear or classes are separable.
_RIDGE_PENALTY = 1e-3

# Round coefficients so that predictions don't depend on task completion order.
_COEFFICIENT_DECIMALS = 5


def fit_linear(
    train_df: DataFrame, feature_cols: Sequence[str], untrained: Column
) -> Column:
    """Fit a linear regression for `label` and return its prediction column, or `untrained` if `train_df` is empty."""
    if train_df.isEmpty():
        return untrained
    return _weighted_sum(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal").fit(
            _vectors(train_df, feature_cols)
        ),
        feature_cols,
    )


def fit_logistic(train_df: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression and return a column with the probability that `label` is true.

    If either class is missing, return a constant: the Laplace-smoothed positive rate.
    """
    vectors = _vectors(train_df, feature_cols)
    total_count, positive_count = vectors.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if positive_count in (0, total_count):
        return lit((positive_count + 1) / (total_count + 2))
    return 1 / (
        1
        + exp(
            -_weighted_sum(
                LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=50).fit(vectors),
                feature_cols,
            )
        )
    )


def _vectors(train_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    features = array_to_vector(array(*feature_cols).cast("array<double>"))
    return train_df.select(features.alias("features"), col("label").cast("double"))


def _weighted_sum(model, feature_cols: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = (
        col(name) * round(weight, _COEFFICIENT_DECIMALS)
        for name, weight in zip(feature_cols, weights)
    )
    return sum(terms, lit(round(model.intercept, _COEFFICIENT_DECIMALS)))
