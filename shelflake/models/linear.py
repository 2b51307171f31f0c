"""Scoring with fitted linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import lit

_DECIMALS = 6


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's intercept plus its weighted sum of ``features`` as a column expression.

    Coefficients are rounded to keep predictions deterministic, since their least significant
    digits depend on task completion order.
    """
    weights = [round(float(weight), _DECIMALS) for weight in model.coefficients]
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return sum(terms, lit(round(model.intercept, _DECIMALS)))
