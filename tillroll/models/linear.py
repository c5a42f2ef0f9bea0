"""Fit linear models with Spark ML and apply them as native column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_set: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit the estimator and return its linear predictor: a regression's prediction or a classifier's log-odds.

    Unlike ``transform``, the expression runs in generated code and does not serialise the model. Spark
    4.1 cannot serialise a classifier whose session has observed metrics. An empty training set yields a constant 0.
    """
    if train_set.isEmpty():
        return lit(0.0)
    feature_vector = array_to_vector(array(*features))
    model = estimator.fit(
        train_set.withColumns(
            {"features": feature_vector, "label": label.cast("double")}
        )
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
