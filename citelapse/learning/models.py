"""Linear models, fitted by MLlib and returned as plain column expressions.

The expressions score rows inside Spark's generated code, without assembling feature vectors.
If the training set is empty or its label is constant, models predict a constant instead of failing.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Just enough regularization to keep the fit well defined when features are collinear.
L2_PENALTY = 1e-4


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a least-squares regression and return an expression that predicts ``label``.

    ``train_df`` should be materialized.
    """
    constant = _get_constant_label(train_df, label)
    if constant is not None:
        return F.lit(constant)
    return _fit(
        LinearRegression(solver="normal", regParam=L2_PENALTY),
        train_df,
        features,
        label,
    )


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return an expression for the probability ``label`` is true.

    ``train_df`` should be materialized.
    """
    constant = _get_constant_label(train_df, label)
    if constant is not None:
        return F.lit(constant)
    estimator = LogisticRegression(regParam=L2_PENALTY, maxIter=30, tol=1e-5)
    return 1 / (1 + F.exp(-_fit(estimator, train_df, features, label)))


def _get_constant_label(train_df: DataFrame, label: Column) -> float | None:
    """Return the label if it is constant, 0 if ``train_df`` is empty, and otherwise ``None``."""
    min_label, max_label = train_df.agg(F.min(label), F.max(label)).first()
    return float(min_label or 0) if min_label == max_label else None


def _fit(
    estimator: Estimator, train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    model = estimator.fit(
        train_df.select(vector, label.cast("double")).toDF("features", "label")
    )
    weights = model.coefficients.toArray().tolist()
    terms = (weight * feature for weight, feature in zip(weights, features))
    return sum(terms, F.lit(model.intercept))
