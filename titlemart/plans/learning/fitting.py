"""Holdout splitting and model fitting, with fallbacks for insufficient training data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, lit, pmod, when, xxhash64

HOLDOUT_FRACTION = 0.2
HOLDOUT_BUCKETS = 1000


def with_holdout(df: DataFrame, group_key: Column, is_labelled: Column) -> DataFrame:
    """Flag about 20% of the labelled rows as ``held_out``, without splitting any group.

    Groups are hashed into a fixed number of buckets, which are selected in order until the target
    fraction is reached. A bucket that would exceed it is skipped, so one very large group cannot
    skew the split. The split is deterministic and independent of label values.
    """
    bucketed = df.withColumn(
        "_lot", when(is_labelled, pmod(xxhash64(group_key), HOLDOUT_BUCKETS))
    )
    bucket_sizes = bucketed.where("_lot is not null").groupBy("_lot").count().collect()
    bucket_ids = (
        ", ".join(map(str, _select_holdout_buckets(dict(bucket_sizes)))) or "null"
    )
    return bucketed.withColumn(
        "held_out", expr(f"(_lot in ({bucket_ids})) is true")
    ).drop("_lot")


def fit_logistic_regression(train_df: DataFrame, reg_param: float) -> Column:
    """Fit a binary ``label`` on the ``features`` array and return the probability expression.

    If a class is missing from the training data, every row gets the smoothed positive-class prior.
    """
    if (prior := _single_class_prior(train_df)) is not None:
        return lit(prior)
    model = LogisticRegression(regParam=reg_param, maxIter=30, tol=1e-4).fit(
        _to_labelled_vectors(train_df)
    )
    return 1 / (1 + exp(-_linear_predictor(model)))


def with_probability(df: DataFrame, train_df: DataFrame, reg_param: float) -> DataFrame:
    """Fit a logistic regression and add a ``probability`` column to ``df``.

    Like ``fit_logistic_regression``, but ``features`` is a vector of any length. Features are not
    standardised, so rare features keep small weights.
    """
    if (prior := _single_class_prior(train_df)) is not None:
        return df.withColumn("probability", lit(prior))
    estimator = LogisticRegression(
        regParam=reg_param, maxIter=40, tol=1e-4, standardization=False
    )
    scored = estimator.fit(train_df).transform(df)
    return scored.withColumn(
        "probability", F.round(vector_to_array("probability")[1], 6)
    )


def fit_ridge_regression(train_df: DataFrame, default: float) -> Column:
    """Fit ``label`` on the ``features`` array and return the prediction expression.

    L2 regularization is stronger when there are fewer examples per feature. With no training data,
    every row gets ``default``.
    """
    reg_param = train_df.selectExpr(
        "stddev_pop(label) * max(size(features)) / count(*)"
    ).first()[0]
    if reg_param is None:
        return lit(default)
    model = LinearRegression(solver="normal", regParam=reg_param).fit(
        _to_labelled_vectors(train_df)
    )
    return _linear_predictor(model)


def _single_class_prior(train_df: DataFrame) -> float | None:
    num_examples, num_positives = train_df.selectExpr(
        "count(*)", "count_if(label = 1)"
    ).first()
    return (
        (num_positives + 1) / (num_examples + 2)
        if num_positives in (0, num_examples)
        else None
    )


def _to_labelled_vectors(train_df: DataFrame) -> DataFrame:
    return train_df.select("label", array_to_vector("features").alias("features"))


def _linear_predictor(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Build the linear predictor, rounding weights so task completion order does not affect it."""
    terms = [
        f"features[{i}] * {weight:.6f}d" for i, weight in enumerate(model.coefficients)
    ]
    return expr(" + ".join([f"{model.intercept:.6f}d", *terms]))


def _select_holdout_buckets(bucket_sizes: Mapping[int, int]) -> list[int]:
    selected = []
    remaining = HOLDOUT_FRACTION * sum(bucket_sizes.values())
    for bucket, size in sorted(bucket_sizes.items()):
        if size <= remaining + 0.5:
            selected.append(bucket)
            remaining -= size
    return selected
