"""Assertions that the caller's SparkSession is still usable after a job runs."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql.functions import array

from titlemart.functions.base import alias_columns


def assert_models_can_score(spark: SparkSession) -> None:
    """Assert that the session can fit a model and score rows with it.

    Scoring serializes the session along with the fitted model and sends both to the executors.
    """
    train_df = spark.range(2).select(
        *alias_columns(label="id", features=array_to_vector(array("id")))
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )
