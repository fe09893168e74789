"""Tests for the separate SparkSession that jobs use to collect row counts with `observe`."""

from pyspark.sql import Observation
from pyspark.sql.functions import count

from tests.sessions import assert_models_can_score
from titlemart.session import observing_session


def test_observing_session_inherits_config_and_leaves_parent_usable(spark, configure):
    configure({"spark.sql.shuffle.partitions": 3, "spark.titlemart.partSize": 7})
    session = observing_session(spark)
    observation = Observation()
    session.range(5).observe(observation, count("*").alias("rows")).collect()

    assert observation.get == {"rows": 5}
    assert session.conf.getAll == spark.conf.getAll
    assert_models_can_score(spark)
