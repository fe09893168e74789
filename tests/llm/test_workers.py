"""Tests for the size limit on Arrow batches sent to Python workers."""

import pyarrow as pa
from pyspark.sql.functions import lit, repeat

from titlemart.llm.workers import BATCH_BYTES, BATCH_BYTES_SETTING, prepare_workers


def test_batch_size_is_bounded_for_long_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    spark.conf.unset(BATCH_BYTES_SETTING)
    prepare_workers(spark)
    num_rows, length = 200, 100_000
    texts = spark.range(num_rows, numPartitions=1).select(
        repeat(lit("x"), length).alias("text")
    )
    sizes = [
        size for (size,) in texts.mapInArrow(measure_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == num_rows * length
    assert max(sizes) <= BATCH_BYTES + length


def test_prepare_workers_preserves_configured_batch_size(spark, configure):
    configure({BATCH_BYTES_SETTING: "1m"})
    prepare_workers(spark)
    assert spark.conf.get(BATCH_BYTES_SETTING) == "1m"
