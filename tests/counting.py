"""Test helper for counting how many times a job reads an input column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import udf

from titlemart.sources.tables import read_table


class CountingReader:
    """Spy for ``read_table`` that counts values read from one column in the ``reads`` accumulator."""

    def __init__(self, spark: SparkSession, table: str, column: str):
        self.table, self.column = table, column
        self.reads = spark.sparkContext.accumulator(0)

    def __call__(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        reads = self.reads

        @udf("string")
        def count_read(value):
            reads.add(1)
            return value

        return (
            df.withColumn(self.column, count_read(self.column))
            if name == self.table
            else df
        )
