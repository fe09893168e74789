"""Distribute high fan-out joins and explodes across tasks to avoid skew.

Adaptive query execution balances tasks by input bytes, so it cannot anticipate a few rows expanding
into millions. These operators split the work into pairs of blocks and repartition by them first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from titlemart.operators.joins import lookup_join

# Approximate number of rows or array elements on each side of a block pair.
BLOCK_SIZE = 256


def repartition_by_key(df: DataFrame, *key: str | Column) -> DataFrame:
    """Repartition by key with an explicit partition count, so Spark does not coalesce small partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *key
    )


def many_to_many_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Run a salted inner join in which both sides may have many rows per key. Each side is read twice."""

    def count_blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(key).agg(ceil(count("*") / BLOCK_SIZE).alias(name))

    def salt_and_replicate(df: DataFrame, own_salt: str, other_salt: str) -> DataFrame:
        salted = lookup_join(df, block_counts, key).withColumn(
            own_salt, pmod(xxhash64(*df.columns), own_salt)
        )
        salts = expr(f"explode(sequence(0L, {other_salt} - 1))")
        return repartition_by_key(
            repartition_by_key(salted, key, own_salt).withColumn(other_salt, salts),
            *join_keys,
        )

    join_keys = [key, "_left", "_right"]
    block_counts = count_blocks(left, "_left").join(count_blocks(right, "_right"), key)
    pairs = salt_and_replicate(left, "_left", "_right").join(
        salt_and_replicate(right, "_right", "_left"), join_keys
    )
    return pairs.drop("_left", "_right")


def explode_pairs(df: DataFrame, left: str, right: str) -> DataFrame:
    """Explode two array columns into their Cartesian product, keeping the column names."""

    def explode_blocks(name: str) -> Column:
        starts = sequence(lit(1), greatest(size(name), lit(1)), lit(BLOCK_SIZE))
        return explode(
            transform(starts, lambda start: F.slice(name, start, BLOCK_SIZE))
        )

    has_long_array = greatest(size(left), size(right)) > BLOCK_SIZE
    left_blocks = repartition_by_key(
        df.where(has_long_array).withColumn(left, explode_blocks(left)), *df.columns
    )
    block_pairs = repartition_by_key(
        left_blocks.withColumn(right, explode_blocks(right)), *df.columns
    )
    # Short arrays already fit in one block and need no shuffle.
    block_pairs = block_pairs.union(df.where(~has_long_array))
    return block_pairs.withColumn(left, explode(left)).withColumn(right, explode(right))
