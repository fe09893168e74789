"""Exact ranks, medians and top-N rows for groups that are too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    lit,
    log1p,
    row_number,
    signum,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.numbers import as_double
from titlemart.operators.joins import lookup_join

# Values are sorted in log-scale buckets about 0.4% wide. Some 22,000 cover all 64-bit integers.
BUCKETS_PER_LOG_UNIT = 256
MIN_BUCKET = -(2**63)


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``position``.

    Spark applies the limit within each input partition before the shuffle.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return df.withColumn("position", position).where(col("position") <= n)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order: str,
    value_col: str,
) -> DataFrame:
    """Add the exclusive running sum ``sum_before`` and group total ``sum_of_all`` of ``value_col``.

    Rows are ordered by ``bucket_col``, then ``order``, and must not tie. Each bucket is sorted
    independently, and only a group's bucket totals are processed in a single task.
    """
    group_window = Window.partitionBy(*group_cols).orderBy(bucket_col)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sum_cols = alias_columns(
        _offset=F.sum("size").over(group_window) - col("size"),
        sum_of_all=F.sum("size").over(unbounded_window),
    )
    bucket_totals_df = df.groupBy(*group_cols, bucket_col).agg(
        F.sum(value_col).alias("size")
    )
    bucket_running_sum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, bucket_col).orderBy(order)
    )
    return (
        df.drop("sum_of_all")
        .withColumn("sum_before", bucket_running_sum - col(value_col))
        .join(
            bucket_totals_df.select(*group_cols, bucket_col, *sum_cols),
            [*group_cols, bucket_col],
        )
        .withColumn("sum_before", expr("sum_before + _offset"))
        .drop("_offset")
    )


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket_col: str,
    order: str,
    value_col: str,
) -> DataFrame:
    """Add ``max_before``, each group's exclusive running maximum, sorting buckets independently."""
    preceding_frame = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_cols)
        .orderBy(bucket_col)
        .rowsBetween(*preceding_frame)
    )
    bucket_window = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(order)
        .rowsBetween(*preceding_frame)
    )
    bucket_max_df = df.groupBy(*group_cols, bucket_col).agg(
        F.max(value_col).alias("_peak")
    )
    return (
        df.withColumn("max_before", F.max(value_col).over(bucket_window))
        .join(
            bucket_max_df.withColumn("_peak", F.max("_peak").over(group_window)),
            [*group_cols, bucket_col],
        )
        .withColumn("max_before", greatest("max_before", "_peak"))
        .drop("_peak")
    )


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Rank the distinct values of a numeric column per group. Keys and values must not be null.

    ``ties`` counts the group's rows with that value, ``below`` those with a smaller value and
    ``group_size`` all of them. Ties are aggregated before the shuffle, and each bucket of values
    is sorted independently.
    """
    numeric_value = as_double(value_col)
    log_scaled = (
        signum(numeric_value) * log1p(F.abs(numeric_value)) * BUCKETS_PER_LOG_UNIT
    )
    bucket = coalesce(floor(log_scaled), lit(MIN_BUCKET))
    value_counts_df = df.groupBy(*group_cols, value_col).agg(count("*").alias("ties"))
    # The within-bucket sums and the bucket totals reuse this shuffle, so values are counted once.
    # Reuse needs a non-nullable bucket, or Spark would add a null filter to only one branch.
    bucketed_df = value_counts_df.repartition(*group_cols, bucket).withColumn(
        "_band", bucket
    )
    ranked_df = running_sum(bucketed_df, group_cols, "_band", value_col, "ties").where(
        col(value_col).isNotNull()
    )
    return ranked_df.selectExpr(
        *group_cols,
        value_col,
        "ties",
        "sum_before as below",
        "sum_of_all as group_size",
    )


def with_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``ties``, ``below`` and ``group_size`` from ``rank_distinct_values`` to each row."""
    return lookup_join(
        df,
        rank_distinct_values(df, group_cols, value_col),
        [*group_cols, value_col],
        route=col(value_col) > 0,
    )


def count_rows_above() -> Column:
    """Return the number of rows in the group with a greater value. Requires ranked input."""
    return col("group_size") - col("below") - col("ties")


def centred_rank() -> Column:
    """Return twice a ranked value's offset from the middle rank. Ties use their average rank."""
    return as_double(2 * col("below") + col("ties") - col("group_size"))


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``median``: its middle value, or the mean of the two middle values."""
    is_middle_value = greatest(col("below"), count_rows_above()) * 2 <= col(
        "group_size"
    )
    middle_values_df = rank_distinct_values(df, group_cols, value_col).where(
        is_middle_value
    )
    return middle_values_df.groupBy(*group_cols).agg(
        avg(as_double(value_col)).alias("median")
    )
