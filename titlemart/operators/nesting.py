"""Collect child rows into sorted arrays of bounded length."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    shiftright,
    size,
    sort_array,
    when,
    xxhash64,
)

from titlemart.functions.base import coalesce_empty_array
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import running_sum
from titlemart.operators.sets import union_all
from titlemart.operators.spreading import repartition_by_key
from titlemart.storage.scratch import materialize

PART_SIZE_SETTING = "spark.titlemart.partSize"
DEFAULT_PART_SIZE = 20_000
PARENTS_PER_SALT_BUCKET = 128
RANGE_BUCKET_BITS = 16


def nest_children(
    parents_df: DataFrame,
    child_dfs: Sequence[DataFrame],
    key: str,
    order: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Nest child rows under the parents with the same key, as one sorted array per child DataFrame.

    Each child DataFrame has ``key`` and a struct column, whose name becomes the array's name.
    ``order`` lists each struct's leading integer fields. Each parent is split into as many rows as
    needed, numbered from 0 in ``part``. Part p holds the p-th chunk of ``spark.titlemart.partSize``
    elements of each array, and every part has the total length in ``<array>_length``. Both inputs
    are read more than once.
    """
    part_size = int(
        parents_df.sparkSession.conf.get(PART_SIZE_SETTING, str(DEFAULT_PART_SIZE))
    )
    children = {df.drop(key).columns[0]: df for df in child_dfs}
    skewed_keys_df = materialize(
        _find_skewed_keys(parents_df, children, key, part_size), "crowded-keys"
    )

    def exclude_skewed(df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(df, skewed_keys_df.select(key, "_parts"), key, "left")
        return flagged_df.where("_parts is null").drop("_parts")

    # Keys that fit in one part and one task can skip ranking. Both paths produce the same rows.
    nested_df = _nest_single_part(
        exclude_skewed(parents_df),
        {name: exclude_skewed(children[name]) for name in children},
        key,
    )
    skewed_parent_keys_df = skewed_keys_df.where("_lanes > 0")
    if skewed_parent_keys_df.isEmpty():
        return nested_df
    return nested_df.unionByName(
        _nest_multipart(
            parents_df, children, skewed_parent_keys_df, key, order, part_size
        )
    )


def _find_skewed_keys(
    parents_df: DataFrame, children: Mapping[str, DataFrame], key: str, part_size: int
) -> DataFrame:
    """Find keys needing multiple ``_parts`` for children or salt buckets (``_lanes``) for parents."""
    count_inputs = {
        "_parents": parents_df,
        **{f"{name}_length": df for name, df in children.items()},
    }
    indicators_df = union_all(
        df.select(key, lit(1).alias(name)) for name, df in count_inputs.items()
    )
    max_length = greatest(lit(1), *[f"{name}_length" for name in children])
    split_counts = {
        "_parts": ceil(max_length / part_size),
        "_lanes": ceil(col("_parents") / PARENTS_PER_SALT_BUCKET),
    }
    counts_df = indicators_df.groupBy(key).agg(
        *[count(name).alias(name) for name in count_inputs]
    )
    return (
        counts_df.withColumns(split_counts)
        .drop("_parents")
        .where("_parts > 1 or _lanes > 1")
    )


def _nest_single_part(
    parents_df: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    parent_keys_df = parents_df.select(key).distinct()
    arrays_df = (
        union_all(df.join(parent_keys_df, key) for df in children.values())
        .groupBy(key)
        .agg(*[sort_array(collect_list(name)).alias(name) for name in children])
    )
    return (
        parents_df.join(arrays_df, key, "left")
        .withColumns(
            {"part": lit(0), **{name: coalesce_empty_array(name) for name in children}}
        )
        .withColumns({f"{name}_length": size(name).cast("bigint") for name in children})
    )


def _nest_multipart(
    parents_df: DataFrame,
    children: Mapping[str, DataFrame],
    skewed_keys_df: DataFrame,
    key: str,
    order: Mapping[str, Sequence[str]],
    part_size: int,
) -> DataFrame:
    def collect_sorted(name: str) -> Column:
        repeated = when(col(name).isNotNull(), array_repeat(name, "copies"))
        return sort_array(flatten(collect_list(repeated))).alias(name)

    def get_salt_counts(name: str) -> DataFrame:
        # If keys are skewed by parent rows alone, this is empty and no child rows are read.
        return skewed_keys_df.where(f"{name}_length > 0").select(key, "_lanes")

    join_keys = [key, "part", "_lane"]
    assigned_df = union_all(
        _assign_parts(
            lookup_join(df, get_salt_counts(name), key),
            key,
            name,
            order[name],
            part_size,
        )
        for name, df in children.items()
    )
    # Expand duplicates only after the shuffle has distributed them.
    parts_df = (
        repartition_by_key(assigned_df, key, "part")
        .groupBy(key, "part", "_lanes")
        .agg(*map(collect_sorted, children))
    )
    replicated_parts_df = parts_df.withColumn(
        "_lane", expr("explode(sequence(0L, _lanes - 1))")
    ).drop("_lanes")
    salted_parents_df = (
        lookup_join(parents_df, skewed_keys_df, key)
        .withColumn("_lane", pmod(xxhash64(*parents_df.columns), "_lanes"))
        .withColumn("part", expr("explode(sequence(0, int(_parts) - 1))"))
    )
    joined_df = repartition_by_key(salted_parents_df, *join_keys).join(
        repartition_by_key(replicated_parts_df, *join_keys), join_keys, "left"
    )
    nested_df = joined_df.drop("_parts", "_lanes", "_lane")
    return nested_df.withColumns(
        {name: coalesce_empty_array(name) for name in children}
    )


def _assign_parts(
    df: DataFrame, key: str, name: str, order: Sequence[str], part_size: int
) -> DataFrame:
    """Return one row per distinct element and ``part`` it spans, with its ``copies`` in that part."""
    *leading_fields, last_field = [col(name)[field] for field in order]
    counts_df = df.groupBy(key, "_lanes", name).count()
    bucketed_df = counts_df.withColumn(
        "stretch", array(*leading_fields, shiftright(last_field, RANGE_BUCKET_BITS))
    )
    ranked_df = running_sum(
        materialize(bucketed_df, "elements"), [key], "stretch", name, "count"
    )
    part_range_sql = f"sequence(int(sum_before div {part_size}), int((sum_before + count - 1) div {part_size}))"
    start_sql = f"bigint(part) * {part_size}"
    copies_sql = f"least(sum_before + count, {start_sql} + {part_size}) - greatest(sum_before, {start_sql})"
    assigned_df = ranked_df.withColumn("part", explode(expr(part_range_sql)))
    return assigned_df.select(
        key, "_lanes", name, "part", expr(f"int({copies_sql}) as copies")
    )
