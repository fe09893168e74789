"""Low-cost approximate statistics from mergeable sketches, for exploring very large sources."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    xxhash64,
)

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.model import Model
from titlemart.model.names import NAME_LISTS, explode_name_keys
from titlemart.model.titles import union_source_title_keys
from titlemart.operators.cells import (
    COLUMN_KEY,
    unpivot_text_columns,
    join_column_names,
)
from titlemart.plans.profiling.overlap import TITLE_SETS
from titlemart.sources.tables import TEXT_COLUMNS
from titlemart.storage.scratch import materialize

# Log2 of the sketch sizes. The relative standard errors are 0.55% and 0.8%.
THETA_SIZE, HLL_SIZE = 15, 14
# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Each scan task builds its own sketches. They are first merged into this many buckets, so that no
# single task has to read all of them.
MERGE_BUCKETS = 256

FREQUENT_KINDS = ("developer", "publisher", "tag")
# A name is frequent if it appears in at least 1 / INVERSE_MIN_SUPPORT of all games.
INVERSE_MIN_SUPPORT = 200


def approx_title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct title counts per source and intersection without shuffling the titles."""
    bucket_sketches = (
        union_source_title_keys(Model.read(spark, data_dir))
        .withColumn("lane", _merge_bucket())
        .groupBy("source_name", "lane")
        .agg(theta_sketch_agg("title_key", THETA_SIZE).alias("sketch"))
    )
    source_sketches = {
        source: expr(
            f"theta_union_agg(if(source_name = '{source}', sketch, null), {THETA_SIZE})"
        )
        for source in TITLE_SETS["all_three"]
    }

    def estimate_set_size(name: str, sources: tuple[str, ...]) -> Column:
        intersection = reduce(theta_intersection, map(col, sources))
        estimate = least(*map(theta_sketch_estimate, [intersection, *sources]))
        return struct(
            *alias_columns(title_set=lit(name), titles=F.round(estimate).cast("bigint"))
        )

    sizes = array(
        *[estimate_set_size(name, sources) for name, sources in TITLE_SETS.items()]
    )
    return bucket_sketches.agg(*alias_columns(**source_sketches)).select(inline(sizes))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source column's cardinality to distinguish keys from categorical columns."""
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    column_stats = (
        unpivot_text_columns(Model.read(spark, data_dir).table, TEXT_COLUMNS)
        .where("value != ''")
        .withColumn("lane", _merge_bucket())
        .groupBy(*COLUMN_KEY, "lane")
        .agg(
            *alias_columns(
                present=count("*"), sketch=hll_sketch_agg(xxhash64("value"), HLL_SIZE)
            )
        )
        .groupBy(*COLUMN_KEY)
        .agg(*alias_columns(present=F.sum("present"), estimate=estimate))
    )
    return join_column_names(column_stats, TEXT_COLUMNS).select(
        "source_name",
        "column_name",
        *alias_columns(
            present=coalesce_zero("present"),
            distinct_values=coalesce_zero(least("estimate", "present")),
        ),
    )


def approx_hours_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of monthly hours watched per title, grouped by year."""
    percentiles = percentile_approx(
        "hours_watched", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = {
        name: percentiles[index] for index, name in enumerate(QUANTILES)
    }
    entries = Model.read(spark, data_dir).chart_entries
    return entries.groupBy("year").agg(
        *alias_columns(entries=count("*"), **quantile_columns)
    )


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the developers, publishers and tags that appear in at least 0.5% of all games.

    The counts are exact. Building the games DataFrame costs more than counting the names, and a
    sketch's error would grow with the length of the lists rather than with the number of games.
    """
    list_columns = [
        column for column, entry in NAME_LISTS.items() if entry.kind in FREQUENT_KINDS
    ]
    games = materialize(
        Model.read(spark, data_dir).games.select("app_id", *list_columns), "name-lists"
    )
    grouped_names = explode_name_keys(games, FREQUENT_KINDS).groupBy("kind", "name_key")
    total_games = games.select(count("*")).scalar()
    counts = grouped_names.agg(count("*").alias("games"))
    return counts.where(col("games") * INVERSE_MIN_SUPPORT >= total_games)


def _merge_bucket() -> Column:
    return spark_partition_id() % MERGE_BUCKETS
