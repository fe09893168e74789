"""Reports of unmatched and ambiguous titles, and fuzzy matching for unmatched titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from titlemart.functions.base import labels_where, alias_columns, coalesce_zero
from titlemart.functions.text import title_key
from titlemart.model import Model
from titlemart.model.games import count_games_per_title, filter_titled_games
from titlemart.model.reviews import aggregate_reviews_per_title
from titlemart.model.titles import (
    LINKED_SOURCES,
    union_source_title_keys,
    union_source_titles,
)
from titlemart.model.viewing import sum_hours_per_title
from titlemart.operators.dedup import last_wins
from titlemart.operators.fuzzy import match_within_one_edit, match_by_prefix
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse

UNMATCHED_TITLES = TableSpec(
    "unmatched_titles",
    "Chart and review titles that no game has.",
    "source_name string, title_key string, row_count bigint, spellings bigint, example string",
)


def unmatched_titles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the chart and review titles that match no game, including those with an empty key."""
    model = Model.read(spark, data_dir)
    aggregations = alias_columns(
        row_count=F.sum("rows"),
        spellings=count("title"),
        example=min_by("title", "line_no"),
    )
    title_stats = (
        union_source_titles(model, LINKED_SOURCES)
        .groupBy("source_name", "title")
        .agg(*alias_columns(rows=count("*"), line_no=F.min("line_no")))
        .groupBy("source_name", title_key("title").alias("title_key"))
        .agg(*aggregations)
    )
    joined = title_stats.join(count_games_per_title(model.games), "title_key", "left")
    return Warehouse(spark, output_dir)[UNMATCHED_TITLES].replace(
        joined.where("games is null")
    )


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles shared by multiple games and the hours overcounted due to join fan-out."""
    model = Model.read(spark, data_dir)
    shared_titles = count_games_per_title(model.games).where("games > 1")
    return (
        shared_titles.join(
            sum_hours_per_title(model.chart_entries), "title_key", "left"
        )
        .join(aggregate_reviews_per_title(model.review_entries), "title_key", "left")
        .select(
            *shared_titles.columns,
            *alias_columns(
                chart_entries=coalesce_zero("months"),
                review_entries=coalesce_zero("review_entries"),
                extra_hours=coalesce_zero("hours_watched") * (col("games") - 1),
            ),
        )
    )


def misspelt_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate games whose title is within one edit of an unmatched title."""
    model = Model.read(spark, data_dir)
    unmatched_keys, store_keys = _unmatched_and_store_keys(model)
    fuzzy_matches = match_within_one_edit(
        unmatched_keys, store_keys.withColumnRenamed("key", "target")
    )
    games = filter_titled_games(model.games).selectExpr("app_id", "title_key as target")
    return lookup_join(games, fuzzy_matches, "target").selectExpr(
        "explode(sources) as source_name",
        "key as title_key",
        "app_id",
        "target as store_key",
    )


def subtitle_title_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched titles with a subtitle or edition suffix to store titles by longest prefix.

    Single-word store titles are excluded because they are too weak evidence of a match.
    """
    unmatched_keys, store_keys = _unmatched_and_store_keys(Model.read(spark, data_dir))
    prefixes = store_keys.where(col("key").contains(" ")).withColumnRenamed(
        "key", "stem"
    )
    longest_matches = last_wins(
        match_by_prefix(unmatched_keys, prefixes), ["key"], ["stem"]
    )
    return longest_matches.selectExpr(
        "explode(sources) as source_name",
        "key as title_key",
        "stem as store_key",
        "substring(key, length(stem) + 2) as suffix",
        "games",
        "first_app_id as app_id",
    )


def _unmatched_and_store_keys(model: Model) -> tuple[DataFrame, DataFrame]:
    """Return the distinct unmatched title keys with their ``sources``, and the store title keys."""
    sources = labels_where(
        {name: F.max(col("source_name") == name) for name in LINKED_SOURCES}
    )
    source_keys = (
        union_source_title_keys(model, LINKED_SOURCES)
        .groupBy("title_key")
        .agg(sources.alias("sources"))
    )
    joined = source_keys.join(count_games_per_title(model.games), "title_key", "full")
    keys = materialize(joined.withColumnRenamed("title_key", "key"), "title-keys")
    return (
        keys.where("games is null").select("key", "sources"),
        keys.where("games is not null").select("key", "games", "first_app_id"),
    )
