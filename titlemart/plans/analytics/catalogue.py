"""Summaries of the catalogue and its reviews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    lit,
    size,
    when,
    year,
)

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.functions.numbers import as_double, safe_divide
from titlemart.functions.text import list_keys
from titlemart.model import Model
from titlemart.model.games import player_votes
from titlemart.model.viewing import sum_hours_per_title
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import exact_median
from titlemart.operators.spreading import explode_pairs
from titlemart.storage.scratch import materialize

# Sentinel labels for the release cube. Name keys are lowercase, so no genre can collide with them.
NO_VALUE, ANY_VALUE = "NONE", "ALL"


def publisher_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each publisher's games, developers, prices, player votes and hours watched."""
    model = Model.read(spark, data_dir)
    game_columns = alias_columns(
        publisher=list_keys("publishers"),
        developer=list_keys("developers"),
        positive=as_double("store_positive_reviews"),
        votes=player_votes(),
    )
    games = materialize(
        model.games.select("title_key", "release_date", "price_usd", *game_columns),
        "games",
    )
    publisher_games = games.drop("developer").withColumn(
        "publisher", explode("publisher")
    )
    game_stats = publisher_games.groupBy("publisher").agg(
        *alias_columns(
            games=count("*"),
            first_release=F.min("release_date"),
            last_release=F.max("release_date"),
            approval=safe_divide(F.sum("positive"), F.sum("votes")),
        )
    )
    developer_counts = (
        explode_pairs(games.select("publisher", "developer"), "publisher", "developer")
        .groupBy("publisher")
        .agg(count_distinct("developer").alias("developers"))
    )
    titles = publisher_games.select("publisher", "title_key").distinct()
    viewing_stats = (
        lookup_join(titles, sum_hours_per_title(model.chart_entries), "title_key")
        .groupBy("publisher")
        .agg(
            *alias_columns(
                charted_titles=count("*"), hours_watched=F.sum("hours_watched")
            )
        )
    )
    median_prices = exact_median(publisher_games, ["publisher"], "price_usd")

    summaries = [game_stats, developer_counts, median_prices, viewing_stats]
    return reduce(
        lambda left, right: left.join(right, "publisher", "left"), summaries
    ).select(
        "publisher",
        "games",
        coalesce_zero("developers").alias("developers"),
        "first_release",
        "last_release",
        col("median").alias("median_price"),
        "approval",
        *alias_columns(
            charted_titles=coalesce_zero("charted_titles"),
            hours_watched=coalesce_zero("hours_watched"),
        ),
    )


def critic_user_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare critic and player scores by platform and release year."""
    scores = Model.read(spark, data_dir).review_entries.selectExpr(
        "platform_key as platform",
        "year(review_release_date) as release_year",
        "meta_score as critics",
        "int(user_review * 10) as players",
    )
    score_gap = col("critics") - col("players")
    aggregations = alias_columns(
        entries=count("*"),
        mean_critic=avg("critics"),
        mean_player=avg("players"),
        mean_gap=avg(F.abs(score_gap)),
        critics_higher=count_if(score_gap > 0),
        players_higher=count_if(score_gap < 0),
    )
    return scores.dropna().groupBy("platform", "release_year").agg(*aggregations)


def release_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games and prices by release year, genre and operating system, with all subtotals.

    A plain cube over exploded arrays would count a game once per genre in every subtotal. Instead,
    ``ALL`` is appended to each dimension array, so a game is counted once per cell.
    """
    dimensions = {
        "release_year": array_compact(array(year("release_date").cast("string"))),
        "genre": list_keys("genres"),
        "platform_name": col("platforms"),
    }
    cells = Model.read(spark, data_dir).games.withColumns(
        {name: _with_any_value_label(values) for name, values in dimensions.items()}
    )
    for name in dimensions:
        cells = cells.withColumn(name, explode_outer(name))
    aggregations = alias_columns(
        games=count("*"),
        free_games=count_if(col("price_usd") == 0),
        mean_price=safe_divide(F.sum("price_usd"), count("*")),
        positive_reviews=F.sum("store_positive_reviews"),
    )
    return cells.groupBy(*dimensions).agg(*aggregations)


def _with_any_value_label(values: Column) -> Column:
    values_or_default = when(size(values) > 0, values).otherwise(lit([NO_VALUE]))
    return concat(values_or_default, lit([ANY_VALUE]))
