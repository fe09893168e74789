"""Shares of site-wide hours watched by game and genre."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, explode, greatest, least, lit

from titlemart.functions.base import alias_columns
from titlemart.functions.numbers import as_double, safe_divide
from titlemart.functions.text import list_keys
from titlemart.model import Model
from titlemart.model.games import filter_titled_games
from titlemart.model.viewing import PERIOD, build_viewing_facts, with_site_hours
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import (
    centred_rank,
    count_rows_above,
    top_n_per_group,
    rank_distinct_values,
)

TOP_GAMES = 10


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's monthly share of site-wide hours watched."""
    model = Model.read(spark, data_dir)
    hours_columns = ("hours_watched", "total_hours_watched")
    return build_viewing_facts(model.games, model.chart_entries, model.totals).select(
        "app_id", *PERIOD, *hours_columns, safe_divide(*hours_columns).alias("share")
    )


def genre_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each genre's monthly hours and site-wide share, counting a title once per genre."""
    model = Model.read(spark, data_dir)
    genre = explode(list_keys("genres")).alias("genre")
    title_genres = (
        filter_titled_games(model.games).select("title_key", genre).distinct()
    )
    aggregations = alias_columns(
        titles=count("*"),
        hours_watched=F.sum("hours_watched"),
        hours_streamed=F.sum("hours_streamed"),
    )
    entries = model.chart_entries.join(title_genres, "title_key")
    monthly_metrics = entries.groupBy("genre", *PERIOD).agg(*aggregations)
    share = safe_divide("hours_watched", "total_hours_watched").alias("share")
    return with_site_hours(monthly_metrics, model.totals, "left").select(
        *monthly_metrics.columns, share
    )


def genre_yearly_top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most watched games of each genre in each year."""
    model = Model.read(spark, data_dir)
    yearly_hours = (
        with_site_hours(model.chart_entries, model.totals)
        .groupBy("title_key", "year")
        .agg(*alias_columns(hours_watched=F.sum("hours_watched"), months=count("*")))
    )
    games = filter_titled_games(model.games).select(
        "app_id", "name", "title_key", explode(list_keys("genres")).alias("genre")
    )
    order = [desc("hours_watched"), asc("app_id")]
    top_games = top_n_per_group(
        lookup_join(games, yearly_hours, "title_key"),
        ["genre", "year"],
        order,
        TOP_GAMES,
    )
    return top_games.select(
        "genre", "year", "position", "app_id", "name", "hours_watched", "months"
    )


def attention_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the chart's monthly coverage of site-wide hours and their concentration across titles.

    ``hhi`` is the Herfindahl-Hirschman index and ``gini`` the Gini coefficient of the hours.
    """
    model = Model.read(spark, data_dir)
    hours = as_double("hours_watched")
    ties = col("ties")
    ties_in_top = least(ties, greatest(TOP_GAMES - count_rows_above(), lit(0)))
    title_count = F.sum(ties)
    total_hours = F.sum(ties * col("hours_watched"))
    aggregations = alias_columns(
        titles=title_count,
        hours_watched=total_hours,
        top10_share=safe_divide(F.sum(ties_in_top * hours), total_hours),
        hhi=safe_divide(F.sum(ties * hours * hours), F.pow(total_hours, 2)),
        gini=safe_divide(
            F.sum(ties * hours * centred_rank()), as_double(title_count) * total_hours
        ),
    )
    ranked = rank_distinct_values(model.chart_entries, PERIOD, "hours_watched")
    monthly_metrics = ranked.groupBy(*PERIOD).agg(*aggregations)
    coverage = safe_divide("hours_watched", "total_hours_watched").alias("coverage")
    return with_site_hours(monthly_metrics, model.totals, "left").select(
        *monthly_metrics.columns, coverage
    )
