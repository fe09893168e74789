"""Game series detection: re-releases, demos, editions and sequels by the same developer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from titlemart.functions.base import alias_columns
from titlemart.functions.text import list_keys
from titlemart.model import Model
from titlemart.model.games import filter_titled_games
from titlemart.operators.fuzzy import match_by_prefix
from titlemart.operators.graph import aggregate_by_component
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize


def game_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group games that share a developer and whose titles match exactly or by prefix."""
    games = materialize(
        Model.read(spark, data_dir).games.select(
            "app_id",
            "title_key",
            "release_date",
            list_keys("developers").alias("developers"),
        ),
        "games",
    )
    aggregations = alias_columns(
        series_id=F.min("node"),
        series_size=count("*"),
        first_release=F.min("release_date"),
    )
    nodes = games.selectExpr("app_id as node", "release_date")
    return aggregate_by_component(
        nodes, _build_series_edges(games), aggregations
    ).selectExpr("node as app_id", "series_id", "series_size", "first_release")


def _build_series_edges(games: DataFrame) -> DataFrame:
    """Build edges that connect each series without generating all pairs per title or developer.

    The game with the lowest ``app_id`` represents each (developer, title) group. Every game links
    to its representatives, and each representative links to those of the same developer whose
    title is a prefix of its own.
    """
    games = filter_titled_games(games).withColumnRenamed("title_key", "key")
    title_ids = games.groupBy("key").agg(F.min("app_id").alias("title"))
    prefix_matches = match_by_prefix(title_ids, title_ids.toDF("stem", "stem_title"))

    group_keys = ["developer", "title"]
    game_developers = lookup_join(games, title_ids, "key").withColumn(
        "developer", explode("developers")
    )
    representatives = materialize(
        game_developers.groupBy(*group_keys).agg(F.min("app_id").alias("a")), "works"
    )
    base_games = representatives.toDF("developer", "stem_title", "b")

    same_title_edges = (
        lookup_join(game_developers, representatives, group_keys)
        .selectExpr("a", "app_id as b")
        .where("a != b")
    )
    prefix_edges = lookup_join(
        lookup_join(representatives, prefix_matches, "title"),
        base_games,
        ["developer", "stem_title"],
    )
    return prefix_edges.select("a", "b").unionByName(same_title_edges)
