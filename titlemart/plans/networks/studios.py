"""Graph analysis of developers and publishers connected by shared games."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count

from titlemart.functions.base import alias_columns
from titlemart.functions.text import list_keys
from titlemart.model import Model
from titlemart.operators.graph import aggregate_by_component
from titlemart.operators.rosters import CooccurrenceGraph

DAMPING, ITERATIONS = 0.85, 20


def studio_web(games: DataFrame) -> CooccurrenceGraph:
    """Build a co-occurrence graph linking studios that developed or published the same game."""
    studios = list_keys(concat_ws(",", "developers", "publishers"))
    return CooccurrenceGraph(
        games.select(*alias_columns(roster="app_id", names=studios))
    )


def studio_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group studios into connected components, each labelled with its minimum studio name."""
    graph = studio_web(Model.read(spark, data_dir).games)
    aggregations = alias_columns(network=F.min("name"), network_size=count("*"))
    studios = aggregate_by_component(graph.nodes, graph.spanning_edges(), aggregations)
    return studios.join(graph.partner_counts(), "node", "left").selectExpr(
        "name as studio", "network", "network_size", "coalesce(partners, 0) as partners"
    )


def studio_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank studios by PageRank over shared games (20 iterations, damping factor 0.85)."""
    ranked = studio_web(Model.read(spark, data_dir).games).page_rank(
        DAMPING, ITERATIONS
    )
    return ranked.selectExpr("name as studio", "rosters as games", "score as influence")
