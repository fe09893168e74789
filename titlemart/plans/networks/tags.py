"""Tag co-occurrence and tag-based game similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from titlemart.functions.base import alias_columns
from titlemart.model import Model
from titlemart.model.names import build_tag_sets
from titlemart.operators.joins import lookup_join
from titlemart.operators.similarity import find_similar_sets
from titlemart.operators.spreading import explode_pairs, many_to_many_join
from titlemart.storage.scratch import materialize

# Minimum number of tags a game needs for a meaningful comparison.
MIN_TAGS = 10
MIN_SIMILARITY = 0.8


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of shared games and the lift for each pair of tags.

    Identical tag sets are processed once, weighted by game count. Every generated pair appears in
    the output, and map-side aggregation means a task shuffles each distinct pair only once.
    """
    tagged_games = build_tag_sets(Model.read(spark, data_dir).games)
    tag_sets = materialize(
        tagged_games.groupBy("tags").agg(count("*").alias("games")), "tag-sets"
    )
    game_count = F.sum("games").alias("games")
    tag_counts = (
        tag_sets.selectExpr("games", "explode(tags) as tag")
        .groupBy("tag")
        .agg(game_count)
    )
    tag_arrays = tag_sets.selectExpr("games", "tags as tag_a", "tags as tag_b")
    pairs = explode_pairs(tag_arrays, "tag_a", "tag_b").where("tag_a < tag_b")
    pairs = pairs.groupBy("tag_a", "tag_b").agg(game_count)
    for side in ("a", "b"):
        pairs = lookup_join(
            pairs, tag_counts.toDF(f"tag_{side}", f"games_{side}"), f"tag_{side}"
        )
    return pairs.withColumn(
        "all_games", tag_sets.select(game_count).scalar()
    ).selectExpr(
        "tag_a",
        "tag_b",
        "games",
        "games_a",
        "games_b",
        "double(games) * all_games / (double(games_a) * games_b) as lift",
    )


def similar_games_by_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of games whose tag sets have a similarity of at least 0.8.

    The search is exact and runs on distinct tag sets only. Games are joined back at the end,
    where the fan-out is proportional to the size of the output.
    """
    games = materialize(
        build_tag_sets(Model.read(spark, data_dir).games, MIN_TAGS), "tagged-games"
    )
    tag_sets = materialize(
        games.groupBy("tags").agg(
            *alias_columns(set_id=F.min("app_id"), games=count("*"))
        ),
        "tag-sets",
    )
    self_pairs = tag_sets.where("games > 1").selectExpr(
        "set_id as set_a", "set_id as set_b", "size(tags) as shared", "1d as similarity"
    )
    pairs = find_similar_sets(
        tag_sets.withColumnRenamed("tags", "elements"), MIN_SIMILARITY
    )
    pairs = pairs.unionByName(self_pairs)

    members = materialize(
        lookup_join(games, tag_sets, "tags").select("set_id", "app_id"), "members"
    )
    for side in ("a", "b"):
        pairs = many_to_many_join(
            members.toDF(f"set_{side}", side),
            materialize(pairs, "pairs"),
            f"set_{side}",
        )
    return pairs.where("set_a != set_b or a < b").selectExpr(
        "least(a, b) as app_id_a",
        "greatest(a, b) as app_id_b",
        "shared shared_tags",
        "similarity",
    )
