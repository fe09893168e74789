"""Models trained on game store data."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    least,
    lit,
    log1p,
    size,
    tanh,
    year,
)

from titlemart.functions.base import built_once, coalesce_zero
from titlemart.functions.numbers import as_double
from titlemart.functions.text import split_list
from titlemart.model import Model
from titlemart.model.games import owners_mid, player_votes, filter_titled_games
from titlemart.model.names import NAME_LISTS, build_tag_sets
from titlemart.model.reviews import aggregate_reviews_per_title
from titlemart.model.viewing import parse_chart_rows
from titlemart.operators.joins import lookup_join
from titlemart.plans.learning.fitting import (
    fit_ridge_regression,
    fit_logistic_regression,
    with_holdout,
)
from titlemart.plans.learning.sparse import Vocabulary
from titlemart.storage.scratch import materialize

# Fallback prediction when there are no scored games to train on.
DEFAULT_SCORE = 70.0

NUM_SEGMENTS = 12
SETS_PER_TASK = 20_000


def critic_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each game's critic score from its store data using ridge regression."""
    model = Model.read(spark, data_dir)
    scores = aggregate_reviews_per_title(model.review_entries).select(
        "title_key", "meta_score"
    )
    games = materialize(
        lookup_join(_extract_game_features(model.games), scores, "title_key", "left"),
        "games",
    )
    games = with_holdout(games, col("title_key"), col("meta_score").isNotNull())

    train_df = games.where("meta_score is not null and not held_out")
    prediction = fit_ridge_regression(
        train_df.withColumnRenamed("meta_score", "label"), DEFAULT_SCORE
    )
    clipped_score = least(greatest(prediction, lit(0.0)), lit(100.0))
    return games.select(
        "app_id", "meta_score", "held_out", clipped_score.alias("predicted_score")
    )


def chart_entry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which games reach the viewing chart using logistic regression on store data."""
    model = Model.read(spark, data_dir)
    labels = parse_chart_rows(model.table("monthly_stats")).selectExpr(
        "title_key", "1 as label"
    )
    games = lookup_join(
        _extract_game_features(filter_titled_games(model.games)),
        labels.distinct(),
        "title_key",
        "left",
    )
    games = with_holdout(
        materialize(games.fillna(0), "games"), col("title_key"), lit(True)
    )

    scored = games.withColumn(
        "probability", fit_logistic_regression(games.where("not held_out"), 0.01)
    )
    return scored.selectExpr(
        "app_id", "label = 1 as charted", "held_out", "probability"
    )


def game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tagged games into twelve segments using k-means on L2-normalised tag vectors."""
    games = materialize(
        build_tag_sets(Model.read(spark, data_dir).games), "tagged-games"
    )
    tag_sets = materialize(games.groupBy("tags").count(), "tag-sets")
    num_tag_sets = tag_sets.count()
    if not num_tag_sets:
        return games.selectExpr("app_id", "size(tags) as tag_count", "0 as segment")
    multi_hot = Vocabulary(tag_sets, "tags").with_vector(tag_sets, "present")
    normalized = Normalizer(inputCol="present", outputCol="features").transform(
        multi_hot
    )
    vectors = materialize(normalized.drop("present"), "tag-vectors")
    # Seeded initialisation depends on partitioning and row order, so derive both from the data.
    num_partitions = 1 + num_tag_sets // SETS_PER_TASK
    train_df = vectors.repartition(num_partitions, "tags").sortWithinPartitions("tags")
    kmeans = KMeans(
        k=NUM_SEGMENTS, seed=1, tol=1e-2, weightCol="count", predictionCol="segment"
    )
    segments = kmeans.fit(train_df).transform(vectors).select("tags", "segment")
    return lookup_join(games, segments, "tags").selectExpr(
        "app_id", "size(tags) tag_count", "segment"
    )


def _extract_game_features(games: DataFrame) -> DataFrame:
    return games.select("app_id", "title_key", _store_features().alias("features"))


@built_once
def _store_features() -> Column:
    """Build popularity, rating, price and content features, excluding the store's critic score."""
    log_scaled_columns = [
        owners_mid(),
        "store_positive_reviews",
        "store_negative_reviews",
        "recommendations",
        "peak_ccu",
        "avg_playtime_forever_min",
        "median_playtime_forever_min",
        "achievements",
        "dlc_count",
        F.abs("price_usd"),
        size("platforms"),
        *[
            size(split_list(column, spec.padding))
            for column, spec in NAME_LISTS.items()
        ],
    ]
    # Approval relative to the typical 75%, smoothed towards zero for games with few votes.
    excess_positive_votes = as_double("store_positive_reviews") - player_votes() * 0.75
    features = [
        *map(log1p, log_scaled_columns),
        excess_positive_votes / (player_votes() + 10),
        col("price_usd") == 0,
        col("release_date").isNull(),
        tanh((year("release_date") - 2018) / 10),
    ]
    return array(*[coalesce_zero(as_double(feature)) for feature in features])
