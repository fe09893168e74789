"""Jobs that load individual parts of the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemart.model import Model
from titlemart.model.names import (
    NAME_KINDS,
    NAME_LISTS,
    distinct_names,
    count_games_per_name,
)
from titlemart.operators.joins import lookup_join
from titlemart.operators.sets import labelled_union
from titlemart.plans.mart.build import Mart
from titlemart.session import run_concurrently
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import Warehouse


def open_mart(spark: SparkSession, data_dir: str, output_dir: str | None) -> Mart:
    """Return a mart that reads staged sources from ``data_dir`` and writes to ``output_dir``."""
    return Mart(Model.read(spark, data_dir), Warehouse(spark, output_dir))


def game_table_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and cast the staged catalogue, and load it into the model's central game table."""
    return open_mart(spark, data_dir, output_dir).load_games()


def name_dimensions_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the six name dimensions and count the spellings and games per name."""
    mart = open_mart(spark, data_dir, output_dir)
    join_keys = ["kind", "name_key"]
    games = materialize(mart.model.games.select("app_id", *NAME_LISTS), "name-lists")
    names = materialize(
        distinct_names(games).join(count_games_per_name(games), join_keys), "names"
    )
    name_stats = mart.load_names(names).join(names.drop("name"), join_keys)
    return name_stats.select(
        "kind", "name_key", "name_id", "name", "spellings", "games"
    )


def game_links_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode the five comma-separated lists into link tables between stored games and names."""
    mart = open_mart(spark, data_dir, output_dir)
    tables = mart.load_links([kind for kind in NAME_KINDS if kind != "language"])
    links = {kind: df.toDF("app_id", "name_id") for kind, df in tables.items()}
    joined = lookup_join(
        labelled_union("kind", links), mart.stored_names(links), ["kind", "name_id"]
    )
    return joined.select("app_id", "kind", "name_key", "name_id")


def game_languages_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the two bracketed language lists into one link table with a ``role`` column."""
    mart = open_mart(spark, data_dir, output_dir)
    links = mart.load_links(["language"])["language"]
    languages = mart.stored_names(["language"]).withColumnRenamed(
        "name_id", "language_id"
    )
    joined = lookup_join(links, languages, "language_id")
    return joined.selectExpr(
        "app_id", "role", "name_key as language_key", "language_id"
    )


def game_platforms_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot the three operating-system flags into link table rows."""
    mart = open_mart(spark, data_dir, output_dir)
    mart.load_platforms()
    return mart.load_game_platforms()


def monthly_totals_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast and load the site-wide monthly totals, which every fact row references."""
    return open_mart(spark, data_dir, output_dir).load_totals()


def monthly_facts_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table by joining chart entries to stored games (on title key) and totals."""
    mart = open_mart(spark, data_dir, output_dir)
    run_concurrently(spark, [mart.stored_games, mart.load_totals])
    return mart.load_facts()


def review_entries_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join critic reviews to games on title key and load one entry per game and platform."""
    return open_mart(spark, data_dir, output_dir).load_reviews()
