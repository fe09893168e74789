"""Platform name standardisation and per-title deduplication of critic reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct

from titlemart.functions.base import alias_columns
from titlemart.functions.text import is_blank, name_key, trimmed
from titlemart.model import Model
from titlemart.operators.dedup import deduplicate_keep_first
from titlemart.operators.joins import lookup_join
from titlemart.sources.tables import read_table

PREFERRED_PLATFORM = "pc"


def review_platform_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise review platform names using the alias table, keeping unmapped names."""
    aliases = (
        read_table(spark, data_dir, "platform_aliases")
        .where(~is_blank("spelling") & ~is_blank("platform_name"))
        .select(
            "line_no",
            *alias_columns(key=name_key("spelling"), standard=trimmed("platform_name")),
        )
    )
    platform_lookup = deduplicate_keep_first(aliases, ["key"], ["line_no"]).drop(
        "line_no"
    )
    reviews = read_table(spark, data_dir, "critic_reviews").withColumn(
        "key", name_key("platform")
    )
    return lookup_join(reviews, platform_lookup, "key", "left").select(
        "line_no",
        *alias_columns(
            raw_platform="platform",
            platform=coalesce("standard", trimmed("platform")),
            mapped=col("standard").isNotNull(),
        ),
    )


def best_review_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one review per title, preferring the PC review and then the highest score."""
    sort_key = expr(
        f"struct(platform_key != '{PREFERRED_PLATFORM}', meta_score is null, -meta_score, line_no)"
    )
    aggregations = alias_columns(
        chosen=min_by(struct("platform", "meta_score", "user_review"), sort_key),
        max_meta_score=F.max("meta_score"),
        platforms=count("*"),
    )
    titles = (
        Model.read(spark, data_dir)
        .review_entries.groupBy("title_key")
        .agg(*aggregations)
    )
    return titles.select("title_key", "chosen.*", "max_meta_score", "platforms")
