"""Parity check between the mart and document models, which load different store exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, sort_array, struct, when

from titlemart.functions.base import labels_where
from titlemart.functions.dates import as_date
from titlemart.functions.numbers import as_count, as_decimal
from titlemart.functions.text import array_keys, list_keys, title_key
from titlemart.model import Model
from titlemart.sources.crawls import get_latest_listings


def mart_document_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List app IDs that are missing from one model or whose game and listing fields differ."""
    model = Model.read(spark, data_dir)
    # Maps each compared field to its (game expression, listing expression).
    fields = {
        "discount": (col("discount_pct"), as_count("discount", 0)),
        "genres": (sort_array(list_keys("genres")), sort_array(array_keys("genres"))),
        "name": (col("title_key"), title_key("name")),
        "price": (col("price_usd"), as_decimal("price", 8, 2, 0)),
        "release_date": (col("release_date"), as_date("release_date")),
        "tags": (sort_array(list_keys("tags")), sort_array(array_keys("tags"))),
    }
    game = struct(*[value.alias(name) for name, (value, _) in fields.items()])
    listing = struct(*[value.alias(name) for name, (_, value) in fields.items()])
    listings = get_latest_listings(model.table("catalogue_json"), list(fields))
    joined = model.games.select("app_id", game.alias("game")).join(
        listings.select("app_id", listing.alias("listing")), "app_id", "full"
    )

    status = (
        when(col("listing").isNull(), "only_mart")
        .when(col("game").isNull(), "only_documents")
        .otherwise("different")
    )
    differences = labels_where(
        {
            name: expr(f"status = 'different' and not game.{name} <=> listing.{name}")
            for name in sorted(fields)
        }
    )
    compared = joined.withColumn("status", status).select(
        "app_id", "status", differences.alias("differences")
    )
    return compared.where("status != 'different' or size(differences) > 0")
