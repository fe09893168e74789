"""Games: validated and deduplicated rows of the store catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from titlemart.functions.base import built_once, labels_where, alias_columns
from titlemart.functions.dates import as_date
from titlemart.functions.numbers import (
    as_count,
    as_decimal,
    as_double,
    as_id,
    as_range,
    as_score,
    safe_divide,
)
from titlemart.functions.text import is_set, null_if_empty, title_key
from titlemart.model.names import NAME_LISTS
from titlemart.operators.constraints import Policy, Rules, enforce_rules
from titlemart.operators.dedup import deduplicate_keep_first

# Maps each operating system to its flag column in the catalogue.
PLATFORM_FLAGS = {"Windows": "windows", "Mac": "mac", "Linux": "linux"}


@built_once
def admission_rules() -> Rules:
    """Return the validation rules for catalogue rows."""
    owners = as_range("estimated_owners")
    return {
        "bad_id": as_id("app_id").isNotNull(),
        "discount_range": as_count("discount") <= 100,
        "owners_order": owners["min"] <= owners["max"],
    }


def games(catalogue_df: DataFrame) -> DataFrame:
    """Return the first valid catalogue row for each ``app_id``, with typed columns.

    Missing prices and counts default to 0; missing dates, owners and scores are null. Name lists
    remain strings, which are the cheapest representation to shuffle.
    """
    valid_df = enforce_rules(catalogue_df, admission_rules(), Policy.DROP)
    return deduplicate_keep_first(
        valid_df.select(*_typed_columns()), ["app_id"], ["line_no"]
    )


def filter_titled_games(games_df: DataFrame) -> DataFrame:
    """Keep games with a non-empty title key, which is the join key to other sources."""
    # Spark would propagate a comparison with '' across a join and compute that side's keys twice.
    return games_df.withColumn("title_key", null_if_empty("title_key")).where(
        "title_key is not null"
    )


def count_games_per_title(games_df: DataFrame) -> DataFrame:
    """Return the ``games`` count, ``first_app_id`` and ``last_app_id`` per non-empty title key."""
    agg_exprs = alias_columns(
        games=count("*"), first_app_id=F.min("app_id"), last_app_id=F.max("app_id")
    )
    return filter_titled_games(games_df).groupBy("title_key").agg(*agg_exprs)


@built_once
def owners_mid() -> Column:
    """Return the midpoint of a game's estimated owners range."""
    return (as_double("owners_min") + as_double("owners_max")) / 2


@built_once
def player_votes() -> Column:
    """Return the sum of a game's positive and negative votes."""
    return as_double("store_positive_reviews") + as_double("store_negative_reviews")


def approval_ratio() -> Column:
    """Return the fraction of a game's votes that are positive, or null if it has no votes."""
    return safe_divide("store_positive_reviews", player_votes())


@built_once
def _typed_columns() -> tuple[Column | str, ...]:
    owners = as_range("estimated_owners")
    typed_cols = alias_columns(
        app_id=as_id("app_id"),
        name=coalesce("name", lit("")),
        title_key=title_key("name"),
        release_date=as_date("release_date"),
        required_age=as_count("required_age", 0),
        price_usd=as_decimal("price", 8, 2, 0),
        discount_pct=as_count("discount", 0).try_cast("int"),
        dlc_count=as_count("dlc_count", 0),
        about=null_if_empty("about_the_game"),
        header_image_url=null_if_empty("header_image"),
        owners_min=owners["min"],
        owners_max=owners["max"],
        peak_ccu=as_count("peak_ccu", 0),
        store_meta_score=as_score("critic_score"),
        store_user_score=as_score("user_score"),
        store_positive_reviews=as_count("positive", 0),
        store_negative_reviews=as_count("negative", 0),
        achievements=as_count("achievements", 0),
        recommendations=as_count("recommendations", 0),
        avg_playtime_forever_min=as_count("avg_playtime_forever", 0),
        median_playtime_forever_min=as_count("median_playtime_forever", 0),
        platforms=labels_where(
            {name: is_set(flag) for name, flag in PLATFORM_FLAGS.items()}
        ),
    )
    return ("line_no", *typed_cols, *NAME_LISTS)
