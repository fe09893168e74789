"""Parse listings from crawl files, each of which is a single JSON object keyed by game id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct, transform

from titlemart.functions.base import built_once, alias_columns, with_column_no_pushdown
from titlemart.functions.json_values import (
    is_object,
    last_per_key,
    names_or_elements,
    parse_object,
    extract_fields,
    scalar_text,
    text_array,
)
from titlemart.functions.numbers import as_integer
from titlemart.operators.dedup import last_wins

# The declared fields of a listing, grouped by data type.
TEXT_FIELDS = (
    "name",
    "release_date",
    "estimated_owners",
    "about_the_game",
    "header_image",
)
FLAG_FIELDS = ("windows", "mac", "linux")
INTEGER_FIELDS = (
    "discount",
    "required_age",
    "dlc_count",
    "peak_ccu",
    "critic_score",
    "user_score",
    "positive",
    "negative",
    "achievements",
    "recommendations",
    "average_playtime_forever",
    "median_playtime_forever",
)
ARRAY_FIELDS = (
    "developers",
    "publishers",
    "genres",
    "categories",
    "tags",
    "supported_languages",
    "full_audio_languages",
)
LISTING_FIELDS = (*TEXT_FIELDS, *FLAG_FIELDS, "price", *INTEGER_FIELDS, *ARRAY_FIELDS)

# A game's latest listing is the one that sorts last by these columns.
CRAWL_ORDER = ("fetched_at", "dump_id")


def unreadable_dumps(dumps: DataFrame) -> DataFrame:
    """The dumps whose body is null, cut off or not a JSON object."""
    return dumps.where(~is_object("body"))


@built_once
def each_listing() -> Column:
    """Explode ``body`` into one row per listing, with ``app_id`` and the ``listing`` token."""
    entries = transform(
        parse_object("body"),
        lambda entry: struct(
            *alias_columns(key=as_integer(entry["key"]), value=entry["value"])
        ),
    )
    valid_entries = F.filter(
        entries, lambda entry: entry["key"].isNotNull() & entry["value"].startswith("{")
    )
    return inline(last_per_key(valid_entries)).alias("app_id", "listing")


def explode_raw_listings(dumps: DataFrame) -> DataFrame:
    """Return ``dump_id``, ``fetched_at``, ``app_id`` and the ``listing`` token per dump and game.

    Entries with a non-integer key or a non-object value are skipped. If a body has duplicate ids,
    the last listing is kept. Both steps run within the dump's row, before it is exploded.
    """
    return dumps.select("dump_id", "fetched_at", each_listing())


def parse_listings(
    dumps: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Parse ``fields`` from every listing: scalars as strings, lists as string arrays."""
    return _unpack_tokens(_with_field_tokens(dumps, fields), fields)


def get_latest_tokens(dumps: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return each game's latest listing with a ``tokens`` struct, shuffling only those fields."""
    return last_wins(_with_field_tokens(dumps, fields), ["app_id"], CRAWL_ORDER)


def get_latest_listings(
    dumps: DataFrame, fields: Sequence[str] = LISTING_FIELDS
) -> DataFrame:
    """Return each game's latest listing, with the same schema as ``parse_listings``."""
    return _unpack_tokens(get_latest_tokens(dumps, fields), fields)


def _with_field_tokens(dumps: DataFrame, fields: Sequence[str]) -> DataFrame:
    tokens = extract_fields(col("listing"), fields)
    return with_column_no_pushdown(explode_raw_listings(dumps), "tokens", tokens).drop(
        "listing"
    )


def _unpack_tokens(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    return df.select("app_id", "dump_id", "fetched_at", *map(_parse_field, fields))


@built_once
def _parse_field(name: str) -> Column:
    if name == "tags":
        return names_or_elements("tokens.tags").alias(name)
    return (text_array if name in ARRAY_FIELDS else scalar_text)(
        f"tokens.{name}"
    ).alias(name)
