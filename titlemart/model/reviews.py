"""Review entries: one critic review per title and platform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from titlemart.functions.base import built_once, alias_columns
from titlemart.functions.dates import as_date
from titlemart.functions.numbers import as_count, as_decimal, as_number
from titlemart.functions.text import (
    has_title_key,
    name_key,
    null_if_empty,
    title_key,
    trimmed,
)
from titlemart.operators.constraints import Policy, Rules, enforce_rules
from titlemart.operators.dedup import deduplicate_keep_first


@built_once
def score_rules() -> Rules:
    """Return the validation rules for review rows. The user score is checked before rounding."""
    return {
        "meta_score_range": as_count("meta_score") <= 100,
        "user_review_range": as_number("user_review").between(0, 10),
    }


def review_entries(reviews_df: DataFrame) -> DataFrame:
    """Return the first row with valid scores per non-empty title key and ``platform_key``."""
    valid_df = enforce_rules(
        reviews_df.where(has_title_key("name")), score_rules(), Policy.DROP
    )
    typed_df = valid_df.select("line_no", *_typed_columns())
    return deduplicate_keep_first(typed_df, ["title_key", "platform_key"], ["line_no"])


def aggregate_reviews_per_title(entries_df: DataFrame) -> DataFrame:
    """Return the ``review_entries`` count and maximum ``meta_score`` per title key."""
    agg_exprs = alias_columns(review_entries=count("*"), meta_score=F.max("meta_score"))
    return entries_df.groupBy("title_key").agg(*agg_exprs)


@built_once
def _typed_columns() -> list[Column]:
    return alias_columns(
        title_key=title_key("name"),
        platform_key=name_key("platform"),
        platform=trimmed("platform"),
        meta_score=as_count("meta_score").try_cast("int"),
        user_review=as_decimal("user_review", 3, 1),
        summary=null_if_empty("summary"),
        review_release_date=as_date("release_date"),
    )
