"""Loosely typed staging rows for the document model.

Unlike the relational model, these keep duplicates, negative values and invalid months so that the
collections' validation rules can report them. Columns outside the source schema pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from titlemart.functions.dates import as_date
from titlemart.functions.numbers import as_integer, as_number
from titlemart.functions.text import is_blank, is_set, null_if_empty, title_key, trimmed
from titlemart.model.viewing import CHART_COUNTS, PERIOD, TOTAL_COUNTS
from titlemart.sources.crawls import (
    ARRAY_FIELDS,
    FLAG_FIELDS,
    INTEGER_FIELDS,
    TEXT_FIELDS,
)
from titlemart.sources.tables import columns_ddl

LISTING_COLUMNS = f"""
    dump_id bigint, app_id bigint, fetched_at timestamp_ntz, name_normalized string,
    {columns_ddl(TEXT_FIELDS, "string")}, {columns_ddl(FLAG_FIELDS, "boolean")}, price double,
    {columns_ddl(INTEGER_FIELDS, "bigint")}, {columns_ddl(ARRAY_FIELDS, "array<string>")}
"""
CHART_COLUMNS = f"""
    line_no bigint, game string, name_normalized string,
    {columns_ddl((*PERIOD, *CHART_COUNTS), "bigint")}, avg_viewer_ratio double
"""
TOTALS_COLUMNS = f"""
    id struct<year: bigint, month: bigint>, line_no bigint, {columns_ddl(TOTAL_COUNTS, "bigint")},
    viewer_ratio double
"""
REVIEW_COLUMNS = """
    line_no bigint, name string, name_normalized string, platform string, release_date date,
    summary string, meta_score bigint, user_review double
"""


def typed_listings(listings: DataFrame) -> DataFrame:
    """Add a title key to the listings and cast any numeric and boolean fields present."""
    parsers = {
        "price": as_number,
        **dict.fromkeys(INTEGER_FIELDS, as_integer),
        **dict.fromkeys(FLAG_FIELDS, is_set),
    }
    typed_columns = {
        name: parsers[name](name) for name in listings.columns if name in parsers
    }
    return listings.withColumns({**typed_columns, "name_normalized": title_key("name")})


def typed_chart_rows(monthly_stats: DataFrame) -> DataFrame:
    """Cast chart rows, dropping blank titles. Missing integers are null; a missing ratio is 0."""
    return monthly_stats.where(~is_blank("game")).withColumns(
        {
            "game": trimmed("game"),
            "name_normalized": title_key("game"),
            **{name: as_integer(name) for name in (*PERIOD, *CHART_COUNTS)},
            "avg_viewer_ratio": as_number("avg_viewer_ratio", 0),
        }
    )


def typed_totals_rows(monthly_totals: DataFrame) -> DataFrame:
    """Cast totals rows, keeping those with an integer year and month.

    The year and month form ``id``. Missing metrics default to 0.
    """
    typed_df = monthly_totals.withColumns(
        {
            **{name: as_integer(name) for name in PERIOD},
            **{
                name: as_integer(source_column, 0)
                for name, source_column in TOTAL_COUNTS.items()
            },
            "viewer_ratio": as_number("viewer_ratio", 0),
        }
    )
    return typed_df.where("year is not null and month is not null").selectExpr(
        "struct(year, month) as id", "line_no", *TOTAL_COUNTS, "viewer_ratio"
    )


def typed_review_rows(critic_reviews: DataFrame) -> DataFrame:
    """Cast review rows, dropping blank titles. Non-numeric scores such as ``tbd`` become null."""
    return critic_reviews.where(~is_blank("name")).withColumns(
        {
            "name": trimmed("name"),
            "name_normalized": title_key("name"),
            "platform": trimmed("platform"),
            "release_date": as_date("release_date"),
            "summary": null_if_empty(trimmed("summary")),
            "meta_score": as_integer("meta_score"),
            "user_review": as_number("user_review"),
        }
    )
