"""Queries on the nested arrays of game documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    avg,
    col,
    count,
    count_if,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.functions.dates import FIRST_YEAR, LAST_YEAR
from titlemart.functions.numbers import safe_divide
from titlemart.functions.text import array_keys, title_key
from titlemart.model import Model
from titlemart.model.titles import LINKED_SOURCES, union_source_title_keys
from titlemart.model.viewing import with_site_hours
from titlemart.operators.joins import lookup_join
from titlemart.plans.documents.collection import embed_elements, build_timeline_elements
from titlemart.plans.staging.typed_rows import typed_chart_rows
from titlemart.sources.crawls import ARRAY_FIELDS, get_latest_listings
from titlemart.sources.tables import read_table
from titlemart.storage.scratch import materialize

TARGET_LANGUAGES = ("Velmish", "Ostrani")
# Maps each embedded array to its source table.
ARRAY_SOURCES = {"reviews": "critic_reviews", "timeline": "monthly_stats"}


def compute_yearly_shares(documents: DataFrame, totals: DataFrame) -> DataFrame:
    """Explode the timelines and aggregate each game's share of site-wide hours by year.

    An entry counts as ``rated`` if it has non-negative hours and its month has a positive total.
    """
    entries = (
        documents.selectExpr("app_id", "inline(timeline)")
        .where(f"year between {FIRST_YEAR} and {LAST_YEAR} and month between 1 and 12")
        .selectExpr(
            "app_id", "int(year) as year", "int(month) as month", "hours_watched"
        )
    )
    share = when(
        col("hours_watched") >= 0, safe_divide("hours_watched", "total_hours_watched")
    )
    peak = F.max(
        when(
            share.isNotNull(),
            struct(*alias_columns(share=share, earliest=-col("month"))),
        )
    )
    return (
        with_site_hours(entries, totals, "left")
        .groupBy("app_id", "year")
        .agg(
            *alias_columns(
                entries=count("*"),
                rated=count(share),
                mean_share=avg(share),
                peak_share=peak["share"],
                peak_month=-peak["earliest"],
            )
        )
    )


def timeline_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each game's yearly share of total hours watched from the document timelines."""
    model = Model.read(spark, data_dir)
    entries = build_timeline_elements(
        typed_chart_rows(model.table("monthly_stats")), ["hours_watched"]
    )
    titles = get_latest_listings(model.table("catalogue_json"), ["name"]).select(
        "app_id", title_key("name").alias("name_normalized")
    )
    documents = embed_elements(materialize(titles, "titles"), [entries])
    return compute_yearly_shares(documents, model.totals)


def document_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-empty count and length statistics for each array in the game documents.

    Embedded array lengths come from row counts per title, without building the arrays.
    """
    model = Model.read(spark, data_dir)
    row_counts = {
        array: count_if(col("source_name") == source)
        for array, source in ARRAY_SOURCES.items()
    }
    title_counts = (
        union_source_title_keys(model, LINKED_SOURCES)
        .groupBy("title_key")
        .agg(*alias_columns(**row_counts))
    )
    listings = get_latest_listings(
        model.table("catalogue_json"), ["name", *ARRAY_FIELDS]
    ).select(
        *alias_columns(
            title_key=title_key("name"),
            **{array: size(array) for array in ARRAY_FIELDS},
        )
    )
    summaries = [
        struct(
            *alias_columns(
                array_name=lit(array),
                documents=count("*"),
                filled=count_if(col(array) > 0),
                elements=coalesce_zero(F.sum(array)),
                longest=coalesce_zero(F.max(array)).cast("bigint"),
            )
        )
        for array in (*ARRAY_FIELDS, *ARRAY_SOURCES)
    ]
    lengths = lookup_join(listings, title_counts, "title_key", "left")
    return lengths.agg(F.array(*summaries).alias("arrays")).selectExpr("inline(arrays)")


def language_support_search(
    spark: SparkSession, data_dir: str, languages: Sequence[str] = TARGET_LANGUAGES
) -> DataFrame:
    """Find games that support all the given languages and have full audio in at least one."""
    required = array_keys(lit(list(languages)))
    fields = ["name", "supported_languages", "full_audio_languages"]
    supported = array_keys("supported_languages")
    audio_matches = sort_array(
        array_intersect(required, array_keys("full_audio_languages"))
    )
    return (
        get_latest_listings(read_table(spark, data_dir, "catalogue_json"), fields)
        .where(
            (size(audio_matches) > 0) & (size(array_except(required, supported)) == 0)
        )
        .select(
            "app_id",
            "name",
            *alias_columns(voiced=audio_matches, supported_count=size(supported)),
        )
    )
