"""Export a human-readable example of each document type."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    length,
    lit,
    sort_array,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from titlemart.functions.base import alias_columns
from titlemart.functions.dates import has_period, month_index
from titlemart.functions.numbers import as_id
from titlemart.functions.text import has_title_key, split_list, title_key
from titlemart.model import Model
from titlemart.model.games import filter_titled_games
from titlemart.model.names import NAME_LISTS
from titlemart.model.titles import union_source_title_keys
from titlemart.operators.joins import lookup_join, semi_join_parent
from titlemart.operators.ranking import top_n_per_group
from titlemart.operators.sets import create_empty_df
from titlemart.plans.documents.collection import (
    build_review_elements,
    build_store_documents,
    build_timeline_elements,
)
from titlemart.plans.staging.typed_rows import (
    typed_chart_rows,
    typed_listings,
    typed_review_rows,
    typed_totals_rows,
)
from titlemart.session import run_concurrently
from titlemart.storage.files import write_text
from titlemart.storage.reports import write_ordered_text
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The example shows the first five years of a timeline.
TIMELINE_MONTHS = 60
GAME_EXAMPLE = "example_game.json"
TOTALS_EXAMPLE = "example_totals.json"

SUMMARY_COLUMNS = """
    wanted_title string, app_id bigint, name string, release_date date, developers array<string>,
    genres array<string>, categories array<string>, tags array<string>,
    supported_languages array<string>, full_audio_languages array<string>, review_count bigint,
    timeline array<struct<year int, month int, rank bigint, hours_watched bigint>>
"""


def showcase_document(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the document for the first requested title present in all three sources.

    Writes it and the first month's totals as indented JSON files, and returns a one-row summary
    of the game, or an empty DataFrame if no requested title qualifies.
    """
    model = Model.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    requested_titles = model.table("wanted_titles").select(
        "title", *alias_columns(priority="line_no", title_key=title_key("title"))
    )
    first_total, chart_rows = run_concurrently(
        spark,
        [
            typed_totals_rows(model.table("monthly_totals")).orderBy("line_no").first,
            lambda: materialize(
                _get_earliest_chart_rows(model, requested_titles), "first-chart-rows"
            ),
        ],
    )
    if first_total:
        totals_json = _to_pretty_json(first_total.asDict(recursive=True))
        write_text(spark, warehouse.path(TOTALS_EXAMPLE), totals_json)

    charted_titles = semi_join_parent(requested_titles, chart_rows, ["title_key"])
    selected = (
        _get_reviewed_games(model, charted_titles)
        .orderBy("priority", "line_no")
        .first()
    )
    if selected is None:
        log.warning("No wanted title is in the store, the chart and the reviews alike.")
        return create_empty_df(spark, SUMMARY_COLUMNS)

    matches_title = col("name_normalized") == selected.title_key
    entries = build_timeline_elements(
        typed_chart_rows(chart_rows.where(has_period()))
    ).where(matches_title)
    timeline = entries.agg(sort_array(collect_list("timeline"))).scalar()
    game = _catalogue_to_documents(
        model.table("catalogue").where(col("line_no") == selected.line_no)
    )
    document = materialize(game.withColumn("timeline", timeline), "example")

    reviews = build_review_elements(
        typed_review_rows(model.table("critic_reviews"))
    ).where(matches_title)
    fields = document.first().asDict(recursive=True)
    _write_with_reviews(
        fields, reviews.select("reviews.*"), warehouse.path(GAME_EXAMPLE)
    )

    summary = alias_columns(
        wanted_title=lit(selected.title),
        supported_languages="languages.supported",
        full_audio_languages="languages.full_audio",
        review_count=lit(selected.review_count),
    )
    return document.select("*", *summary).to(StructType.fromDDL(SUMMARY_COLUMNS))


def _get_earliest_chart_rows(model: Model, titles: DataFrame) -> DataFrame:
    """Return the earliest staged chart rows per given title. Rows without a period sort last."""
    rows = model.table("monthly_stats").where(has_title_key("game"))
    matched = semi_join_parent(
        rows.withColumn("title_key", title_key("game")), titles, ["title_key"]
    )
    order_by = [when(has_period(), month_index()).asc_nulls_last(), asc("line_no")]
    return top_n_per_group(matched, ["title_key"], order_by, TIMELINE_MONTHS)


def _get_reviewed_games(model: Model, titles: DataFrame) -> DataFrame:
    """Return the games that match ``titles`` and have reviews, with their ``review_count``."""
    review_counts = (
        semi_join_parent(
            union_source_title_keys(model, ["critic_reviews"]), titles, ["title_key"]
        )
        .groupBy("title_key")
        .agg(count("*").alias("review_count"))
    )
    games = filter_titled_games(model.games).select("title_key", "line_no")
    return lookup_join(games, titles.join(review_counts, "title_key"), "title_key")


def _catalogue_to_documents(catalogue: DataFrame) -> DataFrame:
    """Build documents by treating catalogue rows as listings; same-named fields are equivalent."""
    array_columns = {
        column: split_list(column, spec.padding) for column, spec in NAME_LISTS.items()
    }
    crawl_columns = dict.fromkeys(("dump_id", "fetched_at"), lit(None))
    listings = catalogue.withColumns(
        {"app_id": as_id("app_id"), **array_columns, **crawl_columns}
    )
    renamed = listings.withColumnRenamed(
        "avg_playtime_forever", "average_playtime_forever"
    )
    return build_store_documents(typed_listings(renamed)).drop(*crawl_columns)


def _write_with_reviews(document: dict, reviews: DataFrame, path: str) -> None:
    """Write a JSON document with reviews as its last field, serializing them on the executors."""

    def format_field(name: str) -> Column:
        json_array = to_json(array(name))
        value = substring(json_array, 2, length(json_array) - 2)
        return concat(lit(f'      "{name}": '), value)

    prefix, _, suffix = _to_pretty_json(document | {"reviews": [0]}).rpartition("    0")
    review_json = format_string(
        "    {\n%s\n    }", concat_ws(",\n", *map(format_field, reviews.columns))
    )
    write_ordered_text(
        reviews.orderBy("line_no").select(review_json), path, prefix, suffix, ",\n"
    )


def _to_pretty_json(document: dict) -> str:
    return (
        json.dumps(document, indent=2, ensure_ascii=False, default=date.isoformat)
        + "\n"
    )
