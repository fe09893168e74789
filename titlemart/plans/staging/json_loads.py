"""Staging for the document model: unnested crawls and the JSON Lines exchange format."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from titlemart.functions.base import alias_columns
from titlemart.functions.text import null_if_empty
from titlemart.model import Model
from titlemart.operators.sets import labelled_union
from titlemart.plans.staging import typed_rows
from titlemart.plans.staging.csv_loads import TYPED_CHART, TYPED_REVIEWS, TYPED_TOTALS
from titlemart.session import run_concurrently, observing_session
from titlemart.sources.crawls import (
    get_latest_listings,
    parse_listings,
    unreadable_dumps,
)
from titlemart.sources.tables import SCHEMAS, read_table, require_tables
from titlemart.storage.warehouse import TableSpec, Warehouse

ALL_LISTINGS = TableSpec(
    "all_listings", "Every crawled listing.", typed_rows.LISTING_COLUMNS
)
TYPED_LISTINGS = TableSpec(
    "typed_catalogue_json", "Each game's latest listing.", typed_rows.LISTING_COLUMNS
)
UNREADABLE_DUMPS = TableSpec(
    "unreadable_dumps",
    "Crawl files that are not a JSON object.",
    SCHEMAS["catalogue_json"],
)
STAGING_SETS = {
    "catalogue_json": TYPED_LISTINGS,
    "monthly_stats": TYPED_CHART,
    "monthly_totals": TYPED_TOTALS,
    "critic_reviews": TYPED_REVIEWS,
}


def catalogue_json_unnest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage one row per listing in each crawl file and quarantine unreadable files."""
    dumps = read_table(spark, data_dir, "catalogue_json")
    staged_df, _ = Warehouse(spark, output_dir).replace_all(
        {
            ALL_LISTINGS: typed_rows.typed_listings(parse_listings(dumps)),
            UNREADABLE_DUMPS: unreadable_dumps(dumps),
        }
    )
    return staged_df.select(
        "dump_id",
        "app_id",
        "fetched_at",
        "name",
        "name_normalized",
        "price",
        "discount",
        "tags",
    )


def typed_sources(model: Model) -> dict[str, DataFrame]:
    """Return the four typed staging DataFrames, keyed by source name."""
    latest_df = get_latest_listings(model.table("catalogue_json"))
    return {
        "catalogue_json": typed_rows.typed_listings(latest_df),
        "monthly_stats": typed_rows.typed_chart_rows(model.table("monthly_stats")),
        "monthly_totals": typed_rows.typed_totals_rows(model.table("monthly_totals")),
        "critic_reviews": typed_rows.typed_review_rows(model.table("critic_reviews")),
    }


def json_lines_spec(source: str) -> TableSpec:
    """Return the table spec for the UTF-8 JSON Lines export of a source's staging table."""
    return replace(STAGING_SETS[source], name=f"jsonl_{source}", file_format="json")


def jsonl_staging_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the four sources as typed JSON Lines, stage them, and report input/output counts."""
    require_tables(spark, data_dir, STAGING_SETS)
    model = Model.read(observing_session(spark), data_dir)
    warehouse = Warehouse(spark, output_dir)
    # Observe row counts during the export. Crawls are excluded: their observation would be
    # upstream of a shuffle, where a retried task would double-count rows.
    observations = {
        source: Observation() for source in STAGING_SETS if source != "catalogue_json"
    }

    def read_with_observation(source: str) -> DataFrame:
        df = model.table(source)
        row_count = count("*").alias("rows")
        return (
            df.observe(observations[source], row_count)
            if source in observations
            else df
        )

    def export_and_import(source: str, df: DataFrame) -> DataFrame:
        exported_df = warehouse[json_lines_spec(source)].replace(df)
        imported_df = warehouse[STAGING_SETS[source]].replace(exported_df)
        rows_read = (
            observations[source].get["rows"]
            if source in observations
            else model.table(source).count()
        )
        return _summarise_import(rows_read, imported_df)

    sources = typed_sources(Model(read_with_observation))
    reports = run_concurrently(
        spark, [partial(export_and_import, *item) for item in sources.items()]
    )
    return labelled_union("source_name", dict(zip(sources, reports, strict=True)))


def _summarise_import(rows_read: int, imported_df: DataFrame) -> DataFrame:
    metrics = alias_columns(documents=count("*"))
    if "name_normalized" in imported_df.columns:
        metrics += alias_columns(
            title_keys=count_distinct(null_if_empty("name_normalized")),
            empty_keys=count_if(col("name_normalized") == ""),
        )
    return imported_df.agg(*metrics).select(
        lit(rows_read).cast("bigint").alias("rows_read"), "*"
    )
