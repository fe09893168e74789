"""Incremental updates to the stored game documents. Only changed documents are written."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from titlemart.functions.dates import is_before
from titlemart.model.viewing import PERIOD
from titlemart.operators.joins import lookup_join, semi_join_parent
from titlemart.plans.documents.collection import (
    ARRAY_ORDER,
    EMBEDDED_COLUMNS,
    GAME_DOCUMENTS,
    TIMELINE_ORDER,
    TITLE_KEY_COLUMN,
    embed_elements,
    game_documents,
    build_store_documents,
    build_timeline_elements,
    merge_array_parts,
)
from titlemart.plans.staging.typed_rows import typed_chart_rows, typed_listings
from titlemart.session import run_concurrently
from titlemart.sources.crawls import CRAWL_ORDER, get_latest_listings
from titlemart.sources.tables import read_table
from titlemart.storage.scratch import materialize, materialized
from titlemart.storage.warehouse import StoredTable, Warehouse

INITIAL_CRAWL_CUTOFF = datetime(2025, 2, 1)
INITIAL_TIMELINE_CUTOFF = datetime(2024, 7, 1)
OUTPUT_METRICS = ("rank", "hours_watched", "peak_viewers")


def upsert_documents(collection: StoredTable, listings: DataFrame) -> DataFrame:
    """Upsert typed listings by id and return each upserted ``app_id`` with its ``action``.

    A listing overwrites all store fields of its document, unless the stored listing is newer. The
    timeline and reviews already stored for its title are then embedded in the document.
    """
    existing = collection.read()
    version = struct(*CRAWL_ORDER)
    stored_versions = existing.where("part = 0").select(
        "app_id", version.alias("stored")
    )
    incoming = build_store_documents(listings).join(stored_versions, "app_id", "left")
    is_new = col("stored").isNull()
    upserts = materialize(
        incoming.where(is_new | (version >= col("stored"))), "new-listings"
    )
    collection.merge(
        embed_elements(upserts, _get_stored_elements(existing, upserts).values())
    )
    return upserts.select(
        "app_id", when(is_new, "inserted").otherwise("replaced").alias("action")
    )


def game_documents_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = INITIAL_CRAWL_CUTOFF,
) -> DataFrame:
    """Upsert listings crawled at or after ``cutoff`` into the stored documents by id.

    If the collection does not exist, it is initialized from the earlier crawls. ``action``
    indicates whether a document was ``kept``, ``inserted`` or ``replaced``.
    """
    dumps = read_table(spark, data_dir, "catalogue_json")
    before_cutoff = is_before("fetched_at", cutoff)
    collection = Warehouse(spark, output_dir)[GAME_DOCUMENTS]
    if not collection.exists():
        collection.replace(
            game_documents(
                typed_listings(get_latest_listings(dumps.where(before_cutoff)))
            )
        )
    actions = upsert_documents(
        collection, typed_listings(get_latest_listings(dumps.where(~before_cutoff)))
    )
    return (
        collection.read()
        .where("part = 0")
        .join(actions, "app_id", "left")
        .selectExpr(
            "app_id",
            "coalesce(action, 'kept') as action",
            "dump_id",
            "name",
            "price_usd",
            "discount_pct",
            "store_scores.positive_reviews",
            "tags",
        )
    )


def refresh_timelines(collection: StoredTable, entries: DataFrame) -> DataFrame:
    """Add entries to the stored timelines and return the number ``added`` per ``app_id``.

    New entries are the multiset difference between incoming and stored entries, so the refresh is
    idempotent but preserves duplicates resent by the source. Only the arrays of incoming titles
    are exploded.
    """
    documents = collection.read()
    first_parts = documents.where("part = 0")
    incoming = materialize(
        semi_join_parent(entries, first_parts, [TITLE_KEY_COLUMN]), "offered-entries"
    )
    stored_elements = _get_stored_elements(documents, incoming)
    new_entries = materialize(
        incoming.exceptAll(stored_elements["timeline"]), "new-entries"
    )
    timeline = stored_elements["timeline"].union(new_entries)

    lengths = timeline.groupBy(TITLE_KEY_COLUMN).agg(count("*").alias("length"))
    with_added_counts = lookup_join(first_parts, lengths, TITLE_KEY_COLUMN).withColumn(
        "added", expr("length - timeline_length")
    )
    changed = materialize(
        with_added_counts.where("added > 0").drop(*EMBEDDED_COLUMNS),
        "changed-documents",
    )
    collection.merge(embed_elements(changed, [stored_elements["reviews"], timeline]))
    return changed.select("app_id", "added")


def timeline_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = INITIAL_TIMELINE_CUTOFF,
) -> DataFrame:
    """Add chart rows received at or after ``cutoff`` to the stored documents' timelines.

    If the collection does not exist, it is initialized from the listings and the earlier rows.
    Returns the number of new entries and the full updated timeline for each changed document.
    """
    chart_rows = typed_chart_rows(read_table(spark, data_dir, "monthly_stats"))
    chart_rows = chart_rows.withColumn("early", is_before("received_at", cutoff))
    collection = Warehouse(spark, output_dir)[GAME_DOCUMENTS]
    # Materialize the entries: they are read several times, and parsing costs far more than a scan.
    with materialized(
        build_timeline_elements(chart_rows, carried=["early"]), "chart-entries"
    ) as entries:
        if not collection.exists():
            listings = get_latest_listings(
                read_table(spark, data_dir, "catalogue_json")
            )
            initial_entries = entries.where("early").drop("early")
            collection.replace(
                game_documents(typed_listings(listings), initial_entries)
            )
        # Include each title's earlier rows so a late duplicate is not mistaken for a stored entry.
        incoming = semi_join_parent(
            entries.drop("early"), entries.where("not early"), [TITLE_KEY_COLUMN]
        )
        changed = refresh_timelines(collection, incoming)

    field_arrays = [
        col(f"timeline.{name}").alias(name)
        for name in (*TIMELINE_ORDER, *OUTPUT_METRICS)
    ]
    output_fields = ", ".join(f"e.{name}" for name in (*PERIOD, *OUTPUT_METRICS))
    return (
        collection.read()
        .select("app_id", arrays_zip(*field_arrays).alias("timeline"))
        .join(changed, "app_id")
        .groupBy("app_id", "added")
        .agg(merge_array_parts("timeline").alias("timeline"))
        .selectExpr(
            "app_id",
            "added",
            f"transform(timeline, e -> struct({output_fields})) as timeline",
        )
    )


def _get_stored_elements(
    documents: DataFrame, titles: DataFrame
) -> dict[str, DataFrame]:
    """Return the stored elements of the given titles, keyed by array name.

    When several documents share a title, the one with the longest array is used.
    """
    first_parts = semi_join_parent(
        documents.where("part = 0"), titles, [TITLE_KEY_COLUMN]
    )

    def explode_array(name: str) -> DataFrame:
        longest_array_app_id = max_by(
            "app_id", struct(f"{name}_length", "app_id")
        ).alias("app_id")
        source_ids = (
            first_parts.where(f"{name}_length > 0")
            .groupBy(TITLE_KEY_COLUMN)
            .agg(longest_array_app_id)
        )
        parts = lookup_join(documents.select("app_id", name), source_ids, "app_id")
        return materialize(
            parts.select(TITLE_KEY_COLUMN, explode(name).alias(name)), "held-elements"
        )

    exploded = run_concurrently(
        documents.sparkSession, [partial(explode_array, name) for name in ARRAY_ORDER]
    )
    return dict(zip(ARRAY_ORDER, exploded, strict=True))
