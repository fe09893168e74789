"""Streaming jobs for the store's crawl files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct

from titlemart.functions.base import alias_columns
from titlemart.functions.text import has_title_key, title_key
from titlemart.operators.joins import lookup_join
from titlemart.operators.sets import union_all
from titlemart.plans.documents.collection import STORE_COLUMNS, build_store_documents
from titlemart.plans.staging.typed_rows import typed_listings
from titlemart.session import run_concurrently
from titlemart.sources.crawls import CRAWL_ORDER, parse_listings, unreadable_dumps
from titlemart.sources.tables import SCHEMAS, stream_table
from titlemart.storage.scratch import materialized
from titlemart.storage.warehouse import StoredTable, TableSpec, Warehouse
from titlemart.streaming.runner import catch_up

# Every batch reads the first-seen table, so compact it at this interval to keep reads fast.
BATCHES_PER_COMPACTION = 8


def _get_latest_documents(documents: DataFrame) -> DataFrame:
    history_aggs = {"listings": F.sum("listings"), "first_seen": F.min("first_seen")}
    value_columns = [
        name for name in documents.columns if name not in ("app_id", *history_aggs)
    ]
    latest = max_by(struct(*value_columns), struct(*CRAWL_ORDER))
    games = documents.groupBy("app_id").agg(
        *alias_columns(latest=latest, **history_aggs)
    )
    return games.select("app_id", "latest.*", *history_aggs)


def _aggregate_first_seen(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("title_key", "app_id").agg(
        F.min("seen_at").alias("seen_at")
    )


LIVE_DOCUMENTS = TableSpec(
    "live_game_documents",
    "Each game's current store document, with how often and since when it was listed.",
    f"{STORE_COLUMNS}, listings bigint, first_seen timestamp_ntz",
    key=("app_id",),
    combine=_get_latest_documents,
)
UNREADABLE_ARRIVALS = TableSpec(
    "unreadable_arrivals",
    "Arrived files that are not a JSON object.",
    SCHEMAS["catalogue_json"],
    key=CRAWL_ORDER,
)
TITLE_FIRST_SEEN = TableSpec(
    "title_sightings",
    "When a title was first seen: in a game's listing or, without app_id, in the chart.",
    "title_key string, app_id bigint, seen_at timestamp_ntz",
    combine=_aggregate_first_seen,
)
TITLE_MATCHES = TableSpec(
    "title_matches",
    "The games and titles that both the store and the chart have shown.",
    """
    app_id bigint, title_key string, first_listed timestamp_ntz, first_charted timestamp_ntz,
    matched_at timestamp_ntz
    """,
    key=("app_id", "title_key"),
)
TABLES = (LIVE_DOCUMENTS, UNREADABLE_ARRIVALS, TITLE_FIRST_SEEN, TITLE_MATCHES)


def stream_document_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert game documents. Late-arriving crawls are counted but never overwrite newer data."""
    warehouse = Warehouse(spark, output_dir)
    documents_table = warehouse[LIVE_DOCUMENTS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        documents = build_store_documents(
            typed_listings(parse_listings(batch_df))
        ).withColumns({"listings": lit(1), "first_seen": col("fetched_at")})
        run_concurrently(
            spark,
            [
                lambda: documents_table.merge(
                    _get_latest_documents(documents), batch_id
                ),
                lambda: warehouse[UNREADABLE_ARRIVALS].merge(
                    unreadable_dumps(batch_df), batch_id
                ),
            ],
        )

    stream_df = stream_table(spark, data_dir, "catalogue_json", files_per_batch)
    catch_up(stream_df, process_batch, warehouse, LIVE_DOCUMENTS.name)
    output_columns = (
        "dump_id",
        "fetched_at",
        "name",
        "price_usd",
        "discount_pct",
        "listings",
        "first_seen",
    )
    return documents_table.read().select("app_id", *output_columns)


def stream_title_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Match chart titles to store games as soon as both have arrived, in either order."""
    warehouse = Warehouse(spark, output_dir)
    first_seen_table = warehouse[TITLE_FIRST_SEEN]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(_aggregate_first_seen(batch_df), "sightings") as updates:
            first_seen_table.merge(updates, batch_id)
            affected_df = lookup_first_seen(first_seen_table, updates)
            warehouse[TITLE_MATCHES].merge(
                _find_new_matches(affected_df, updates), batch_id
            )
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            first_seen_table.compact()

    crawl_stream = stream_table(spark, data_dir, "catalogue_json", files_per_batch)
    chart_stream = stream_table(spark, data_dir, "monthly_stats", files_per_batch)
    titles = union_all(
        [
            parse_listings(crawl_stream, ["name"]).selectExpr(
                "name title", "fetched_at seen_at", "app_id"
            ),
            chart_stream.selectExpr("game title", "received_at seen_at"),
        ]
    )
    keyed_titles = titles.where(has_title_key("title")).withColumn(
        "title_key", title_key("title")
    )
    catch_up(keyed_titles.drop("title"), process_batch, warehouse, TITLE_MATCHES.name)
    return warehouse[TITLE_MATCHES].read()


def lookup_first_seen(sightings: StoredTable, titles: DataFrame) -> DataFrame:
    """Return the stored first-seen records for the given titles.

    When the titles are small enough to broadcast, Spark pushes this semi join down to the scans,
    so records for other titles are never shuffled.
    """
    return lookup_join(
        sightings.read(),
        titles.select("title_key").distinct(),
        "title_key",
        "left_semi",
    )


def _find_new_matches(sightings: DataFrame, updates: DataFrame) -> DataFrame:
    """Return matches where the first-seen record of at least one side is in ``updates``."""

    def to_join_key(df: DataFrame) -> DataFrame:
        return df.select(struct(*TITLE_FIRST_SEEN.schema.names).alias("sighting"))

    flagged_df = to_join_key(sightings).join(
        to_join_key(updates).withColumn("new", lit(True)), "sighting", "left"
    )
    flagged_df = flagged_df.select("sighting.*", "new")
    store_df = flagged_df.where("app_id is not null").withColumnRenamed(
        "seen_at", "first_listed"
    )
    chart_df = flagged_df.where("app_id is null").selectExpr(
        "title_key", "seen_at first_charted", "new new_title"
    )
    matches = lookup_join(store_df, chart_df, "title_key").where("new or new_title")
    return matches.withColumn("matched_at", greatest("first_listed", "first_charted"))
