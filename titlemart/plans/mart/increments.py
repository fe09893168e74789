"""Incremental, append-only loads of the model tables."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    sha2,
    to_json,
    unhex,
)

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.functions.dates import is_before
from titlemart.model import Model
from titlemart.model.names import NAME_LISTS, distinct_names
from titlemart.model.viewing import ENTRY_KEY, PERIOD, chart_entries, parse_chart_rows
from titlemart.operators.dedup import deduplicate_keep_first
from titlemart.operators.joins import lookup_join
from titlemart.operators.merge import filter_new_rows
from titlemart.operators.sets import labelled_union
from titlemart.plans.mart.build import AppendOnlyMart
from titlemart.plans.mart.schema import GAME, MODEL_TABLES, VIEWING_MONTH
from titlemart.plans.staging.csv_loads import stage_delivery
from titlemart.session import run_concurrently
from titlemart.sources.crawls import get_latest_listings
from titlemart.sources.tables import STAGED_SCHEMAS, TEXT_COLUMNS, require_tables
from titlemart.storage.audit import count_table_rows
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse

INITIAL_FACTS_CUTOFF = datetime(2024, 1, 1)
NAME_KEY = ["kind", "name_key"]

DELIVERED_ROWS = {
    source: TableSpec(
        f"delivered_{source}",
        f"The distinct rows of {source} in all deliveries so far, numbered by first arrival.",
        f"{columns}, fingerprint binary",
        key=("fingerprint",),
    )
    for source, columns in STAGED_SCHEMAS.items()
}


def append_facts(mart: AppendOnlyMart, monthly_stats: DataFrame) -> DataFrame:
    """Append and return the incoming facts whose game and month key is not yet stored.

    Only the year partitions of the incoming rows are read, and only their months are compared.
    """
    table = mart.warehouse[VIEWING_MONTH]
    incoming_facts = mart.facts_of(chart_entries(monthly_stats)).select(
        *VIEWING_MONTH.schema.names
    )
    incoming_facts = materialize(incoming_facts, "arrived-facts")
    # Safe to broadcast: years range from 2000 to 2100, so there are at most 1,212 periods.
    months = broadcast(incoming_facts.select(*PERIOD).distinct())
    existing_facts = table.read_around(incoming_facts).join(
        months, list(PERIOD), "left_semi"
    )
    new_facts = materialize(
        filter_new_rows(incoming_facts, existing_facts, VIEWING_MONTH.key), "new-facts"
    )
    table.append(new_facts)
    return new_facts


def monthly_facts_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = INITIAL_FACTS_CUTOFF,
) -> DataFrame:
    """Append facts received at or after ``cutoff``, skipping existing game and month keys.

    New games and totals are inserted first. If the fact table does not exist, it is initialised
    from the earlier rows. ``origin`` marks each fact as previously ``stored`` or newly ``added``.
    """
    mart = _open_append_only_mart(spark, data_dir, output_dir)
    rows = mart.model.table("monthly_stats")
    before_cutoff = is_before("received_at", cutoff)
    run_concurrently(spark, [mart.load_games, mart.load_totals])
    table = mart.warehouse[VIEWING_MONTH]
    if not table.exists():
        table.replace(mart.facts_of(chart_entries(rows.where(before_cutoff))))
    existing_facts = table.read()
    new_facts = append_facts(mart, rows.where(~before_cutoff))
    all_facts = labelled_union("origin", {"stored": existing_facts, "added": new_facts})
    return all_facts.select(*existing_facts.columns, "origin")


def name_dimensions_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append catalogue names, then new names from the crawls, and compare IDs between the loads."""
    mart = _open_append_only_mart(spark, data_dir, output_dir)
    listings = get_latest_listings(mart.model.table("catalogue_json"), list(NAME_LISTS))
    listings = listings.withColumns(
        {column: array_join(column, ",") for column in NAME_LISTS}
    )
    jobs = [
        partial(materialize, distinct_names(games), "names")
        for games in (mart.model.games, listings)
    ]
    catalogued_names, crawled_names = run_concurrently(spark, jobs)

    previous_ids = mart.load_names(catalogued_names).selectExpr(
        *NAME_KEY, "name_id as previous_id"
    )
    joined = mart.load_names(crawled_names).join(previous_ids, NAME_KEY, "left")
    return joined.select(
        *NAME_KEY,
        *alias_columns(is_new=col("previous_id").isNull()),
        "previous_id",
        "name_id",
    )


def mart_delivery_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append a delivery of CSV files to all 18 tables and return row counts before and after.

    Incoming rows are ordered after staged rows and earlier deliveries, which are persisted in the
    warehouse. Deduplication keeps the first row per key, so existing rows never need updating.
    Earlier chart rows and reviews are backfilled for new games. Interrupted runs are safe to retry.
    """
    require_tables(spark, data_dir, [*TEXT_COLUMNS, "source_lines"])
    initial_mart = _open_append_only_mart(spark, data_dir, output_dir)
    model = initial_mart.model
    warehouse = initial_mart.warehouse
    tables_existed = [warehouse[table].exists() for table in MODEL_TABLES]

    def snapshot_row_counts(alias: str) -> DataFrame:
        counts = count_table_rows(warehouse, MODEL_TABLES).selectExpr(
            "table_name", f"row_count {alias}"
        )
        return materialize(counts, "row-counts")

    def ensure_initial_load() -> DataFrame:
        if not any(tables_existed):
            model.chart_entries = materialize(model.chart_entries, "chart-entries")
        if not all(tables_existed):
            initial_mart.load_all()
        return snapshot_row_counts("rows_before")

    def ingest_delivery() -> dict[str, DataFrame]:
        staged = stage_delivery(model.table("source_lines"), warehouse)
        jobs = [
            partial(_accumulate_delivered_rows, model, warehouse, *item)
            for item in staged.items()
        ]
        return dict(zip(staged, run_concurrently(spark, jobs), strict=True))

    counts_before, delivered_tables = run_concurrently(
        spark, [ensure_initial_load, ingest_delivery]
    )
    combined_tables = {
        source: model.table(source)
        .select("line_no", *TEXT_COLUMNS[source])
        .unionByName(rows)
        for source, rows in delivered_tables.items()
    }
    combined_model = Model(combined_tables.get)
    # Tables from an earlier run may be missing any staged row, so they need a full comparison.
    # Tables created in this run only need the delivered rows and the rows that now join to them.
    if not any(tables_existed):
        delivery_model = Model(delivered_tables.get)
        combined_model.games = filter_new_rows(
            delivery_model.games, initial_mart.stored_games(), GAME.key
        )
        new_totals = filter_new_rows(delivery_model.totals, model.totals, PERIOD)
        affected_entries = _filter_affected_entries(
            model.chart_entries, combined_model.games, new_totals
        )
        candidates = affected_entries.unionByName(
            parse_chart_rows(delivered_tables["monthly_stats"])
        )
        combined_model.chart_entries = deduplicate_keep_first(
            candidates, ENTRY_KEY, ["line_no"]
        )
    AppendOnlyMart(combined_model, warehouse).load_all()
    return counts_before.join(snapshot_row_counts("rows_after"), "table_name")


def _filter_affected_entries(
    entries: DataFrame, games: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return the chart entries that match ``games`` on title key or ``totals`` on period."""
    titles = games.selectExpr("title_key", "true as of_game").distinct()
    # Safe to broadcast: years range from 2000 to 2100, so there are at most 1,212 periods.
    months = broadcast(totals.selectExpr(*PERIOD, "true as of_total"))
    flagged = lookup_join(entries, titles, "title_key", "left").join(
        months, list(PERIOD), "left"
    )
    return flagged.where("of_game or of_total").select(*entries.columns)


def _accumulate_delivered_rows(
    model: Model, warehouse: Warehouse, source: str, rows: DataFrame
) -> DataFrame:
    """Merge new rows into a source's delivery history and return it, numbered after staged rows."""

    def offset_line_numbers(preceding_df: DataFrame, df: DataFrame) -> DataFrame:
        last_line_no = preceding_df.select(coalesce_zero(F.max("line_no"))).scalar()
        first_line_no = df.select(F.min("line_no")).scalar()
        return df.withColumn(
            "line_no", col("line_no") - first_line_no + last_line_no + 1
        )

    table = warehouse[DELIVERED_ROWS[source]]
    fingerprint = unhex(sha2(to_json(array(*TEXT_COLUMNS[source])), 256))
    deduplicated = deduplicate_keep_first(
        rows.withColumn("fingerprint", fingerprint), table.spec.key, ["line_no"]
    )
    new_rows = materialize(
        filter_new_rows(deduplicated, table.read(), table.spec.key), "delivered-rows"
    )
    table.merge(offset_line_numbers(table.read(), new_rows))
    return offset_line_numbers(model.table(source), table.read().drop("fingerprint"))


def _open_append_only_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> AppendOnlyMart:
    return AppendOnlyMart(Model.read(spark, data_dir), Warehouse(spark, output_dir))
