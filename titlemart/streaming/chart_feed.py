"""Streaming jobs for the chart feed, in which corrections supersede earlier values."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    max_by,
    struct,
    unix_date,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.dates import (
    has_period,
    month_at,
    month_index,
    month_index_of,
    year_at,
)
from titlemart.functions.text import has_title_key
from titlemart.model import Model
from titlemart.model.viewing import (
    ENTRY_KEY,
    PERIOD,
    parse_chart_rows,
    build_viewing_facts,
)
from titlemart.operators.dedup import last_wins
from titlemart.operators.ranking import top_n_per_group
from titlemart.plans.mart.schema import VIEWING_MONTH
from titlemart.sources.tables import stream_table
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse
from titlemart.streaming.runner import catch_up, log_and_summarize

# Deduplication order: the row that sorts last is kept for each title and month.
ARRIVAL_ORDER = ("received_at", "line_no")
LEADERBOARD_SIZE = 10

LIVE_FACTS = replace(
    VIEWING_MONTH,
    name="live_viewing_month",
    comment="A game's latest viewing figures per month, with the row they came from.",
    columns=f"{VIEWING_MONTH.columns}, received_at timestamp_ntz, line_no bigint",
    parents=(),
    combine=partial(last_wins, key=VIEWING_MONTH.key, order=ARRIVAL_ORDER),
)
ARRIVED_LINES = TableSpec(
    "arrived_lines",
    "What the monitor needs of every line that arrived, and its copies in each batch.",
    """
    at int, day_no int, line_no bigint, has_title boolean, delay int, batch bigint, copies bigint
    """,
    partition_by="at",
)
DAILY_ARRIVALS = TableSpec(
    "daily_arrivals",
    "Per day, how many lines arrived and how many were resent, unusable or late.",
    """
    received_day date, lines bigint, resent bigint, no_title bigint, no_period bigint,
    late bigint, max_delay int
    """,
    key=("received_day",),
    merge_key=("received_day",),
)
HOUR_VERSIONS = TableSpec(
    "hour_versions",
    "Every reported figure of hours watched, superseded ones too.",
    "at int, title_key string, line_no bigint, received_at timestamp_ntz, hours_watched bigint",
    partition_by="at",
)
LEADERBOARD = TableSpec(
    "monthly_leaders",
    "Each month's ten most watched titles.",
    "year int, month int, position int, title_key string, hours_watched bigint, versions bigint",
    key=(*PERIOD, "position"),
    merge_key=PERIOD,
)
TABLES = (LIVE_FACTS, ARRIVED_LINES, DAILY_ARRIVALS, HOUR_VERSIONS, LEADERBOARD)


def stream_monthly_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most recently received row for each game and month into the fact table."""
    model = Model.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    games = materialize(model.games.select("app_id", "title_key"), "game-titles")
    fact_table = warehouse[LIVE_FACTS]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_entries = last_wins(batch_df, ENTRY_KEY, ARRIVAL_ORDER)
        fact_table.merge(
            build_viewing_facts(games, latest_entries, model.totals), batch_id
        )

    stream_df = stream_table(spark, data_dir, "monthly_stats", files_per_batch)
    catch_up(
        parse_chart_rows(stream_df, "received_at"),
        process_batch,
        warehouse,
        LIVE_FACTS.name,
    )
    return fact_table.read().drop(*ARRIVAL_ORDER)


def stream_arrival_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track daily counts of duplicate, late and invalid rows in the feed.

    A row's delay is the number of months from its reporting period to its arrival, normally one.
    """
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        line_counts = batch_df.groupBy(*batch_df.columns).agg(
            *alias_columns(batch=lit(batch_id), copies=count("*"))
        )
        log_and_summarize(
            line_counts,
            warehouse[ARRIVED_LINES],
            warehouse[DAILY_ARRIVALS],
            _count_daily_arrivals,
        )

    derived_columns = alias_columns(
        at=month_index_of("received_at"),
        day_no=unix_date(col("received_at").cast("date")),
        has_title=has_title_key("game"),
        delay=when(has_period(), month_index_of("received_at") - month_index()),
    )
    stream_df = stream_table(spark, data_dir, "monthly_stats", files_per_batch)
    catch_up(
        stream_df.select("line_no", *derived_columns),
        process_batch,
        warehouse,
        DAILY_ARRIVALS.name,
    )
    return warehouse[DAILY_ARRIVALS].read()


def stream_monthly_leaders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a leaderboard of each month's top ten titles by hours watched.

    A downward correction can move any other title into the top ten, so hours are stored for all
    titles and every month affected by a batch is re-ranked.
    """
    warehouse = Warehouse(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log_and_summarize(
            batch_df,
            warehouse[HOUR_VERSIONS],
            warehouse[LEADERBOARD],
            _build_leaderboard,
        )

    stream_df = stream_table(spark, data_dir, "monthly_stats", files_per_batch)
    versions = parse_chart_rows(stream_df, "received_at").withColumn(
        "at", month_index()
    )
    catch_up(
        versions.select(*HOUR_VERSIONS.schema.names),
        process_batch,
        warehouse,
        LEADERBOARD.name,
    )
    return warehouse[LEADERBOARD].read()


def _count_daily_arrivals(arrived: DataFrame) -> DataFrame:
    group_columns = arrived.drop("batch", "copies").columns
    line_counts = arrived.groupBy(*group_columns).agg(F.sum("copies").alias("copies"))
    return line_counts.groupBy(date_from_unix_date("day_no").alias("received_day")).agg(
        *alias_columns(
            lines=count("*"),
            resent=F.sum(col("copies") - 1),
            no_title=count_if(~col("has_title")),
            no_period=count_if(col("delay").isNull()),
            late=count_if(col("delay") > 1),
            max_delay=F.max("delay"),
        )
    )


def _build_leaderboard(versions: DataFrame) -> DataFrame:
    latest_hours = max_by("hours_watched", struct(*ARRIVAL_ORDER))
    title_hours = (
        versions.distinct()
        .groupBy("at", "title_key")
        .agg(*alias_columns(hours_watched=latest_hours, versions=count("*")))
    )
    top_titles = top_n_per_group(
        title_hours, ["at"], [desc("hours_watched"), asc("title_key")], LEADERBOARD_SIZE
    )
    return top_titles.withColumns({"year": year_at("at"), "month": month_at("at")})
