"""Chart entries, site totals, and the fact table that joins both to games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from titlemart.functions.base import built_once, alias_columns
from titlemart.functions.dates import has_period, month_index, year_and_month
from titlemart.functions.numbers import as_count, as_decimal
from titlemart.functions.text import has_title_key, title_key
from titlemart.model.games import filter_titled_games
from titlemart.operators.dedup import deduplicate_keep_first
from titlemart.operators.joins import lookup_join

MEASURES = (
    "hours_watched",
    "hours_streamed",
    "peak_viewers",
    "peak_channels",
    "streamers",
    "avg_viewers",
    "avg_channels",
)
CHART_COUNTS = ("rank_in_month", *MEASURES)

# Maps each count column in the totals to its staged source column.
TOTAL_COUNTS = {
    "total_hours_watched": "hours_watched",
    "total_avg_viewers": "avg_viewers",
    "total_peak_viewers": "peak_viewers",
    "total_streams": "streams",
    "total_avg_channels": "avg_channels",
    "games_streamed": "games_streamed",
}

PERIOD = ("year", "month")
ENTRY_KEY = ("title_key", *PERIOD)


def parse_chart_rows(monthly_stats_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse the rows that have a title key and a period. Missing metrics default to 0."""
    valid_df = monthly_stats_df.where(has_title_key("game") & has_period())
    return valid_df.select("line_no", *passthrough_cols, *_chart_columns())


def chart_entries(monthly_stats_df: DataFrame) -> DataFrame:
    """Deduplicate chart rows by title key and period, keeping the lowest ``line_no``."""
    return deduplicate_keep_first(
        parse_chart_rows(monthly_stats_df), ENTRY_KEY, ["line_no"]
    )


def latest_chart_month(monthly_stats_df: DataFrame) -> Column:
    """Return the month index of the latest chart entry as a scalar subquery."""
    return parse_chart_rows(monthly_stats_df).select(F.max(month_index())).scalar()


def totals(monthly_totals_df: DataFrame) -> DataFrame:
    """Return the typed row with the lowest ``line_no`` per period. Missing metrics default to 0."""
    typed_df = monthly_totals_df.where(has_period()).select(
        "line_no", *_total_columns()
    )
    return deduplicate_keep_first(typed_df, PERIOD, ["line_no"]).drop("line_no")


def with_site_hours(
    df: DataFrame, totals_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``total_hours_watched`` of each row's period.

    Totals are always broadcast: they have one row per period, so at most 1,212 rows.
    """
    site_hours_df = broadcast(totals_df.select(*PERIOD, "total_hours_watched"))
    return df.join(site_hours_df, list(PERIOD), how)


def build_viewing_facts(
    games_df: DataFrame, entries_df: DataFrame, totals_df: DataFrame
) -> DataFrame:
    """Return one row per chart entry and ``app_id`` with its title key, for periods with totals."""
    app_ids_df = filter_titled_games(games_df).select("app_id", "title_key")
    return lookup_join(app_ids_df, with_site_hours(entries_df, totals_df), "title_key")


def sum_hours_per_title(entries_df: DataFrame, hours_type: str = "bigint") -> DataFrame:
    """Count ``months`` and sum ``hours_watched``, cast to ``hours_type``, per title key."""
    agg_exprs = alias_columns(
        months=count("*"), hours_watched=F.sum(col("hours_watched").cast(hours_type))
    )
    return entries_df.groupBy("title_key").agg(*agg_exprs)


def monthly_hours(entries_df: DataFrame) -> DataFrame:
    """Return a time series of ``title_key``, month index ``at`` and ``hours_watched``.

    A title has at most one entry per period, so windows partitioned by title are small.
    """
    return entries_df.select("title_key", month_index().alias("at"), "hours_watched")


@built_once
def _chart_columns() -> tuple[Column, ...]:
    count_cols = {name: as_count(name, 0) for name in CHART_COUNTS}
    ratio = as_decimal("avg_viewer_ratio", 10, 2, 0)
    return (
        title_key("game").alias("title_key"),
        *year_and_month(),
        *alias_columns(**count_cols, avg_viewer_ratio=ratio),
    )


@built_once
def _total_columns() -> tuple[Column, ...]:
    count_cols = {name: as_count(source, 0) for name, source in TOTAL_COUNTS.items()}
    return (
        *year_and_month(),
        *alias_columns(**count_cols, viewer_ratio=as_decimal("viewer_ratio", 10, 2, 0)),
    )
