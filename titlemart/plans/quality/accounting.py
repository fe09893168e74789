"""Row count reconciliation between the staged chart and the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from titlemart.functions.base import alias_columns
from titlemart.functions.dates import has_period
from titlemart.functions.numbers import as_count
from titlemart.functions.text import has_title_key
from titlemart.model import Model
from titlemart.model.games import count_games_per_title
from titlemart.model.viewing import with_site_hours
from titlemart.operators.sets import create_literal_df, union_all
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse

# In order of precedence: each row is assigned the first matching outcome.
OUTCOMES = (
    "resent",
    "no_title",
    "no_period",
    "superseded",
    "no_game",
    "no_total",
    "loaded",
)

UNLOADED_ROWS = TableSpec(
    "unloaded_monthly_rows",
    "Chart rows that give no fact, by line and outcome; row_count says how many copies.",
    "line_no bigint, outcome string, row_count bigint, hours_watched bigint",
)


def monthly_row_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify staged chart rows, log those that are not loaded, and aggregate by outcome."""
    line_outcomes = materialize(
        _classify_line_outcomes(Model.read(spark, data_dir)), "ledger"
    )
    Warehouse(spark, output_dir)[UNLOADED_ROWS].replace(
        line_outcomes.where("outcome != 'loaded'")
    )

    all_outcomes = create_literal_df(
        spark, [(outcome,) for outcome in OUTCOMES], "outcome string"
    )
    aggregations = alias_columns(
        row_count=F.sum("row_count"),
        hours_watched=expr("sum(hours_watched * row_count)"),
        facts=expr("sum(if(outcome = 'loaded', games, 0))"),
    )
    return (
        union_all([line_outcomes, all_outcomes])
        .groupBy("outcome")
        .agg(*aggregations)
        .fillna(0)
    )


def _classify_line_outcomes(model: Model) -> DataFrame:
    """Return one outcome row per line, plus a ``resent`` row if the line has duplicates.

    Lines are joined to chart entries on ``line_no`` to avoid skew from titles with many rows.
    """
    aggregations = alias_columns(
        copies=count("*"),
        has_title=F.max(has_title_key("game")),
        has_period=F.max(has_period()),
        hours_watched=F.max(as_count("hours_watched", 0)),
    )
    lines = model.table("monthly_stats").groupBy("line_no").agg(*aggregations)
    entries = (
        with_site_hours(model.chart_entries, model.totals, "left")
        .join(count_games_per_title(model.games), "title_key", "left")
        .select("line_no", "title_key", "games", "total_hours_watched")
    )
    outcome = (
        when(~col("has_title"), "no_title")
        .when(~col("has_period"), "no_period")
        .when(col("title_key").isNull(), "superseded")
        .when(col("games").isNull(), "no_game")
        .when(col("total_hours_watched").isNull(), "no_total")
        .otherwise("loaded")
    )
    return (
        lines.join(entries, "line_no", "left")
        .withColumn("own_outcome", outcome)
        .selectExpr(
            "line_no",
            "hours_watched",
            "games",
            "stack(2, own_outcome, 1L, 'resent', copies - 1) as (outcome, row_count)",
        )
        .where("row_count > 0")
    )
