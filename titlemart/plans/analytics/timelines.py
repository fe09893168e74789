"""Time series analyses of each title's chart performance.

Windows here are partitioned by title, and a title has at most one chart entry per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lead,
    row_number,
    size,
    sort_array,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.dates import (
    first_day,
    month_at,
    month_index,
    month_index_of,
    year_at,
)
from titlemart.functions.numbers import as_double, safe_divide
from titlemart.model import Model
from titlemart.model.games import filter_titled_games
from titlemart.model.viewing import ENTRY_KEY, PERIOD, latest_chart_month, monthly_hours
from titlemart.operators.ranking import count_rows_above, with_value_ranks
from titlemart.storage.scratch import materialize

# A spike is at least three times the median of three or more entries in the previous six months.
SPIKE_FACTOR = 3
SPIKE_MIN_HISTORY = 3
SPIKE_LOOKBACK = 6


def chart_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each month's titles by hours watched, reporting new entries, re-entries and rank changes."""
    entries = Model.read(spark, data_dir).chart_entries.selectExpr(
        *ENTRY_KEY, "hours_watched", "rank_in_month as reported_rank"
    )
    # Shuffle only the month index instead of the period columns.
    series = materialize(
        entries.withColumn("at", month_index()).drop(*PERIOD), "entries"
    )
    ranked = with_value_ranks(series, ["at"], "hours_watched").withColumn(
        "hours_rank", count_rows_above() + 1
    )
    gap_months = col("at") - lag("at").over(_timeline_window()) - 1
    movement = (
        when(gap_months == 0, "stayed")
        .when(gap_months > 0, "returned")
        .otherwise("new")
    )
    rank_gain = lag("hours_rank").over(_timeline_window()) - col("hours_rank")
    rank_changes = ranked.withColumns(
        {"movement": movement, "places_gained": when(gap_months == 0, rank_gain)}
    )
    return rank_changes.withColumns(
        {"year": year_at("at"), "month": month_at("at")}
    ).select(*entries.columns, "hours_rank", "movement", "places_gained")


def timeline_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-fill timeline gaps and add the monthly change, rolling 12-month sum and year-on-year ratio."""
    window = _timeline_window()
    hours = col("hours_watched")
    filled = (
        _read_monthly_hours(spark, data_dir)
        .withColumn("until", coalesce(lead("at").over(window) - 1, "at"))
        .selectExpr(
            "title_key", "hours_watched", "posexplode(sequence(at, until)) as (gap, at)"
        )
        .selectExpr(
            "title_key",
            "at",
            "gap = 0 as charted",
            "if(gap = 0, hours_watched, 0) hours_watched",
        )
    )
    return filled.select(
        "title_key",
        *alias_columns(year=year_at("at"), month=month_at("at")),
        "charted",
        hours,
        *alias_columns(
            hours_change=hours - lag(hours).over(window),
            hours_12m=F.sum(hours).over(window.rowsBetween(-11, 0)),
            year_ratio=safe_divide(hours, lag(hours, 12).over(window)),
        ),
    )


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each title's runs of consecutive months in the chart."""
    streak_id = col("at") - row_number().over(_timeline_window())
    aggregations = alias_columns(
        first_month=first_day(F.min("at")),
        last_month=first_day(F.max("at")),
        months=count("*").cast("int"),
        hours_watched=F.sum("hours_watched"),
        peak_month=first_day(expr("max_by(at, struct(hours_watched, -at))")),
    )
    streaks = (
        _read_monthly_hours(spark, data_dir)
        .withColumn("streak", streak_id)
        .groupBy("title_key", "streak")
    )
    return streaks.agg(*aggregations).drop("streak")


def viewing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect months in which a title's hours spike far above its trailing median."""
    lookback_window = _timeline_window().rangeBetween(-SPIKE_LOOKBACK, -1)
    history = sort_array(collect_list(as_double("hours_watched")).over(lookback_window))
    middle_values = [
        f"get(history, int((size(history) - {offset}) / 2))" for offset in (1, 0)
    ]
    median = f"({' + '.join(middle_values)}) / 2"
    return (
        _read_monthly_hours(spark, data_dir)
        .withColumn("history", history)
        .where(size("history") >= SPIKE_MIN_HISTORY)
        .withColumn("baseline", expr(median))
        .where(f"baseline > 0 and hours_watched >= {SPIKE_FACTOR} * baseline")
        .select(
            "title_key",
            *alias_columns(year=year_at("at"), month=month_at("at")),
            "hours_watched",
            "baseline",
            safe_divide("hours_watched", "baseline").alias("factor"),
        )
    )


def launch_decay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the decay in hours watched after release, by release year and age in months.

    A launch is a game that was watched in its release month. Launches are first aggregated by
    release month, so missing ages are filled in for at most 1,212 cohorts.
    """
    model = Model.read(spark, data_dir)
    releases = (
        filter_titled_games(model.games)
        .groupBy("title_key", month_index_of("release_date").alias("released"))
        .agg(count("*").alias("games"))
    )
    latest_month = latest_chart_month(model.table("monthly_stats"))
    hours_at_launch = F.max(when(col("age") == 0, col("hours_watched")))
    cohorts = (
        monthly_hours(model.chart_entries)
        .join(releases, "title_key")
        .withColumn("age", expr("at - released"))
        .where("age >= 0")
        .withColumn(
            "launch", hours_at_launch.over(Window.partitionBy("title_key", "released"))
        )
        .where("launch > 0")
        .groupBy("released", "age")
        .agg(
            *alias_columns(
                games=F.sum("games"), hours=expr("sum(games * hours_watched)")
            )
        )
        .withColumn("last_age", latest_month - col("released"))
    )
    # Replicate each cohort's age-0 row across all its ages to supply the launch baseline.
    cohort_ages = cohorts.withColumn(
        "observed_age", expr("explode(sequence(age, if(age = 0, last_age, age)))")
    )
    aggregations = alias_columns(
        games=expr("sum(if(age = 0, games, 0))"),
        still_charted=expr("sum(if(age = observed_age, games, 0))"),
        hours_watched=expr("sum(if(age = observed_age, hours, 0))"),
        launch_hours=expr("sum(if(age = 0, hours, 0))"),
    )
    return (
        cohort_ages.groupBy(year_at("released").alias("release_year"), "observed_age")
        .agg(*aggregations)
        .withColumnRenamed("observed_age", "age")
        .withColumn("retention", safe_divide("hours_watched", "launch_hours"))
    )


def _read_monthly_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_hours(Model.read(spark, data_dir).chart_entries)


def _timeline_window() -> WindowSpec:
    return Window.partitionBy("title_key").orderBy("at")
