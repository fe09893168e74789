"""Forecast next month's hours watched with a single model shared by all titles."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    cos,
    expm1,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    row_number,
    sin,
    sort_array,
    sqrt,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.dates import month_at, year_at
from titlemart.model import Model
from titlemart.model.viewing import monthly_hours
from titlemart.plans.learning.fitting import fit_ridge_regression
from titlemart.storage.scratch import materialize

# Larger changes in log hours are treated as spikes or bad data and clipped.
MAX_CHANGE = 1.5


def next_month_hours_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest month's hours for the titles that charted the month before.

    A title's level is the median log hours of its last three entries. A ridge regression trained
    on all earlier months predicts the next month's deviation from that level, using the title's
    recent trend, its age in the chart and seasonality. The latest month is held out for evaluation.
    """
    entries = monthly_hours(Model.read(spark, data_dir).chart_entries)
    title_months = materialize(_with_history(entries), "title-months")
    target_month = lit(title_months.agg(F.max("at")).first()[0]).cast("int")
    title_months = title_months.withColumns(
        {"at": col("at") + 1, "features": _features()}
    )

    train_df = title_months.where(
        (col("at") < target_month) & col("actual_hours").isNotNull()
    )
    log_change = _clip_change(log1p("actual_hours") - col("level"))
    log_prediction = col("level") + fit_ridge_regression(
        train_df.withColumn("label", log_change), 0.0
    )
    return title_months.where(col("at") == target_month).select(
        "title_key",
        *alias_columns(
            year=year_at("at"), month=month_at("at"), previous_hours="hours_watched"
        ),
        "actual_hours",
        expm1(_clip(log_prediction, 0.0, math.log(2**63))).alias("predicted_hours"),
    )


def _with_history(entries: DataFrame) -> DataFrame:
    """Add per-title lag and rolling statistics to each entry, along with the next month's hours."""
    window = Window.partitionBy("title_key").orderBy("at")
    log_hours = log1p("hours_watched")
    lags = [
        log_hours,
        *(
            coalesce(lag(log_hours, offset).over(window), log_hours)
            for offset in (1, 2)
        ),
    ]
    has_next_month = lead("at").over(window) == col("at") + 1
    return entries.withColumns(
        {
            "before_last": lags[1],
            "level": sort_array(array(*lags))[1],
            "half_year": avg(log_hours).over(window.rowsBetween(-5, 0)),
            "lifetime": avg(log_hours).over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "age": row_number().over(window),
            "actual_hours": when(has_next_month, lead("hours_watched").over(window)),
        }
    )


def _features() -> Column:
    levels = [
        log1p("hours_watched"),
        *map(col, ("before_last", "half_year", "lifetime")),
    ]
    offsets = [value - col("level") for value in levels]
    month_angle = col("at") % 12 * (math.pi / 6)
    return array(
        *map(_clip_change, offsets),
        *[_clip(offset, -MAX_CHANGE / 2, MAX_CHANGE / 2) for offset in offsets],
        1 / col("age"),
        1 / sqrt("age"),
        sin(month_angle),
        cos(month_angle),
    )


def _clip_change(move: Column) -> Column:
    return _clip(move, -MAX_CHANGE, MAX_CHANGE)


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
