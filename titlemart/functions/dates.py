"""Column expressions for release dates and calendar months (periods)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    try_to_timestamp,
    unix_seconds,
    when,
    year,
)

from titlemart.functions.base import built_once, column_function
from titlemart.functions.text import looks_like, trimmed

_YEAR = "(?!0000)[0-9]{4}"
# Supported date formats, each mapped to the regex the input must match.
DATE_FORMATS = {
    "MMM d, yyyy": f"[A-Za-z]{{3}} [0-9]{{1,2}}, {_YEAR}",
    "d MMM, yyyy": f"[0-9]{{1,2}} [A-Za-z]{{3}}, {_YEAR}",
    "MMMM d, yyyy": f"[A-Za-z]{{4,9}} [0-9]{{1,2}}, {_YEAR}",
    "yyyy-MM-dd": f"{_YEAR}-[0-9]{{2}}-[0-9]{{2}}",
}

# A period is a calendar month from 2000 to 2100. There are only 1,212, which bounds the size of
# every table, array and window with one row per period.
FIRST_YEAR, LAST_YEAR = 2000, 2100
_YEARS = range(FIRST_YEAR, LAST_YEAR + 1)
_MONTHS = range(1, 13)
_PERIOD_YEAR = r"\+?0*+(?:20[0-9]{2}|2100)"
_PERIOD_MONTH = r"\+?0*+(?:1[0-2]|[1-9])"


@column_function
def as_date(text: Column) -> Column:
    """Parse a date using ``DATE_FORMATS`` (case-insensitive English months); null if invalid."""
    # Spark parses a date as midnight. Use UTC because some time zones have skipped days.
    utc_text = concat(trimmed(text), lit(" Z"))
    midnight = coalesce(
        *[
            when(
                looks_like(text, pattern),
                try_to_timestamp(utc_text, lit(f"{date_format} X")),
            )
            for date_format, pattern in DATE_FORMATS.items()
        ]
    )
    return date_from_unix_date((unix_seconds(midnight) / 86_400).cast("int"))


@column_function
def is_before(moment: Column, cutoff: datetime) -> Column:
    """Return whether a ``timestamp_ntz`` is before ``cutoff``, regardless of session time zone."""
    return moment < lit(cutoff.isoformat()).cast("timestamp_ntz")


@built_once
def has_period() -> Column:
    """Return whether the ``year`` and ``month`` string columns form a valid period; never null."""
    years, months = (tuple(map(str, values)) for values in (_YEARS, _MONTHS))
    is_canonical = expr(f"year in {years} and month in {months}")
    padded_or_signed = looks_like("year", _PERIOD_YEAR) & looks_like(
        "month", _PERIOD_MONTH
    )
    return coalesce(is_canonical | padded_or_signed, lit(False))


@built_once
def year_and_month() -> tuple[Column, ...]:
    """Cast ``year`` and ``month`` to integers. Assumes the rows satisfy ``has_period``."""
    return tuple(col(name).try_cast("int").alias(name) for name in ("year", "month"))


@built_once
def month_index() -> Column:
    """Convert the row's period to a month index, where consecutive months differ by one."""
    return col("year").try_cast("int") * 12 + col("month").try_cast("int") - 1


@column_function
def month_index_of(day: Column) -> Column:
    """Convert a date or timestamp to a month index."""
    return year(day) * 12 + F.month(day) - 1


@column_function
def year_at(index: Column) -> Column:
    """Extract the year from a month index."""
    return floor(index / 12).cast("int")


@column_function
def month_at(index: Column) -> Column:
    """Extract the month (1 to 12) from a month index."""
    return (index % 12 + 1).cast("int")


@column_function
def first_day(index: Column) -> Column:
    """Return the first day of the month for a month index."""
    return make_date(year_at(index), month_at(index), lit(1))


@column_function
def period_text(index: Column) -> Column:
    """Format a period's month index as ``yyyy-MM``."""
    month = lpad(month_at(index).cast("string"), 2, "0")
    return concat(year_at(index).cast("string"), lit("-"), month)
