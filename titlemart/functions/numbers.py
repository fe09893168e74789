"""Safe parsing of numeric strings. Values that are invalid for the target type become null.

Each cast is guarded by a regex. Spark's casts alone would accept ``nan``, ``1e3`` or ``5d``, and
they incur the cost of an exception for every invalid value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    struct,
    substring_index,
    try_divide,
    when,
)

from titlemart.functions.base import ColumnOrName, column_function
from titlemart.functions.text import looks_like

# The most common form comes first, because regex alternatives are tried in order.
INTEGER = r"\d+|[+-]\d+"
COUNT = r"\d+|\+\d+|-0+"
NUMBER = r"[+-]?\d+(?:\.\d+)?"
RANGE_SEPARATOR = " - "
RANGE = rf"(?:{COUNT})[ \t\r\n]*{RANGE_SEPARATOR}[ \t\r\n]*+(?:{COUNT})"


def _parse_numeric(
    text: Column, pattern: str, data_type: str, default: float | None
) -> Column:
    value = when(looks_like(text, pattern), text.try_cast(data_type))
    return value if default is None else coalesce(value, lit(default).cast(data_type))


@column_function
def as_integer(text: Column, default: int | None = None) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer."""
    return _parse_numeric(text, INTEGER, "bigint", default)


@column_function
def as_count(text: Column, default: int | None = None) -> Column:
    """Parse a non-negative integer."""
    return _parse_numeric(text, COUNT, "bigint", default)


@column_function
def as_number(text: Column, default: float | None = None) -> Column:
    """Parse an integer of any size or a number with a decimal point as a double."""
    return _parse_numeric(text, NUMBER, "double", default)


@column_function
def as_decimal(
    text: Column, precision: int, scale: int, default: int | None = None
) -> Column:
    """Parse a decimal, rounding half away from zero. Overflow is treated as invalid input."""
    return _parse_numeric(text, NUMBER, f"decimal({precision},{scale})", default)


@column_function
def as_id(text: Column) -> Column:
    """Parse a store ID: digits only, with no sign or whitespace."""
    return when(text.rlike(r"\A[0-9]++\z"), text.try_cast("bigint"))


@column_function
def as_score(text: Column) -> Column:
    """Parse a store score from 1 to 100. The store uses 0 for unrated games, which becomes null."""
    return _parse_numeric(text, r"\+?0*+(?:100|[1-9][0-9]?)", "int", None)


@column_function
def as_range(text: Column) -> Column:
    """Parse a range like ``20 - 50`` into a ``(min, max)`` struct; null unless both are counts."""
    low = substring_index(text, RANGE_SEPARATOR, 1).try_cast("bigint")
    high = substring_index(text, RANGE_SEPARATOR, -1).try_cast("bigint")
    is_valid = looks_like(text, RANGE) & low.isNotNull() & high.isNotNull()
    return when(is_valid, struct(low.alias("min"), high.alias("max")))


@column_function
def as_double(figure: Column) -> Column:
    """Cast a numeric column to double to avoid overflow in sums and products."""
    return figure.cast("double")


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null if ``denominator`` is null or zero."""
    return try_divide(as_double(numerator), as_double(denominator))
