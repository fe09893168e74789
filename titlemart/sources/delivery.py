"""Parse delivered CSV lines into records. Lines are independent, so parsing needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, coalesce, col, size, when

from titlemart.functions.base import built_once, with_column_no_pushdown
from titlemart.functions.csv_records import (
    decoded,
    is_cp1252,
    is_utf8,
    split_record,
    without_final_cr,
)
from titlemart.operators.joins import lookup_join
from titlemart.sources.tables import TEXT_COLUMNS

FILE_KEY = ["source_name", "file_name"]

# The expected encoding of each source's files.
DECLARED_ENCODINGS = {
    "catalogue": "utf-8",
    "monthly_stats": "cp1252",
    "monthly_totals": "utf-8",
    "critic_reviews": "utf-8",
}


def parse_lines(source_lines: DataFrame) -> DataFrame:
    """Parse non-header lines, adding ``fields``, ``status`` and ``reason`` columns.

    A line is ``broken`` if it has an unknown source, invalid bytes or malformed quoting.
    Otherwise it is ``ok``, ``short`` or ``long``, depending on its field count. Bytes are decoded
    with the source's declared encoding unless the input has an ``encoding`` column.
    """
    if "encoding" not in source_lines.columns:
        source_lines = source_lines.withColumn("encoding", declared_encoding())
    is_known_source = col("source_name").isin(*TEXT_COLUMNS)
    decoded_df = (
        source_lines.where("line_pos > 1")
        .withColumn("line", without_final_cr("raw_line"))
        .withColumn("line", when(is_known_source, decoded("line", "encoding")))
    )
    parsed_df = with_column_no_pushdown(
        decoded_df, "fields", split_record("line")
    ).drop("line")
    return parsed_df.withColumn("status", _status()).withColumn("reason", _reason())


def parse_source_records(
    source_lines: DataFrame, source: str, *extra_columns: str
) -> DataFrame:
    """Parse one source into ``line_no``, ``status`` and its text columns, dropping broken lines.

    Fields map to columns by position. Header names are ignored because the catalogue's header
    is missing a comma. Missing fields are null and surplus fields are dropped.
    """
    parsed_df = parse_lines(source_lines.where(col("source_name") == source))
    columns = [
        f"get(fields, {i}) as {name}" for i, name in enumerate(TEXT_COLUMNS[source])
    ]
    valid_df = parsed_df.where("status != 'broken'")
    return valid_df.selectExpr("line_id as line_no", "status", *columns, *extra_columns)


def find_malformed_lines(source_lines: DataFrame) -> DataFrame:
    """Return the data lines that cannot be parsed (status ``broken``)."""
    may_be_malformed = (
        col("raw_line").cast("string").contains('"')
        | ~is_utf8("raw_line")
        | ~col("source_name").isin(*TEXT_COLUMNS)
    )
    return parse_lines(source_lines.where(may_be_malformed)).where("status = 'broken'")


@built_once
def declared_encoding() -> Column:
    """Return the expected encoding for a line's source, or null for an unknown source."""
    return _value_for_source(DECLARED_ENCODINGS)


@built_once
def detected_encoding() -> Column:
    """Return an aggregate that selects the first encoding valid for all of a file's lines."""
    return (
        when(bool_and(is_utf8("raw_line")), "utf-8")
        .when(bool_and(is_cp1252("raw_line")), "cp1252")
        .otherwise("latin-1")
    )


def with_detected_encoding(source_lines: DataFrame) -> DataFrame:
    """Add each file's detected ``encoding`` to its lines, for loads to use when decoding."""
    file_encodings = source_lines.groupBy(*FILE_KEY).agg(
        detected_encoding().alias("encoding")
    )
    return lookup_join(source_lines, file_encodings, FILE_KEY)


def _value_for_source(values: dict) -> Column:
    source = col("source_name")
    return coalesce(*[when(source == name, value) for name, value in values.items()])


@built_once
def _status() -> Column:
    actual = size("fields")
    expected = _value_for_source(
        {source: len(columns) for source, columns in TEXT_COLUMNS.items()}
    )
    return (
        when(col("fields").isNull(), "broken")
        .when(actual < expected, "short")
        .when(actual > expected, "long")
        .otherwise("ok")
    )


@built_once
def _reason() -> Column:
    status = col("status")
    return (
        when(status == "ok", None)
        .when(status == "short", "too few fields")
        .when(status == "long", "too many fields")
        .when(~col("source_name").isin(*TEXT_COLUMNS), "unknown source")
        .when((col("encoding") == "utf-8") & ~is_utf8("raw_line"), "invalid UTF-8")
        .otherwise("bad quoting")
    )
