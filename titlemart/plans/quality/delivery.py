"""File-level data quality checks for a delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, length, split, transform, when

from titlemart.functions.base import alias_columns, coalesce_empty_array
from titlemart.functions.csv_records import (
    decoded,
    has_byte_order_mark,
    without_byte_order_mark,
)
from titlemart.functions.text import trimmed
from titlemart.operators.dedup import deduplicate_keep_first
from titlemart.sources.delivery import (
    FILE_KEY,
    declared_encoding,
    detected_encoding,
    parse_lines,
    with_detected_encoding,
)
from titlemart.sources.tables import read_table
from titlemart.storage.warehouse import TableSpec, Warehouse

# Maximum deviation of the loaded row count from the sender's approximate count.
TOLERANCE_PCT = 5

IRREGULAR_LINES = TableSpec(
    "irregular_lines",
    "Delivered lines that are short, long or broken, with their original bytes.",
    """
    line_id bigint, source_name string, file_name string, line_pos bigint, status string,
    reason string, raw_line binary
    """,
)


def source_file_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's size, record count, detected encoding and header names."""
    lines = read_table(spark, data_dir, "source_lines")
    file_stats = lines.groupBy(*FILE_KEY).agg(
        *alias_columns(
            size_bytes=F.sum(length("raw_line") + 1),
            data_lines=count_if(col("line_pos") > 1),
            encoding=detected_encoding(),
        )
    )
    header = decoded(without_byte_order_mark("raw_line"), "encoding")
    return file_stats.join(_get_header_lines(lines), FILE_KEY, "left").select(
        *file_stats.columns,
        *alias_columns(
            has_bom=has_byte_order_mark("raw_line"),
            header_names=coalesce_empty_array(
                transform(split(header, ","), lambda name: trimmed(name))
            ),
        ),
    )


def misencoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover lines from files whose detected encoding differs from the source's declared one.

    Returns each data line that decodes differently under the two encodings, with its status and
    fields parsed using the detected encoding.
    """
    lines = with_detected_encoding(read_table(spark, data_dir, "source_lines"))
    encoding_mismatches = lines.withColumn("declared", declared_encoding()).where(
        "encoding != declared"
    )
    is_same_text = decoded("raw_line", "encoding").eqNullSafe(
        decoded("raw_line", "declared")
    )
    recovered = parse_lines(encoding_mismatches.where(~is_same_text))
    return recovered.select(
        "line_id", *FILE_KEY, "line_pos", "encoding", "status", "fields"
    )


def load_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each file's data lines by status and reconcile loaded rows with the expected count.

    Lines are parsed only once, to log the irregular ones. Any line not in the log counts as ``ok``.
    """
    lines = read_table(spark, data_dir, "source_lines")
    irregular_lines = Warehouse(spark, output_dir)[IRREGULAR_LINES].replace(
        parse_lines(lines).where("status != 'ok'")
    )
    status_counts = {
        f"{status}_lines": count_if(col("status") == status)
        for status in ("short", "long", "broken")
    }
    file_stats = (
        lines.groupBy(*FILE_KEY)
        .agg(count_if(col("line_pos") > 1).alias("data_lines"))
        .join(
            irregular_lines.groupBy(*FILE_KEY).agg(*alias_columns(**status_counts)),
            FILE_KEY,
            "left",
        )
        .fillna(0, list(status_counts))
        .join(_get_header_lines(lines), FILE_KEY, "left")
        .withColumn("loaded", expr("data_lines - broken_lines"))
    )
    expected_count = col("announced_rows").cast("decimal(20,0)")
    match_status = (
        when(expected_count.isNull(), "unknown")
        .when(
            F.abs(col("loaded") - expected_count) * 100
            <= expected_count * TOLERANCE_PCT,
            "match",
        )
        .otherwise("mismatch")
    )
    return file_stats.select(
        *FILE_KEY,
        expr("loaded - short_lines - long_lines as ok_lines"),
        *status_counts,
        "loaded",
        "announced_rows",
        match_status.alias("verdict"),
    )


def _get_header_lines(lines: DataFrame) -> DataFrame:
    return deduplicate_keep_first(lines.where("line_pos = 1"), FILE_KEY, ["line_id"])
