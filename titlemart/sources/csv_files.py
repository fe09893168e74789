"""Read CSV files in parallel splits, with support for multiline quoted fields.

Whether a line starts inside a quoted field depends on all preceding lines. Each line either
preserves that quote state, toggles it, or resets it to a fixed value. The state can therefore be
derived from the last reset and the toggles since, using two running aggregates over per-line flags.
Lines without quotes always preserve the state and are excluded from the aggregates, as are sources
in which no line leaves a quoted field open.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when

from titlemart.functions.base import alias_columns
from titlemart.functions.csv_records import (
    BYTE_ORDER_MARK,
    ends_in_open_field,
    is_record,
    with_doubled_quotes,
)
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import running_max, running_sum
from titlemart.operators.sets import labelled_union
from titlemart.sources.file_pieces import (
    FILE_ORDER_SPEC,
    with_chunk_numbers,
    read_file_chunks,
)
from titlemart.storage.scratch import materialize

# The sources that escape quotes and backslashes with a backslash.
BACKSLASH_ESCAPE_SOURCES = ("catalogue",)


def read_csv_files(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read each source's undecoded records into the ``source_lines`` schema, plus ``received_at``.

    A record's ``line_pos`` is that of its first line, and escaped quotes are rewritten as doubled
    quotes. A quote that is never properly closed merges no lines; only its own line is malformed.
    """
    chunks = {
        source: read_file_chunks(spark, folder, "*.csv", "\n")
        for source, folder in folders.items()
    }
    raw = col("value").cast("binary")
    uses_backslash = col("source_name").isin(*BACKSLASH_ESCAPE_SOURCES)
    line = when(uses_backslash, with_doubled_quotes(raw)).otherwise(raw).cast("string")
    # Materialize this flag with the chunks so Parquet statistics can skip to the few flagged lines.
    opens_field = col("value").contains('"') & ends_in_open_field(line)
    lines = with_chunk_numbers(
        labelled_union("source_name", chunks).withColumn("opens", opens_field)
    )
    metadata_columns = (
        "source_name",
        "file_name",
        "file_id",
        "modified_at",
        "has_mark",
    )
    lines = lines.select(
        *metadata_columns, "split", "position", "number", "opens", line.alias("line")
    )
    record = col("line").cast("binary")
    has_bom = col("has_mark") & (col("position") == 1)
    return _lines_to_records(lines).select(
        "source_name",
        "file_name",
        *alias_columns(
            line_id="number",
            line_pos="position",
            raw_line=when(has_bom, concat(lit(BYTE_ORDER_MARK), record)).otherwise(
                record
            ),
            announced_rows=lit(None).cast("bigint"),
            received_at="modified_at",
        ),
    )


def _lines_to_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, passing through sources in which no line ``opens`` a field."""
    sources = lines.where("opens").select("source_name").distinct().collect()
    if not sources:
        return lines
    may_be_multiline = col("source_name").isin(sorted(source for (source,) in sources))
    return lines.where(~may_be_multiline).unionByName(
        _merge_multiline_records(lines.where(may_be_multiline))
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each multiline record. Other lines bypass the aggregation."""
    continuation = concat(lit('"'), "line")
    transitions = alias_columns(
        opens="opens",
        stays=ends_in_open_field(continuation),
        closes=is_record(continuation),
    )
    quoted_df = lines.where(col("line").contains('"'))
    flags_df = materialize(
        quoted_df.select("file_id", "split", "position", "number", *transitions),
        "quotes",
    )
    tagged_df = lookup_join(
        lines,
        materialize(_find_record_starts(flags_df), "long-records"),
        "number",
        "left",
    )
    metadata_columns = [name for name in lines.columns if name != "line"]
    record_text = expr(
        "array_join(sort_array(collect_list(struct(number, line))).line, '\n') as line"
    )
    merged_df = (
        tagged_df.where("first_line is not null")
        .groupBy("first_line")
        .agg(*[F.min(name).alias(name) for name in metadata_columns], record_text)
    )
    return (
        tagged_df.where("first_line is null").unionByName(merged_df).drop("first_line")
    )


def _find_record_starts(flags_df: DataFrame) -> DataFrame:
    """Map each line ``number`` in a multiline record to that record's ``first_line`` number."""
    # A line that is not a valid continuation of an open field is parsed as starting outside one.
    ends_open_if_inside = "(stays or (opens and not closes))"
    toggles_state = expr(f"int(opens and not {ends_open_if_inside})")
    df = running_sum(
        flags_df.withColumn("reverses", toggles_state), *FILE_ORDER_SPEC, "reverses"
    )
    reset_state = f"if(opens = {ends_open_if_inside}, struct(position, int(opens) + sum_before state), null)"
    df = running_max(
        df.withColumn("fixed", expr(reset_state)), *FILE_ORDER_SPEC, "fixed"
    )
    is_continuation = (
        "(coalesce(max_before.state, 0) + sum_before) % 2 = 1 and (stays or closes)"
    )
    df = materialize(
        df.select(*flags_df.columns, expr(is_continuation).alias("continues")), "states"
    )

    starts_df = df.withColumn("start", expr("if(continues, null, number)"))
    ends_df = running_max(starts_df, *FILE_ORDER_SPEC, "start").where(
        "continues and closes"
    )
    return ends_df.selectExpr(
        "explode(sequence(max_before, number)) number", "max_before first_line"
    )
