"""Load each delivered file using its detected encoding."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count_if,
    format_string,
    length,
    lit,
    min_by,
    regexp_replace,
    struct,
    transform,
    translate,
    when,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.csv_records import decoded, without_final_cr
from titlemart.operators.joins import lookup_join
from titlemart.operators.sets import union_all
from titlemart.plans.staging.csv_loads import malformed_lines_spec, stage_delivery
from titlemart.session import run_concurrently
from titlemart.sources.delivery import FILE_KEY, detected_encoding
from titlemart.sources.tables import TEXT_COLUMNS, read_table
from titlemart.storage.reports import write_ordered_text
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import Warehouse

REPORT_NAME = "delivered_files.md"
_REPORT_HEADER = """# Delivered files

| Source | File | Bytes | Records | Encoding | First record |
| --- | --- | --- | --- | --- | --- |
"""


def detected_encoding_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each file using the first encoding that decodes all its bytes, and write a file report.

    Tries UTF-8, Windows-1252 and then Latin-1, so no line is rejected for a decoding error.
    Returns every data line with its file's encoding, its status and its staged fields.
    """
    lines = read_table(spark, data_dir, "source_lines")
    warehouse = Warehouse(spark, output_dir)
    files = materialize(_describe_files(lines), "files")
    lines = lookup_join(lines, files.select(*FILE_KEY, "encoding"), FILE_KEY)
    staged, _ = run_concurrently(
        spark,
        [
            partial(stage_delivery, lines, warehouse),
            partial(_write_report, files, warehouse),
        ],
    )
    loaded = [
        df.select(
            "status",
            *alias_columns(line_id="line_no", fields=array(*TEXT_COLUMNS[source])),
        )
        for source, df in staged.items()
    ]
    malformed = (
        warehouse[malformed_lines_spec("delivery")]
        .read()
        .selectExpr("line_id", "'broken' status")
    )
    return lines.select("line_id", "source_name", "encoding").join(
        union_all([*loaded, malformed]), "line_id"
    )


def _describe_files(lines: DataFrame) -> DataFrame:
    is_data_line = col("line_pos") > 1
    return lines.groupBy(*FILE_KEY).agg(
        *alias_columns(
            size_bytes=F.sum(length("raw_line") + 1),
            records=count_if(is_data_line),
            encoding=detected_encoding(),
            first_record=min_by(
                "raw_line", when(is_data_line, struct("line_pos", "line_id"))
            ),
        )
    )


def _write_report(files: DataFrame, warehouse: Warehouse) -> None:
    first_record = coalesce(
        decoded(without_final_cr("first_record"), "encoding"), lit("")
    )
    values = array(
        *[col(name).cast("string") for name in files.columns[:-1]], first_record
    )
    cells = transform(
        values,
        lambda text: regexp_replace(translate(text, "\r\n", "  "), r"\|", r"\\|"),
    )
    markdown_row = format_string("| %s |", array_join(cells, " | "))
    write_ordered_text(
        files.orderBy(*FILE_KEY).select(markdown_row),
        warehouse.path(REPORT_NAME),
        _REPORT_HEADER,
    )
