"""Ingest a folder of uncompressed CSV and JSON files into the input tables."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit

from titlemart.operators.ranking import running_sum
from titlemart.operators.sets import union_all
from titlemart.session import run_concurrently, observing_session
from titlemart.sources.crawl_files import read_crawl_files
from titlemart.sources.csv_files import read_csv_files
from titlemart.sources.delivery import (
    find_malformed_lines,
    parse_source_records,
    with_detected_encoding,
)
from titlemart.sources.file_pieces import read_modification_times
from titlemart.sources.tables import SCHEMAS, TEXT_COLUMNS, MissingInputError
from titlemart.storage.files import join_path, list_names
from titlemart.storage.warehouse import TableSpec, Warehouse

log = logging.getLogger(__name__)

FILE_SUFFIXES = dict.fromkeys(TEXT_COLUMNS, ".csv") | {"catalogue_json": ".json"}
LINES_PER_RANGE_BUCKET = 1 << 14

UNREADABLE_RECORDS = TableSpec(
    "unreadable_records.parquet",
    "Broken CSV records, and crawl files that are not a JSON object.",
    "source_name string, file_name string, line_pos bigint, reason string, raw_line binary",
)


class ImportReport(NamedTuple):
    """The tables overwritten by an import and the number of records it quarantined."""

    tables: list[str]
    unreadable: int


def import_files(
    spark: SparkSession, raw_dir: str, data_dir: str, detect_encoding: bool = False
) -> ImportReport:
    """Overwrite the input tables in ``data_dir`` with the contents of the files in ``raw_dir``.

    ``raw_dir`` has a subfolder of ``*.csv`` files for each delivered CSV source, and ``*.json``
    files in ``catalogue_json``. Files are ordered by name, ``line_no`` numbers each source's
    records from 1, and a file's modification time is used as its arrival time. Files are decoded
    with their source's declared encoding or, with ``detect_encoding``, the first valid encoding.
    Unreadable records are quarantined in the ``unreadable_records`` table.
    """
    folders = {
        source: join_path(raw_dir, source)
        for source, suffix in FILE_SUFFIXES.items()
        if any(
            name.endswith(suffix)
            for name in list_names(spark, join_path(raw_dir, source))
        )
    }
    if not folders:
        raise MissingInputError(
            f"{raw_dir} has no files in a folder that is named after a source."
        )

    spark = observing_session(spark)
    warehouse = Warehouse(spark, data_dir)
    tables = []
    jobs = []
    if crawl_dir := folders.pop("catalogue_json", None):
        tables.append("catalogue_json")
        jobs.append(
            partial(_load_crawls, warehouse, read_crawl_files(spark, crawl_dir))
        )
    if folders:
        tables += ["source_lines", *folders]
        lines = warehouse[_input_table_spec("source_lines")].replace(
            read_csv_files(spark, folders)
        )
        lines = with_detected_encoding(lines) if detect_encoding else lines
        jobs += [
            partial(_load_csv_source, warehouse, lines, *item)
            for item in folders.items()
        ]

    quarantined_df = warehouse[UNREADABLE_RECORDS].replace(
        union_all(run_concurrently(spark, jobs))
    )
    report = ImportReport(tables, quarantined_df.count())
    if report.unreadable:
        log.warning(
            "%d unreadable records are in %s",
            report.unreadable,
            UNREADABLE_RECORDS.name,
        )
    return report


def _input_table_spec(name: str) -> TableSpec:
    return TableSpec(f"{name}.parquet", f"The input table {name}.", SCHEMAS[name])


def _load_crawls(warehouse: Warehouse, dumps: DataFrame) -> DataFrame:
    """Overwrite the ``catalogue_json`` table and return the unreadable files."""
    warehouse[_input_table_spec("catalogue_json")].replace(dumps)
    return _find_unreadable_files(dumps)


def _load_csv_source(
    warehouse: Warehouse, lines: DataFrame, source: str, folder: str
) -> DataFrame:
    """Overwrite a source's table and return its malformed lines.

    The scan for malformed lines is skipped if every delivered record was loaded.
    """
    spec = _input_table_spec(source)
    extra_columns = []
    source_df = records = lines.where(
        (col("source_name") == source) & (col("line_pos") > 1)
    )
    if "received_at" in spec.schema.names:
        files = read_modification_times(warehouse.spark, folder, "*.csv")
        arrival_times = files.withColumnRenamed("modified_at", "received_at")
        records = source_df.join(arrival_times, "file_name", "left")
        extra_columns = ["received_at"]

    observation = Observation()
    is_complete = expr("count(*) = max(delivered) as complete")
    warehouse[spec].replace(
        _to_staged_rows(records, source, *extra_columns).observe(
            observation, is_complete
        )
    )
    malformed_df = find_malformed_lines(source_df)
    return malformed_df.limit(0) if observation.get["complete"] else malformed_df


def _to_staged_rows(records: DataFrame, source: str, *extra_columns: str) -> DataFrame:
    """Parse readable records. ``line_no`` and the ``delivered`` total also count malformed ones."""
    range_bucket = expr(f"line_id div {LINES_PER_RANGE_BUCKET}")
    records = records.withColumns({"stretch": range_bucket, "one": lit(1)})
    numbered_df = running_sum(records, [], "stretch", "line_id", "one").withColumns(
        {"line_id": col("sum_before") + 1, "delivered": col("sum_of_all")}
    )
    return parse_source_records(numbered_df, source, "delivered", *extra_columns)


def _find_unreadable_files(dumps: DataFrame) -> DataFrame:
    return dumps.where("body is null").selectExpr(
        "'catalogue_json' as source_name",
        "file_name",
        "1L as line_pos",
        "'not a JSON object' as reason",
        "binary(null) as raw_line",
    )
