"""Load delivered CSV lines into staging. Malformed lines are quarantined and never fail a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from titlemart.operators.sets import union_all
from titlemart.plans.staging import typed_rows
from titlemart.sources.delivery import find_malformed_lines, parse_source_records
from titlemart.sources.tables import TEXT_COLUMNS, columns_ddl, read_table
from titlemart.storage.warehouse import TableSpec, Warehouse

TEXT_STAGING = {
    source: TableSpec(
        f"stg_{source}",
        f"The loaded lines of {source}, all fields as text.",
        f"line_no bigint, status string, {columns_ddl(columns, 'string')}",
    )
    for source, columns in TEXT_COLUMNS.items()
}
TYPED_CHART = TableSpec(
    "typed_monthly_stats", "Typed chart rows.", typed_rows.CHART_COLUMNS
)
TYPED_TOTALS = TableSpec(
    "typed_monthly_totals", "Typed site totals.", typed_rows.TOTALS_COLUMNS
)
TYPED_REVIEWS = TableSpec(
    "typed_critic_reviews", "Typed review rows.", typed_rows.REVIEW_COLUMNS
)


def malformed_lines_spec(load_name: str) -> TableSpec:
    """Return the spec of the quarantine table for a load's malformed lines."""
    return TableSpec(
        f"broken_{load_name}_lines",
        "Lines with an unknown source, invalid bytes or bad quoting.",
        """
        line_id bigint, source_name string, file_name string, line_pos bigint, reason string,
        raw_line binary
        """,
    )


def stage_delivery(
    source_lines: DataFrame, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the four all-text staging tables and return them keyed by source."""
    tables = {
        spec: parse_source_records(source_lines, source)
        for source, spec in TEXT_STAGING.items()
    }
    *staged, _ = _store(warehouse, tables, source_lines, "delivery")
    return dict(zip(TEXT_STAGING, staged, strict=True))


def catalogue_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the store's CSV files into all-text staging and return every data line's status."""
    lines = _read_source_lines(spark, data_dir, "catalogue")
    tables = {TEXT_STAGING["catalogue"]: parse_source_records(lines, "catalogue")}
    staged, malformed = _store(Warehouse(spark, output_dir), tables, lines, "catalogue")
    return union_all(
        [
            _rename_to_line_id(staged),
            malformed.selectExpr("line_id", "'broken' as status"),
        ]
    )


def monthly_stats_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the Windows-1252 chart files as typed Unicode rows with title keys."""
    lines = _read_source_lines(spark, data_dir, "monthly_stats")
    typed_df = typed_rows.typed_chart_rows(parse_source_records(lines, "monthly_stats"))
    staged, _ = _store(
        Warehouse(spark, output_dir), {TYPED_CHART: typed_df}, lines, "monthly_stats"
    )
    return _rename_to_line_id(staged)


def monthly_totals_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the site's totals files as typed rows keyed by year and month."""
    lines = _read_source_lines(spark, data_dir, "monthly_totals")
    typed_df = typed_rows.typed_totals_rows(
        parse_source_records(lines, "monthly_totals")
    )
    staged, _ = _store(
        Warehouse(spark, output_dir), {TYPED_TOTALS: typed_df}, lines, "monthly_totals"
    )
    return _rename_to_line_id(staged).select("line_id", "id.*", *staged.columns[2:])


def critic_reviews_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the review files as typed rows with title keys."""
    lines = _read_source_lines(spark, data_dir, "critic_reviews")
    typed_df = typed_rows.typed_review_rows(
        parse_source_records(lines, "critic_reviews")
    )
    staged, _ = _store(
        Warehouse(spark, output_dir), {TYPED_REVIEWS: typed_df}, lines, "critic_reviews"
    )
    return _rename_to_line_id(staged)


def _read_source_lines(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    return read_table(spark, data_dir, "source_lines").where(
        col("source_name") == source
    )


def _rename_to_line_id(staged: DataFrame) -> DataFrame:
    return staged.withColumnRenamed("line_no", "line_id")


def _store(
    warehouse: Warehouse,
    tables: Mapping[TableSpec, DataFrame],
    lines: DataFrame,
    load_name: str,
) -> list[DataFrame]:
    """Overwrite and return the staging tables, followed by the load's quarantine table."""
    return warehouse.replace_all(
        {**tables, malformed_lines_spec(load_name): find_malformed_lines(lines)}
    )
