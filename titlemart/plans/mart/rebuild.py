"""Full refresh of the relational model from staged sources or delivered files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from titlemart.model import Model
from titlemart.plans.mart.build import Mart
from titlemart.plans.mart.schema import MODEL_TABLES
from titlemart.plans.staging.csv_loads import TEXT_STAGING, stage_delivery
from titlemart.sources.tables import TEXT_COLUMNS, read_table, require_tables
from titlemart.storage.audit import (
    build_integrity_report,
    read_published_tables,
    count_table_rows,
)
from titlemart.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def relational_elt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the delivered CSV lines, load the 18 model tables, and count rows in all 22 tables.

    A failure in any phase aborts the job. Rerunning it overwrites every table.
    """
    source_lines = read_table(spark, data_dir, "source_lines")
    warehouse = Warehouse(spark, output_dir)
    log.info("Staging the delivery in %s", warehouse.folder)
    staged = stage_delivery(source_lines, warehouse)
    log.info("Filling the model")
    Mart(Model(staged.__getitem__), warehouse).load_all()
    counts = count_table_rows(warehouse, [*TEXT_STAGING.values(), *MODEL_TABLES])
    return counts.select("table_name", "row_count")


def mart_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the 18 model tables from the staged sources, and count their rows and games."""
    return count_table_rows(
        _rebuild_warehouse(spark, data_dir, output_dir), MODEL_TABLES
    ).drop("comment")


def mart_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the model, then audit every stored table's keys and referential integrity."""
    return build_integrity_report(
        _rebuild_warehouse(spark, data_dir, output_dir), MODEL_TABLES
    )


def mart_table_listing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and reload the model, then list its tables as an external tool would see them.

    The reload demonstrates that each table directory holds only one copy of the current rows. To
    list a model's tables without loading it, use ``storage.audit.read_published_tables``.
    """
    warehouse = _rebuild_warehouse(spark, data_dir, output_dir)
    return read_published_tables(_rebuild_warehouse(spark, data_dir, warehouse.folder))


def _rebuild_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    require_tables(spark, data_dir, TEXT_COLUMNS)
    warehouse = Warehouse(spark, output_dir)
    Mart(Model.read(spark, data_dir), warehouse).load_all()
    return warehouse
