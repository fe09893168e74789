"""Row counts and integrity checks for stored tables, computed by reading back their files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.operators.constraints import find_duplicate_keys
from titlemart.operators.joins import anti_join_parent
from titlemart.operators.sets import create_literal_df, union_all
from titlemart.storage.warehouse import TableSpec, Warehouse

CATALOG = TableSpec(
    "table_catalog",
    "What each published table holds, and which tables it refers to.",
    """
    table_name string, comment string, parent_tables array<string>, key_columns array<string>,
    columns string
    """,
    key=("table_name",),
)


def publish_catalog(warehouse: Warehouse, tables: Sequence[TableSpec]) -> None:
    """Write table metadata alongside the tables, for consumers that do not use this library."""
    rows = [
        (
            table.name,
            table.comment,
            sorted(parent.name for parent in table.parents),
            table.key,
            " ".join(table.columns.split()),
        )
        for table in tables
    ]
    warehouse[CATALOG].replace(
        create_literal_df(warehouse.spark, rows, CATALOG.schema).coalesce(1)
    )


def read_published_tables(warehouse: Warehouse) -> DataFrame:
    """Return the stored catalog with a ``row_count`` from reading each table's folder directly."""
    catalog = warehouse[CATALOG].read()
    table_dfs = [
        warehouse.spark.read.schema(columns)
        .parquet(warehouse.path(name))
        .select(*alias_columns(table_name=lit(name), found=lit(1)))
        for name, columns in catalog.select("table_name", "columns").collect()
    ]
    combined_df = union_all(
        [*table_dfs, catalog.select("table_name", lit(0).alias("found"))]
    )
    counts_df = combined_df.groupBy("table_name").agg(F.sum("found").alias("row_count"))
    return catalog.select("table_name", "comment", "parent_tables").join(
        counts_df, "table_name"
    )


def count_table_rows(warehouse: Warehouse, tables: Sequence[TableSpec]) -> DataFrame:
    """Return the ``comment`` and ``row_count`` for each ``table_name``.

    ``app_ids`` is the distinct game count for tables keyed by game, and null otherwise.
    """

    def read_app_ids(table: TableSpec) -> DataFrame:
        app_id_expr = (
            "app_id" if "app_id" in table.key else "cast(null as bigint) as app_id"
        )
        return (
            warehouse[table]
            .read()
            .selectExpr(f"'{table.name}' as table_name", app_id_expr)
        )

    counts_df = (
        union_all(map(read_app_ids, tables))
        .groupBy("table_name")
        .agg(*alias_columns(row_count=count("*"), app_ids=count_distinct("app_id")))
    )
    metadata_df = create_literal_df(
        warehouse.spark,
        [(table.name, table.comment, "app_id" in table.key) for table in tables],
        "table_name string, comment string, keyed_by_game boolean",
    )
    return metadata_df.join(counts_df, "table_name", "left").select(
        "table_name",
        "comment",
        *alias_columns(
            row_count=coalesce_zero("row_count"),
            app_ids=when(col("keyed_by_game"), coalesce_zero("app_ids")),
        ),
    )


def build_integrity_report(
    warehouse: Warehouse, tables: Sequence[TableSpec]
) -> DataFrame:
    """Count duplicate keys or orphaned rows as ``breaches`` per table and declared ``rule``."""
    violations = {
        (table.name, constraint): df
        for table in tables
        for constraint, df in _find_integrity_violations(warehouse, table)
    }
    violation_dfs = [
        df.selectExpr(
            f"'{name}' as table_name", f"'{constraint}' as rule", "1 as breach"
        )
        for (name, constraint), df in violations.items()
    ]
    rules_df = create_literal_df(
        warehouse.spark, violations, "table_name string, rule string"
    )
    violation_count = count("breach").alias("breaches")
    return (
        union_all([*violation_dfs, rules_df])
        .groupBy("table_name", "rule")
        .agg(violation_count)
    )


def _find_integrity_violations(
    warehouse: Warehouse, table: TableSpec
) -> Iterator[tuple[str, DataFrame]]:
    df = warehouse[table].read()
    for constraint, columns in (("primary_key", table.key), ("unique", table.unique)):
        if columns:
            yield constraint, find_duplicate_keys(df, columns)
    for parent in table.parents:
        yield f"parent_{parent.name}", anti_join_parent(
            df, warehouse[parent].read(), parent.key
        )
