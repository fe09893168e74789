"""Unpivot tables to one row per cell, so that one small aggregation covers all their columns."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from titlemart.operators.sets import labelled_union, create_literal_df

COLUMN_KEY = ["source_name", "column_index"]


def unpivot_text_columns(
    get_table: Callable[[str], DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Unpivot text columns to ``source_name``, ``line_no``, ``column_index`` and ``value``."""
    unpivoted_by_source = {
        source: get_table(source).selectExpr(
            "line_no", f"posexplode(array({', '.join(names)})) as (column_index, value)"
        )
        for source, names in columns.items()
    }
    return labelled_union("source_name", unpivoted_by_source)


def join_column_names(
    stats_df: DataFrame, columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add ``column_name`` to per-column statistics. Columns of empty tables get null statistics."""
    column_names_df = create_literal_df(
        stats_df.sparkSession,
        [
            (source, *column)
            for source, names in columns.items()
            for column in enumerate(names)
        ],
        "source_name string, column_index int, column_name string",
    )
    return column_names_df.join(broadcast(stats_df), COLUMN_KEY, "left")
