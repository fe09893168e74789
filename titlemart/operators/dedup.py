"""Deduplicate rows by key using an explicit ordering.

These operators use aggregations instead of window functions. Partial aggregation shuffles at most
one row per key from each input partition, so a hot key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def deduplicate_keep_first(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first row per key by ``order``. Tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, "min_by")


def last_wins(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep the last row per key by ``order``. Tied rows must be exact duplicates."""
    return _select_row_per_key(rows, key, order, "max_by")


def _select_row_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = [f"`{name}`" for name in rows.columns if name not in key]
    order_sql = ", ".join(f"`{name}`" for name in order)
    grouped = rows.groupBy(*key)
    if len(order) == 1:
        # One aggregate per column lets Spark prune unused columns all the way down to the scan.
        return grouped.agg(
            *[expr(f"{agg_func}({name}, {order_sql}) as {name}") for name in value_cols]
        )
    selected_row = expr(
        f"{agg_func}(struct({', '.join(value_cols)}), struct({order_sql})) as _winner"
    )
    return grouped.agg(selected_row).select(*key, "_winner.*")
