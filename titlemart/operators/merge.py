"""Idempotent operations for merging new rows into existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def upsert(
    existing_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replace all existing rows for each updated key, insert new keys and keep the rest."""
    return filter_new_rows(existing_df, updates_df, key).unionByName(
        updates_df.select(*existing_df.columns)
    )


def filter_new_rows(
    df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing_df``."""
    return df.join(existing_df.select(*key), list(key), "left_anti")
