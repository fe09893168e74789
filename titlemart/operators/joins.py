"""Skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    route: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a lookup table with few rows per key.

    Adaptive query execution broadcasts a side whose runtime size is small, and otherwise splits
    skewed partitions of ``df`` across tasks. It only splits when both sides come directly from a
    shuffle and nothing downstream relies on their partitioning, which is not the case when
    ``lookup_df`` was just aggregated by the key. Adding the key's hash to the join keys forces
    dedicated shuffles, at the cost of reshuffling the already aggregated ``lookup_df``.

    The hash adds eight incompressible bytes per row. For narrow rows, ``route`` can supply a
    smaller expression derived from the key, even a boolean. It must not be null unless the key is.
    """
    key = [key] if isinstance(key, str) else list(key)
    route = xxhash64(*key) if route is None else route
    routed_df = df.withColumn("_route", route)
    return routed_df.join(
        lookup_df.withColumn("_route", route), [*key, "_route"], how
    ).drop("_route")


def semi_join_parent(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key exists in ``parent_df``."""
    # A semi join would be pushed below a computed key, which would then be evaluated three times.
    return lookup_join(df, parent_df.select(*key).distinct(), key)


def anti_join_parent(
    df: DataFrame, parent_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``parent_df``."""
    return lookup_join(df, parent_df.select(*key).distinct(), key, "left_anti")
