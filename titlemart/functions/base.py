"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def built_once(build: Callable) -> Callable:
    """Cache the expressions returned by ``build`` for the lifetime of their JVM.

    Each expression node takes several Py4J calls, which adds up to nearly a second for a wide
    cleaning projection.
    """

    @lru_cache(maxsize=1024, typed=True)
    def build_cached(_gateway, *args, **kwargs):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args, **kwargs):
        return build_cached(SparkContext._gateway, *args, **kwargs)

    return wrapper


def column_function(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a function to accept a Column or a column name, like Spark's built-in functions."""

    @built_once
    def build_from_name(name: str, *args, **kwargs) -> Column:
        return build(col(name), *args, **kwargs)

    @wraps(build)
    def wrapper(column: ColumnOrName, *args, **kwargs) -> Column:
        return (build_from_name if isinstance(column, str) else build)(
            column, *args, **kwargs
        )

    return wrapper


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword name, for use in ``select``, ``agg`` and ``struct``."""
    return [
        (col(column) if isinstance(column, str) else column).alias(name)
        for name, column in columns.items()
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` reuses it inside array lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot do so through a generator.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))


def labels_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = [
        when(condition, label).otherwise("") for label, condition in conditions.items()
    ]
    return array_remove(array(*labels), "")


def coalesce_empty_array(column: ColumnOrName) -> Column:
    """Replace null with an empty array."""
    return coalesce(column, array())


def coalesce_zero(column: ColumnOrName) -> Column:
    """Replace null with zero."""
    return coalesce(column, lit(0))
