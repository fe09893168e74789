"""Typed entities built from staged data: games, names, chart entries, totals, facts and reviews."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from titlemart.model import games, reviews, viewing
from titlemart.sources.tables import read_table


class Model:
    """Lazily evaluated entity DataFrames over one set of staged tables.

    Each entity exposes all its columns; Spark reads and casts only those that a query uses.
    ``table`` returns a staged table by name, so a model also works on a dict of DataFrames.
    """

    def __init__(self, table: Callable[[str], DataFrame]):
        self.table = cache(table)

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Model:
        """Create a model from the input tables in ``data_dir``."""
        return cls(partial(read_table, spark, data_dir))

    @cached_property
    def games(self) -> DataFrame:
        """One typed row per store id."""
        return games.games(self.table("catalogue"))

    @cached_property
    def chart_entries(self) -> DataFrame:
        """One typed row per title key and chart month."""
        return viewing.chart_entries(self.table("monthly_stats"))

    @cached_property
    def totals(self) -> DataFrame:
        """One typed row of site-wide metrics per month."""
        return viewing.totals(self.table("monthly_totals"))

    @cached_property
    def review_entries(self) -> DataFrame:
        """One typed row per title key and review platform."""
        return reviews.review_entries(self.table("critic_reviews"))
