"""Union the titles from all source tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from titlemart.functions.text import has_title_key, title_key
from titlemart.model import Model
from titlemart.operators.sets import labelled_union
from titlemart.sources.tables import TITLE_COLUMN

# Sources that can only be joined to games by title.
LINKED_SOURCES = ("monthly_stats", "critic_reviews")


def union_source_titles(
    model: Model, sources: Iterable[str] = tuple(TITLE_COLUMN)
) -> DataFrame:
    """Return ``source_name``, ``line_no`` and ``title`` for every staged row, valid or not."""
    titles_by_source = {
        source: model.table(source).select(
            "line_no", col(TITLE_COLUMN[source]).alias("title")
        )
        for source in sources
    }
    return labelled_union("source_name", titles_by_source)


def union_source_title_keys(
    model: Model, sources: Iterable[str] = tuple(TITLE_COLUMN)
) -> DataFrame:
    """Return ``source_name`` and ``title_key`` for every staged row with a non-empty key."""
    titles_df = union_source_titles(model, sources).where(has_title_key("title"))
    return titles_df.select("source_name", title_key("title").alias("title_key"))
