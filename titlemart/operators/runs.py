"""Find runs of consecutive equal values (gaps and islands) in ordered histories of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from titlemart.functions.base import alias_columns


def find_consecutive_runs(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value_columns: Sequence[str],
    chunk_expr: Column,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_columns``.

    A run has ``run_no`` (from 1), the values, ``run_length``, and the structs ``start`` and
    ``next_start`` with the ``order`` columns of its own and the next run's first row.

    ``chunk_expr`` splits each history into chunks, such as days, and must be non-decreasing in
    ``order``. Chunks are sorted separately and merged using one summary row each, so no single
    task has to process a key's entire history.
    """
    chunk_key = [key, "_stretch"]
    history = df.select(
        key,
        *alias_columns(
            _stretch=chunk_expr, start=struct(*order), _value=struct(*value_columns)
        ),
    )
    chunk_window = Window.partitionBy(*chunk_key).orderBy("start")
    full_chunk_window = chunk_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    changes = history.withColumns(
        {
            "_place": row_number().over(chunk_window),
            "_size": count("*").over(full_chunk_window),
            "_repeats": col("_value").eqNullSafe(lag("_value").over(chunk_window)),
        }
    ).where("not _repeats")

    run_starts = changes.join(_resolve_run_boundaries(changes, key), chunk_key).where(
        "_place > 1 or _opens"
    )
    run_start = struct((col("_rows_before") + col("_place")).alias("row_no"), "start")
    runs = run_starts.withColumn("_opening", run_start).withColumns(
        {
            "run_no": col("_runs_before") + row_number().over(chunk_window),
            "_next": coalesce(lead("_opening").over(chunk_window), "_later_opening"),
        }
    )
    end_row_no = coalesce("_next.row_no", col("_all_rows") + 1)
    return runs.select(
        key,
        "run_no",
        "_value.*",
        *alias_columns(
            run_length=end_row_no - col("_opening.row_no"),
            start="start",
            next_start="_next.start",
        ),
    )


def _resolve_run_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Return, per chunk, whether it begins a new run, its row and run offsets, and the next run start."""
    change = struct("_place", "start")
    chunks = changes.groupBy(key, "_stretch").agg(
        *alias_columns(
            size=F.max("_size"),
            changes=count("*"),
            first_value=min_by("_value", "_place"),
            last_value=max_by("_value", "_place"),
            first_row=F.min(change),
            first_change=F.min(when(col("_place") > 1, change)),
        )
    )
    key_window = Window.partitionBy(key).orderBy("_stretch")
    starts_new_run = ~col("first_value").eqNullSafe(lag("last_value").over(key_window))
    chunks = chunks.withColumns(
        {
            "_opens": starts_new_run,
            "_rows_before": F.sum("size").over(key_window) - col("size"),
        }
    )

    run_count = col("changes") - when(col("_opens"), 0).otherwise(1)
    first_run = when(col("_opens"), col("first_row")).otherwise(col("first_change"))
    run_start = struct(
        *alias_columns(
            row_no=col("_rows_before") + first_run["_place"], start=first_run["start"]
        )
    )
    later_chunks_window = (
        Window.partitionBy(key)
        .orderBy(desc("_stretch"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return chunks.select(
        key,
        "_stretch",
        "_opens",
        "_rows_before",
        *alias_columns(
            _runs_before=F.sum(run_count).over(key_window) - run_count,
            _all_rows=F.sum("size").over(Window.partitionBy(key)),
            _later_opening=F.min(when(first_run.isNotNull(), run_start)).over(
                later_chunks_window
            ),
        ),
    )
