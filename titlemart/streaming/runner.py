"""Helpers for running streaming queries that write to a warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from titlemart.operators.merge import upsert
from titlemart.storage.scratch import materialized
from titlemart.storage.warehouse import StoredTable, Warehouse


def catch_up(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    job_name: str,
) -> None:
    """Run ``process_batch`` on all input available since the last checkpoint, then stop.

    After a failure Spark replays the unfinished batch with the same batch ID, so ``process_batch``
    must be idempotent.
    """
    query = (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.path("checkpoints", job_name))
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def log_and_summarize(
    batch_df: DataFrame,
    log_table: StoredTable,
    summary_table: StoredTable,
    summarize: Callable[[DataFrame], DataFrame],
) -> None:
    """Append a batch to a log partitioned by day or month and recompute the affected summaries.

    Only the affected log partitions are read. Rows are deduplicated, which makes replays safe.
    The summary's size is bounded by the number of calendar periods, so it is overwritten in full.
    """
    with materialized(batch_df, "arrivals") as incoming_df:
        log_table.append(incoming_df.hint("rebalance", log_table.spec.partition_by))
        affected_df = log_table.read_around(incoming_df).distinct()
    with materialized(summarize(affected_df), "summaries") as updates:
        summary_table.replace(
            upsert(
                summary_table.read(), updates, summary_table.spec.merge_key
            ).coalesce(1)
        )
