"""Intermediate tables materialized in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs, and give the optimizer accurate
size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from titlemart.storage.files import join_path, resolve_hadoop_path

_scratch_folders: list[str] = []


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="titlemart-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder and register it for cleanup."""
    folder = join_path(
        get_checkpoint_folder(spark), f"titlemart-{label}-{uuid.uuid4().hex}"
    )
    _scratch_folders.append(folder)
    return folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to a scratch folder and return a DataFrame that reads them back."""
    return _write_and_read_back(rows, new_scratch_folder(rows.sparkSession, label))


@contextmanager
def materialized(
    rows: DataFrame, label: str, *partition_by: str
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the stored copy when the ``with`` block exits."""
    folder = new_scratch_folder(rows.sparkSession, label)
    try:
        yield _write_and_read_back(rows, folder, *partition_by)
    finally:
        _delete_folder(rows.sparkSession, folder)


def release_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch folders, invalidating any DataFrames that read from them."""
    for folder in list(_scratch_folders):
        _delete_folder(spark, folder)


def _write_and_read_back(rows: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _delete_folder(spark: SparkSession, folder: str) -> None:
    _scratch_folders.remove(folder)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
