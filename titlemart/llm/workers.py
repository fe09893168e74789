"""Run Arrow UDFs on executors in size-bounded slices."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from titlemart.llm.frames import text_or_empty
from titlemart.storage.files import join_path, resolve_hadoop_path
from titlemart.storage.scratch import get_checkpoint_folder

SLICE_BYTES = 1 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size if not already configured.

    By default Spark sends 10,000 rows per batch and holds several off-heap copies of their full
    texts. The config is read at query execution time, so it is left set on the session.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors, unless it was already shipped as an archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    # Avoid a scratch directory: executors that start later also need to fetch the archive.
    path = join_path(
        get_checkpoint_folder(spark), f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(file_system.makeQualified(hadoop_path).toString())
    _shipped_app_ids.add(sc.applicationId)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a text column, giving one value per row. Nulls become empty strings."""
    return map_slices(
        df.sparkSession, func, return_type, text_or_empty(column), slice_bytes
    )


def map_slices(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    input_col: Column,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to a non-null string or binary column, streaming results slice by slice."""
    prepare_workers(spark)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch, slice_bytes):
                yield func(batch[row_slice])

    # Mark the UDF nondeterministic so the optimiser does not rerun it for a filter on its result.
    return arrow_udf(process_batches, return_type).asNondeterministic()(input_col)


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice rows by the ``slice_bytes`` block they start in, adding 1 KiB of overhead per row."""
    _, offsets = get_bytes_and_offsets(texts)
    starts = offsets[:-1] + 1024 * np.arange(len(texts))
    boundaries = [
        0,
        *(np.flatnonzero(np.diff(starts // slice_bytes)) + 1).tolist(),
        len(texts),
    ]
    return map(slice, boundaries, boundaries[1:])


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
