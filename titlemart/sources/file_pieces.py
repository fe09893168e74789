"""Read uncompressed files in parallel splits while preserving content order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length

from titlemart.functions.base import alias_columns
from titlemart.operators.ranking import running_sum
from titlemart.storage.scratch import materialize

FILE_NAME = "url_decode(replace(_metadata.file_path, '+', '%2B')) as file_name"
MODIFIED_AT = "convert_timezone('UTC', _metadata.file_modification_time) as modified_at"
# Partition keys, range bucket and sort column for running aggregates over numbered chunks.
FILE_ORDER_SPEC = (["file_id"], "split", "position")


def read_file_chunks(
    spark: SparkSession, folder: str, pattern: str, separator: str, larger_than: int = 0
) -> DataFrame:
    """Read files as separator-delimited chunks. ``read_order`` is consecutive within each split."""
    text_df = spark.read.text(folder, lineSep=separator, pathGlobFilter=pattern)
    return text_df.where(f"_metadata.file_size > {larger_than}").selectExpr(
        "value",
        FILE_NAME,
        MODIFIED_AT,
        "_metadata.file_size",
        "_metadata.file_block_start as split",
        "monotonically_increasing_id() as read_order",
    )


def read_modification_times(
    spark: SparkSession, folder: str, pattern: str
) -> DataFrame:
    """List ``file_name`` and ``modified_at`` as in ``read_file_chunks``, without opening files."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    # Materialize the list, or the optimiser estimates it to be as large as the files themselves.
    return materialize(files.selectExpr(FILE_NAME, MODIFIED_AT), "files")


def with_chunk_numbers(chunks: DataFrame) -> DataFrame:
    """Add each chunk's ``position`` in its file and global ``number``, using per-split offsets.

    ``file_id`` is a compact surrogate for the file name, and ``is_last`` flags the final chunk.
    The text reader hides the byte order mark (BOM) and any trailing separator. Both are inferred
    from the file size minus the bytes counted: +3 for a BOM, -1 for an ``unterminated`` last chunk.
    """
    # Split boundaries depend on the available executors, so the files must be read only once.
    chunks = materialize(chunks, "pieces")
    split_stats = chunks.groupBy("file_name", "file_size", "split").agg(
        *alias_columns(
            size=count("*"),
            bytes=F.sum(octet_length("value") + 1),
            first=F.min("read_order"),
        )
    )
    cumulative_df = running_sum(
        materialize(split_stats, "splits"), [], "file_name", "split", "size"
    )
    offsets = cumulative_df.selectExpr(
        "file_name",
        "split",
        "sum(size) over (partition by file_name order by split) - size - first as in_file",
        "sum_before - first as in_all",
        "sum(size) over (partition by file_name) as last",
        "file_size - sum(bytes) over (partition by file_name) as left_over",
    )
    return chunks.join(
        materialize(offsets, "offsets"), ["file_name", "split"]
    ).selectExpr(
        *chunks.columns,
        "read_order + in_file + 1 as position",
        "read_order + in_all + 1 as number",
        "in_all - in_file as file_id",
        "read_order + in_file + 1 = last as is_last",
        "left_over > 0 as has_mark",
        "left_over in (-1, 2) and read_order + in_file + 1 = last as unterminated",
    )
