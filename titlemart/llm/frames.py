"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    translate,
    xxhash64,
)

from titlemart.operators.joins import lookup_join
from titlemart.operators.spreading import repartition_by_key
from titlemart.storage.scratch import materialize

BROADCAST_BYTES_SETTING = "spark.titlemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
COPIES_PER_CHUNK = 10_000


def text_or_empty(column: str = "text") -> Column:
    """Return the column as valid UTF-8, mapping null to "" and invalid bytes to U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, overwriting existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = {
        name: col(temp_col)[name] for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def round_robin_bucket(num_buckets: int) -> Column:
    """Assign each row of a file-backed table a round-robin bucket in ``[0, num_buckets)``.

    Unlike a hash, this spreads duplicate rows; unlike a random number, it is stable across retries.
    """
    start_bucket = pmod(xxhash64("_metadata.file_size"), num_buckets)
    return pmod(start_bucket + col("_metadata.row_index"), num_buckets)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1.

    Large counts are split into chunks that are exploded in separate tasks. Scans the input twice.
    """
    offsets = sequence(lit(0), col(count_col) - 1, lit(COPIES_PER_CHUNK))
    offset_col = unique_column_name(df, "start")
    chunks_df = df.where(col(count_col) > COPIES_PER_CHUNK).withColumn(
        offset_col, explode(offsets)
    )
    chunk_size = least(col(count_col) - col(offset_col), lit(COPIES_PER_CHUNK))
    chunks_df = (
        repartition_by_key(chunks_df, *chunks_df.columns)
        .withColumn(count_col, chunk_size)
        .drop(offset_col)
    )
    chunks_df = chunks_df.union(df.where(col(count_col) <= COPIES_PER_CHUNK))
    return chunks_df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col
    )


def size_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a narrow lookup table to rows that are expensive to shuffle, such as full documents.

    The lookup table is materialized and broadcast if its estimated size is at most
    ``spark.titlemart.broadcastBytes``. Otherwise, a shuffle join lets Spark split skewed keys.
    """
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    lookup_df = materialize(lookup_df, "attached")
    (size_bytes,) = lookup_df.select(F.sum(octet_length(to_json(struct("*"))))).first()
    if (size_bytes or 0) <= threshold:
        return df.join(broadcast(lookup_df), key, how)
    return lookup_join(df, lookup_df, key, how)
