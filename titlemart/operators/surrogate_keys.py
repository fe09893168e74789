"""Generate surrogate keys without a global sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

ID_BUCKETS = 4096


def assign_ids(
    df: DataFrame, group_columns: Sequence[str], key: str, id_column: str
) -> DataFrame:
    """Assign each row a positive id that is unique in its group; ``key`` must be unique per group too.

    Keys are hashed into buckets and numbered within each bucket, with ids interleaved across
    buckets. Unlike plain hashes the ids cannot collide, and unlike ids derived from partition
    numbers they are deterministic across runs and after executor loss.
    """
    bucketed = df.withColumn("_lane", pmod(xxhash64(key), lit(ID_BUCKETS)))
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_columns, "_lane").orderBy(key))
        .cast("bigint")
    )
    return bucketed.withColumn(
        id_column, (row_number - 1) * ID_BUCKETS + col("_lane") + 1
    ).drop("_lane")
