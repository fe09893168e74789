from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from titlemart.llm.frames import COPIES_PER_CHUNK, repeat_rows
from titlemart.operators.sets import create_literal_df


def test_repeat_rows_is_exact_and_spreads_large_counts_across_partitions(spark):
    copy_counts = [1, 3, COPIES_PER_CHUNK, COPIES_PER_CHUNK + 1, 50 * COPIES_PER_CHUNK]
    df = create_literal_df(spark, enumerate(copy_counts), "start int, copies long")
    repeated_df = repeat_rows(df, "copies")
    assert repeated_df.columns == ["start"]

    per_partition_df = repeated_df.groupBy("start", spark_partition_id()).count()
    actual = sorted(
        per_partition_df.groupBy("start").agg(F.sum("count"), F.max("count")).collect()
    )
    assert [total for _, total, _ in actual] == copy_counts
    assert actual[-1][2] < copy_counts[-1] / 3
