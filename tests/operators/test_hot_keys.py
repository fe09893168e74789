"""Tests for operators on skewed data, where a hot key accounts for much of the input."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_same_rows
from titlemart.operators.joins import lookup_join
from titlemart.operators.nesting import PART_SIZE_SETTING, nest_children
from titlemart.operators.ranking import with_value_ranks
from titlemart.operators.sets import create_literal_df
from titlemart.operators.spreading import explode_pairs, many_to_many_join

# Lower the thresholds so that a few megabytes behave like a table too large to broadcast.
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": 64,
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_enables_aqe_skew_handling_unlike_plain_join(spark, configure, how):
    configure(SKEW_JOIN_CONF)
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as key", "id"
    )
    lookup_df = spark.range(300_000).groupBy(expr("id div 2 as key")).count()

    def get_sums_and_skew_flag(joined_df) -> tuple[tuple, bool]:
        sums_df = joined_df.select(*map(F.sum, joined_df.columns))
        (result,) = sums_df.collect()
        return (
            result,
            "skew=true" in sums_df._jdf.queryExecution().executedPlan().toString(),
        )

    expected, plain_join_handles_skew = get_sums_and_skew_flag(
        df.join(lookup_df, "key", how)
    )
    assert get_sums_and_skew_flag(lookup_join(df, lookup_df, "key", how)) == (
        expected,
        True,
    )
    assert not plain_join_handles_skew


def test_value_ranks_use_skew_join_for_hot_value(spark, configure):
    configure(SKEW_JOIN_CONF)
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) as value", "id"
    )
    stats_df = with_value_ranks(df, [], "value").selectExpr(
        "sum(below)", "max(ties)", "max(id)"
    )
    assert stats_df.collect() == [(sum(range(100_000, 300_000)), 100_000, 299_999)]
    assert "skew=true" in stats_df._jdf.queryExecution().executedPlan().toString()


def test_nest_children_produces_ordered_parts_for_any_group_size(spark, configure):
    part_size = 64
    configure({PART_SIZE_SETTING: part_size})
    lines = {
        **{
            f"{count} rows": [*range(count)]
            for count in (0, 1, part_size, part_size + 1)
        },
        "far apart": [None, *range(-500_000, 500_000, 999)],
        "copies": [3, *[7] * 1000, 8],
        "many parents": [*range(part_size + 5)],
        "many childless parents": [],
    }
    notes = {"copies": [1], "1 rows": [*range(part_size * 2)]}

    def make_child_df(name: str, values: dict):
        rows = [
            (key, {"line": line}) for key in values for line in reversed(values[key])
        ]
        orphans = [("orphans", {"line": 1})] * 200 + [("orphan", {"line": 1})]
        return create_literal_df(
            spark, rows + orphans, f"key string, {name} struct<line: bigint>"
        )

    parents = [(key, n) for key in lines for n in range(300 if "many" in key else 1)]
    nested_df = nest_children(
        create_literal_df(spark, parents, "key string, id int"),
        [make_child_df("lines", lines), make_child_df("notes", notes)],
        "key",
        {"lines": ["line"], "notes": ["line"]},
    )

    expected = []
    for key, parent_id in parents:
        arrays = lines[key], notes.get(key, [])
        for part, start in enumerate(range(0, max(1, *map(len, arrays)), part_size)):
            slices = [array[start : start + part_size] for array in arrays]
            expected.append((key, parent_id, part, *slices, *map(len, arrays)))
    columns = (
        "key",
        "id",
        "part",
        "lines.line",
        "notes.line",
        "lines_length",
        "notes_length",
    )
    assert_same_rows(nested_df.select(*columns).collect(), expected)


@pytest.mark.parametrize("from_arrays", [False, True])
def test_hot_group_pairs_are_distributed_across_partitions(
    spark, configure, from_arrays
):
    configure({"spark.sql.shuffle.partitions": 16})
    if from_arrays:
        arrays_df = spark.range(1).selectExpr(
            "sequence(0L, 2999) a", "sequence(0L, 1999) b"
        )
        pairs = explode_pairs(arrays_df, "a", "b")
    else:
        left = spark.range(3000).selectExpr("id div 5000 as key", "id a")
        pairs = many_to_many_join(
            left, spark.range(2000).selectExpr("id div 5000 as key", "id b"), "key"
        )

    stats_df = pairs.groupBy(spark_partition_id()).agg(
        F.count("*"), expr("sum(a * 2000 + b)")
    )
    _, counts, sums = zip(*stats_df.collect())
    assert (sum(counts), sum(sums)) == (6_000_000, sum(range(6_000_000)))
    assert max(counts) < sum(counts) / 5
