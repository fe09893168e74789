"""Tests for ranks, medians, consecutive runs, deduplication and surrogate keys.

Ranks, medians and runs are checked against plain Python reference implementations.
"""

import statistics
from itertools import groupby
from random import Random

from pyspark.sql.functions import expr

from tests.comparing import assert_same_rows
from titlemart.operators.dedup import deduplicate_keep_first, last_wins
from titlemart.operators.ranking import (
    exact_median,
    rank_distinct_values,
    with_value_ranks,
)
from titlemart.operators.runs import find_consecutive_runs
from titlemart.operators.sets import create_literal_df
from titlemart.operators.surrogate_keys import assign_ids


def make_grouped_values() -> dict[int, list[int]]:
    rng = Random(2)
    pool = [
        0,
        0,
        0,
        1,
        -1,
        2**63 - 1,
        2**63 - 2,
        -(2**63),
        *range(10**6, 10**6 + 9000, 450),
    ]
    return {
        group: rng.choices(pool, k=size)
        for group, size in enumerate([1, 2, 3, 4, 10, 500])
    }


def groups_to_df(spark, groups: dict[int, list[int]]):
    rows = [(group, value) for group, values in groups.items() for value in values]
    return create_literal_df(spark, rows, "g int, value bigint")


def test_value_ranks_count_ties_and_smaller_values(spark):
    groups = make_grouped_values()
    expected = [
        (
            group,
            value,
            values.count(value),
            sum(other < value for other in values),
            len(values),
        )
        for group, values in groups.items()
        for value in values
    ]
    assert_same_rows(
        with_value_ranks(groups_to_df(spark, groups), ["g"], "value").collect(),
        expected,
    )


def test_ranking_omits_nulls_but_counts_null_values_as_smallest(spark):
    df = groups_to_df(spark, {1: [None, 0, 7, None, -5, 0], 2: [None], None: [3]})
    lowest = (1, -5, 1, 2, 6)
    tied = (1, 0, 2, 3, 6)
    highest = (1, 7, 1, 5, 6)
    assert_same_rows(
        rank_distinct_values(df, ["g"], "value").collect(), [lowest, tied, highest]
    )
    ranked_df = with_value_ranks(df, ["g"], "value")
    assert_same_rows(ranked_df.collect(), [lowest, tied, tied, highest])
    assert with_value_ranks(groups_to_df(spark, {}), ["g"], "value").isEmpty()


def test_exact_median(spark):
    groups = {
        group: [n % 1000 for n in values]
        for group, values in make_grouped_values().items()
    }
    expected = [
        (group, float(statistics.median(values))) for group, values in groups.items()
    ]
    assert_same_rows(
        exact_median(groups_to_df(spark, groups), ["g"], "value").collect(), expected
    )


def test_consecutive_runs_are_merged_across_buckets(spark):
    rng = Random(3)
    histories = {
        "steady": [1] * 40,
        "restless": [1, 2] * 20,
        "single": [None],
        **{
            f"random {n}": rng.choices([1, 2, None], [n, 1, 1], k=60)
            for n in range(1, 30)
        },
    }
    rows = [
        (key, *entry)
        for key, values in histories.items()
        for entry in enumerate(values)
    ]
    expected = []
    for key, values in histories.items():
        start = 0
        for run_no, (value, run) in enumerate(groupby(values), 1):
            end = start + len(list(run))
            next_start = (end,) if end < len(values) else None
            expected.append((key, run_no, value, end - start, (start,), next_start))
            start = end

    history_df = create_literal_df(spark, rows, "key string, time int, value int")
    runs_df = find_consecutive_runs(
        history_df, "key", ["time"], ["value"], expr("time div 4")
    )
    assert_same_rows(runs_df.collect(), expected)


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = create_literal_df(
        spark,
        [
            ("k", 1, 9, None),
            ("k", 2, 1, "middle"),
            ("k", 2, 2, None),
            ("k", 1, 9, None),
        ],
        "key string, day int, line int, note string",
    )
    assert deduplicate_keep_first(df, ["key"], ["day"]).collect() == [("k", 1, 9, None)]
    assert last_wins(df, ["key"], ["day", "line"]).collect() == [("k", 2, 2, None)]


def test_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    names_df = spark.range(20_000).selectExpr("string(id) as name")
    ids = dict(assign_ids(names_df, [], "name", "id").collect())
    assert len(set(ids.values())) == 20_000 and min(ids.values()) >= 1
    assert dict(assign_ids(names_df.repartition(3), [], "name", "id").collect()) == ids
