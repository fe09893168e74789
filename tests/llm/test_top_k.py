from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_same_rows, evaluate_column_function
from tests.llm.corpus import with_conflicting_columns
from titlemart.llm.kd_tree import KdTree, TopKResults
from titlemart.llm.top_k import QUERIES_PER_PASS, quantize, top_inner_products
from titlemart.operators.sets import create_literal_df


def vectors(spark, rows):
    df = create_literal_df(spark, rows, "vec_id long, vector array<long>")
    return with_conflicting_columns(df, "shard", "block", "lane", "score", "_metadata")


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    scores_by_query = defaultdict(list)
    for query_id, query in queries:
        other_rows = [row for row in candidates if row[0] != query_id]
        scores_by_query[query_id] += [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_rows
        ]
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, scored_candidates in scores_by_query.items()
        for rank, (negated_score, vec_id) in enumerate(sorted(scored_candidates)[:k], 1)
    ]


@pytest.mark.parametrize("largest", [2, 1000, 10**9])
def test_kd_tree_finds_exact_top_k_and_prunes_most_leaves(largest):
    points = np.random.default_rng(1).integers(-largest, largest + 1, (3000, 3))
    ids = np.random.default_rng(2).permutation(3000) - 1000
    tree = KdTree.from_bytes(KdTree.build(ids, points, leaf_size=16).to_bytes())
    top_k = TopKResults(ids[:40], 5)
    leaves_visited = tree.search(points[:40], top_k)

    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (vec_id, score) for _, _, vec_id, score in brute_force_top_k(rows[:40], rows, 5)
    ]
    assert list(zip(top_k.ids.ravel(), top_k.scores.ravel())) == expected
    assert leaves_visited < 40 * 256 / 4


def test_kth_score_from_previous_tree_prunes_next_tree_at_root():
    query = np.array([[1, 1]])
    top_k = TopKResults(np.array([-1]), 3)
    points = np.random.default_rng(1).integers(0, 10, (100, 2))
    assert KdTree.build(np.arange(100), points + 100, 4).search(query, top_k) > 0
    assert KdTree.build(np.arange(100, 200), points, 4).search(query, top_k) == 0


def test_partitioned_search_matches_brute_force(spark):
    rows = list(enumerate(np.random.default_rng(3).integers(-3, 4, (900, 6)).tolist()))
    rows += [
        *[(n, [3] * 6) for n in range(1000, 1400)],
        rows[50],
        (100, [-9] * 6),
        (2000, []),
        (2050, [9] * 9),
    ]
    invalid_rows = [(None, [9] * 6), (3000, None), (3050, [9, None])]
    vectors_df = vectors(spark, rows + invalid_rows)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 50 = 0"), vectors_df, 5, 100, 4, 3
    )
    assert_same_rows(
        result_df.collect(),
        brute_force_top_k([row for row in rows if row[0] % 50 == 0], rows, 5),
    )


def test_multi_pass_query_block_matches_brute_force(spark):
    points = np.random.default_rng(4).integers(-9, 10, (2 * QUERIES_PER_PASS + 1, 3))
    rows = list(enumerate(points.tolist()))
    result_df = top_inner_products(
        vectors(spark, rows), vectors(spark, rows[:60]), 2, shard_rows=3
    )
    assert_same_rows(result_df.collect(), brute_force_top_k(rows, rows[:60], 2))


def test_handles_fewer_than_k_candidates_and_raises_on_overflow(spark):
    two_row_df = vectors(spark, [(0, [1]), (1, [-2])])
    empty_df = vectors(spark, [])
    assert sorted(top_inner_products(two_row_df, two_row_df, 5).collect()) == [
        (0, 1, 1, -2),
        (1, 1, 0, -2),
    ]
    assert top_inner_products(two_row_df, empty_df, 5).collect() == []
    assert top_inner_products(empty_df, two_row_df, 5).collect() == []
    with pytest.raises(OverflowError):
        top_inner_products(two_row_df, vectors(spark, [(2, [2**62])]), 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    values = [
        [0.999, -0.001],
        [],
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    actual = evaluate_column_function(
        spark, lambda name: quantize(col(name), 256), values, "array<float>"
    )
    assert actual == [[255, -1], [], None, None, None, None, None]
