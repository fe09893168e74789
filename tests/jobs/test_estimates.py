"""Test approximate aggregations on inputs too large for the sketches to represent exactly."""

import math
from bisect import bisect_left, bisect_right
from random import Random

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from tests.odd_rows import make_edge_case_tables
from tests.tables import write_tables
from titlemart.expected_sql import expected_sql
from titlemart.plans.analytics.returns import attention_return_index
from titlemart.plans.profiling import estimates
from titlemart.plans.profiling.overlap import TITLE_SETS, title_overlap
from titlemart.sources.tables import TEXT_COLUMNS

TITLE_RANGES = {
    "catalogue": range(120_000),
    "monthly_stats": range(70_000, 170_000),
    "critic_reviews": range(100_000, 130_000),
}


def hours_of(title: int) -> int:
    return 0 if title % 3 == 0 else title * title % 999_983


@pytest.fixture(scope="module")
def many_titles_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("titles"),
        catalogue=[{"name": f"Game {title}"} for title in TITLE_RANGES["catalogue"]],
        critic_reviews=[
            {"name": f"GAME: {title}"} for title in TITLE_RANGES["critic_reviews"]
        ]
        * 2,
        monthly_stats=[
            {
                "game": f"game {n}",
                "year": "2020",
                "month": "1",
                "hours_watched": str(hours_of(n)),
            }
            for n in TITLE_RANGES["monthly_stats"]
        ],
    )


def test_title_overlap_is_within_three_percent(spark, many_titles_dir):
    actual = dict(estimates.approx_title_overlap(spark, many_titles_dir).collect())
    for name, sources in TITLE_SETS.items():
        title_sets = [set(TITLE_RANGES[source]) for source in sources]
        assert abs(actual[name] - len(set.intersection(*title_sets))) <= 0.03 * len(
            set.union(*title_sets)
        )


def test_title_overlap_is_exact_for_small_inputs(spark, odd_dir):
    _, expected = run_reference_sql(expected_sql(title_overlap), odd_dir)
    actual = estimates.approx_title_overlap(spark, odd_dir).collect()
    assert_same_rows(actual, [row[:2] for row in expected])


def test_cardinalities_are_within_three_percent(spark, many_titles_dir):
    rows = estimates.approx_column_cardinality(spark, many_titles_dir).collect()
    actual = {row[:2]: row[2:] for row in rows}
    assert actual["critic_reviews", "name"] == (60_000, pytest.approx(30_000, rel=0.03))
    assert actual["catalogue", "name"] == (120_000, pytest.approx(120_000, rel=0.03))
    assert all(
        distinct_count <= non_empty_count
        for non_empty_count, distinct_count in actual.values()
    )


def test_cardinalities_are_exact_for_small_inputs(spark, odd_dir):
    tables, expected = make_edge_case_tables(), []
    for source, columns in TEXT_COLUMNS.items():
        for column in columns:
            non_empty_values = [row[column] for row in tables[source] if row[column]]
            expected.append(
                (source, column, len(non_empty_values), len(set(non_empty_values)))
            )
    assert_same_rows(
        estimates.approx_column_cardinality(spark, odd_dir).collect(), expected
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark, many_titles_dir):
    hours = sorted(map(hours_of, TITLE_RANGES["monthly_stats"]))
    (year_stats,) = estimates.approx_hours_quantiles(spark, many_titles_dir).collect()
    assert year_stats.entries == len(hours)
    for name, probability in estimates.QUANTILES.items():
        assert year_stats[name] in hours
        assert bisect_left(hours, year_stats[name]) <= (probability + 0.001) * len(
            hours
        )
        assert bisect_right(hours, year_stats[name]) >= (probability - 0.001) * len(
            hours
        )


def test_return_index_favors_games_with_more_owners_than_hours_predict(spark, tmp_path):
    rng = Random(10)
    hours = {app_id: int(math.exp(rng.uniform(5, 15))) for app_id in range(3, 60)}
    owners = {
        app_id: int(hours_watched * rng.uniform(0.8, 1.2))
        for app_id, hours_watched in hours.items()
    }
    overperformer_id, underperformer_id = 1, 2
    hours |= {overperformer_id: 200, underperformer_id: 9_000_000, 60: 0}
    owners |= {overperformer_id: 20_000, underperformer_id: 90_000, 60: 5}
    data_dir = write_tables(
        tmp_path,
        catalogue=[
            {
                "app_id": str(app_id),
                "name": f"Game {app_id}",
                "estimated_owners": f"{count} - {count}",
            }
            for app_id, count in owners.items()
        ],
        monthly_stats=[
            {
                "game": f"Game {app_id}",
                "year": "2020",
                "month": "1",
                "hours_watched": str(hours_watched),
            }
            for app_id, hours_watched in hours.items()
        ],
        monthly_totals=[{"year": "2020", "month": "1"}],
    )
    games = sorted(attention_return_index(spark, data_dir).collect())

    assert [game.position for game in games] == list(range(1, 60))
    assert (games[0].app_id, games[-1].app_id) == (overperformer_id, underperformer_id)
    assert sum(game.owners_return for game in games) == pytest.approx(0, abs=1e-4)
    assert sum(game.owners_return**2 for game in games) == pytest.approx(
        len(games), abs=1e-3
    )
    assert {(game.approval_return, game.critics_return) for game in games} == {
        (None, None)
    }


def test_return_index_is_finite_for_edge_case_rows(spark, odd_dir):
    games = attention_return_index(spark, odd_dir).collect()
    assert games and all(math.isfinite(game.return_index) for game in games)
    for game in games:
        assert game.position == 1 + sum(
            other.return_index > game.return_index for other in games
        )
