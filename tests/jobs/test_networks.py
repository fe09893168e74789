from collections import Counter
from itertools import permutations
from random import Random

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows
from tests.tables import write_tables
from titlemart.expected_sql import expected_sql
from titlemart.operators.rosters import SMALL_GROUP_SIZE
from titlemart.plans.networks.studios import studio_influence, studio_networks
from titlemart.plans.networks.tags import similar_games_by_tags


def make_developer_lists(with_large_ones: bool) -> list[list[str]]:
    rng = Random(9)
    sizes = rng.choices([0, 1, 2, 3, SMALL_GROUP_SIZE], [1, 9, 9, 3, 1], k=70)
    sizes += [SMALL_GROUP_SIZE + 1, 40, 40, 70] * with_large_ones
    developer_lists = [
        [f"studio {n}" for n in rng.sample(range(220), size)] for size in sizes
    ]
    return developer_lists + developer_lists[-10:] + [["loner"]]


def write_catalogue(data_dir, developer_lists: list[list[str]]) -> str:
    rows = [
        {
            "app_id": str(n),
            "developers": ",".join(names).upper(),
            "publishers": ",".join(names[:2]),
        }
        for n, names in enumerate(developer_lists)
    ]
    return write_tables(data_dir, catalogue=rows)


@pytest.mark.parametrize("with_large_ones", [False, True])
def test_studio_influence_matches_reference_pagerank(spark, tmp_path, with_large_ones):
    developer_lists = make_developer_lists(with_large_ones)
    game_counts = Counter(studio for studios in developer_lists for studio in studios)
    edges = [edge for studios in developer_lists for edge in permutations(studios, 2)]
    out_degree = Counter(src for src, _ in edges)
    scores = dict.fromkeys(game_counts, 1 / len(game_counts))
    for _ in range(20):
        dangling_share = sum(scores[v] for v in game_counts if not out_degree[v]) / len(
            game_counts
        )
        contribs = dict.fromkeys(game_counts, dangling_share)
        for src, dst in edges:
            contribs[dst] += scores[src] / out_degree[src]
        scores = {v: 0.15 / len(game_counts) + 0.85 * contribs[v] for v in game_counts}

    actual = studio_influence(
        spark, write_catalogue(tmp_path, developer_lists)
    ).collect()
    assert_same_rows(actual, [(v, game_counts[v], scores[v]) for v in game_counts])


def test_partner_counts_are_exact_when_large_groups_overlap(spark, tmp_path):
    data_dir = write_catalogue(tmp_path, make_developer_lists(with_large_ones=True))
    assert_matches_sql(
        studio_networks(spark, data_dir), expected_sql(studio_networks), data_dir
    )


def test_similar_games_finds_all_pairs(spark, large_dir):
    actual_df = similar_games_by_tags(spark, large_dir)
    assert_matches_sql(actual_df, expected_sql(similar_games_by_tags), large_dir)
