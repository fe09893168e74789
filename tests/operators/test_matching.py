"""Tests for fuzzy matching (checked against brute force) and connected components."""

from itertools import combinations, pairwise, product
from random import Random

from tests.comparing import assert_same_rows
from titlemart.operators.fuzzy import match_within_one_edit, match_by_prefix
from titlemart.operators.graph import connected_components
from titlemart.operators.sets import create_literal_df
from titlemart.operators.similarity import find_similar_sets


def generate_all_keys(alphabet: str, max_length: int) -> list[str]:
    lengths = range(1, max_length + 1)
    texts = (
        "".join(chars)
        for length in lengths
        for chars in product(alphabet, repeat=length)
    )
    return [text for text in texts if text == " ".join(text.split())]


def column(spark, name: str, values):
    return create_literal_df(spark, [(value,) for value in values], f"{name} string")


def is_single_typo(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        is_one_edit = sum(a != b for a, b in zip(shorter, longer)) == 1
    else:
        is_one_edit = any(
            longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
        )
    return is_one_edit and [*filter(str.isdigit, left)] == [*filter(str.isdigit, right)]


def test_match_within_one_edit_finds_all_pairs(spark):
    keys = [
        *generate_all_keys("ab 12", 4),
        "x" * 3000,
        "x" * 2999,
        "x" * 1500 + "y" + "x" * 1499,
    ]
    actual = match_within_one_edit(
        column(spark, "key", keys), column(spark, "target", keys)
    )
    candidate_pairs = [
        (a, b) for a, b in product(keys, keys) if abs(len(a) - len(b)) <= 1
    ]
    expected = [pair for pair in candidate_pairs if is_single_typo(*pair)]
    assert_same_rows(actual.select("key", "target").collect(), expected)


def test_match_by_prefix_respects_word_boundaries(spark):
    keys = generate_all_keys("ab ", 6)
    prefixes = Random(4).sample(keys, 120)
    expected = [
        (key, prefix)
        for key, prefix in product(keys, prefixes)
        if key.startswith(prefix + " ")
    ]
    actual = match_by_prefix(
        column(spark, "key", keys), column(spark, "stem", prefixes)
    )
    assert_same_rows(actual.select("key", "stem").collect(), expected)


def get_actual_and_expected_pairs(spark, sets: list[frozenset]) -> tuple[list, set]:
    """Return the pairs from `find_similar_sets` and from a brute-force Jaccard comparison."""
    similarities = {
        (a, b): (
            len(sets[a] & sets[b]),
            len(sets[a] & sets[b]) / len(sets[a] | sets[b]),
        )
        for a, b in combinations(range(len(sets)), 2)
    }
    expected = {
        (*pair, *metrics) for pair, metrics in similarities.items() if metrics[1] >= 0.8
    }
    df = create_literal_df(
        spark, enumerate(map(sorted, sets)), "set_id bigint, elements array<int>"
    )
    return [tuple(row) for row in find_similar_sets(df, 0.8).collect()], expected


def make_sets_at_threshold() -> list[frozenset]:
    rng = Random(6)
    unions = [rng.sample(range(60), 15) for _ in range(300)]
    splits = [(union, i % 4) for i, union in enumerate(unions)]
    return [
        frozenset(subset)
        for union, offset in splits
        for subset in (union[: 12 + offset], union[offset:])
    ]


def test_find_similar_sets_includes_all_pairs_at_threshold(spark):
    assert_same_rows(*get_actual_and_expected_pairs(spark, make_sets_at_threshold()))


def test_find_similar_sets_with_common_subset(spark):
    rng = Random(7)
    extras = [rng.sample(range(20, 45), rng.randrange(5)) for _ in range(500)]
    sets = list({frozenset([*range(12), *extra]) for extra in extras})
    assert_same_rows(*get_actual_and_expected_pairs(spark, sets))


def test_connected_components_of_long_chains_stars_and_loops(spark):
    shuffled = Random(7).sample(range(3000, 5000), 2000)
    expected = [range(3000), shuffled, range(5000, 6000), [6000], [6001, 6002]]
    edges = [
        *pairwise(expected[0]),
        *pairwise(shuffled),
        *[(5999, leaf) for leaf in expected[2]],
        (6000, 6000),
        (6001, 6002),
        (6002, 6001),
    ]
    nodes_by_component = {}
    edges_df = create_literal_df(spark, edges, "a int, b int")
    for node, component in connected_components(edges_df).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())
