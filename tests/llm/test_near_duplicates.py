import re
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from titlemart.llm import bag_minhash, overlap_search
from titlemart.llm.arrays import mix64
from titlemart.llm.bag_minhash import Bags, build_shingle_bags, compute_signatures
from titlemart.llm.frames import BROADCAST_BYTES_SETTING
from titlemart.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from titlemart.llm.overlap_search import find_cross_group_edges
from titlemart.operators.sets import create_literal_df


def count_shingles(text: str | None) -> Counter:
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return Counter(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def is_near_duplicate(left: Counter, right: Counter) -> bool:
    return 5 * (left & right).total() >= 4 * (left | right).total() > 0


def brute_force_classes(rows: list[tuple]) -> list[tuple]:
    bags, labels = [count_shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (rows[a][1] or "") == (rows[b][1] or "") or is_near_duplicate(
            bags[a], bags[b]
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    members = [
        [doc_id for (doc_id, _), other in zip(rows, labels) if other == label]
        for label in labels
    ]
    return [
        (
            doc_id,
            min(
                (member_id for member_id in ids if member_id is not None), default=None
            ),
            len(ids),
        )
        for (doc_id, _), ids in zip(rows, members)
    ]


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    words = text.split()
    for index in Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    base = random_text(1, 100)
    boilerplate = random_text(2, 80)
    chain = random_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "!?",
        "One!",
        *[apply_random_edits(base, seed, 1 + seed % 3) for seed in range(40)],
        *[
            f"{boilerplate} {random_text(10 + seed // 2, 12 + seed % 2)}"
            for seed in range(40)
        ],
        *[" ".join(chain[start : start + 100]) for start in range(0, 300, 9)],
        *[random_text(4, num_words) for num_words in (44, 54)],
        *[random_text(5, num_words) for num_words in (44, 55)],
        *[(random_text(6, 6) + " ") * repeats for repeats in (3, 20, 23)],
        random_text(7, 30_000),
        apply_random_edits(random_text(7, 30_000), 0, 100),
    ]
    return [
        *enumerate(texts),
        (3, "one"),
        (4, random_text(8, 20)),
        (None, base),
        (None, random_text(9, 9)),
    ]


def make_weighted_bags(*weights: np.ndarray) -> Bags:
    bag_ids, element_ids = np.nonzero(np.array(weights))
    return Bags(
        len(weights),
        bag_ids,
        mix64(element_ids.astype(np.uint64)),
        np.array(weights)[bag_ids, element_ids],
    )


def test_shingle_bag_weights_match_reference_counts():
    texts = [text or "" for _, text in make_edge_case_rows()]
    bags = build_shingle_bags(pa.array(texts), 5)
    for bag_id, text in enumerate(texts):
        assert sorted(bags.weight[bags.bag == bag_id]) == sorted(
            count_shingles(text).values()
        )


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 7), (3, 1000), (50, 4), (2000, 2), (9, 10**9)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(
    elements, heaviest
):
    left, right = np.random.default_rng(elements).integers(
        0, heaviest + 1, (2, elements)
    )
    left[0], signature_size = heaviest, 4096
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    left_signature, right_signature = compute_signatures(
        make_weighted_bags(left, right), signature_size
    )
    std_error = (similarity * (1 - similarity) / signature_size) ** 0.5
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=4 * std_error
    )


def test_signatures_are_independent_of_batching_and_initial_horizon(monkeypatch):
    weights = np.random.default_rng(1).integers(0, 20, (30, 8))
    batched = compute_signatures(make_weighted_bags(*weights), 64)
    monkeypatch.setattr(bag_minhash, "HORIZON_MARGIN", -4)
    assert (
        np.vstack([compute_signatures(make_weighted_bags(row), 64) for row in weights])
        == batched
    ).all()


def test_groups_match_brute_force_pairwise_comparison(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "text_key", "class_id"
    )
    assert_same_rows(group_near_duplicates(docs).collect(), brute_force_classes(rows))


def test_exact_search_finds_all_cross_group_edges_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(overlap_search, "BLOCK_UNITS", 60)
    monkeypatch.setattr(overlap_search, "PROBES_PER_BLOCK", 3)
    rng = Random(3)
    sets = [
        [*range(8), *rng.sample(range(8, 30), rng.randrange(7))] for _ in range(150)
    ]
    groups = [min(node, 100) for node in range(150)]
    rows = [
        (node, sets[node], group, groups.count(group))
        for node, group in enumerate(groups)
    ]
    nodes_df = create_literal_df(
        spark, rows, "node long, units array<long>, group long, group_size long"
    )
    expected = {
        (groups[a], groups[b])
        for a, b in combinations(range(150), 2)
        if groups[a] != groups[b]
        and is_near_duplicate(Counter(sets[a]), Counter(sets[b]))
    }
    assert {
        tuple(sorted(edge)) for edge in find_cross_group_edges(nodes_df, 0.8).collect()
    } == expected


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark, configure):
    configure({BROADCAST_BYTES_SETTING: 0})
    text = random_text(1, 100)
    retained_rows = [
        (2, apply_random_edits(text, 1, 1)),
        (4, "alone"),
        (5, None),
        (7, "twice"),
        (None, "no id"),
    ]
    duplicate_rows = [(3, text), (None, text), (6, ""), (7, "twice"), (None, "no id")]
    docs = with_conflicting_columns(
        documents(spark, retained_rows + duplicate_rows), "row", "text_key", "verdict"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.collect(), [(*row, *["extra"] * 4) for row in retained_rows]
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
