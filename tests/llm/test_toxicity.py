"""Tests use made-up words as placeholders for toxic terms."""

from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)
from titlemart.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    non_negative_risk,
    score_toxicity,
)
from titlemart.operators.sets import create_literal_df

VOCABULARY = random_text(0, 300).split()


def comment(seed: int, is_toxic: bool) -> str:
    rng = Random(seed)
    toxic_terms = [
        rng.choice(["zorx", "quuz"]) + rng.choice(["", "y", "ing"]) for _ in range(3)
    ]
    return " ".join(
        rng.choices(VOCABULARY, k=rng.randrange(20, 90)) + toxic_terms * is_toxic
    )


def ids(spark, values):
    return create_literal_df(spark, zip(values), "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, comment(n, n % 5 == 0)) for n in range(600)]
    rows += [*rows[:20], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 1000)]
    docs = with_conflicting_columns(
        documents(spark, rows), "confirmed", "role", "feature"
    )
    return fit_toxicity(docs, ids(spark, [*range(0, 200, 5), 0, None, 5000]), prior=0.2)


def test_model_generalizes_with_one_third_of_positives_labelled(spark, model):
    rows = [(n, comment(n, n % 2 == 0)) for n in range(2000, 2200)]
    scored_rows = score_toxicity(documents(spark, rows), model).collect()
    assert (
        sum((row.score >= 0.3) == (row.doc_id % 2 == 0) for row in scored_rows) >= 196
    )


def test_scores_edge_case_rows_and_preserves_columns(spark, model):
    unseen_forms = "Zorxest quuzful ZORXED!"
    long_text = " ".join(comment(n, n >= 2000) for n in range(3000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "twice"),
        (None, "twice"),
        (50, unseen_forms),
        (51, long_text),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")

    scores = {row.text: row.score for row in score_toxicity(docs, model).collect()}
    assert (
        0
        < scores[None]
        == scores[""]
        == min(scores.values())
        < max(scores.values())
        <= 1
    )
    assert drop_toxic(docs, model, 0.3).collect() == [
        (*row, "extra", "extra") for row in rows[:-2]
    ]


def test_term_that_only_cooccurs_in_training_is_detected_in_isolation(spark):
    toxic_suffixes = {0: " zorx", 5: " zorx quuz"}
    rows = [(n, comment(n, False) + toxic_suffixes.get(n % 10, "")) for n in range(600)]
    fitted_model = fit_toxicity(
        documents(spark, rows), ids(spark, range(0, 600, 5)), prior=0.2
    )
    unseen_docs = documents(
        spark, [(n, comment(700, False) + " quuz" * n) for n in (0, 3)]
    )
    assert [
        row.doc_id for row in drop_toxic(unseen_docs, fitted_model, 0.3).collect()
    ] == [0]


def test_predicts_non_toxic_without_labelled_positives(spark):
    docs = documents(spark, [(1, "zorx")])
    assert (
        score_toxicity(docs, fit_toxicity(docs, ids(spark, []), 0.2)).first().score == 0
    )
    empty_df = documents(spark, [])
    assert (
        score_toxicity(empty_df, fit_toxicity(empty_df, ids(spark, [1]), 0.2)).collect()
        == []
    )
    assert (
        0
        <= score_toxicity(docs, fit_toxicity(docs, ids(spark, [1]), 0.2)).first().score
        < 0.3
    )


def test_negative_class_risk_is_clamped_at_zero():
    positive_mask = np.array([True, True, False, False, False])

    def compute_risk(margins):
        return non_negative_risk(
            np.array(margins, float), positive_mask, ~positive_mask, 0.4
        )

    margins = np.array([0.5, -1, 0.2, 1, -0.3])
    risk, gradient = compute_risk(margins)
    numerical_gradient = [
        (compute_risk(margins + 1e-6 * direction)[0] - risk) / 1e-6
        for direction in np.eye(5)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)

    overfitted_risk, gradient = compute_risk([5, 5, -5, -5, -5])
    assert overfitted_risk == pytest.approx(0.4 / (1 + np.exp(5)))
    assert (np.sign(gradient) == [1, 1, -1, -1, -1]).all()
