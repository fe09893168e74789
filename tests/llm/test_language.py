"""Tests use synthetic languages, two of which differ only in character order."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import documents, with_conflicting_columns
from titlemart.llm.gru import PAD, GruNetwork
from titlemart.llm.language import LanguageModel, fit_languages, identify_languages
from titlemart.operators.sets import create_literal_df

SYLLABLES = {"up": ["abc", "def"], "down": ["cba", "fed"], "round": ["öü", "ößü"]}


def make_sentence(language: str, num_words: int, seed: int = 0) -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def make_labelled_docs(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, make_sentence(lang, 3 + n, n), lang)
        for lang in SYLLABLES
        for n in range(60)
    ]
    rows += [
        *rows[:5],
        (None, "abc", "up"),
        (1, None, "none"),
        (2, "12", "digits"),
        (3, "abc", None),
    ]
    docs = with_conflicting_columns(
        make_labelled_docs(spark, rows), "draw", "excerpt", "position"
    )
    return fit_languages(docs, max_per_language=40, steps=60)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = GruNetwork(
        *(array.astype(float) for array in GruNetwork.initial(3, 2, rng))
    )
    windows = np.array([[1, 2, 0], [2, 2, PAD], [0, 1, PAD], [1, PAD, PAD]])
    labels = np.array([0, 1, 1])
    loss, gradient = network.loss_and_gradient(windows, labels)
    for name, param_grad in gradient._asdict().items():
        direction = rng.normal(size=param_grad.shape)
        perturbed = network._replace(
            **{name: getattr(network, name) + 1e-7 * direction}
        )
        loss_delta = perturbed.loss_and_gradient(windows, labels)[0] - loss
        assert loss_delta / 1e-7 == pytest.approx(
            (param_grad * direction).sum(), rel=1e-4
        )


def test_padding_does_not_affect_probabilities(model):
    window = np.frombuffer(b"abc fed", np.uint8).astype(int)[:, None]
    padded = np.vstack([window, np.full((20, 1), PAD)])
    probabilities = model.network.probabilities
    assert probabilities(padded)[:7] == pytest.approx(probabilities(window), abs=1e-5)


def test_predicts_from_full_text_and_marks_non_alphabetic_text_undetermined(
    spark, model
):
    expected = [
        *[(make_sentence(lang, 5, 999), lang) for lang in SYLLABLES],
        (make_sentence("up", 2000) + " " + make_sentence("down", 30_000), "down"),
        *[(text, "und") for text in (None, "", "", " 12 ?! 😀")],
    ]
    docs = with_conflicting_columns(
        documents(spark, [(None, text) for text, _ in expected]), "score"
    )
    actual = identify_languages(docs, model).collect()
    assert model.languages == ("down", "round", "up")
    assert [(row.text, row.lang_pred) for row in actual] == expected
    assert all(
        0.8 < row.score <= 1 if row.lang_pred != "und" else row.score == 0
        for row in actual
    )


def test_every_byte_is_labelled(model):
    labels = model.label_bytes(
        make_sentence("up", 20) + " " + make_sentence("down", 20)
    )
    assert (len(labels), set(labels[:125]), set(labels[155:])) == (
        279,
        {"up"},
        {"down"},
    )


def test_ties_resolve_to_first_language():
    network = GruNetwork.initial(2, 2, np.random.default_rng(0))
    uniform_model = LanguageModel(
        ("a", "b"), network._replace(outputs=0 * network.outputs)
    )
    assert uniform_model.predict(pa.array(["x"])).to_pylist() == [
        {"lang_pred": "a", "score": 0.5}
    ]


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained = fit_languages(make_labelled_docs(spark, []))
    assert identify_languages(documents(spark, [(1, "abc")]), untrained).first()[
        2:
    ] == ("und", 0.0)
    assert identify_languages(documents(spark, []), model).collect() == []
