"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive windows, as in Kocmi and Bojar (2017), so windows from many texts
can be batched and cost is linear in text length. The model predicts a language distribution for
each byte, and these are mean-pooled per document. Inference does not require a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, length, lit, pmod, substring, xxhash64

from titlemart.functions.base import alias_columns
from titlemart.llm.adam import Adam
from titlemart.llm.arrays import enumerate_runs, sizes_to_offsets
from titlemart.llm.frames import size_aware_join, text_or_empty, with_struct_fields
from titlemart.llm.gru import PAD, GruNetwork
from titlemart.llm.workers import map_texts, get_bytes_and_offsets
from titlemart.operators.ranking import top_n_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 64
WINDOWS_PER_PASS = 512
EXCERPT_CHARACTERS = 256
BATCH_WINDOWS = 64
LEARNING_RATE = 0.03
MAX_GRADIENT_NORM = 1.0


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A GRU classifier whose class labels are ``languages``."""

    languages: tuple[str, ...]
    network: GruNetwork

    def label_bytes(self, text: str) -> list[str]:
        """Return the most likely language for each byte, to locate language switches in a text."""
        data = np.frombuffer(text.encode(), np.uint8)
        starts = np.arange(0, len(data), WINDOW_BYTES)
        labels = self.network.probabilities(
            _extract_windows(data, starts, len(data))
        ).argmax(axis=1)
        return [self.languages[label] for label in labels.T.ravel()[: len(data)]]

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Mean-pool the per-byte language probabilities of each text."""
        data, offsets = get_bytes_and_offsets(texts)
        sizes = np.diff(offsets)
        text_idx, window_idx = enumerate_runs(-(-sizes // WINDOW_BYTES))
        starts = offsets[text_idx] + window_idx * WINDOW_BYTES
        ends = offsets[text_idx + 1]
        sums = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_idx), WINDOWS_PER_PASS):
            batch = slice(batch_start, batch_start + WINDOWS_PER_PASS)
            probs = self.network.probabilities(
                _extract_windows(data, starts[batch], ends[batch])
            )
            np.add.at(sums, text_idx[batch], probs.sum(axis=0, dtype=float).T)
        return np.minimum(sums / np.maximum(sizes, 1)[:, None], 1)

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the most likely language and its pooled probability for each text."""
        has_letter = np.array(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()], bool
        )
        probs = np.pad(self.pooled(texts) * has_letter[:, None], [(0, 0), (1, 0)])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1)], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict the language of the full ``text``, adding ``lang_pred`` and a ``score`` in [0, 1].

    The result is ``und`` with score 0 if the text is null or has no letters, or ``model`` is None.
    Ties resolve to the language that sorts first. Existing columns with these names are
    overwritten; other columns and duplicate rows are kept.
    """
    if model is None:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    return with_struct_fields(
        docs, map_texts(docs, model.predict, "lang_pred string, score double")
    )


def fit_languages(
    docs: DataFrame,
    max_per_language: int = 1000,
    max_examples: int = 100_000,
    hidden_size: int = 16,
    steps: int = 300,
) -> LanguageModel | None:
    """Train on rows with a ``lang`` and at least one letter in ``text``; return None if none exist.

    Samples up to ``max_per_language`` documents per language and ``max_examples`` in total by a
    hash of ``doc_id`` and ``text``, taking one excerpt from each at a pseudorandom offset. Training
    is class-balanced. Increase ``hidden_size`` and ``steps`` for more than a few languages.
    """
    examples = _sample_training_data(docs, max_per_language, max_examples).toArrow()
    if not len(examples):
        return None
    examples = examples.sort_by([("lang", "ascending"), ("excerpt", "ascending")])
    encoded_labels = examples["lang"].combine_chunks().dictionary_encode()
    languages = tuple(encoded_labels.dictionary.to_pylist())
    class_offsets = sizes_to_offsets(np.bincount(encoded_labels.indices.to_numpy()))
    data, offsets = get_bytes_and_offsets(examples["excerpt"].combine_chunks())

    rng = np.random.default_rng(0)
    network = GruNetwork.initial(hidden_size, len(languages), rng)
    optimizer = Adam(network)
    for step in range(steps):
        labels = rng.integers(len(languages), size=BATCH_WINDOWS)
        example_idx = rng.integers(class_offsets[labels], class_offsets[labels + 1])
        starts = rng.integers(offsets[example_idx], offsets[example_idx + 1])
        _, grads = network.loss_and_gradient(
            _extract_windows(data, starts, offsets[example_idx + 1]), labels
        )
        grad_norm = sum((grad**2).sum() for grad in grads) ** 0.5
        clipped_grads = [grad / max(1, grad_norm / MAX_GRADIENT_NORM) for grad in grads]
        optimizer.step(clipped_grads, LEARNING_RATE * (1 - step / steps))
    return LanguageModel(languages, network)


def _sample_training_data(
    docs: DataFrame, max_per_language: int, max_examples: int
) -> DataFrame:
    """Sample excerpts, first downsampling each language to about twice its quota to avoid skew."""
    labelled_df = docs.where("lang is not null").select(
        "doc_id", *alias_columns(lang=col("lang").cast("string"), text=text_or_empty())
    )
    doc_hash = xxhash64("doc_id", "text")
    with_counts_df = size_aware_join(
        labelled_df, labelled_df.groupBy("lang").count(), "lang"
    )
    sampled_df = with_counts_df.where(pmod(doc_hash, "count") < 2 * max_per_language)
    start = (
        pmod(doc_hash, greatest(length("text") - EXCERPT_CHARACTERS, lit(0)) + 1) + 1
    )
    excerpts_df = sampled_df.where(col("text").rlike(r"\p{L}")).select(
        "lang",
        *alias_columns(
            draw=doc_hash,
            excerpt=substring("text", start.cast("int"), EXCERPT_CHARACTERS),
        ),
    )
    ranked_df = top_n_per_group(
        excerpts_df.distinct(), ["lang"], [col("draw")], max_per_language
    )
    return (
        ranked_df.orderBy("position", "lang")
        .limit(max_examples)
        .select("lang", "excerpt")
    )


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray | int
) -> np.ndarray:
    indices = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(indices < ends, data.take(indices, mode="clip"), np.int16(PAD))
