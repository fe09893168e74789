"""Toxicity scoring with positive-unlabelled (PU) learning.

Moderators label toxic documents, but rarely clean ones. Given the fraction of toxic documents (the
class prior), the risk on clean documents equals the risk on unlabelled text minus the toxic
contribution. That estimate turns negative when a model overfits, and is then corrected by gradient
ascent (Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

The classifier is a linear model over hashed words and word prefixes. It is fitted on a bounded
sample and applied to the full text of every document without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode_outer,
    lit,
    log,
    xxhash64,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.adam import Adam
from titlemart.llm.arrays import to_list_array, sizes_to_offsets
from titlemart.llm.words import TokenizedTexts
from titlemart.llm.workers import map_texts
from titlemart.storage.scratch import materialized

# Prefixes of these byte lengths approximate stemming, so inflected forms share features.
STEM_BYTE_LENGTHS = (4, 5, 6, 7, 8, 10, 12)
MIN_CONFIRMED_PER_FEATURE = 2
STEPS, LEARNING_RATE = 400, 0.3
# L1 penalty, scaled by the inverse square root of the number of confirmed examples.
WEIGHT_PENALTY = 0.008
# Fraction of feature values dropped at each step. Toxic words co-occur, so without dropout the
# first ones learned explain the examples and the rest get almost no weight.
DROPOUT = 0.5
_FILTER_BITS = 20


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Linear model over sorted ``features``. ``weights`` are >= 0, so matches only raise a score."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        text_idx, feature_idx, values = _build_feature_matrix(texts, self.features)
        margins = (
            np.bincount(text_idx, self.weights[feature_idx] * values, len(texts))
            + self.bias
        )
        return pa.array(_sigmoid(margins))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column computed from the full ``text``; higher means more likely toxic.

    Null and empty texts get the model's minimum score. An existing ``score`` column is replaced;
    other columns and duplicate rows are preserved.
    """
    return docs.withColumn("score", map_texts(docs, model.scores, "double"))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.where(map_texts(docs, model.scores, "double") < threshold)


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 5_000,
    max_unlabelled: int = 20_000,
    max_features: int = 2_000,
) -> ToxicityModel:
    """Fit a model on ``docs``, using the ``doc_id`` values in ``confirmed`` as positive labels.

    ``prior`` is the fraction of ``docs`` that are toxic. Training samples, by id hash, at most
    ``max_confirmed`` confirmed documents and ``max_unlabelled`` from all documents. Only the
    sample's values for up to ``max_features`` features are collected to the driver. Rows with a
    null id are dropped, and ids are deduplicated. With no confirmed documents, or a prior of 0,
    the model scores every text 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError("The prior is a share from 0 to 1.")
    sample = _sample_training_data(docs, confirmed, max_confirmed, max_unlabelled)
    with materialized(sample, "toxicity-sample") as sample:
        label_counts = sample.select(
            count_if("confirmed"), count_if("unlabelled")
        ).first()
        if not (label_counts[0] and prior):
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
        features = _select_features(sample, *label_counts, max_features)
        return_type = "array<struct<feature int, value float>>"
        vectors = map_texts(
            sample, partial(_build_feature_lists, features=features), return_type
        )
        examples = (
            sample.withColumn("evidence", vectors)
            .drop("text")
            .toArrow()
            .sort_by("doc_id")
        )
    return ToxicityModel(features, *_minimize_risk(examples, len(features), prior))


def non_negative_risk(
    margins: np.ndarray,
    is_confirmed: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under sigmoid loss, and the gradient for the margins.

    If the estimated risk on clean documents is negative, the gradient only increases that term.
    """
    scores = _sigmoid(margins)
    positive_weights = prior * is_confirmed / is_confirmed.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = negative_weights @ scores
    score_grad = (
        negative_weights - positive_weights if negative_risk >= 0 else -negative_weights
    )
    return positive_risk + max(negative_risk, 0.0), score_grad * scores * (1 - scores)


def _minimize_risk(
    examples: pa.Table, n_features: int, prior: float
) -> tuple[np.ndarray, float]:
    vectors = examples["evidence"].combine_chunks()
    example_idx = vectors.value_parent_indices().to_numpy()
    feature_idx, values = (field.to_numpy() for field in vectors.flatten().flatten())
    is_confirmed = examples["confirmed"].to_numpy()
    is_unlabelled = examples["unlabelled"].to_numpy()

    weights, bias = np.zeros(n_features), np.zeros(1)
    optimizer = Adam([weights, bias])
    penalty = prior * WEIGHT_PENALTY / is_confirmed.sum() ** 0.5
    rng = np.random.default_rng(0)
    for step in range(STEPS):
        masked_values = (
            values * (rng.random(len(values), np.float32) >= DROPOUT) / (1 - DROPOUT)
        )
        margins = (
            np.bincount(
                example_idx, weights[feature_idx] * masked_values, len(examples)
            )
            + bias
        )
        _, margin_grad = non_negative_risk(margins, is_confirmed, is_unlabelled, prior)
        weight_grad = np.bincount(
            feature_idx, margin_grad[example_idx] * masked_values, n_features
        )
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        optimizer.step(
            [weight_grad + penalty, margin_grad.sum(keepdims=True)], learning_rate
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _sample_training_data(
    docs: DataFrame, confirmed: DataFrame, max_confirmed: int, max_unlabelled: int
) -> DataFrame:
    """Sample ids before joining to the texts, so that only the sampled texts are shuffled."""

    def sample_ids(ids: DataFrame, size: int, role: str) -> DataFrame:
        sampled = ids.orderBy(xxhash64("doc_id"), "doc_id").limit(size)
        return sampled.withColumn("role", lit(role))

    ids = docs.select("doc_id").dropna().distinct()
    confirmed_ids = ids.join(confirmed.select("doc_id").distinct(), "doc_id")
    sampled = sample_ids(confirmed_ids, max_confirmed, "confirmed").union(
        sample_ids(ids, max_unlabelled, "unlabelled")
    )
    role_flags = {
        role: F.max(col("role") == role) for role in ("confirmed", "unlabelled")
    }
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    return texts.groupBy("doc_id").agg(*alias_columns(text=F.max("text"), **role_flags))


def _select_features(
    sample: DataFrame, n_confirmed: int, n_unlabelled: int, max_features: int
) -> np.ndarray:
    """Select the features most significantly overrepresented in confirmed documents."""
    doc_features = map_texts(sample, _distinct_features, "array<long>")
    counts = (
        sample.withColumn("present", doc_features)
        .withColumn("feature", explode_outer("present"))
        .groupBy("feature")
        .agg(*alias_columns(seen=count_if("confirmed"), usual=count_if("unlabelled")))
        .dropna()
    )
    observed = col("seen")
    expected = (col("usual") + 1) * (n_confirmed / (n_unlabelled + 1))
    log_likelihood_ratio = observed * log(observed / expected) - observed + expected
    candidates = counts.where(
        (observed >= MIN_CONFIRMED_PER_FEATURE) & (observed > expected)
    )
    selected = (
        candidates.orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
        .select("feature")
        .toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index and hash of each feature occurrence, and each text's word count."""
    words = TokenizedTexts(texts)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    index_arrays = [text_idx]
    hash_arrays = [~words.hashes()]
    starts, lengths = words.starts, words.lengths
    for prefix_length in STEM_BYTE_LENGTHS:
        eligible = np.flatnonzero(lengths >= prefix_length)
        text_idx = text_idx[eligible]
        starts = starts[eligible]
        lengths = lengths[eligible]
        index_arrays.append(text_idx)
        hash_arrays.append(
            words.hash_spans(starts, np.full(len(starts), prefix_length))
        )
    return np.concatenate(index_arrays), np.concatenate(hash_arrays), words.counts


def _distinct_features(texts: pa.Array) -> pa.Array:
    text_idx, hashes, _ = _extract_features(texts)
    offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    hashes_by_text = np.split(
        hashes[text_idx.argsort(kind="stable")].view(np.int64), offsets[1:]
    )[:-1]
    return pa.array(
        [np.unique(group) for group in hashes_by_text], pa.list_(pa.int64())
    )


def _build_feature_matrix(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse (COO) text-by-feature matrix of square roots of length-normalized counts."""
    text_idx, hashes, n_words = _extract_features(texts)
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[features >> 64 - _FILTER_BITS] = True
    candidates = np.flatnonzero(
        prefilter.take((hashes >> 64 - _FILTER_BITS).view(np.int64))
    )
    feature_idx = features.searchsorted(hashes[candidates]).clip(max=len(features) - 1)
    is_match = features[feature_idx] == hashes[candidates]
    packed_idx, counts = np.unique(
        text_idx[candidates][is_match] << 32 | feature_idx[is_match], return_counts=True
    )
    text_idx = packed_idx >> 32
    return (
        text_idx,
        packed_idx & 0xFFFFFFFF,
        np.sqrt(counts / (1 + n_words[text_idx] / 1000)),
    )


def _build_feature_lists(texts: pa.Array, features: np.ndarray) -> pa.Array:
    text_idx, feature_idx, values = _build_feature_matrix(texts, features)
    fields = [feature_idx.astype(np.int32), values.astype(np.float32)]
    entries = pa.StructArray.from_arrays(fields, ["feature", "value"])
    return to_list_array(
        entries, sizes_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
