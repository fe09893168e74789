"""Classification of title pairs as the same game or different games."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_union,
    col,
    concat,
    expr,
    length,
    levenshtein,
    log1p,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
)

from titlemart.functions.base import built_once, alias_columns, coalesce_zero
from titlemart.functions.numbers import as_double, safe_divide
from titlemart.functions.text import digits_of, folded, title_key
from titlemart.plans.learning.fitting import with_holdout, with_probability
from titlemart.plans.learning.sparse import Vocabulary
from titlemart.sources.tables import read_table
from titlemart.storage.scratch import materialize

EDIT_DISTANCE_THRESHOLD = 3
REG_PARAM = 0.002


def title_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a same-game classifier on labelled title pairs and score all pairs.

    Each word that appears in only one of the two titles is a separate feature. This lets the model
    learn that "edition" indicates the same game while "iii" indicates a different one.
    """
    labels = read_table(spark, data_dir, "title_labels").fillna("")
    pairs = materialize(_extract_pair_features(labels), "title-pairs")
    pairs = with_holdout(pairs, col("pair_hash"), col("same_game").isNotNull())
    train_filter = "same_game is not null and not held_out"
    vocabulary = Vocabulary(pairs.where(train_filter), "odd_words")
    size_hint = VectorSizeHint(
        inputCol="words", size=vocabulary.size, handleInvalid="optimistic"
    )
    assembler = VectorAssembler(
        inputCols=[*_similarity_features(), "words"], outputCol="features"
    )
    features_df = assembler.transform(
        size_hint.transform(vocabulary.with_vector(pairs, "words"))
    )
    columns = ("pair_id", "pair_hash", "same_game", "held_out", "features")
    features_df = materialize(
        features_df.select(*columns).withMetadata("features", {}), "features"
    )

    # Deduplicate so that a repeated labelled pair counts as one training example.
    examples = features_df.where(train_filter).drop("pair_id").distinct()
    train_df = materialize(
        examples.withColumn("label", as_double("same_game")), "examples"
    )
    scored = with_probability(features_df, train_df, REG_PARAM)
    return scored.select("pair_id", "same_game", "held_out", "probability")


def _extract_pair_features(labels: DataFrame) -> DataFrame:
    """Compute each pair's similarity features and ``odd_words``, the words in only one title."""
    titles = array("source_title", "store_title")
    tokenized = (
        labels.withColumn(
            "keys", transform(titles, lambda title: title_key(folded(title)))
        )
        .withColumns({"a": expr("keys[0]"), "b": expr("keys[1]")})
        .withColumns({"a_words": split("a", " "), "b_words": split("b", " ")})
    )
    differing_words = concat(
        array_except("a_words", "b_words"), array_except("b_words", "a_words")
    )
    pair_hash = xxhash64(sort_array(titles))
    feature_columns = alias_columns(
        pair_hash=pair_hash, odd_words=differing_words, **_similarity_features()
    )
    return tokenized.select("pair_id", "same_game", *feature_columns)


@built_once
def _similarity_features() -> dict[str, Column]:
    a, b = col("a"), col("b")
    num_shared_words = size(array_intersect("a_words", "b_words"))
    features = {
        "same_text": col("source_title") == col("store_title"),
        "same_key": (a == b) & (a != ""),
        "lacks_key": (a == "") | (b == ""),
        "one_error": levenshtein(a, b, 1) == 1,
        "few_errors": levenshtein(a, b, EDIT_DISTANCE_THRESHOLD) >= 0,
        "same_digits": digits_of(a) == digits_of(b),
        "same_word_count": size("a_words") == size("b_words"),
        "adds_ending": (a != b) & (a.startswith(b) | b.startswith(a)),
        "adds_opening": (a != b) & (a.endswith(b) | b.endswith(a)),
        "word_overlap": safe_divide(
            num_shared_words, size(array_union("a_words", "b_words"))
        ),
        "length_gap": log1p(F.abs(length(a) - length(b))),
    }
    return {
        name: coalesce_zero(as_double(feature)) for name, feature in features.items()
    }
