"""License detection by n-gram diagonal voting, using only built-in DataFrame functions.

Each word n-gram in a document is hashed and joined to its positions in the templates. Each hit
votes for a diagonal: its document position minus its template position. A verbatim copy puts all
votes on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent
one. Nearby diagonals are merged into the one with the most votes, and the resulting span is
verified by its word-level edit distance from the template.

Only the templates are broadcast, and only hits and one row per document are shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    decode,
    explode_outer,
    expr,
    first,
    floor,
    from_json,
    get,
    inline,
    least,
    levenshtein,
    lit,
    max_by,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from titlemart.functions.base import alias_columns
from titlemart.llm.frames import ascii_lower, repeat_rows, text_or_empty
from titlemart.llm.license_templates import DEFAULT_TEMPLATES, Template

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_TEMPLATE_WORDS = 20_000
MAX_TEMPLATE_CHARACTERS = 8 << 20

_DOCUMENT_COLUMNS = ("doc_id", "text_hash", "n_words")


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Summarize the licenses found in each row of ``docs``. Requires ``doc_id`` and ``text``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` hold the count, minimum and
    maximum start position, and labels of base template matches; ``labels`` covers all templates.
    Labels are distinct, sorted and comma-separated. ``score`` is the best match's similarity.

    Null text is treated as empty. Rows with no match get empty labels, null positions and a score
    of 0. Null ids, duplicate ids and duplicate rows are preserved. Other columns are ignored.
    """

    def collect_labels(condition: Column) -> Column:
        return array_join(sort_array(collect_set(when(condition, col("label")))), ",")

    base_start = when(col("base"), col("start_word"))
    agg_exprs = alias_columns(
        n_base=count(base_start),
        first_word=F.min(base_start),
        last_word=F.max(base_start),
        base_labels=collect_labels(col("base")),
        labels=collect_labels(lit(True)),
        score=coalesce(F.max("similarity"), lit(0.0)),
        copies=F.max(when(col("template").isNull(), col("hits"))),
    )
    summaries = (
        _find_matches(docs, templates).groupBy(*_DOCUMENT_COLUMNS).agg(*agg_exprs)
    )
    return repeat_rows(summaries.drop("text_hash"), "copies")


def find_license_spans(
    docs: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Return each match's ``doc_id``, ``label``, ``start_word``, ``end_word`` and ``similarity``.

    Word positions are zero-based and ``end_word`` is exclusive. Duplicate rows are reported once.
    """
    matches = _find_matches(docs, templates).where("template is not null")
    return matches.select("doc_id", "label", "start_word", "end_word", "similarity")


def _find_matches(docs: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Return verified spans, plus a null-template row per document with its input row count."""
    template_table = _build_template_table(docs.sparkSession, templates)
    return _verify_candidates(
        _merge_nearby_diagonals(_count_diagonal_votes(docs, template_table)),
        template_table,
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(WORD), 0)


def _ngram_hash(position_col: str, size: Column) -> Column:
    words = [
        when(size > n, get("words", col(position_col) + n)) for n in range(NGRAM_SIZE)
    ]
    return xxhash64(size, *words)


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if (
        not 0
        < sum(len(template.text) for template in templates)
        <= MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"Templates need 1 to {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    templates_json = json.dumps(
        [asdict(template) | {"template": n} for n, template in enumerate(templates)]
    )
    schema = "array<struct<template int, label string, text string, tolerance double, base boolean>>"
    template_rows = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(templates_json), schema))
    )
    length = F.size("words")
    return template_rows.withColumn("words", _tokenize(col("text"))).withColumns(
        {
            "length": length,
            "max_edits": floor(length * col("tolerance")).cast("int"),
            "gram_size": least(length, lit(NGRAM_SIZE)),
        }
    )


def _count_diagonal_votes(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the vote count, matched span and context words per document, template and diagonal."""
    lengths = [length for (length,) in templates.select("length").collect()]
    if not all(0 < length <= MAX_TEMPLATE_WORDS for length in lengths):
        raise ValueError(f"A template needs 1 to {MAX_TEMPLATE_WORDS} words.")
    ngram_sizes = sorted({min(length, NGRAM_SIZE) for length in lengths})
    template_ngrams = (
        templates.withColumn(
            "template_place", expr("explode(sequence(0, length - gram_size))")
        )
        .withColumn("gram", _ngram_hash("template_place", col("gram_size")))
        .select(
            "gram", "template", "template_place", "gram_size", "length", "max_edits"
        )
    )

    # Position -1 is a sentinel that never matches. It retains documents without hits in one pass.
    position = col("place")
    hashes = array(*[_ngram_hash("place", lit(size)) for size in ngram_sizes])
    doc_ngrams = (
        docs.select(
            "doc_id",
            *alias_columns(
                text_hash=xxhash64("text"), words=_tokenize(text_or_empty())
            ),
        )
        .withColumn("place", explode_outer(sequence(lit(-1), F.size("words") - 1)))
        .withColumn("gram", explode_outer(when(position >= 0, hashes)))
    )
    hits = (
        doc_ngrams.join(broadcast(template_ngrams), "gram", "left")
        .where("place < 0 or template is not null")
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("diagonal", expr("place - template_place"))
        .withColumn("context_start", expr("greatest(diagonal - max_edits, 0)"))
        .withColumn(
            "context", expr("slice(words, context_start + 1, length + 2 * max_edits)")
        )
    )
    return hits.groupBy(
        *_DOCUMENT_COLUMNS, "template", "max_edits", "diagonal", "context_start"
    ).agg(
        *alias_columns(
            hits=count("*"),
            votes=F.size(collect_set("template_place")),
            start_word=F.min(position),
            end_word=F.max(position + col("gram_size")),
            context=first("context"),
        )
    )


def _merge_nearby_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge diagonals within ``max_edits`` into the top-voted one; ties go to the earliest."""
    neighbor_window = (
        Window.partitionBy(*_DOCUMENT_COLUMNS, "template")
        .orderBy(col("diagonal") / (col("max_edits") + 0.5))
        .rangeBetween(-1, 1)
    )
    rank_key = struct(col("votes"), -col("diagonal"))
    merged = diagonals.withColumns(
        {
            "leader": max_by("diagonal", rank_key).over(neighbor_window),
            "votes": F.sum("votes").over(neighbor_window),
            "start_word": F.min("start_word").over(neighbor_window),
            "end_word": F.max("end_word").over(neighbor_window),
        }
    )
    return merged.where("leader <=> diagonal")


def _verify_candidates(candidates: DataFrame, templates: DataFrame) -> DataFrame:
    """Keep the spans within ``max_edits`` of their template, and add their ``similarity``."""

    def encode_words(words: Column) -> Column:
        """Encode each word as one character so that ``levenshtein`` counts word-level edits."""
        codes = transform(
            words, lambda word: F.hex(array_position("words", word) + 0x4E00)
        )
        return decode(unhex(array_join(codes, "")), "UTF-16BE")

    span = expr("slice(context, start_word - context_start + 1, end_word - start_word)")
    # A single edit invalidates at most gram_size n-grams.
    has_enough_votes = expr("votes > length - gram_size * (max_edits + 1)")
    edit_distance = when(
        has_enough_votes, levenshtein(encode_words(span), encode_words(col("words")))
    )
    template_lookup = templates.select(
        "template", "label", "base", "words", "length", "gram_size"
    )
    return (
        candidates.join(broadcast(template_lookup), "template", "left")
        .withColumn("edits", edit_distance)
        .where("template is null or edits <= max_edits")
        .withColumn("similarity", expr("1 - edits / length"))
        .withColumns(
            {name: col(name).cast("long") for name in ("start_word", "end_word")}
        )
    )
