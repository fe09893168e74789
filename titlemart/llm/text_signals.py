"""Document-level text statistics as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from titlemart.functions.base import let, alias_columns

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5


def text_signals(text: Column) -> Column:
    """Return a struct of counts, all 0 for empty text. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_letters`` the letters and marks among them,
    and ``n_capitals`` the uppercase letters. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` the words covered by 5-grams that occur more than once.
    """

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"{char_class}+", ""))

    def build_signals(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
        signals = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(SYMBOL),
            "n_dup_lines": let(lines, _count_duplicates),
            "n_repeat_words": _count_repeated_words(words),
            "n_letters": count_chars(r"[\p{L}\p{M}]"),
            "n_capitals": count_chars(r"\p{Lu}"),
        }
        return struct(
            *[count.cast("long").alias(name) for name, count in signals.items()]
        )

    return let(regexp_extract_all(text, lit(WORD), 0), build_signals)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams, comparing strings only if a text has duplicate hashes."""

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            *alias_columns(window=concat_ws(" ", *get_ngram(start)), start=start)
        )

    def find_repeat_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            before = get(sorted_ngrams, index - 1)
            after = get(sorted_ngrams, index + 1)
            return (ngram["window"] == before["window"]) | (
                ngram["window"] == after["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(starts, count_newly_covered), lit(0), lambda acc, x: acc + x
        )

    starts = sequence(lit(0), size(words) - WINDOW_WORDS)
    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    exact_count = let(
        let(sort_array(transform(starts, to_ngram_struct)), find_repeat_starts),
        count_covered_words,
    )
    has_repeat = (size(words) > WINDOW_WORDS) & (let(hashes, _count_duplicates) > 0)
    return when(has_repeat, exact_count).otherwise(0)
