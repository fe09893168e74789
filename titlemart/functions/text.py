"""Column expressions for trimming strings, building join keys and parsing comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    left,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    translate,
    trim,
    when,
)

from titlemart.functions.base import column_function

WHITE_SPACE = " \t\r\n"
# Language lists are formatted like ['Aldric', "N'karo"], so brackets and quotes are trimmed too.
LANGUAGE_PADDING = WHITE_SPACE + "[]'\""
# Symbols that are removed from titles rather than treated as word separators.
TRADEMARK_SYMBOLS = "™®©"
# Accented letters and their ASCII replacements in name keys, aligned by position.
ACCENTED_LETTERS = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ"
UNACCENTED_LETTERS = "aaaaaaceeeeiiiinooooouuuuyy"

# One match consumes a run of words separated by single spaces, so most titles need only one.
_SEPARATOR_AND_WORDS = r"\P{Alnum}*(\p{Alnum}*(?: \p{Alnum}+)*+)"


@column_function
def trimmed(text: Column) -> Column:
    """Trim surrounding spaces, tabs and line endings. Null becomes an empty string."""
    return btrim(coalesce(text, lit("")), lit(WHITE_SPACE))


@column_function
def looks_like(text: Column, pattern: str) -> Column:
    """Return whether the trimmed string fully matches a regex; null for null input."""
    return text.rlike(rf"\A[ \t\r\n]*(?:{pattern})[ \t\r\n]*\z")


@column_function
def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace."""
    return trimmed(text) == ""


@column_function
def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null. Whitespace is preserved."""
    return nullif(text, lit(""))


@column_function
def is_set(flag: Column) -> Column:
    """Return whether a string flag is ``true`` (case-insensitive); never null."""
    return flag.isNotNull() & looks_like(flag, "(?i:true)")


@column_function
def is_boolean(flag: Column) -> Column:
    """Return whether a string flag is ``true`` or ``false`` (case-insensitive)."""
    return looks_like(flag, "(?i:true|false)")


@column_function
def title_key(title: Column) -> Column:
    """Build the cross-source join key: lowercase ASCII words separated by single spaces.

    Null, punctuation-only and non-Latin titles produce an empty key, which must never be joined on.
    """
    stripped = coalesce(title, lit(""))
    for symbol in TRADEMARK_SYMBOLS:
        stripped = replace(stripped, lit(symbol))
    text = coalesce(when(_is_ascii(title), title), stripped)
    return trim(regexp_replace(lower(text), _SEPARATOR_AND_WORDS, " $1"))


@column_function
def has_title_key(title: Column) -> Column:
    """Return whether ``title_key`` is non-empty, without the cost of computing it; never null."""
    starts_with_capital = title.between("A", "Zz")
    # The dotted capital I and the Kelvin sign are the two other letters that lowercase to ASCII.
    return title.isNotNull() & (
        starts_with_capital | title.rlike("[A-Za-z0-9\u0130\u212a]")
    )


@column_function
def digits_of(text: Column) -> Column:
    """Extract the digits from a string, in order. Used to distinguish numbered sequels."""
    return regexp_replace(text, r"\D+", "")


@column_function
def folded(text: Column) -> Column:
    """Lowercase a string and strip its accents."""
    lowercased = lower(text)
    unaccented = translate(lowercased, ACCENTED_LETTERS, UNACCENTED_LETTERS)
    return when(_is_ascii(text), lowercased).otherwise(unaccented)


@column_function
def name_key(name: Column) -> Column:
    """Build a case- and accent-insensitive key for a studio, tag, language or platform name."""
    return trimmed(folded(name))


@column_function
def split_list(text: Column, padding: str = WHITE_SPACE) -> Column:
    """Split on commas, trim ``padding`` and drop blank elements. Null gives an empty array."""
    elements = split(coalesce(text, lit("")), ",")
    return array_remove(transform(elements, lambda x: btrim(x, lit(padding))), "")


@column_function
def list_keys(text: Column, padding: str = WHITE_SPACE) -> Column:
    """Return the distinct name keys in a comma-separated list."""
    return array_distinct(split_list(folded(text), padding))


@column_function
def array_keys(names: Column) -> Column:
    """Return the distinct non-empty name keys in an array, without splitting its elements."""
    return array_distinct(
        array_remove(transform(names, lambda name: name_key(name)), "")
    )


@column_function
def table_cell(text: Column, width: int = 60) -> Column:
    """Truncate a string to ``width`` characters and escape it for a Markdown table."""
    truncated = concat(left(text, lit(width - 3)), lit("..."))
    cell = when(length(text) > width, truncated).otherwise(coalesce(text, lit("")))
    return replace(replace(cell, lit("|"), lit("\\|")), lit("\n"), lit(" "))


def _is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)
