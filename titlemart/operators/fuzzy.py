"""Fuzzy matching between two tables of distinct title keys, using equi-joins on signatures.

A key of n characters has about n signatures. Only the signature and key hashes are shuffled, so
shuffle size stays linear in n. Full keys are joined back to verify the few candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    expr,
    levenshtein,
    lit,
    substring,
    when,
    xxhash64,
)

from titlemart.functions.text import digits_of
from titlemart.operators.joins import lookup_join


def match_within_one_edit(keys_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Join each ``key`` to every ``target`` at Levenshtein distance 1.

    The edit may not insert, delete or substitute a digit, because numbered sequels are different
    games. A signature is the text with a wildcard at one position, so at most one key per letter
    shares it and candidate groups stay small.
    """
    # Spark's size estimates ignore generators, so it would treat the signatures as a small table.
    target_signatures_df = _wildcard_signatures(targets_df, "target").hint("merge")
    signature_matches_df = _wildcard_signatures(keys_df, "key", with_gaps=True).join(
        target_signatures_df, "signature"
    )
    deletions_df = _deletion_signatures(keys_df, "key").selectExpr(
        "key_hash", "xxhash64(rest) as target_hash"
    )
    candidates_df = signature_matches_df.select("key_hash", "target_hash").unionByName(
        deletions_df
    )
    pairs_df = (
        candidates_df.distinct()
        .join(_with_hash(targets_df, "target"), "target_hash")
        .join(_with_hash(keys_df, "key"), "key_hash")
    )
    same_digits = digits_of("key") == digits_of("target")
    matches_df = pairs_df.where(same_digits & (levenshtein("key", "target", 1) == 1))
    return matches_df.drop("key_hash", "target_hash")


def match_by_prefix(keys_df: DataFrame, stems_df: DataFrame) -> DataFrame:
    """Join each ``key`` to every ``stem`` that is a space-delimited prefix, at most one per word."""
    prefixes_df = (
        _explode_positions(keys_df, "key")
        .where(substring("bytes", col("place"), 1) == lit(b" "))
        .selectExpr("key_hash", "xxhash64(substring(bytes, 1, place - 1)) as stem_hash")
    )
    candidates_df = lookup_join(prefixes_df, _with_hash(stems_df, "stem"), "stem_hash")
    pairs_df = candidates_df.join(_with_hash(keys_df, "key"), "key_hash").drop(
        "key_hash", "stem_hash"
    )
    return pairs_df.where(col("key").startswith(concat("stem", lit(" "))))


def _with_hash(df: DataFrame, column: str) -> DataFrame:
    return df.withColumn(f"{column}_hash", xxhash64(column))


def _explode_positions(df: DataFrame, column: str) -> DataFrame:
    """Explode positions 1 to length + 1 as ``place``. Keys are ASCII, so bytes are characters."""
    encoded_df = _with_hash(df, column).withColumn("bytes", col(column).cast("binary"))
    return encoded_df.withColumn(
        "place", expr("explode(sequence(1, length(bytes) + 1))")
    )


def _deletion_signatures(df: DataFrame, column: str) -> DataFrame:
    """For each non-digit position, return the text with that character deleted as ``rest``."""
    return (
        _explode_positions(df, column)
        .where(_is_letter_or_space())
        .withColumn("rest", _delete_char_at_position())
    )


def _wildcard_signatures(
    df: DataFrame, column: str, with_gaps: bool = False
) -> DataFrame:
    """Build signatures by substituting one wildcard and, if ``with_gaps``, by inserting one."""
    signatures = [
        when(_is_letter_or_space(), xxhash64("place", _delete_char_at_position()))
    ]
    if with_gaps:
        signatures.append(xxhash64("place", "bytes"))
    signature_col = explode(array(*signatures)).alias("signature")
    return _explode_positions(df, column).select(f"{column}_hash", signature_col)


def _is_letter_or_space() -> Column:
    character = substring("bytes", col("place"), 1)
    return (character >= lit(b"a")) | (character == lit(b" "))


def _delete_char_at_position() -> Column:
    return expr("concat(substring(bytes, 1, place - 1), substring(bytes, place + 1))")
