"""Names: the studios, genres, categories, tags and languages in a game's list columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
)

from titlemart.functions.base import (
    built_once,
    let,
    alias_columns,
    with_column_no_pushdown,
)
from titlemart.functions.text import (
    LANGUAGE_PADDING,
    WHITE_SPACE,
    list_keys,
    name_key,
    split_list,
)
from titlemart.operators.surrogate_keys import assign_ids


class NameListSpec(NamedTuple):
    """The kind and role of the names in a list column, and the padding to trim from them."""

    kind: str
    role: str | None = None
    padding: str = WHITE_SPACE


NAME_LISTS = {
    "developers": NameListSpec("developer"),
    "publishers": NameListSpec("publisher"),
    "genres": NameListSpec("genre"),
    "categories": NameListSpec("category"),
    "tags": NameListSpec("tag"),
    "supported_languages": NameListSpec("language", "supported", LANGUAGE_PADDING),
    "full_audio_languages": NameListSpec("language", "full_audio", LANGUAGE_PADDING),
}
NAME_KINDS = tuple(dict.fromkeys(spec.kind for spec in NAME_LISTS.values()))


def explode_name_keys(
    games_df: DataFrame, kinds: Iterable[str] = NAME_KINDS
) -> DataFrame:
    """Explode name lists to one row per ``app_id``, ``kind``, ``role`` and ``name_key``."""
    return _explode_list_elements(games_df, list_keys, kinds).withColumnRenamed(
        "element", "name_key"
    )


def explode_names_with_spelling(
    games_df: DataFrame, kinds: Iterable[str] = NAME_KINDS
) -> DataFrame:
    """Like ``explode_name_keys``, adding each key's minimum spelling in its list as ``name``."""
    return _explode_list_elements(games_df, _parse_keys_with_spelling, kinds).select(
        "app_id", "kind", "role", "element.*"
    )


def distinct_names(games_df: DataFrame, kinds: Iterable[str] = NAME_KINDS) -> DataFrame:
    """Count distinct ``spellings`` per ``kind`` and ``name_key``, with the minimum as ``name``."""
    spellings_df = (
        _explode_list_elements(games_df, split_list, kinds)
        .select("kind", "element")
        .distinct()
    )
    return spellings_df.groupBy("kind", name_key("element").alias("name_key")).agg(
        *alias_columns(name=F.min("element"), spellings=count("*"))
    )


def count_games_per_name(games_df: DataFrame) -> DataFrame:
    """Count the ``games`` per ``kind`` and ``name_key``, regardless of role."""
    # Merging the language lists makes each name unique per game, which avoids a distinct count.
    languages = concat_ws(",", "supported_languages", "full_audio_languages")
    games_df = games_df.withColumns(
        {"supported_languages": languages, "full_audio_languages": lit("")}
    )
    return (
        explode_name_keys(games_df)
        .groupBy("kind", "name_key")
        .agg(count("*").alias("games"))
    )


def with_name_ids(names_df: DataFrame) -> DataFrame:
    """Add a ``name_id`` surrogate key that is unique within each kind."""
    return assign_ids(names_df, ["kind"], "name_key", "name_id")


def build_tag_sets(games_df: DataFrame, min_tags: int = 1) -> DataFrame:
    """Return ``app_id`` and sorted distinct keys in ``tags`` for games with ``min_tags`` or more."""
    tagged_df = with_column_no_pushdown(games_df, "tags", sort_array(list_keys("tags")))
    return tagged_df.where(size("tags") >= min_tags).select("app_id", "tags")


def _parse_keys_with_spelling(column: str, padding: str) -> Column:
    def to_name_struct(name: Column) -> Column:
        return struct(*alias_columns(name_key=name_key(name), name=name))

    def deduplicate_by_key(sorted_entries: Column) -> Column:
        def is_first(entry: Column, index: Column) -> Column:
            return ~entry["name_key"].eqNullSafe(
                get(sorted_entries, index - 1)["name_key"]
            )

        return F.filter(sorted_entries, is_first)

    return let(
        sort_array(transform(split_list(column, padding), to_name_struct)),
        deduplicate_by_key,
    )


def _explode_list_elements(
    games_df: DataFrame, parse: Callable[..., Column], kinds: Iterable[str]
) -> DataFrame:
    lists_df = games_df.select("app_id", _unpivot_name_lists(parse, tuple(kinds)))
    return lists_df.selectExpr("app_id", "kind", "role", "explode(elements) as element")


@built_once
def _unpivot_name_lists(parse: Callable[..., Column], kinds: tuple[str, ...]) -> Column:
    list_structs = [
        struct(
            *alias_columns(
                kind=lit(kind),
                role=lit(role).cast("string"),
                elements=parse(column, padding),
            )
        )
        for column, (kind, role, padding) in NAME_LISTS.items()
        if kind in kinds
    ]
    return inline(array(*list_structs))
