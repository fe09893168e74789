"""Read listings from crawl files, each of which is a single JSON object of arbitrary size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_and,
    col,
    concat,
    expr,
    format_string,
    length,
    lit,
    regexp_count,
    regexp_replace,
    translate,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.csv_records import without_byte_order_mark
from titlemart.functions.json_values import is_object, untag_values
from titlemart.operators.dedup import last_wins
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import running_sum
from titlemart.operators.sets import union_all
from titlemart.sources.crawls import each_listing
from titlemart.sources.file_pieces import (
    FILE_NAME,
    FILE_ORDER_SPEC,
    MODIFIED_AT,
    with_chunk_numbers,
    read_file_chunks,
)
from titlemart.storage.scratch import materialize

# Files above this size are parsed as fragments in parallel. The output is the same either way.
WHOLE_FILE_BYTES = 16 << 20
GAMES_PER_FRAGMENT = 200


def read_crawl_files(
    spark: SparkSession,
    folder: str,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    games_per_fragment: int = GAMES_PER_FRAGMENT,
) -> DataFrame:
    """Read crawl files into the ``catalogue_json`` schema, plus ``file_name``.

    Each file is one dump, with ``dump_id`` assigned in file name order. It yields one row per game,
    whose body is a JSON object holding the game's last listing in that file. A file that is not a
    single valid JSON object yields one row with a null body.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    content = without_byte_order_mark("content").cast("string").alias("body")
    small_files = files.where(col("length") <= whole_file_bytes).select(
        expr(FILE_NAME), content
    )
    chunks = read_file_chunks(
        spark, folder, "*.json", "}", larger_than=whole_file_bytes
    )
    fragments = _build_json_fragments(chunks, games_per_fragment)

    is_readable = bool_and(is_object("body")).alias("readable")
    validity_df = (
        small_files.unionByName(fragments.drop("fragment"))
        .groupBy("file_name")
        .agg(is_readable)
    )
    dumps = (
        files.selectExpr(FILE_NAME, MODIFIED_AT)
        .join(validity_df, "file_name")
        .selectExpr(
            "file_name",
            "bigint(row_number() over (order by file_name)) as dump_id",
            "modified_at as fetched_at",
            "readable",
        )
    )
    dumps = materialize(dumps, "dumps")

    fragment_listings = fragments.select("file_name", "fragment", each_listing())
    deduped_df = last_wins(
        fragment_listings, ["file_name", "app_id"], ["fragment"]
    ).drop("fragment")
    body = format_string('{"%d":%s}', "app_id", untag_values("listing")).alias("body")
    bodies = (
        small_files.select("file_name", each_listing())
        .unionByName(deduped_df)
        .select("file_name", body)
    )
    valid_df = lookup_join(bodies, dumps.where("readable"), "file_name")
    return union_all([valid_df, dumps.where("not readable")]).drop("readable")


def _build_json_fragments(chunks: DataFrame, games_per_fragment: int) -> DataFrame:
    """Reassemble chunks split on closing braces into small JSON objects of complete members.

    A file is a valid object if and only if all its fragments are. The text is never shuffled by
    file or by split, since that would send all of it to a single task.
    """
    chunks = with_chunk_numbers(chunks)
    assignments = materialize(
        _assign_fragments(chunks, games_per_fragment), "json-places"
    )
    text_df = chunks.withColumn(
        "text", expr("if(unterminated, value, concat(value, '}'))")
    )
    # Fragments after the first start with a comma, so prepend a placeholder (non-listing) member.
    body = """concat(
        if(fragment = 0, '', '{"": {}'),
        array_join(sort_array(collect_list(struct(number, text))).text, ''),
        if(bool_or(is_last), '', '}')
    ) as body"""
    fragments = (
        text_df.join(assignments, "number")
        .groupBy("file_name", "fragment")
        .agg(expr(body))
    )
    return materialize(fragments, "json-fragments")


def _assign_fragments(chunks: DataFrame, games_per_fragment: int) -> DataFrame:
    """Map each chunk ``number`` to a ``fragment`` within its file.

    A running quote count identifies chunks that start inside a string. A running bracket count
    then gives the nesting depth, and a file is split only where the depth returns to one.
    """

    def with_running_sum(df: DataFrame, amount_expr: str) -> DataFrame:
        amounts_df = df.withColumn("amount", expr(amount_expr))
        return running_sum(amounts_df, *FILE_ORDER_SPEC, "amount")

    df = with_running_sum(
        materialize(_count_quotes_and_depth(chunks), "json-signs"), "quotes"
    )
    df = df.withColumns(
        {
            "ends_in_string": expr("(sum_before + amount) % 2 = 1"),
            "balanced": expr("sum_of_all % 2 = 0"),
        }
    )
    df = with_running_sum(df, "if(sum_before % 2 = 1, rise_from_string, rise)")
    df = df.withColumn("balanced", expr("balanced and sum_of_all = 0"))
    df = with_running_sum(df, "int(sum_before + amount = 1 and not ends_in_string)")

    # An unbalanced file may never return to depth one, so split it by chunk position instead.
    fragment_expr = (
        f"if(balanced, sum_before, position) div {games_per_fragment} as fragment"
    )
    return df.selectExpr("number", fragment_expr)


def _count_quotes_and_depth(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's quote count and net change in nesting depth.

    ``rise`` is the change if the chunk starts outside a string, ``rise_from_string`` if inside.
    """

    def compute_depth_delta(delimiters: Column) -> Column:
        brackets = regexp_replace(delimiters, '"[^"]*+"?', "")
        return length(brackets) - 2 * length(translate(brackets, "{[", ""))

    delimiters = regexp_replace("value", r'\\.|[^"{\[\]\\]+', "")
    delimiters_df = chunks.withColumn(
        "signs", concat(delimiters, expr("if(unterminated, '', '}')"))
    )
    counts = alias_columns(
        quotes=regexp_count("signs", lit('"')),
        rise=compute_depth_delta(col("signs")),
        rise_from_string=compute_depth_delta(concat(lit('"'), "signs")),
    )
    return delimiters_df.select("file_id", "split", "position", "number", *counts)
