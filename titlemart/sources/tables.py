"""Input table schemas and readers. Each table is a file or folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from titlemart.storage.files import exists, is_file, join_path

# The fields of the four CSV sources, in file order. All are staged as strings.
TEXT_COLUMNS = {
    "catalogue": (
        "app_id",
        "name",
        "release_date",
        "estimated_owners",
        "peak_ccu",
        "required_age",
        "price",
        "discount",
        "dlc_count",
        "about_the_game",
        "supported_languages",
        "full_audio_languages",
        "reviews",
        "header_image",
        "website",
        "support_url",
        "support_email",
        "windows",
        "mac",
        "linux",
        "critic_score",
        "critic_url",
        "user_score",
        "positive",
        "negative",
        "score_rank",
        "achievements",
        "recommendations",
        "notes",
        "avg_playtime_forever",
        "avg_playtime_two_weeks",
        "median_playtime_forever",
        "median_playtime_two_weeks",
        "developers",
        "publishers",
        "categories",
        "genres",
        "tags",
        "screenshots",
        "movies",
    ),
    "monthly_stats": (
        "rank_in_month",
        "game",
        "month",
        "year",
        "hours_watched",
        "hours_streamed",
        "peak_viewers",
        "peak_channels",
        "streamers",
        "avg_viewers",
        "avg_channels",
        "avg_viewer_ratio",
    ),
    "monthly_totals": (
        "year",
        "month",
        "hours_watched",
        "avg_viewers",
        "peak_viewers",
        "streams",
        "avg_channels",
        "games_streamed",
        "viewer_ratio",
    ),
    "critic_reviews": (
        "name",
        "platform",
        "release_date",
        "summary",
        "meta_score",
        "user_review",
    ),
}

TITLE_COLUMN = {"catalogue": "name", "monthly_stats": "game", "critic_reviews": "name"}


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Build a DDL string for columns that share one data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


STAGED_SCHEMAS = {
    source: f"line_no bigint, {columns_ddl(columns, 'string')}"
    for source, columns in TEXT_COLUMNS.items()
}

SCHEMAS = STAGED_SCHEMAS | {
    "monthly_stats": STAGED_SCHEMAS["monthly_stats"] + ", received_at timestamp_ntz",
    "catalogue_json": "dump_id bigint, fetched_at timestamp_ntz, body string",
    "source_lines": (
        "line_id bigint, source_name string, file_name string, line_pos bigint, raw_line binary,"
        " announced_rows bigint"
    ),
    "platform_aliases": "line_no bigint, spelling string, platform_name string",
    "wanted_titles": "line_no bigint, title string",
    "title_labels": "pair_id bigint, source_title string, store_title string, same_game boolean",
}


class MissingInputError(FileNotFoundError):
    """Raised when a job's input is missing."""


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return join_path(data_dir, f"{name}.parquet")


def require_tables(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Fail fast if any input tables are missing, listing all of them in the error."""
    missing = [name for name in names if not exists(spark, table_path(data_dir, name))]
    if missing:
        raise MissingInputError(
            f"Input tables not found in {data_dir}: {', '.join(missing)}"
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    require_tables(spark, data_dir, [name])
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream that picks up new files in its folder."""
    require_tables(spark, data_dir, [name])
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The streaming file source requires a folder or a glob, so match a single file with a glob.
        path = join_path(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
