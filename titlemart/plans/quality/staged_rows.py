"""Checks on staged rows for constraint violations, duplicate keys and invalid dates or numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    length,
    struct,
    when,
)

from titlemart.functions.base import built_once, alias_columns
from titlemart.functions.dates import as_date, has_period, month_index, period_text
from titlemart.functions.numbers import as_count, as_id, as_integer, as_number
from titlemart.functions.text import (
    has_title_key,
    is_blank,
    is_boolean,
    name_key,
    title_key,
)
from titlemart.model import Model
from titlemart.model.games import PLATFORM_FLAGS, admission_rules
from titlemart.model.reviews import score_rules
from titlemart.model.viewing import CHART_COUNTS, TOTAL_COUNTS
from titlemart.operators.cells import (
    COLUMN_KEY,
    unpivot_text_columns,
    join_column_names,
)
from titlemart.operators.constraints import Policy, Rules, enforce_rules
from titlemart.operators.sets import labelled_union
from titlemart.sources.tables import SCHEMAS, TEXT_COLUMNS
from titlemart.storage.warehouse import TableSpec, Warehouse

# Length and range limits of the model's columns.
MAX_NAME_LENGTH = 500
MAX_AGE = 255
MAX_SMALL_COUNT = 65535

# Decimal columns and integer count columns, by source.
NUMBER_COLUMNS = {
    "catalogue": ("price", "score_rank"),
    "monthly_stats": ("avg_viewer_ratio",),
    "monthly_totals": ("viewer_ratio",),
    "critic_reviews": ("user_review",),
}
COUNT_COLUMNS = {
    "catalogue": (
        "peak_ccu",
        "required_age",
        "discount",
        "dlc_count",
        "critic_score",
        "user_score",
        "positive",
        "negative",
        "achievements",
        "recommendations",
        "avg_playtime_forever",
        "avg_playtime_two_weeks",
        "median_playtime_forever",
        "median_playtime_two_weeks",
    ),
    "monthly_stats": CHART_COUNTS,
    "monthly_totals": tuple(TOTAL_COUNTS.values()),
    "critic_reviews": ("meta_score",),
}

FAILED_DATES = TableSpec(
    "failed_dates",
    "Release dates that fit no accepted format.",
    "source_name string, line_no bigint, release_date string",
)


@built_once
def staging_rules() -> dict[str, Rules]:
    """Return the relational model's null, range, length and value constraints by source."""
    flag_checks = [
        is_blank(flag) | is_boolean(flag) for flag in PLATFORM_FLAGS.values()
    ]
    largest_count = greatest(as_count("dlc_count"), as_count("achievements"))
    return {
        "catalogue": {
            **admission_rules(),
            "name_null": col("name").isNotNull(),
            "name_length": length("name") <= MAX_NAME_LENGTH,
            "type_range": (as_count("required_age") <= MAX_AGE)
            & (largest_count <= MAX_SMALL_COUNT),
            "flag_value": least(*flag_checks),
        },
        "monthly_stats": {"bad_period": has_period()},
        "monthly_totals": {"bad_period": has_period()},
        "critic_reviews": {
            "platform_null": col("platform").isNotNull(),
            **score_rules(),
        },
    }


def validated_table_spec(source: str) -> TableSpec:
    """Return the table spec for a staged source's rows that pass validation."""
    return TableSpec(
        f"checked_{source}", f"The rows of {source} that pass.", SCHEMAS[source]
    )


def constraint_violations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    policy: str = "warn",
) -> DataFrame:
    """List staged rows that violate the relational model's constraints, one row per violation.

    The ``warn`` policy only reports violations. ``drop`` also writes each source's valid rows, and
    ``error`` writes a source only if it has no violations and fails otherwise.
    """
    model = Model.read(spark, data_dir)
    rules = staging_rules()

    def validate_source(source: str, violation_policy: Policy | str) -> DataFrame:
        return enforce_rules(model.table(source), rules[source], violation_policy)

    if Policy(policy) is not Policy.WARN:
        validated_tables = {
            validated_table_spec(source): validate_source(source, policy)
            for source in rules
        }
        Warehouse(spark, output_dir).replace_all(validated_tables)
    violations = {
        source: validate_source(source, Policy.WARN).selectExpr(
            "line_no", "explode_outer(violations) rule"
        )
        for source in rules
    }
    return (
        labelled_union("source_name", violations).where("rule is not null").distinct()
    )


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate natural keys, distinguishing exact duplicates from conflicting versions.

    Rows are compared by 128-bit fingerprints to avoid shuffling long descriptions.
    """
    model = Model.read(spark, data_dir)

    def select_key_and_fingerprint(
        source: str, has_key: Column, key_parts: list[Column]
    ) -> DataFrame:
        columns = alias_columns(
            key_text=concat_ws("|", *key_parts), content=_fingerprint(source)
        )
        return model.table(source).where(has_key).select("line_no", *columns)

    keyed_rows = {
        source: select_key_and_fingerprint(source, *key)
        for source, key in _natural_keys().items()
    }
    aggregations = alias_columns(
        row_count=count("*"),
        versions=count_distinct("content"),
        first_line_no=F.min("line_no"),
    )
    key_stats = (
        labelled_union("source_name", keyed_rows)
        .groupBy("source_name", "key_text")
        .agg(*aggregations)
    )
    return key_stats.where("row_count > 1")


def date_parse_failures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log non-blank release dates that parse to null because they match no accepted format."""
    model = Model.read(spark, data_dir)
    dates = {
        source: model.table(source).select("line_no", "release_date")
        for source in ("catalogue", "critic_reviews")
    }
    is_unparseable = ~is_blank("release_date") & as_date("release_date").isNull()
    failures_table = Warehouse(spark, output_dir)[FAILED_DATES]
    return failures_table.replace(
        labelled_union("source_name", dates).where(is_unparseable)
    )


def bad_number_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each numeric column that lenient casting coerces to 0 or null."""
    columns = {
        source: NUMBER_COLUMNS[source] + COUNT_COLUMNS[source]
        for source in NUMBER_COLUMNS
    }
    is_decimal_column = coalesce(
        *[
            when(col("source_name") == source, col("column_index") < len(names))
            for source, names in NUMBER_COLUMNS.items()
        ]
    )
    parsed_value = when(is_decimal_column, as_number("value")).otherwise(
        as_integer("value")
    )
    value_status = (
        when(parsed_value >= 0, "good")
        .when(parsed_value < 0, "negative")
        .when(is_blank("value"), "blank")
        .otherwise("bad")
    )
    value_counts = (
        unpivot_text_columns(Model.read(spark, data_dir).table, columns)
        .withColumn("verdict", value_status)
        .groupBy(
            *COLUMN_KEY,
            "verdict",
            expr("if(verdict = 'bad', value, null) as bad_value"),
        )
        .count()
    )
    status_counts = {
        f"{status}_values": expr(f"sum(if(verdict = '{status}', count, 0))")
        for status in ("blank", "negative", "good", "bad")
    }
    most_frequent_invalid = expr(
        "min_by(bad_value, struct(bad_value is null, -count, bad_value))"
    )
    column_stats = value_counts.groupBy(*COLUMN_KEY).agg(
        *alias_columns(**status_counts, common_bad=most_frequent_invalid)
    )
    report = join_column_names(column_stats, columns).fillna(0, list(status_counts))
    return report.select("source_name", "column_name", *status_counts, "common_bad")


def _fingerprint(source: str) -> Column:
    """Return two independent row hashes. A null mask is included because xxhash64 skips nulls."""
    values = ", ".join(TEXT_COLUMNS[source])
    null_mask = ", ".join(f"{column} is null" for column in TEXT_COLUMNS[source])
    hashes = [
        expr(f"xxhash64({seed}, array({null_mask}), array({values}))")
        for seed in (1, 2)
    ]
    return struct(*hashes)


@built_once
def _natural_keys() -> dict[str, tuple[Column, list[Column]]]:
    """Map each source to a natural key presence check and the key's components as strings."""
    app_id = as_id("app_id")
    period = period_text(month_index())
    return {
        "catalogue": (app_id.isNotNull(), [app_id.cast("string")]),
        "monthly_stats": (
            has_title_key("game") & has_period(),
            [title_key("game"), period],
        ),
        "monthly_totals": (has_period(), [period]),
        "critic_reviews": (
            has_title_key("name"),
            [title_key("name"), name_key("platform")],
        ),
    }
