"""Column profiling for the staged sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sequence,
    size,
    transform,
    when,
)

from titlemart.functions.base import alias_columns, coalesce_empty_array, coalesce_zero
from titlemart.functions.dates import has_period, month_index, period_text
from titlemart.functions.numbers import NUMBER, as_integer
from titlemart.functions.text import (
    is_boolean,
    looks_like,
    null_if_empty,
    table_cell,
    trimmed,
)
from titlemart.model import Model
from titlemart.operators.cells import (
    COLUMN_KEY,
    unpivot_text_columns,
    join_column_names,
)
from titlemart.operators.sets import labelled_union
from titlemart.sources.tables import TEXT_COLUMNS, read_table
from titlemart.storage.scratch import materialize

TOP_PLATFORMS = 10

# One bit flag per value type. A column's inferred type is the first whose bitmask covers the
# flags of all its values, falling back to text.
_INTEGER, _FRACTION, _BOOLEAN, _TEXT = 1, 2, 4, 8
COLUMN_TYPES = {
    "empty": 0,
    "integer": _INTEGER,
    "number": _INTEGER | _FRACTION,
    "boolean": _BOOLEAN,
}


def compute_column_profiles(model: Model) -> DataFrame:
    """Compute each text column's row count, null or empty count, inferred type and first example.

    Statistics are computed in one pass. Examples are then fetched from at most one line per column.
    """
    is_present = col("value") != ""
    value_type = (
        when(as_integer("value").isNotNull(), _INTEGER)
        .when(looks_like("value", NUMBER), _FRACTION)
        .when(is_boolean("value"), _BOOLEAN)
        .otherwise(_TEXT)
    )
    aggregations = alias_columns(
        row_count=count("*"),
        present=count_if(is_present),
        value_types=bit_or(when(is_present, value_type).otherwise(0)),
        line_no=F.min(when(is_present, col("line_no"))),
    )
    all_cells = unpivot_text_columns(model.table, TEXT_COLUMNS)
    column_stats = materialize(
        all_cells.groupBy(*COLUMN_KEY).agg(*aggregations), "column-figures"
    )

    example_line_nos = {
        row.line_no for row in column_stats.where("present > 0").collect()
    }
    examples = all_cells.where(col("line_no").isin(example_line_nos)).distinct()
    profiles = column_stats.join(examples, [*COLUMN_KEY, "line_no"], "left")
    return join_column_names(profiles, TEXT_COLUMNS).select(
        "source_name",
        (col("column_index") + 1).alias("position"),
        "column_name",
        *alias_columns(
            row_count=coalesce_zero("row_count"),
            null_count=coalesce_zero(expr("row_count - present")),
            value_type=_infer_column_type(coalesce_zero("value_types")),
            example=table_cell("value"),
        ),
    )


def top_review_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent platform values in the reviews."""
    counts = (
        read_table(spark, data_dir, "critic_reviews")
        .groupBy(trimmed("platform").alias("platform"))
        .count()
        .selectExpr("struct(-count as order, platform, count as row_count) as place")
    )
    top_platforms = (
        counts.orderBy("place")
        .limit(TOP_PLATFORMS)
        .agg(collect_list("place").alias("all"))
    )
    return top_platforms.selectExpr("posexplode(sort_array(all))").selectExpr(
        "pos + 1 as position", "col.platform", "col.row_count"
    )


def period_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range and missing months of the two viewing sources."""
    chart = read_table(spark, data_dir, "monthly_stats")
    title_count = chart.select(count_distinct(null_if_empty("game"))).scalar()
    spans = {
        "monthly_stats": _summarise_period_coverage(chart).withColumn(
            "titles", title_count
        ),
        "monthly_totals": _summarise_period_coverage(
            read_table(spark, data_dir, "monthly_totals")
        ),
    }
    return labelled_union("source_name", spans)


def _summarise_period_coverage(df: DataFrame) -> DataFrame:
    months = df.where(has_period()).agg(collect_set(month_index()).alias("months"))
    first_month = array_min("months")
    last_month = array_max("months")
    gaps = array_except(sequence(first_month, last_month), "months")
    return months.select(
        *alias_columns(
            first_period=period_text(first_month),
            last_period=period_text(last_month),
            periods=size("months").cast("bigint"),
            gaps=coalesce_empty_array(
                transform(gaps, lambda month: period_text(month))
            ),
        )
    )


def _infer_column_type(type_flags: Column) -> Column:
    candidate_types = [
        when(type_flags.bitwiseOR(mask) == mask, name)
        for name, mask in COLUMN_TYPES.items()
    ]
    return coalesce(*candidate_types, lit("text"))
