"""Title overlap between the three sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from titlemart.functions.base import alias_columns
from titlemart.model import Model
from titlemart.model.titles import union_source_title_keys

# Maps each reported set to its sources. A title must appear in all of them to belong to the set.
TITLE_SETS = {
    "store": ("catalogue",),
    "chart": ("monthly_stats",),
    "reviews": ("critic_reviews",),
    "store_chart": ("catalogue", "monthly_stats"),
    "store_reviews": ("catalogue", "critic_reviews"),
    "all_three": ("catalogue", "monthly_stats", "critic_reviews"),
}
# Maps each intersection that is also reported as a percentage to its denominator set.
PERCENT_DENOMINATORS = {"store_chart": "chart", "store_reviews": "reviews"}
NUM_EXAMPLE_TITLES = 15


def count_rows_per_title(model: Model) -> DataFrame:
    """Count rows per non-empty ``title_key``, with one count column per source."""
    counts = {
        source: count_if(col("source_name") == source)
        for source in TITLE_SETS["all_three"]
    }
    return (
        union_source_title_keys(model)
        .groupBy("title_key")
        .agg(*alias_columns(**counts))
    )


def filter_title_set(title_counts: DataFrame, title_set: str) -> DataFrame:
    """Filter the output of ``count_rows_per_title`` to one of ``TITLE_SETS``."""
    return title_counts.where(_membership_condition(title_set))


def compute_set_sizes(title_counts: DataFrame) -> DataFrame:
    """Compute exact ``TITLE_SETS`` sizes in one pass over the ``count_rows_per_title`` output."""

    def build_percentage_sql(name: str) -> str:
        if name not in PERCENT_DENOMINATORS:
            return "cast(null as decimal(4,1))"
        return f"cast({name} * 100.0 / greatest({PERCENT_DENOMINATORS[name]}, 1) as decimal(4,1))"

    sizes = title_counts.selectExpr(
        *[f"count_if({_membership_condition(name)}) {name}" for name in TITLE_SETS]
    )
    stack_args = ", ".join(
        f"'{name}', {name}, {build_percentage_sql(name)}" for name in TITLE_SETS
    )
    return sizes.selectExpr(
        f"stack({len(TITLE_SETS)}, {stack_args}) as (title_set, titles, matched_pct)"
    )


def title_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct titles in each source and in their intersections."""
    return compute_set_sizes(count_rows_per_title(Model.read(spark, data_dir)))


def core_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles present in all three sources, flagging the first 15 as examples."""
    common_titles = filter_title_set(
        count_rows_per_title(Model.read(spark, data_dir)), "all_three"
    )
    last_example_key = (
        common_titles.orderBy("title_key")
        .limit(NUM_EXAMPLE_TITLES)
        .agg(F.max("title_key"))
        .scalar()
    )
    return common_titles.select(
        "title_key",
        *alias_columns(
            store_rows="catalogue",
            chart_rows="monthly_stats",
            review_rows="critic_reviews",
            is_example=col("title_key") <= last_example_key,
        ),
    )


def _membership_condition(title_set: str) -> str:
    return " and ".join(f"{source} > 0" for source in TITLE_SETS[title_set])
