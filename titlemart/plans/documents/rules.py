"""Validation rules for game documents. Violations only warn: invalid documents are still stored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from titlemart.functions.base import built_once
from titlemart.functions.dates import FIRST_YEAR, LAST_YEAR
from titlemart.model import Model
from titlemart.plans.documents.collection import TIMELINE_METRICS, load_documents
from titlemart.storage.warehouse import TableSpec, Warehouse

# Maps each field-level rule to the SQL predicate that detects a violation.
FIELD_VIOLATION_CONDITIONS = {
    "name_required": "name is null",
    "name_length": "length(name) > 500",
    "age_range": "required_age not between 0 and 21",
    "discount_range": "discount_pct not between 0 and 100",
    "price_negative": "price_usd < 0",
    "figure_negative": """least(
        dlc_count, peak_ccu, store_scores.positive_reviews, store_scores.negative_reviews,
        achievements, recommendations, playtime_min.avg_forever, playtime_min.median_forever
    ) < 0""",
}

# Maps each element-level rule to its array column and a violation predicate on element ``e``.
ELEMENT_VIOLATION_CONDITIONS = {
    "timeline_period": (
        "timeline",
        f"(e.year between {FIRST_YEAR} and {LAST_YEAR} and e.month between 1 and 12) is not true",
    ),
    "timeline_negative": (
        "timeline",
        f"least({', '.join(f'e.{metric}' for metric in TIMELINE_METRICS)}) < 0",
    ),
    "review_score": (
        "reviews",
        "e.meta_score not between 0 and 100 or e.user_review not between 0 and 10",
    ),
}

DOCUMENT_WARNINGS = TableSpec(
    "document_warnings",
    "The rules that stored game documents break, and how often.",
    "app_id bigint, rule string, breaches bigint",
    key=("app_id", "rule"),
)


def count_rule_violations(documents: DataFrame) -> DataFrame:
    """Count violations by ``app_id`` and ``rule``: one per invalid element or failed field rule."""
    violations = documents.select("app_id", _explode_violation_counts()).where(
        "breaches > 0"
    )
    return violations.groupBy("app_id", "rule").agg(F.sum("breaches").alias("breaches"))


def document_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every game document with its nested arrays and report its rule violations."""
    warehouse = Warehouse(spark, output_dir)
    documents = load_documents(Model.read(spark, data_dir), warehouse)
    return warehouse[DOCUMENT_WARNINGS].replace(count_rule_violations(documents))


@built_once
def _explode_violation_counts() -> Column:
    count_exprs = {
        rule: f"if(part = 0 and ({condition}), 1, 0)"
        for rule, condition in FIELD_VIOLATION_CONDITIONS.items()
    }
    for rule, (array, condition) in ELEMENT_VIOLATION_CONDITIONS.items():
        count_exprs[rule] = f"size(filter({array}, e -> {condition}))"
    map_entries = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in count_exprs.items()
    )
    return explode(expr(f"map({map_entries})")).alias("rule", "breaches")
