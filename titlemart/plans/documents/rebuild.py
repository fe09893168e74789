"""End-to-end ELT job for the document collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemart.model import Model
from titlemart.operators.sets import union_all
from titlemart.plans.documents.collection import (
    GAME_DOCUMENTS,
    embed_elements,
    load_documents,
    build_review_elements,
    build_store_documents,
    build_timeline_elements,
)
from titlemart.plans.documents.rules import DOCUMENT_WARNINGS, count_rule_violations
from titlemart.plans.documents.totals import (
    REJECTED_TOTALS,
    TOTALS_DOCUMENTS,
    validate_totals,
)
from titlemart.plans.staging.json_loads import (
    STAGING_SETS,
    UNREADABLE_DUMPS,
    typed_sources,
)
from titlemart.session import run_concurrently
from titlemart.sources.crawls import unreadable_dumps
from titlemart.sources.tables import require_tables
from titlemart.storage.warehouse import Warehouse

# Maps each reported metric to its source table and aggregate expression.
REPORT_METRICS = {
    "game_documents": (GAME_DOCUMENTS, "count_if(part = 0)"),
    "with_timeline": (GAME_DOCUMENTS, "count_if(part = 0 and timeline_length > 0)"),
    "with_reviews": (GAME_DOCUMENTS, "count_if(part = 0 and reviews_length > 0)"),
    "with_warnings": (DOCUMENT_WARNINGS, "count(distinct app_id)"),
    "unreadable_dumps": (UNREADABLE_DUMPS, "count(*)"),
    "totals_documents": (TOTALS_DOCUMENTS, "count(*)"),
    "refused_totals": (REJECTED_TOTALS, "count(*)"),
}


def game_documents_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store and return each game's nested document, with its reviews and viewing timeline."""
    return load_documents(Model.read(spark, data_dir), Warehouse(spark, output_dir))


def rebuild_collections(warehouse: Warehouse) -> None:
    """Rebuild both collections and their validation reports from the typed staging tables."""
    staged = {source: warehouse[table].read() for source, table in STAGING_SETS.items()}

    def rebuild_games() -> None:
        elements = [
            build_timeline_elements(staged["monthly_stats"]),
            build_review_elements(staged["critic_reviews"]),
        ]
        documents = embed_elements(
            build_store_documents(staged["catalogue_json"]), elements
        )
        stored = warehouse[GAME_DOCUMENTS].replace(documents)
        warehouse[DOCUMENT_WARNINGS].replace(count_rule_violations(stored))

    def rebuild_totals() -> None:
        warehouse[TOTALS_DOCUMENTS].replace(
            validate_totals(staged["monthly_totals"], warehouse)
        )

    run_concurrently(warehouse.spark, [rebuild_games, rebuild_totals])


def document_elt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the four sources once, rebuild both collections from staging, and return counts.

    This is a full refresh, so games no longer in the input are removed from the collection.
    """
    require_tables(spark, data_dir, STAGING_SETS)
    model = Model.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    staging = {STAGING_SETS[source]: df for source, df in typed_sources(model).items()}
    warehouse.replace_all(
        staging | {UNREADABLE_DUMPS: unreadable_dumps(model.table("catalogue_json"))}
    )
    rebuild_collections(warehouse)
    return union_all(
        warehouse[table]
        .read()
        .selectExpr(f"'{metric}' as figure", f"{count_expr} as documents")
        for metric, (table, count_expr) in REPORT_METRICS.items()
    )
