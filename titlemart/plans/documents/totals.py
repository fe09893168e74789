"""The strictly validated collection of monthly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from titlemart.functions.dates import FIRST_YEAR, LAST_YEAR
from titlemart.model.viewing import TOTAL_COUNTS
from titlemart.operators.constraints import Policy, enforce_rules, find_invalid_rows
from titlemart.operators.dedup import last_wins
from titlemart.operators.merge import upsert
from titlemart.plans.staging.typed_rows import TOTALS_COLUMNS, typed_totals_rows
from titlemart.sources.tables import columns_ddl, read_table
from titlemart.storage.warehouse import TableSpec, Warehouse

TOTAL_METRICS = (*TOTAL_COUNTS, "viewer_ratio")

TOTALS_DOCUMENTS = TableSpec(
    "totals_documents",
    "One document per month with the whole site's figures, under the id (year, month).",
    f"id struct<year int, month int>, {columns_ddl(TOTAL_COUNTS, 'bigint')}, viewer_ratio double",
    key=("id",),
    checks={
        "year_range": f"id.year between {FIRST_YEAR} and {LAST_YEAR}",
        "month_range": "id.month between 1 and 12",
        "figure_negative": f"least({', '.join(TOTAL_METRICS)}) >= 0",
    },
)
REJECTED_TOTALS = TableSpec(
    "refused_totals",
    "Totals that the last load refused, with the rules they break.",
    f"{TOTALS_COLUMNS}, violations array<string>",
)


def validate_totals(
    typed_totals: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Return the latest valid row per month and write invalid rows to ``REJECTED_TOTALS``.

    With ``strict``, any invalid row fails the downstream write that consumes the result.
    """
    rules = TOTALS_DOCUMENTS.row_rules()
    warehouse[REJECTED_TOTALS].replace(find_invalid_rows(typed_totals, rules))
    valid_totals = enforce_rules(
        typed_totals, rules, Policy.ERROR if strict else Policy.DROP
    )
    return last_wins(valid_totals, ["id"], ["line_no"])


def totals_documents_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert the monthly totals into their collection, keeping the latest row per month."""
    warehouse = Warehouse(spark, output_dir)
    collection = warehouse[TOTALS_DOCUMENTS]
    typed_totals = typed_totals_rows(read_table(spark, data_dir, "monthly_totals"))
    updates = validate_totals(typed_totals, warehouse, strict)
    # With one document per month, a full rewrite costs no more than an incremental merge.
    merged = collection.replace(
        upsert(collection.read(), updates, TOTALS_DOCUMENTS.key)
    )
    return merged.select("id.*", *TOTAL_METRICS)
