"""The profiling job and its Markdown report."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, transform

from titlemart.functions.text import table_cell
from titlemart.model import Model
from titlemart.plans.profiling.columns import (
    compute_column_profiles,
    period_span,
    top_review_platforms,
)
from titlemart.plans.profiling.overlap import (
    NUM_EXAMPLE_TITLES,
    count_rows_per_title,
    compute_set_sizes,
    filter_title_set,
)
from titlemart.session import run_concurrently
from titlemart.sources.delivery import DECLARED_ENCODINGS
from titlemart.sources.tables import TEXT_COLUMNS, require_tables, table_path
from titlemart.storage.files import size_in_bytes, write_text
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse

REPORT_NAME = "source_profile.md"

COLUMN_PROFILES = TableSpec(
    "column_profiles",
    "The profile of every text column of the staged sources.",
    """
    source_name string, position int, column_name string, row_count bigint, null_count bigint,
    value_type string, example string
    """,
)


def source_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile every column of the four staged sources and write the Markdown report.

    Only the report rows (about 100, regardless of input size) are collected to the driver.
    """
    require_tables(spark, data_dir, TEXT_COLUMNS)
    model = Model.read(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    profile_table = warehouse[COLUMN_PROFILES]
    top_platforms = top_review_platforms(spark, data_dir)
    column_profiles, platforms, spans, (overlap, examples), *source_summaries = (
        run_concurrently(
            spark,
            [
                lambda: profile_table.replace(
                    compute_column_profiles(model).coalesce(1)
                ).collect(),
                lambda: top_platforms.withColumn(
                    "platform", table_cell("platform")
                ).collect(),
                lambda: period_span(spark, data_dir).collect(),
                lambda: _collect_overlap_and_examples(model),
                *[
                    partial(_describe_source, model, data_dir, source)
                    for source in TEXT_COLUMNS
                ],
            ],
        )
    )
    sections = _render_report(
        source_summaries, column_profiles, platforms, spans, overlap, examples
    )
    write_text(spark, warehouse.path(REPORT_NAME), "\n\n".join(sections) + "\n")
    return profile_table.read()


def _collect_overlap_and_examples(model: Model) -> tuple[list[Row], list[Row]]:
    title_counts = materialize(count_rows_per_title(model), "titles")
    examples = (
        filter_title_set(title_counts, "all_three")
        .orderBy("title_key")
        .limit(NUM_EXAMPLE_TITLES)
    )
    return compute_set_sizes(title_counts).collect(), examples.collect()


def _describe_source(model: Model, data_dir: str, source: str) -> str:
    """Summarise a source's stored size, declared encoding and first row as Markdown."""
    df = model.table(source)
    size_bytes = size_in_bytes(df.sparkSession, table_path(data_dir, source))
    cells = transform(array(*TEXT_COLUMNS[source]), lambda value: table_cell(value))
    preview_rows = [
        row[0] for row in df.orderBy("line_no").limit(1).select(cells).collect()
    ]
    summary = f"{size_bytes:,} bytes as staged; delivered as {DECLARED_ENCODINGS[source]}. First row:"
    return f"{summary}\n\n{_render_markdown_table(TEXT_COLUMNS[source], preview_rows)}"


def _render_report(
    source_summaries: list[str],
    column_profiles: list[Row],
    platforms: list[Row],
    spans: list[Row],
    overlap: list[Row],
    examples: list[Row],
) -> Iterator[str]:
    yield "# Source profile"
    for source, summary in zip(TEXT_COLUMNS, source_summaries, strict=True):
        source_columns = sorted(
            column for column in column_profiles if column.source_name == source
        )
        yield f"## {source}"
        yield f"{source_columns[0].row_count:,} rows, {len(source_columns)} columns."
        yield summary
        yield _render_markdown_table(
            ("#", "Column", "Type", "Null or empty", "Example"),
            [
                (c.position, c.column_name, c.value_type, c.null_count, c.example)
                for c in source_columns
            ],
        )
    yield "## Commonest review platforms"
    yield _render_markdown_table(("#", "Platform", "Reviews"), sorted(platforms))
    yield "## Months covered"
    yield _render_markdown_table(
        ("Source", "First", "Last", "Months", "Gaps", "Titles"),
        [(*span[:4], ", ".join(span.gaps), span.titles) for span in spans],
    )
    yield "## Title overlap"
    yield _render_markdown_table(("Set", "Titles", "Found in the store (%)"), overlap)
    yield f"## First {NUM_EXAMPLE_TITLES} titles in all three sources"
    yield "\n".join(f"- {title.title_key}" for title in examples) or "There are none."


def _render_markdown_table(header: Sequence[str], rows: Iterable[Sequence]) -> str:
    def render_row(values: Iterable) -> str:
        return (
            "| "
            + " | ".join("" if value is None else str(value) for value in values)
            + " |"
        )

    return "\n".join(map(render_row, [header, ["---"] * len(header), *rows]))
