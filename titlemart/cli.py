"""Command-line interface for ``python -m titlemart``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from titlemart.jobs import JOBS, JOBS_BY_SUBJECT
from titlemart.operators.constraints import Policy
from titlemart.plans.documents.collection import GAME_DOCUMENTS
from titlemart.plans.documents.totals import TOTALS_DOCUMENTS
from titlemart.plans.mart.increments import DELIVERED_ROWS
from titlemart.plans.mart.schema import MODEL_TABLES
from titlemart.session import build_session
from titlemart.sources.raw_files import import_files
from titlemart.sources.tables import MissingInputError
from titlemart.storage.audit import count_table_rows
from titlemart.storage.files import exists
from titlemart.storage.scratch import release_scratch
from titlemart.storage.warehouse import Warehouse
from titlemart.streaming import chart_feed, crawl_feed

PUBLISHED_TABLES = (*MODEL_TABLES, GAME_DOCUMENTS, TOTALS_DOCUMENTS)
COMPACTABLE_TABLES = {
    table.name: table
    for table in (
        *PUBLISHED_TABLES,
        *DELIVERED_ROWS.values(),
        *chart_feed.TABLES,
        *crawl_feed.TABLES,
    )
}
JOB_OPTIONS = (
    "output_dir",
    "cutoff",
    "policy",
    "strict",
    "languages",
    "files_per_batch",
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message and status 1 if input is missing."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    if args.command == "run":
        unknown_options = (
            _get_job_options(args).keys()
            - inspect.signature(JOBS[args.job]).parameters.keys()
        )
        if unknown_options:
            parser.error(
                f"{args.job} does not take: {', '.join(sorted(unknown_options))}"
            )

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("titlemart").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        args.action(spark, args)
    except MissingInputError as error:
        parser.exit(1, f"{error}\n")
    finally:
        release_scratch(spark)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="titlemart")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs and queries")

    import_parser = subparsers.add_parser(
        "import-files", help="turn CSV and JSON files into input tables"
    )
    import_parser.add_argument("raw_dir", help="folder with one subfolder per source")
    import_parser.add_argument("data_dir", help="folder of the input tables")
    import_parser.add_argument(
        "--detect-encoding", action="store_true", help="find each file's encoding"
    )
    import_parser.set_defaults(action=_import_files)

    run_parser = subparsers.add_parser("run", help="run a job or query")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--output-dir", help="where the job keeps its tables; else they are discarded"
    )
    run_parser.add_argument(
        "--result-dir", help="new folder for the whole result as Parquet"
    )
    run_parser.add_argument(
        "--cutoff", type=datetime.fromisoformat, help="end of the first load, in UTC"
    )
    run_parser.add_argument("--policy", choices=[policy.value for policy in Policy])
    run_parser.add_argument("--strict", action="store_true", default=None)
    run_parser.add_argument("--languages", nargs="+")
    run_parser.add_argument("--files-per-batch", type=int)
    run_parser.set_defaults(action=_run_job)

    tables_parser = subparsers.add_parser(
        "tables", help="list the stored tables with their row counts"
    )
    tables_parser.add_argument("output_dir")
    tables_parser.set_defaults(action=_list_tables)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table with its merges applied"
    )
    compact_parser.add_argument("output_dir")
    compact_parser.add_argument("table", choices=COMPACTABLE_TABLES, metavar="table")
    compact_parser.set_defaults(action=_compact)

    sql_parser = subparsers.add_parser(
        "sql", help="query the stored tables with Spark SQL"
    )
    sql_parser.add_argument("output_dir")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(action=_run_sql)

    for subparser in (run_parser, sql_parser):
        subparser.add_argument("--show", type=int, default=50, help="rows to print")
    return parser


def _print_jobs() -> None:
    for subject, jobs in JOBS_BY_SUBJECT.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:<28} {inspect.getdoc(job).splitlines()[0]}")


def _get_job_options(args: argparse.Namespace) -> dict:
    return {
        name: vars(args)[name] for name in JOB_OPTIONS if vars(args)[name] is not None
    }


def _import_files(spark: SparkSession, args: argparse.Namespace) -> None:
    report = import_files(spark, args.raw_dir, args.data_dir, args.detect_encoding)
    print(f"Wrote {', '.join(report.tables)}. Unreadable records: {report.unreadable}.")


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = JOBS[args.job](spark, args.data_dir, **_get_job_options(args))
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show(args.show, truncate=60)


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    counts_df = count_table_rows(
        _open_existing_warehouse(spark, args), PUBLISHED_TABLES
    ).orderBy("table_name")
    counts_df.show(len(PUBLISHED_TABLES), truncate=False)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_existing_warehouse(spark, args)[COMPACTABLE_TABLES[args.table]].compact()


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _open_existing_warehouse(spark, args).create_views(PUBLISHED_TABLES)
    spark.sql(args.statement).show(args.show, truncate=60)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    if not exists(spark, args.output_dir):
        raise MissingInputError(f"No job has written to {args.output_dir}.")
    return Warehouse(spark, args.output_dir)
