"""Command-line interface for the corpus queries: ``python -m titlemart.llm``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from titlemart.llm.queries import QUERIES
from titlemart.session import build_session
from titlemart.sources.tables import MissingInputError
from titlemart.storage.files import exists
from titlemart.storage.scratch import release_scratch

Query = Callable[[SparkSession, str], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named by the first argument and write its result."""
    parser = argparse.ArgumentParser(prog="titlemart.llm")
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in QUERIES:
        _add_query_arguments(
            subparsers.add_parser(query.__name__, help=query.__doc__), query
        )
    _write_result(parser, argv)


def run_standalone(query: Query, argv: Sequence[str] | None = None) -> None:
    """Run a single query as a standalone command-line script."""
    parser = argparse.ArgumentParser(description=query.__doc__)
    _add_query_arguments(parser, query)
    _write_result(parser, argv)


def _add_query_arguments(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("result_dir", help="new folder for the whole result as Parquet")
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.set_defaults(query=query)


def _write_result(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Write the query result; exit with status 1 if input is missing or the output path exists."""
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    # Fail fast: most queries run eagerly, so the writer's own check would come too late.
    if exists(spark, args.result_dir):
        parser.exit(1, f"{args.result_dir} exists already.\n")
    try:
        args.query(spark, args.data_dir).write.parquet(args.result_dir)
    except MissingInputError as error:
        parser.exit(1, f"{error}\n")
    finally:
        release_scratch(spark)
