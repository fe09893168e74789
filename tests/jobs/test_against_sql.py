"""Compare every query that can be expressed in plain SQL with its DuckDB reference query."""

from functools import partial

import pytest

from tests.comparing import assert_matches_sql
from titlemart.expected_sql import expected_sql, has_expected_sql
from titlemart.jobs import JOBS
from titlemart.session import run_concurrently

JOBS_WITH_EXPECTED_SQL = [name for name, job in JOBS.items() if has_expected_sql(job)]


@pytest.mark.parametrize("name", JOBS_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    def check_query(data_dir: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, data_dir), expected_sql(JOBS[name]), data_dir
        )

    run_concurrently(
        spark,
        [
            partial(check_query, data_dir)
            for data_dir in (small_dir, odd_dir, empty_dir)
        ],
    )


@pytest.mark.parametrize("name", sorted(JOBS.keys() - set(JOBS_WITH_EXPECTED_SQL)))
def test_query_without_reference_sql_returns_only_zeros_for_empty_tables(
    spark, empty_dir, name
):
    rows = JOBS[name](spark, empty_dir).collect()
    assert {value for row in rows for value in row if not isinstance(value, str)} <= {0}
