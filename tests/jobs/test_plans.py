"""Tests for physical plan properties that affect performance at scale."""

import inspect
import re

import pytest

from titlemart.jobs import JOBS

READ_ONLY_JOBS = [
    name
    for name, job in JOBS.items()
    if "output_dir" not in inspect.signature(job).parameters
]


def get_physical_plan(spark, job_name: str, data_dir: str) -> str:
    return (
        JOBS[job_name](spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    )


def get_final_plan(spark, job_name: str, data_dir: str) -> str:
    """Run the job and return its final AQE plan, where a reused exchange is expanded only once."""
    result_df = JOBS[job_name](spark, data_dir)
    result_df.collect()
    return (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )


@pytest.fixture(autouse=True)
def plans_for_large_tables(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 9999})


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_plan_has_no_cross_joins_or_python_udfs(spark, empty_dir, name):
    plan = get_physical_plan(spark, name, empty_dir)
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas|InArrow", plan)


def test_share_of_total_prunes_columns_and_computes_title_keys_once(spark, small_dir):
    plan = get_physical_plan(spark, "share_of_total", small_dir)
    scans = [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (\S+)", plan)
    ]
    assert sorted(scans, key=sorted) == [
        {"line_no", "app_id", "name", "estimated_owners", "discount"},
        {"line_no", "game", "year", "month", "hours_watched"},
        {"line_no", "year", "month", "hours_watched"},
    ]
    assert plan.count("regexp_replace(") == 2
    assert plan.count("BroadcastExchange") == 1


@pytest.mark.parametrize(
    ("name", "scans"),
    [("title_overlap", 3), ("bad_number_report", 4), ("document_coverage", 3)],
)
def test_reports_scan_each_source_once(spark, small_dir, name, scans):
    assert get_physical_plan(spark, name, small_dir).count("FileScan") == scans


@pytest.mark.parametrize(
    "name", ["timeline_gap_fill", "chart_streaks", "viewing_spikes"]
)
def test_timeline_queries_shuffle_once_for_entries_and_once_by_title(
    spark, small_dir, name
):
    assert get_physical_plan(spark, name, small_dir).count("Exchange") == 2


def test_rank_moves_aggregates_monthly_hours_once(spark, odd_dir):
    plan = get_final_plan(spark, "chart_rank_moves", odd_dir)
    assert plan.count("partial_count") == 1
    assert plan.count("FileScan") == 2


def test_rank_moves_shuffle_excludes_hash_year_and_month_columns(spark, odd_dir):
    _, _, shuffle_plan = get_physical_plan(
        spark, "chart_rank_moves", odd_dir
    ).partition("Exchange")
    assert "title_key" in shuffle_plan
    assert not re.search(r"xxhash64|\b(year|month)#", shuffle_plan)


def test_top_games_limit_is_applied_before_shuffle(spark, small_dir):
    plan = get_physical_plan(spark, "genre_yearly_top_games", small_dir)
    assert re.search(r"WindowGroupLimit .*Partial", plan)
