"""Verify that streaming results are independent of input order, batch size and restarts."""

from datetime import datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparing import assert_matches_sql
from tests.odd_rows import UNREADABLE, make_edge_case_tables
from tests.tables import write_parquet_file
from titlemart.expected_sql import expected_sql
from titlemart.operators.sets import create_literal_df
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import StoredTable, Warehouse
from titlemart.streaming import chart_feed, crawl_feed
from titlemart.streaming.runner import catch_up

STREAMING_JOBS = [
    chart_feed.stream_monthly_facts,
    chart_feed.stream_arrival_monitor,
    chart_feed.stream_monthly_leaders,
    crawl_feed.stream_document_upsert,
    crawl_feed.stream_title_matches,
]
NUM_FILES = 3


def write_input_batch(data_dir: Path, tables: dict, file_index: int) -> None:
    for name in ("monthly_stats", "catalogue_json"):
        rows = tables[name][file_index::NUM_FILES]
        write_parquet_file(
            data_dir / f"{name}.parquet" / f"{file_index}.parquet", name, rows
        )


@pytest.mark.parametrize("job", STREAMING_JOBS)
def test_stream_recovers_from_crash_and_processes_new_files(
    spark, tmp_path, monkeypatch, job
):
    data_dir = tmp_path / "input"
    output_dir = tmp_path / "output"
    tables = make_edge_case_tables()
    for dump_id, dump in enumerate(tables["catalogue_json"]):
        dump["dump_id"] = dump_id
    for name in ("monthly_stats", "catalogue_json"):
        Random(8).shuffle(tables[name])
    for name in ("catalogue", "monthly_totals"):
        write_parquet_file(data_dir / f"{name}.parquet", name, tables[name])
    write_input_batch(data_dir, tables, 0)
    write_input_batch(data_dir, tables, 1)

    def crash_in_second_batch(stream, apply_batch, *args):
        def apply_then_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            if batch_id == 1:
                raise OSError(
                    "made-up crash between the writes and the stream's checkpoint"
                )

        catch_up(stream, apply_then_crash, *args)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(f"{job.__module__}.catch_up", crash_in_second_batch)
        job(spark, str(data_dir), output_dir, files_per_batch=1)

    write_input_batch(data_dir, tables, 2)
    result_df = job(spark, str(data_dir), output_dir, files_per_batch=1)
    assert_matches_sql(result_df, expected_sql(job), str(data_dir))
    if job is crawl_feed.stream_document_upsert:
        quarantine_table = Warehouse(spark, output_dir)[crawl_feed.UNREADABLE_ARRIVALS]
        assert quarantine_table.read().count() == UNREADABLE


@pytest.mark.parametrize(
    "job", [chart_feed.stream_monthly_facts, chart_feed.stream_monthly_leaders]
)
def test_files_scanned_per_batch_stay_bounded(spark, tmp_path, monkeypatch, job):
    years = range(2001, 2021)
    for year in years:
        row = {
            "game": "Moss",
            "year": str(year),
            "month": "1",
            "received_at": datetime(year, 2, 1),
        }
        write_parquet_file(
            tmp_path / "monthly_stats.parquet" / f"{year}.parquet",
            "monthly_stats",
            [row],
        )
    write_parquet_file(
        tmp_path / "catalogue.parquet", "catalogue", [{"app_id": "1", "name": "Moss"}]
    )
    totals = [{"year": str(year), "month": "1"} for year in years]
    write_parquet_file(tmp_path / "monthly_totals.parquet", "monthly_totals", totals)
    original_scan, file_counts = StoredTable._scan, []

    def counting_scan(table, *args):
        df = original_scan(table, *args)
        file_counts.append(len(df.inputFiles()))
        return df

    def counting_catch_up(*args):
        with monkeypatch.context() as patch:
            patch.setattr(StoredTable, "_scan", counting_scan)
            catch_up(*args)

    monkeypatch.setattr(chart_feed, "catch_up", counting_catch_up)
    assert job(
        spark, str(tmp_path), tmp_path / "output", files_per_batch=1
    ).count() == len(years)
    assert max(file_counts, default=0) <= 1


def test_first_seen_lookup_aggregates_only_titles_in_batch(spark, tmp_path):
    def make_events(month: int, *titles: str):
        df = create_literal_df(spark, zip(titles), "title_key string")
        return df.selectExpr(
            "*", "1L as app_id", f"timestamp_ntz'2024-{month}-1' as seen_at"
        )

    first_seen_table = Warehouse(spark, tmp_path)[crawl_feed.TITLE_FIRST_SEEN]
    first_seen_table.merge(make_events(1, "moss", "fern"))
    batch_df = materialize(make_events(2, "moss"), "sightings")
    first_seen_table.merge(batch_df)

    result_df = crawl_feed.lookup_first_seen(first_seen_table, batch_df)
    assert result_df.collect() == [("moss", 1, datetime(2024, 1, 1))]
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("min(seen_at") < plan.index("Join LeftSemi")
