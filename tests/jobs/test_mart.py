"""Tests for the tables persisted by the relational mart jobs."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

from tests.comparing import assert_matches_sql, assert_same_rows
from titlemart.expected_sql import expected_sql
from titlemart.plans.mart.increments import monthly_facts_append, name_dimensions_extend
from titlemart.plans.mart.loads import (
    game_languages_load,
    game_links_load,
    name_dimensions_load,
)
from titlemart.plans.mart.rebuild import mart_integrity, mart_rebuild, relational_elt
from titlemart.plans.mart.schema import GAME, MODEL_TABLES, VIEWING_MONTH
from titlemart.plans.staging.csv_loads import malformed_lines_spec
from titlemart.storage.warehouse import StoredTable, Warehouse


def test_rebuilt_mart_has_no_key_violations_or_orphans(spark, odd_dir):
    report = mart_integrity(spark, odd_dir).collect()
    assert {row.breaches for row in report} == {0}
    rule_counts = Counter(row.rule.split("_")[0] for row in report)
    assert rule_counts == {"primary": len(MODEL_TABLES), "unique": 6, "parent": 17}


def test_failed_phase_aborts_job_and_rerun_overwrites_all_tables(
    spark, small_dir, odd_dir, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, tmp_path)
    original_replace = StoredTable.replace

    def fail_on_game_table(table, df):
        if table.spec is GAME:
            raise OSError("made-up disk failure")
        return original_replace(table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(StoredTable, "replace", fail_on_game_table)
        relational_elt(spark, odd_dir, tmp_path)
    assert not warehouse[VIEWING_MONTH].exists()
    malformed_df = (
        warehouse[malformed_lines_spec("delivery")].read().where("source_name = 'news'")
    )
    assert malformed_df.select("file_name", "line_pos", "raw_line").collect() == [
        ("big.csv", 2, b"a,b")
    ]

    counts_df = mart_rebuild(spark, small_dir, tmp_path)
    assert_matches_sql(counts_df, expected_sql(mart_rebuild), small_dir)


def test_surrogate_keys_are_consistent_across_loads(spark, odd_dir):
    names = (
        name_dimensions_load(spark, odd_dir)
        .select("kind", "name_key", "name_id")
        .collect()
    )
    assert len({(name.kind, name.name_id) for name in names}) == len(names)

    links_df = game_links_load(spark, odd_dir).select("kind", "name_key", "name_id")
    languages_df = game_languages_load(spark, odd_dir)
    bridge_df = links_df.union(
        languages_df.selectExpr("'language'", "language_key", "language_id")
    )
    assert_same_rows(bridge_df.distinct().collect(), names)


def test_incremental_dimension_load_preserves_ids_and_is_idempotent(
    spark, small_dir, tmp_path
):
    names = name_dimensions_extend(spark, small_dir, tmp_path).collect()
    assert {name.is_new for name in names} == {True, False}
    assert all(
        name.previous_id == (None if name.is_new else name.name_id) for name in names
    )
    assert len({(name.kind, name.name_id) for name in names}) == len(names)

    assert_same_rows(
        name_dimensions_extend(spark, small_dir, tmp_path).collect(),
        [
            (name.kind, name.name_key, False, name.name_id, name.name_id)
            for name in names
        ],
    )


def test_monthly_facts_append_is_idempotent(spark, odd_dir, tmp_path):
    facts = monthly_facts_append(spark, odd_dir, tmp_path).drop("origin").collect()
    rerun_facts = monthly_facts_append(spark, odd_dir, tmp_path).collect()
    assert_same_rows(rerun_facts, [(*fact, "stored") for fact in facts])


def test_rebuild_scans_catalogue_once(spark, empty_dir, monkeypatch):
    scan_counts = []
    original_init = DataFrameWriter.__init__

    def count_scans(writer, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        scan_counts.append(
            len(re.findall(r"FileScan parquet \[[^\]]*estimated_owners", plan))
        )
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", count_scans)
    mart_rebuild(spark, empty_dir)
    assert sum(scan_counts) == 1
