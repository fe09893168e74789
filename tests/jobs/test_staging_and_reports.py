"""Tests for the files and logs written by the staging, data quality and profiling jobs."""

import json
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.odd_rows import UNREADABLE, make_edge_case_tables
from tests.sessions import assert_models_can_score
from tests.tables import write_tables
from titlemart.model import Model
from titlemart.plans.profiling.report import REPORT_NAME, source_profile_report
from titlemart.plans.quality.accounting import UNLOADED_ROWS, monthly_row_accounting
from titlemart.plans.quality.delivery import (
    IRREGULAR_LINES,
    load_reconciliation,
    misencoded_lines,
)
from titlemart.plans.quality.staged_rows import (
    validated_table_spec,
    constraint_violations,
)
from titlemart.plans.staging import json_loads
from titlemart.plans.staging.encodings import detected_encoding_load
from titlemart.storage.warehouse import Warehouse


def test_jsonl_export_is_typed_and_round_trips(spark, odd_dir, tmp_path):
    json_loads.jsonl_staging_export(spark, odd_dir, tmp_path)
    warehouse = Warehouse(spark, tmp_path)
    for source, source_df in json_loads.typed_sources(
        Model.read(spark, odd_dir)
    ).items():
        staged_df = warehouse[json_loads.STAGING_SETS[source]].read()
        assert_same_rows(
            staged_df.collect(), source_df.select(*staged_df.columns).collect()
        )

    export_dir = warehouse[json_loads.json_lines_spec("critic_reviews")].folder
    files = Path(export_dir).glob("*.json")
    lines = [line for file in files for line in file.read_bytes().splitlines()]
    assert {type(json.loads(line)["user_review"]) for line in lines} == {
        float,
        type(None),
    }


def test_export_report_does_not_rescan_sources(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": 9999})
    report_df = json_loads.jsonl_staging_export(spark, odd_dir, tmp_path)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == len(json_loads.STAGING_SETS)
    assert odd_dir not in plan


def test_export_rows_read_includes_dropped_and_duplicate_rows(spark, tmp_path):
    duplicate = {"line_no": 9, "game": "Moss"}
    data_dir = write_tables(
        tmp_path / "tables",
        catalogue_json=[{"body": None}, {"body": "{}"}],
        monthly_stats=[
            {"game": None},
            {"game": " "},
            {"game": "?"},
            duplicate,
            duplicate,
        ],
        monthly_totals=[{"year": "2020", "month": None}],
    )
    report_df = json_loads.jsonl_staging_export(spark, data_dir, tmp_path / "out")
    expected = [
        ("catalogue_json", 2, 0, 0, 0),
        ("monthly_stats", 5, 3, 1, 1),
        ("monthly_totals", 1, 0, None, None),
        ("critic_reviews", 0, 0, 0, 0),
    ]
    assert_same_rows(report_df.collect(), expected)
    assert dict(report_df.dtypes)["rows_read"] == "bigint"
    assert_models_can_score(report_df.sparkSession)


def test_malformed_crawl_dumps_are_quarantined(spark, odd_dir, tmp_path):
    json_loads.catalogue_json_unnest(spark, odd_dir, tmp_path)
    quarantined = (
        Warehouse(spark, tmp_path)[json_loads.UNREADABLE_DUMPS].read().collect()
    )
    expected = [
        dump["body"] for dump in make_edge_case_tables()["catalogue_json"][-UNREADABLE:]
    ]
    assert [dump.body for dump in sorted(quarantined)] == expected


def test_malformed_lines_are_logged_with_reason_and_raw_bytes(spark, tmp_path):
    # Synthetic lines mapped to their expected error reason (None if valid).
    reasons = {
        b"header": None,
        b"A,PC,,,90,9": None,
        b"A,PC\r": "too few fields",
        b"A,PC,,,90,9,9": "too many fields",
        b"Caf\xe9,PC,,,90,9": "invalid UTF-8",
        b'"A,PC,,,90,9': "bad quoting",
    }
    lines = [
        {
            "source_name": "critic_reviews",
            "file_name": "a.csv",
            "line_pos": pos,
            "raw_line": raw,
        }
        for pos, raw in enumerate(reasons, 1)
    ]
    load_reconciliation(spark, write_tables(tmp_path, source_lines=lines), tmp_path)
    log_df = Warehouse(spark, tmp_path)[IRREGULAR_LINES].read()
    expected = [(pos, *line) for pos, line in enumerate(reasons.items(), 1) if line[1]]
    assert_same_rows(
        log_df.select("line_pos", "raw_line", "reason").collect(), expected
    )


def test_misencoded_lines_are_recovered(spark, tmp_path):
    files = {
        ("critic_reviews", "right.csv"): "Café™,PC,,,1,2".encode(),
        ("critic_reviews", "windows.csv"): "Café™,PC,,,1,2".encode("cp1252"),
        ("critic_reviews", "latin.csv"): b"Caf\xe9\x81",
        ("monthly_stats", "unicode.csv"): "1,Café™".encode(),
    }
    lines = [
        {"source_name": source, "file_name": name, "line_pos": pos, "raw_line": raw}
        for (source, name), line in files.items()
        for pos, raw in enumerate([b"header", b"plain", line], 1)
    ]
    actual = misencoded_lines(
        spark, write_tables(tmp_path, source_lines=lines)
    ).collect()
    assert [line[2:] for line in sorted(actual)] == [
        ("windows.csv", 3, "cp1252", "ok", ["Café™", "PC", None, None, "1", "2"]),
        ("latin.csv", 3, "latin-1", "short", ["Café\x81"]),
        ("unicode.csv", 3, "utf-8", "short", ["1", "Café™"]),
    ]


def test_unloaded_rows_log_reconciles_with_summary(spark, odd_dir, tmp_path):
    summary_df = monthly_row_accounting(spark, odd_dir, tmp_path).select(
        "outcome", "row_count"
    )
    log_df = (
        Warehouse(spark, tmp_path)[UNLOADED_ROWS]
        .read()
        .groupBy("outcome")
        .sum("row_count")
    )
    unloaded_df = summary_df.where("outcome != 'loaded' and row_count > 0")
    assert_same_rows(log_df.collect(), unloaded_df.collect())


def test_drop_policy_writes_valid_rows_and_error_policy_raises(
    spark, odd_dir, tmp_path
):
    violations = constraint_violations(
        spark, odd_dir, tmp_path, policy="drop"
    ).collect()
    rejected_lines = {
        row.line_no for row in violations if row.source_name == "catalogue"
    }
    valid_rows = (
        Warehouse(spark, tmp_path)[validated_table_spec("catalogue")]
        .read()
        .select("line_no")
        .collect()
    )
    all_lines = set(range(1, len(make_edge_case_tables()["catalogue"]) + 1))
    assert (
        rejected_lines
        and {row.line_no for row in valid_rows} == all_lines - rejected_lines
    )

    with pytest.raises(Exception, match="breaks: "):
        constraint_violations(spark, odd_dir, tmp_path, policy="error")


def test_profile_report_has_all_sections(spark, odd_dir, tmp_path):
    source_profile_report(spark, odd_dir, tmp_path)
    report = (tmp_path / REPORT_NAME).read_text(encoding="utf-8")
    sections = dict(section.split("\n", 1) for section in report.split("\n## ")[1:])

    assert "160 rows, 40 columns." in sections["catalogue"]
    assert "| 40 | movies | empty | 160 |  |" in sections["catalogue"]
    assert "| 6 | user_review | text |" in sections["critic_reviews"]
    assert "\n| 10 | " in sections["Commonest review platforms"]
    assert "| monthly_stats | 2023-01 | 2024-12 | 24 |" in sections["Months covered"]
    assert "| all_three | 15 |" in sections["Title overlap"]
    assert sections["First 15 titles in all three sources"].startswith(
        "\n- a\n- braces\n"
    )


def test_file_report_shows_size_encoding_and_first_record(spark, tmp_path):
    lines = [
        {
            "source_name": "critic_reviews",
            "file_name": name,
            "line_pos": pos,
            "raw_line": raw,
        }
        for name, pos, raw in [
            ("b", 3, b"x"),
            ("b", 2, b"Caf\xe9|,PC\r"),
            ("a", 1, b"head"),
        ]
    ]
    detected_encoding_load(
        spark, write_tables(tmp_path, source_lines=lines), tmp_path / "out"
    )
    report = (tmp_path / "out" / "delivered_files.md").read_text(encoding="utf-8")
    assert report.splitlines()[4:] == [
        "| critic_reviews | a | 5 | 0 | utf-8 |  |",
        "| critic_reviews | b | 12 | 2 | cp1252 | Café\\|,PC |",
    ]
