"""Tests for raw file ingestion. All file contents, including malformed records, are synthetic."""

import json
import os
import re
from datetime import datetime, timezone
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr, spark_partition_id

from tests.comparing import assert_same_rows
from tests.sessions import assert_models_can_score
from titlemart.sources.crawl_files import _build_json_fragments, read_crawl_files
from titlemart.sources.csv_files import read_csv_files
from titlemart.sources.file_pieces import read_file_chunks
from titlemart.sources.raw_files import import_files
from titlemart.sources.tables import MissingInputError, read_table

# Force many input splits, even for small test files.
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 4096,
    "spark.sql.files.openCostInBytes": 100,
}


def test_csv_reader_preserves_bytes_and_line_order_across_splits(
    spark, configure, tmp_path
):
    configure(SMALL_SPLIT_CONF)
    raw_lines = [
        b"\xef\xbb\xbfhead\r",
        *(b"%d,It\x92s\r,x" % n for n in range(2000)),
        b"",
        b"end",
    ]
    contents = {
        "a.csv": b"\n".join(raw_lines),
        "b.csv": b"head\n1\n",
        "c d.csv": b"\xef\xbb\xbfh\n",
    }
    for name, content in {
        **contents,
        "empty.csv": b"",
        "notes.txt": b"skipped",
    }.items():
        (tmp_path / name).write_bytes(content)

    lines = (
        read_csv_files(spark, {"monthly_stats": str(tmp_path)})
        .orderBy("line_id")
        .collect()
    )

    assert [line.line_id for line in lines] == list(range(1, len(lines) + 1))
    files = [list(file) for _, file in groupby(lines, lambda line: line.file_name)]
    assert [[(line.line_pos, line.raw_line) for line in file] for file in files] == [
        list(enumerate(content.removesuffix(b"\n").split(b"\n"), 1))
        for content in contents.values()
    ]


def parse_records_sequentially(lines: list[str]) -> list[tuple[int, bytes]]:
    field = '(?:"(?:[^"]|"")*+"|[^",]*)'
    complete_re = re.compile(f"(?:{field},)*{field}")
    partial_re = re.compile(f'(?:{field},)*"(?:[^"]|"")*')
    records, pending = [], []
    for line_pos, line in enumerate(lines, 1):
        text = "\n".join([*(pending_line for _, pending_line in pending), line])
        if pending and complete_re.fullmatch(text):
            records, pending = [*records, (pending[0][0], text)], []
            continue
        if not partial_re.fullmatch(text):
            records, pending = records + pending, []
        (pending if pending or partial_re.fullmatch(line) else records).append(
            (line_pos, line)
        )
    return [(line_pos, text.encode()) for line_pos, text in records + pending]


def test_parses_multiline_records_across_splits_with_unbalanced_quotes(
    spark, configure, tmp_path
):
    configure(SMALL_SPLIT_CONF)
    rng = Random(5)
    lines = [
        "".join(rng.choices(['"', '"', ",", "text"], k=rng.randrange(6)))
        for _ in range(3000)
    ]
    lines += [
        'x"y"z',
        'a,"long',
        *["middle"] * 1500,
        'end",b',
        'a,"never closed',
        "last",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    actual = read_csv_files(spark, {"critic_reviews": str(tmp_path)}).select(
        "line_pos", "raw_line"
    )
    assert sorted(actual.collect()) == parse_records_sequentially(lines)


def test_import_stages_valid_records_and_quarantines_malformed_records(spark, tmp_path):
    files = {
        "critic_reviews/b.csv": "h\nCafé,PC\nLast,PC\n".encode("cp1252"),
        "critic_reviews/a.csv": (
            b'h\r\nMoss,PC,,"one\r\ntwo\n""three""",88\r\nCut,"off\nFern,"P,C"\n'
        ),
        "catalogue/a.csv": b'h\n1,"say \\"hi\\",\n\\\\",C:\\\\dir\\n\n',
        "catalogue_json/a.json": b'{"1":{"name":"x"}},{}] junk',
    }
    raw_dir = tmp_path / "raw"
    data_dir = str(tmp_path / "tables")
    with pytest.raises(MissingInputError):
        import_files(spark, str(raw_dir), data_dir)
    for name, content in files.items():
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)

    def read_reviews() -> list[tuple]:
        reviews_df = read_table(spark, data_dir, "critic_reviews")
        return sorted(reviews_df.select("line_no", "name", "summary").collect())

    assert import_files(spark, str(raw_dir), data_dir).unreadable == 3
    assert read_reviews() == [
        (1, "Moss", 'one\r\ntwo\n"three"'),
        (3, "Fern", None),
        (5, "Last", None),
    ]
    assert read_table(spark, data_dir, "catalogue").first()[:4] == (
        1,
        "1",
        'say "hi",\n\\',
        r"C:\dir\n",
    )
    quarantine_df = spark.read.parquet(f"{data_dir}/unreadable_records.parquet")
    assert sorted(
        quarantine_df.selectExpr("right(file_name, 6)", "line_pos", "reason").collect()
    ) == [
        ("/a.csv", 5, "bad quoting"),
        ("/b.csv", 2, "invalid UTF-8"),
        ("a.json", 1, "not a JSON object"),
    ]

    assert (
        import_files(spark, str(raw_dir), data_dir, detect_encoding=True).unreadable
        == 2
    )
    assert [name for _, name, _ in read_reviews()] == ["Moss", "Fern", "Café", "Last"]


def write_raw_files(raw_dir, files: dict[str, bytes]) -> str:
    """Write the files in order, with modification times one day apart starting on 2025-01-01."""
    for day, (name, content) in enumerate(files.items(), 1):
        (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (raw_dir / name).write_bytes(content)
        os.utime(
            raw_dir / name, (0, datetime(2025, 1, day, tzinfo=timezone.utc).timestamp())
        )
    return str(raw_dir)


@pytest.fixture
def text_scans(configure, monkeypatch) -> list[str]:
    """Capture the raw CSV text scans in the physical plan of each DataFrame write."""
    configure({"spark.sql.maxMetadataStringLength": 9999})
    scans = []

    def capture_scans(write_method):
        def wrapper(writer, *args, **kwargs):
            plan = writer._df._jdf.queryExecution().executedPlan().toString()
            scans.extend(
                re.findall(r"FileScan .*ReadSchema: \S*\b(?:value|raw_line):", plan)
            )
            return write_method(writer, *args, **kwargs)

        return wrapper

    for name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, name, capture_scans(getattr(DataFrameWriter, name))
        )
    return scans


def test_multiline_and_malformed_records_rescan_only_affected_source(
    spark, text_scans, tmp_path
):
    files = {
        "monthly_stats/a.csv": b'h\n1,"Moss, Fern"\n2,Reed\n',
        "critic_reviews/a.csv": b'h\nMoss,PC,,"one\ntwo"\nCut,"off\n',
    }
    report = import_files(
        spark, write_raw_files(tmp_path / "raw", files), str(tmp_path / "tables")
    )

    assert report == (["source_lines", "monthly_stats", "critic_reviews"], 1)
    reviews_only_pattern = (
        r"(?<!Not\()EqualTo\(source_name,critic_reviews\)|raw/critic_reviews"
    )
    # One scan each to read the files, measure their splits, store the lines and stage them.
    assert (
        len([scan for scan in text_scans if not re.search(reviews_only_pattern, scan)])
        == 4
    )


def test_import_preserves_empty_records_duplicates_and_file_timestamps(spark, tmp_path):
    files = {
        "monthly_stats/b +%20.csv": b'h\n1,Moss\n1,Moss\n\n,\n2,Re"ed',
        "monthly_stats/a.csv": b"h\n3,Fern\n",
        "monthly_stats/empty.csv": b"",
        "monthly_totals/only a header.csv": b"h\n",
        "critic_reviews/all broken.csv": b'h\nx"y\n\xff\n',
        "catalogue/empty.csv": b"",
    }
    data_dir = str(tmp_path / "tables")
    report = import_files(spark, write_raw_files(tmp_path / "raw", files), data_dir)

    chart_df = read_table(spark, data_dir, "monthly_stats").select(
        "line_no", "game", "received_at"
    )
    assert sorted(chart_df.collect()) == [
        (1, "Fern", datetime(2025, 1, 2)),
        (2, "Moss", datetime(2025, 1, 1)),
        (3, "Moss", datetime(2025, 1, 1)),
        (4, None, datetime(2025, 1, 1)),
        (5, None, datetime(2025, 1, 1)),
    ]
    for source in ("catalogue", "monthly_totals", "critic_reviews"):
        assert read_table(spark, data_dir, source).isEmpty()
    quarantine_df = spark.read.parquet(f"{data_dir}/unreadable_records.parquet")
    assert sorted(
        quarantine_df.select("source_name", "line_pos", "reason").collect()
    ) == [
        ("critic_reviews", 2, "bad quoting"),
        ("critic_reviews", 3, "invalid UTF-8"),
        ("monthly_stats", 6, "bad quoting"),
    ]
    assert report.unreadable == 3
    assert_models_can_score(spark)


@pytest.mark.parametrize("whole_file_bytes", [0, 1 << 20])
def test_crawl_file_yields_one_dump_with_last_listing_per_app_at_any_size(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(SMALL_SPLIT_CONF)
    edge_case = {
        "name": 'A "}," \\',
        "tags": {"}": 1, "{[": 2.5},
        "packages": [{"a": {}}, {}, "1.5"],
    }
    listings = {str(1000 + i): {**edge_case, "price": i} for i in range(100)}
    valid_bodies = [
        json.dumps(listings, indent=2).replace('"1099"', '"1001"') + "\n",
        json.dumps({"x": [{}, {}], "2000": {}, "y": 1}),
    ]
    body = json.dumps({str(i): {"name": "A"} for i in range(10)})
    malformed_bodies = [
        body[:-1],
        body[:-5],
        body.replace('}, "6"', '} "6"'),
        body + "}",
        body.replace('}, "3"', '}.5, "3"'),
    ]
    modified_at = datetime(2025, 1, 1)
    for i, text in enumerate(valid_bodies + malformed_bodies):
        path = tmp_path / f"crawl {i}.json"
        path.write_text(text, encoding="utf-8-sig" if i % 2 else "utf-8")
        os.utime(path, (0, modified_at.replace(tzinfo=timezone.utc).timestamp()))

    dumps = read_crawl_files(
        spark, str(tmp_path), whole_file_bytes, games_per_fragment=3
    ).collect()

    expected = [
        (dump_id, json.dumps({app_id: listing}))
        for dump_id, text in enumerate(valid_bodies, 1)
        for app_id, listing in json.loads(text).items()
        if app_id.isdigit()
    ]
    expected += [
        (dump_id, None)
        for dump_id, _ in enumerate(malformed_bodies, len(valid_bodies) + 1)
    ]
    assert_same_rows(
        [(row.dump_id, row.body and json.dumps(json.loads(row.body))) for row in dumps],
        expected,
    )
    assert {row.fetched_at for row in dumps} == {modified_at}


def test_crawl_file_fragments_are_distributed_across_partitions(
    spark, configure, tmp_path
):
    configure(SMALL_SPLIT_CONF)
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    listings = {app_id: {"name": f"Game {app_id}"} for app_id in range(1000)}
    (tmp_path / "crawl.json").write_text(json.dumps(listings))

    fragments = _build_json_fragments(
        read_file_chunks(spark, str(tmp_path), "*.json", "}"), 5
    )

    stats_df = fragments.groupBy(spark_partition_id()).agg(
        expr("sum(regexp_count(body, 'Game'))")
    )
    games_per_partition = [count for _, count in stats_df.collect()]
    assert sum(games_per_partition) == len(listings)
    assert max(games_per_partition) < len(listings) / 2
