"""Tests for WARC reading and writing. All pages and archives, even corrupt ones, are synthetic."""

import gzip

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from titlemart.llm.frames import BROADCAST_BYTES_SETTING
from titlemart.llm.warc_format import (
    DamagedArchiveError,
    format_record,
    parse_records,
    sha1_base32,
)
from titlemart.llm.warc_reader import extract_pages, assemble_captures, read_records
from titlemart.llm.warc_writer import write_archives
from titlemart.operators.sets import create_literal_df


def make_pages(spark, rows):
    pages_df = create_literal_df(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df, "page", "payload", "digest", "original")


def record(warc_type: str, record_id: str, *concurrent_ids: str) -> bytes:
    links = "".join(
        f"warc-concurrent-to:\r\n <{linked_id}>\r\n" for linked_id in concurrent_ids
    )
    header = f"WARC/1.0\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\n{links}"
    return f"{header}Content-Length: 2\r\n\r\nhi\r\n\r\n".encode()


def test_pages_round_trip_exactly_with_request_and_metadata(spark, tmp_path):
    htmls = [
        *EDGE_CASE_TEXTS[1:],
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
        "long " * 4_000_000,
    ]
    rows = [
        (n, f"http://site.test/{n} x\r\n?q#top", html) for n, html in enumerate(htmls)
    ]
    write_archives(make_pages(spark, rows), f"{tmp_path}/out")

    files = sorted(tmp_path.glob("out/*.warc.gz"))
    content = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert content.startswith(b"WARC/1.1\r\n")
    captures = assemble_captures(read_records(spark, f"{tmp_path}/out"))
    actual = captures.selectExpr(
        "metadata.fields[0].value", "request.http_head", "response.payload", "n_records"
    )
    expected = [
        (str(n), f"GET /{n}%20x%0D%0A?q HTTP/1.1\r\nHost: site.test", html.encode(), 3)
        for n, _, html in rows
    ]
    assert_same_rows(actual.collect(), expected)


def test_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path, configure):
    configure({BROADCAST_BYTES_SETTING: 0})
    rows = [(n, "http://site.test/", "same") for n in (1, 1, 9, 10, None)]
    rows += [(20, None, None), (21, "", ""), (22, "nowhere", "é")]
    write_archives(make_pages(spark, rows), f"{tmp_path}/out", min_revisit_bytes=1)

    def make_row(page_id, payload: str, refers_to=None) -> tuple:
        warc_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(payload.encode()),
            sha1_base32(payload.encode()),
            warc_type,
            refers_to,
        )

    records = read_records(spark, f"{tmp_path}/out", with_payloads=False)
    expected = [make_row(n, "same", 10) for n in (1, 1, 9, None)]
    expected += [
        make_row(10, "same"),
        make_row(20, ""),
        make_row(21, ""),
        make_row(22, "é"),
    ]
    assert_same_rows(extract_pages(assemble_captures(records)).collect(), expected)
    assert sha1_base32(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_record_links_are_bidirectional_and_transitive_across_files(spark, tmp_path):
    first_file = [
        record("warcinfo", "i"),
        record("request", "q1"),
        record("metadata", "m2", "gone", "r2"),
    ]
    second_file = [
        record("response", "r1", "q1"),
        record("metadata", "m1", "q1"),
        record("response", "r2"),
    ]
    second_file += [
        record("metadata", "m3", "r2"),
        record("request", "q3", "gone"),
        record("resource", "r4"),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(first_file))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(second_file)))

    records = with_conflicting_columns(
        read_records(spark, str(tmp_path)), "capture_id", "other"
    )
    id_columns = [f"{name}.record_id" for name in ("request", "response", "metadata")]
    assert_same_rows(
        assemble_captures(records).select(*id_columns, "n_records").collect(),
        [
            ("<q1>", "<r1>", "<m1>", 3),
            ("<q3>", None, None, 1),
            (None, "<r2>", "<m2>", 3),
            (None, "<r4>", None, 1),
        ],
    )


@pytest.mark.parametrize(
    "archive",
    [
        record("response", "r")[:-5],
        b"junk\r\n" + record("response", "r"),
        format_record({}, b"x")[:-9],
    ],
)
def test_corrupt_archive_raises(archive):
    with pytest.raises(DamagedArchiveError):
        list(parse_records(archive))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    write_archives(make_pages(spark, []), f"{tmp_path}/out")
    assert (
        extract_pages(
            assemble_captures(read_records(spark, f"{tmp_path}/out"))
        ).collect()
        == []
    )
