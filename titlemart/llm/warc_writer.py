"""Write web pages as WARC archives with deduplicated payloads."""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, sha1, struct, unhex

from titlemart.functions.base import alias_columns
from titlemart.llm.frames import size_aware_join, text_or_empty
from titlemart.llm.warc_format import format_fields, format_record, sha1_base32
from titlemart.llm.workers import prepare_workers, iter_slices
from titlemart.storage.files import join_path, list_names, move

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGES_PER_FILE = 5_000

_CONTENT_TYPES = {
    "request": "application/http;msgtype=request",
    "response": "application/http;msgtype=response",
    "metadata": "application/warc-fields",
}
_HOST_AND_TARGET = re.compile(r"(?:.*?://([^/?#]*))?([^#]*)")
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f<>]")
_EMPTY_GZIP_MEMBER = gzip.compress(b"", mtime=0)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` as ``.warc.gz`` files to a new directory.

    Each page produces a response record with its HTML in UTF-8, plus a request and a metadata
    record (holding the ``page-id``) linked to it by ``WARC-Concurrent-To``. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id, then URL, keeps its
    response, and the others get a revisit record that references it.

    Null HTML and URLs are treated as empty, null ids sort first, and control characters and spaces
    in URLs are percent-encoded. Duplicate rows get the same record ids. Other columns are ignored.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    timestamp = (
        (date or datetime.now()).astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["payload"]):
                lines = [
                    _to_output_line(_format_capture(timestamp, **row))
                    for row in batch[row_slice].to_pylist()
                ]
                yield pa.record_batch({"value": pa.array(lines, pa.binary())})

    lines = _mark_duplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        serialize, "value binary"
    )
    # Spark's text writer passes bytes through, and commits a task's files only if it succeeds.
    writer = lines.selectExpr("string(value)").write.option(
        "maxRecordsPerFile", PAGES_PER_FILE
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    for name in list_names(spark, output_dir):
        if name.endswith(".txt"):
            archive_name = name.removesuffix(".txt") + ".warc.gz"
            move(
                spark, join_path(output_dir, name), join_path(output_dir, archive_name)
            )


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload and, for duplicate payloads, the ``original`` page."""
    page = struct("page_id", text_or_empty("url").alias("url"))
    payloads = pages.select(
        *alias_columns(page=page, payload=text_or_empty("html").cast("binary"))
    )
    hashed = payloads.withColumn("digest", unhex(sha1("payload")))
    duplicates = (
        hashed.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(*alias_columns(original=F.max("page"), pages=count("*")))
        .where("pages > 1")
    )
    return size_aware_join(hashed, duplicates.drop("pages"), "digest", "left").drop(
        "digest"
    )


def _to_output_line(members: bytes) -> bytes:
    """Strip the final NUL, which the line separator restores. Members under 16 MB end in one."""
    return (members if members.endswith(b"\0") else members + _EMPTY_GZIP_MEMBER)[:-1]


def _format_capture(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = sha1_base32(payload)
    uri = _format_target_uri(page)

    def make_record_id(source_page: dict, role: str) -> str:
        name = f"{role} {source_page['page_id']} {digest} {source_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_record(record_type: str, block: bytes, extra_fields: dict) -> bytes:
        role = "response" if record_type == "revisit" else record_type
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": make_record_id(page, role),
            "WARC-Date": date,
        }
        fields |= {
            "WARC-Target-URI": uri,
            **extra_fields,
            "Content-Type": _CONTENT_TYPES[role],
        }
        return format_record(fields, block)

    record_type, body, response_fields = (
        "response",
        payload,
        {"WARC-Payload-Digest": f"sha1:{digest}"},
    )
    if original not in (None, page):
        record_type, body = "revisit", b""
        response_fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original, "response"),
            "WARC-Refers-To-Target-URI": _format_target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = format_fields(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    response = b"HTTP/1.1 200 OK\r\n%b\r\n%b" % (http_headers, body)
    host, target = _HOST_AND_TARGET.match(uri).groups("")
    request = (
        f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    )
    metadata = format_fields({"page-id": page["page_id"]})
    link_fields = {"WARC-Concurrent-To": make_record_id(page, "response")}
    records = [
        ("request", request, link_fields),
        (record_type, response, response_fields),
        ("metadata", metadata, link_fields),
    ]
    return b"".join(build_record(*record) for record in records)


def _format_target_uri(page: dict) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), page["url"])
