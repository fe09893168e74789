"""Read WARC archives and assemble their records into one nested row per capture.

A capture's records need not be adjacent or even in the same file. They are linked by joins on
``WARC-Concurrent-To`` that shuffle only ids; each payload is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from titlemart.functions.base import alias_columns
from titlemart.llm.frames import repeat_rows
from titlemart.llm.warc_format import (
    DamagedArchiveError,
    HeaderFields,
    parse_fields,
    parse_records,
    sha1_base32,
    split_http,
)
from titlemart.llm.workers import prepare_workers
from titlemart.operators.joins import lookup_join
from titlemart.storage.scratch import materialize

BATCH_BYTES = 8 << 20
# Record types that represent the captured content itself.
CONTENT_RECORD_TYPES = ("response", "revisit", "resource")

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "http_head": pa.string(),
        "fields": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()})),
        "declared_digest": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def read_records(
    spark: SparkSession, input_dir: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``input_dir`` into one row per record.

    ``payload`` is the raw body for HTTP messages and the whole block otherwise; it is null unless
    ``with_payloads`` is set. ``payload_bytes`` and, for content records, ``payload_digest`` are
    computed from the bytes read. ``fields`` holds a parsed ``application/warc-fields`` block.
    Missing record ids are generated from the file and position. Each task holds one compressed file
    (at most 2 GB) and a few megabytes of records in memory. A corrupt file fails the job with an
    error that names the file.
    """
    prepare_workers(spark)

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _iter_record_batches(
                    path.as_py(), content.as_py(), with_payloads
                )

    files = spark.read.load(input_dir, "binaryFile", pathGlobFilter="*.{warc,warc.gz}")
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def link_records(records: DataFrame) -> DataFrame:
    """Add ``capture_id``, the id of the content record that each record belongs to.

    ``WARC-Concurrent-To`` links are followed in both directions for up to two hops. The nearest
    content record is used, with ties broken by the smallest id. Content records and unmatched
    records use their own id.
    """
    records = materialize(records.drop("capture_id"), "warc-records")
    is_content = coalesce(col("record_type").isin(*CONTENT_RECORD_TYPES), lit(False))
    directed_edges = records.select(
        "record_id", explode("concurrent_to").alias("other")
    )
    edges = directed_edges.union(directed_edges.select("other", "record_id"))

    def propagate_capture_ids(assigned: DataFrame, hops: int) -> DataFrame:
        neighbors = lookup_join(
            edges, assigned.selectExpr("record_id as other", "capture_id"), "other"
        )
        aggregations = alias_columns(capture_id=F.min("capture_id"), hops=lit(hops))
        return neighbors.groupBy("record_id").agg(*aggregations)

    content = records.where(is_content).withColumn("capture_id", col("record_id"))
    direct_links = propagate_capture_ids(
        content.select("record_id", "capture_id").distinct(), 1
    )
    capture_ids = (
        direct_links.union(propagate_capture_ids(direct_links, 2))
        .groupBy("record_id")
        .agg(min_by("capture_id", "hops").alias("capture_id"))
    )
    non_content = lookup_join(
        records.where(~is_content), capture_ids, "record_id", "left"
    )
    return content.unionByName(
        non_content.withColumn("capture_id", coalesce("capture_id", "record_id"))
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per ``capture_id`` with ``request``, ``response`` and ``metadata`` structs.

    ``response`` is the content record, so it may be a revisit. Missing records are null. If a
    capture has multiple records of one type, including duplicates, the first in file order is kept.
    ``n_records`` counts all records and ``n_copies`` the content records; use ``link_records`` to
    list them. Other columns are ignored.
    """
    record = struct(*_RECORD_SCHEMA.names)

    def get_first_record(*record_types: str) -> Column:
        sort_key = when(
            col("record_type").isin(*record_types), struct("file", "position")
        )
        return min_by(when(sort_key.isNotNull(), record), sort_key)

    aggregations = alias_columns(
        request=get_first_record("request"),
        response=get_first_record(*CONTENT_RECORD_TYPES),
        metadata=get_first_record("metadata"),
        n_records=count("*"),
        n_copies=count_if(col("record_type").isin(*CONTENT_RECORD_TYPES)),
    )
    is_capture_record = col("record_type").isin(
        "request", "metadata", *CONTENT_RECORD_TYPES
    )
    linked = link_records(
        records.select(*_RECORD_SCHEMA.names).where(is_capture_record)
    )
    return linked.groupBy("capture_id").agg(*aggregations)


def extract_pages(captures: DataFrame) -> DataFrame:
    """Return the ``page_id``, payload size and digest, and ``record_type`` of each content record.

    A revisit gets the payload size and digest of the response it references, and that response's
    page id in ``refers_to``. All three are null if the response is not in ``captures``. A page that
    was archived multiple times produces one row per copy.
    """
    page_id_expr = (
        "get(filter(metadata.fields, field -> field.name = 'page-id'), 0).value"
    )
    pages = captures.where("response is not null").selectExpr(
        "capture_id",
        f"try_cast({page_id_expr} as long) as page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "response.record_type",
        "response.refers_to as original",
        "n_copies",
    )
    pages = materialize(pages, "archived-pages")
    responses = pages.where("record_type != 'revisit'")
    originals = responses.selectExpr(
        "capture_id as original",
        "payload_bytes",
        "payload_digest",
        "page_id as refers_to",
    )
    revisits = pages.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = lookup_join(revisits, originals, "original", "left")
    all_pages = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return repeat_rows(all_pages.drop("capture_id", "original"), "n_copies")


def _iter_record_batches(
    path: str, archive: bytes, with_payloads: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    try:
        for position, (fields, block) in enumerate(parse_records(archive)):
            rows.append(_record_to_row(path, position, fields, block, with_payloads))
            buffered_bytes += len(block) + 1024
            if buffered_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    except DamagedArchiveError as error:
        raise DamagedArchiveError(f"{path}: {error}") from error
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(
    path: str, position: int, fields: HeaderFields, block: bytes, with_payload: bool
) -> dict:
    header = dict(fields)
    record_type = header.get("warc-type")
    content_type = header.get("content-type", "").lower()
    is_http = content_type.startswith("application/http")
    http_head, payload = split_http(block) if is_http else (None, block)
    target_uri = header.get("warc-target-uri")
    return {
        "file": path,
        "position": position,
        "record_id": header.get("warc-record-id") or f"<{path}#{position}>",
        "record_type": record_type,
        "target_uri": target_uri and target_uri.strip("<>"),
        "date": header.get("warc-date"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": header.get("warc-refers-to"),
        "http_head": http_head,
        "fields": (
            parse_fields(block) if content_type == "application/warc-fields" else None
        ),
        "declared_digest": header.get("warc-payload-digest"),
        "payload_digest": (
            sha1_base32(payload) if record_type in CONTENT_RECORD_TYPES else None
        ),
        "payload_bytes": len(payload),
        "payload": payload if with_payload else None,
    }
