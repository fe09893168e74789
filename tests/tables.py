"""Helpers for writing test rows as Parquet input tables."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import pyarrow
from pyarrow import parquet

from titlemart.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pyarrow.int64(),
    "string": pyarrow.string(),
    "binary": pyarrow.binary(),
    "boolean": pyarrow.bool_(),
    "timestamp_ntz": pyarrow.timestamp("us"),
}


def write_parquet_file(path: Path, table: str, rows: Iterable[dict]) -> None:
    """Write rows to a single Parquet file using the table's schema.

    Missing columns default to null, except the first, which defaults to the 1-based row number.
    """
    columns = [column.split() for column in SCHEMAS[table].split(",")]
    schema = pyarrow.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in columns]
    )
    numbered_rows = [
        {schema.names[0]: row_number, **row} for row_number, row in enumerate(rows, 1)
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(pyarrow.Table.from_pylist(numbered_rows, schema), path)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        write_parquet_file(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)
