"""File-based tables with declared schemas and crash-safe writes.

A table is the plain folder ``<warehouse>/<name>``, which any tool can read. Spark's ``overwrite``
deletes a table before it writes the new one, and cannot read what it replaces. Here the new version
is staged and then renamed into place, and the previous one is archived under ``_superseded``.

Merges use merge-on-read: only the updated rows are written, to ``<name>/_changes``. ``read``
applies them; other tools see them after ``compact``. A table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from titlemart.operators.constraints import Policy, enforce_rules
from titlemart.operators.joins import lookup_join
from titlemart.operators.sets import create_empty_df
from titlemart.session import run_concurrently
from titlemart.storage.files import exists, join_path, list_names, move, write_text
from titlemart.storage.scratch import new_scratch_folder

# Matches a merge's change folder, or the marker that merges up to this number have been applied.
_CHANGE_NO_PATTERN = re.compile(r"(change_no=|applied-)(\d+)")
_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "ignoreNullFields": "false",
    },
}


@dataclass(frozen=True, eq=False)
class TableSpec:
    """The schema, constraints and storage layout of a table.

    ``columns`` is a DDL string; its ``not null`` constraints and the SQL conditions in ``checks``
    are enforced on every write. ``key``, ``unique`` and ``parents`` are maintained by the jobs that
    load the table and can be audited afterwards. ``partition_by`` must name a low-cardinality
    integer column. A merge replaces all rows with a matching ``merge_key`` (default: ``key``),
    unless ``combine`` defines how to reduce the union of existing and merged rows to current ones.
    """

    name: str
    comment: str
    columns: str
    key: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parents: tuple[TableSpec, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    merge_key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    file_format: str = "parquet"

    @cached_property
    def schema(self) -> StructType:
        """The schema parsed from ``columns``."""
        return StructType.fromDDL(self.columns)

    def row_rules(self) -> dict[str, Column]:
        """Return the not-null and check constraints, keyed by name."""
        not_null = {
            f"{column.name}_required": f"`{column.name}` is not null"
            for column in self.schema
            if not column.nullable
        }
        return {
            name: expr(condition)
            for name, condition in {**not_null, **self.checks}.items()
        }


class Warehouse:
    """A folder of tables. ``folder`` defaults to a new scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder) if folder else new_scratch_folder(spark, "output")

    def __getitem__(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self, spec)

    def path(self, *names: str) -> str:
        """Return the path of a table or report in this warehouse."""
        return join_path(self.folder, *names)

    def replace_all(self, tables: Mapping[TableSpec, DataFrame]) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return their stored contents."""
        write_tasks = [
            partial(self[spec].replace, rows) for spec, rows in tables.items()
        ]
        return run_concurrently(self.spark, write_tasks)

    def create_views(self, specs: Iterable[TableSpec]) -> None:
        """Register each table's current contents as a temporary view with the table's name."""
        for spec in specs:
            self[spec].read().createOrReplaceTempView(spec.name)


class StoredTable:
    """Read and write access to a single warehouse table."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self.spark = warehouse.spark
        self.folder = warehouse.path(spec.name)
        self.spec = spec
        self._warehouse = warehouse
        self._schema = spec.schema.toNullable()
        # Holds the fully written new version while the previous one is being archived.
        self._next = warehouse.path("_work", f"{spec.name}.next")

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return exists(self.spark, self._current())

    def read(self) -> DataFrame:
        """Return a snapshot, valid until the table is replaced. Empty if it was never written."""
        folder = self._current()
        rows = self._scan(folder, [folder] if exists(self.spark, folder) else [])
        pending = [
            change[0] for change in self._changes(folder) if change[1] == "change_no="
        ]
        if pending:
            base_path = join_path(folder, "_changes")
            changes = self._scan(
                base_path, [join_path(base_path, name) for name in pending]
            )
            rows = self._applied(rows, changes)
        return self._conform(rows)

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Like ``read``, but prune to the partitions present in ``rows`` where possible."""
        column = self.spec.partition_by
        folder = self._current()
        if not column or self._changes(folder):
            return self.read()
        partitions = {
            f"{column}={value}" for (value,) in rows.select(column).distinct().collect()
        }
        existing = partitions.intersection(list_names(self.spark, folder))
        return self._conform(
            self._scan(folder, [join_path(folder, name) for name in existing])
        )

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return its stored contents."""
        self._publish(self._written_aside(rows))
        return self.read()

    def append(self, rows: DataFrame) -> None:
        """Append the rows. This is not atomic, so a retry must skip rows already written."""
        self._finish_publishing()
        if self.exists():
            self._write(rows, self.folder, "append")
        else:
            self.replace(rows)

    def merge(self, updates: DataFrame, batch: int | None = None) -> None:
        """Write updates atomically, without reading or rewriting the table.

        Passing a stream's batch ID as ``batch`` makes the write idempotent for replayed batches.
        """
        self._finish_publishing()
        last_change_no = self._last_change()
        change_no = last_change_no + 1 if batch is None else batch + 1
        if change_no < last_change_no:
            raise ValueError(
                f"{self.folder} is ahead of its stream, whose checkpoint was lost."
            )
        if not self.exists():
            self._publish(self._written_aside(updates), change_no)
        elif change_no > last_change_no:
            change_folder = join_path(self.folder, "_changes", f"change_no={change_no}")
            move(self.spark, self._written_aside(updates), change_folder)

    def compact(self) -> None:
        """Rewrite the table with pending merges applied to speed up reads."""
        self._publish(self._written_aside(self.read()), self._last_change())

    def _applied(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        if self.spec.combine:
            return self.spec.combine(rows.unionByName(changes.drop("change_no")))
        if "change_no" not in changes.columns:
            return rows
        key = self.spec.merge_key or self.spec.key
        latest_per_key = changes.groupBy(*key).agg(
            F.max("change_no").alias("change_no")
        )
        latest_changes = lookup_join(changes, latest_per_key, [*key, "change_no"]).drop(
            "change_no"
        )
        return lookup_join(rows, latest_per_key, key, "left_anti").unionByName(
            latest_changes
        )

    def _current(self) -> str:
        return self._next if exists(self.spark, self._next) else self.folder

    def _changes(self, folder: str) -> list[re.Match]:
        names = list_names(self.spark, join_path(folder, "_changes"))
        return list(filter(None, map(_CHANGE_NO_PATTERN.fullmatch, names)))

    def _last_change(self) -> int:
        return max(
            (int(change[2]) for change in self._changes(self._current())), default=0
        )

    def _publish(self, folder: str, applied_change: int = 0) -> None:
        if applied_change:
            write_text(
                self.spark,
                join_path(folder, "_changes", f"applied-{applied_change}"),
                "",
            )
        self._finish_publishing()
        move(self.spark, folder, self._next)
        self._finish_publishing()

    def _finish_publishing(self) -> None:
        if not exists(self.spark, self._next):
            return
        if exists(self.spark, self.folder):
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S.%f")
            archive_folder = self._warehouse.path(
                "_superseded", self.spec.name, timestamp
            )
            move(self.spark, self.folder, archive_folder)
        move(self.spark, self._next, self.folder)

    def _written_aside(self, rows: DataFrame) -> str:
        staging_folder = self._warehouse.path(
            "_work", f"{self.spec.name}.{uuid.uuid4().hex}"
        )
        self._write(rows, staging_folder, "error")
        return staging_folder

    def _write(self, rows: DataFrame, folder: str, mode: str) -> None:
        valid_df = enforce_rules(
            self._conform(rows), self.spec.row_rules(), Policy.ERROR
        )
        options = _FORMAT_OPTIONS[self.spec.file_format]
        valid_df.write.save(
            folder, self.spec.file_format, mode, self.spec.partition_by, **options
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        types = {
            f"`{column.name}`": column.dataType.simpleString()
            for column in self._schema
        }
        return rows.selectExpr(
            *[f"cast({name} as {dtype}) {name}" for name, dtype in types.items()]
        )

    def _scan(self, base_path: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self._schema)
        options = {"basePath": base_path} | _FORMAT_OPTIONS[self.spec.file_format]
        return self.spark.read.load(
            folders, self.spec.file_format, self._schema, **options
        )
