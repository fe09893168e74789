from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from titlemart.operators.sets import create_literal_df
from titlemart.storage import warehouse as storage
from titlemart.storage.audit import build_integrity_report
from titlemart.storage.files import move
from titlemart.storage.reports import write_ordered_text
from titlemart.storage.scratch import (
    materialize,
    release_scratch,
    get_checkpoint_folder,
)
from titlemart.storage.warehouse import TableSpec, Warehouse

UNPARTITIONED_SPEC = TableSpec(
    "sales",
    "Made-up sales.",
    "id int not null, year int, units int",
    key=("id", "year"),
    checks={"units_range": "units >= 0"},
)
PARTITIONED_SPEC = replace(UNPARTITIONED_SPEC, partition_by="year")
PARAMETRIZE_LAYOUTS = pytest.mark.parametrize(
    "spec", [UNPARTITIONED_SPEC, PARTITIONED_SPEC], ids=["plain", "year"]
)


@pytest.fixture
def sales(spark):
    return lambda *rows: create_literal_df(spark, rows, "id int, year int, units int")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path)


def read_sorted_rows(table) -> list[tuple]:
    return sorted(table.read().collect())


def read_parquet_directly(table) -> list[tuple]:
    return sorted(
        table.spark.read.parquet(table.folder).select("id", "year", "units").collect()
    )


@PARAMETRIZE_LAYOUTS
def test_replace_append_merge_and_compact(warehouse, sales, spec):
    table = warehouse[spec]
    assert (table.exists(), read_sorted_rows(table)) == (False, [])
    table.replace(sales((9, 2019, 9)))
    table.replace(sales((1, 2020, 1), (2, 2021, 2)))
    table.append(sales((3, 2020, 3)))
    table.merge(sales((1, 2020, 5), (4, 2022, 4)))
    table.merge(sales((1, 2020, 10)))
    table.merge(sales())

    expected = [(1, 2020, 10), (2, 2021, 2), (3, 2020, 3), (4, 2022, 4)]
    assert read_sorted_rows(table) == expected
    assert read_parquet_directly(table) == [(1, 2020, 1), (2, 2021, 2), (3, 2020, 3)]
    table.compact()
    assert read_sorted_rows(table) == read_parquet_directly(table) == expected
    assert (table.replace(sales()).collect(), table.exists()) == ([], True)


def test_merging_one_percent_of_rows_has_low_write_amplification(spark, warehouse):
    def get_stored_bytes() -> int:
        return sum(
            file.stat().st_size for file in Path(warehouse.folder).rglob("*.parquet")
        )

    df = spark.range(200_000).selectExpr(
        "int(id) id", "2020 as year", "int(id % 977) units"
    )
    warehouse[UNPARTITIONED_SPEC].replace(df)
    bytes_before = get_stored_bytes()
    warehouse[UNPARTITIONED_SPEC].merge(
        df.where("id % 100 = 0").selectExpr("id", "year", "1000 as units")
    )
    assert get_stored_bytes() < 1.03 * bytes_before
    counts_df = (
        warehouse[UNPARTITIONED_SPEC]
        .read()
        .selectExpr("count(*)", "count_if(units = 1000)")
    )
    assert counts_df.first() == (200_000, 2000)


def test_read_around_prunes_partitions(warehouse, sales):
    table = warehouse[PARTITIONED_SPEC]
    table.replace(sales((1, 2020, 1), (2, 2021, 2)))
    pruned_df = table.read_around(sales((3, 2021, 3), (4, 2022, 4)))
    assert (pruned_df.collect(), len(pruned_df.inputFiles())) == ([(2, 2021, 2)], 1)


@pytest.mark.parametrize(
    ("row", "rule"), [((None, 2020, 1), "id_required"), ((2, 2020, -1), "units_range")]
)
def test_constraint_violation_leaves_table_unchanged(warehouse, sales, row, rule):
    table = warehouse[UNPARTITIONED_SPEC]
    table.replace(sales((1, 2020, 1)))
    with pytest.raises(Exception, match=rule):
        table.replace(sales((3, 2020, 3), row))
    assert read_sorted_rows(table) == [(1, 2020, 1)]


@pytest.mark.parametrize("moves_done", [0, 1, 2])
def test_replace_is_atomic_when_interrupted(warehouse, sales, monkeypatch, moves_done):
    table = warehouse[UNPARTITIONED_SPEC]
    allowed_moves = iter(range(moves_done))
    table.replace(sales((1, 2020, 1)))

    def move_or_fail(*args):
        if next(allowed_moves, None) is None:
            raise OSError("made-up stop")
        move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "move", move_or_fail)
        table.replace(sales((2, 2020, 2)))

    expected_row = (2, 2020, 2) if moves_done else (1, 2020, 1)
    assert read_sorted_rows(table) == [expected_row]
    table.append(sales((3, 2020, 3)))
    assert (
        read_sorted_rows(table)
        == read_parquet_directly(table)
        == [expected_row, (3, 2020, 3)]
    )


def test_batch_replay_is_idempotent(warehouse, sales):
    def sum_units(df):
        return df.groupBy("id", "year").sum("units").toDF("id", "year", "units")

    table = warehouse[replace(UNPARTITIONED_SPEC, combine=sum_units)]
    for batch_id in (0, 0, 1, 1):
        table.merge(sales((1, 2020, 1)), batch_id)
    table.compact()
    table.merge(sales((1, 2020, 1)), batch=1)
    assert read_sorted_rows(table) == [(1, 2020, 2)]
    with pytest.raises(ValueError, match="checkpoint was lost"):
        table.merge(sales(), batch=0)


@pytest.mark.parametrize("count", [0, 3, 500])
def test_write_ordered_text_concatenates_partitions_in_order(spark, tmp_path, count):
    text_df = spark.range(count, numPartitions=12).selectExpr("concat('é', id)")
    write_ordered_text(text_df, f"{tmp_path}/all.txt", "[", "]", ", ")
    expected = f"[{', '.join(f'é{n}' for n in range(count))}]"
    assert (tmp_path / "all.txt").read_text(encoding="utf-8") == expected


def test_integrity_report_counts_duplicate_keys_and_orphans(spark, warehouse, sales):
    parent_spec = TableSpec("years", "Known years.", "year int", key=("year",))
    child_spec = replace(UNPARTITIONED_SPEC, parents=(parent_spec,))
    warehouse[parent_spec].replace(create_literal_df(spark, [(2020,)], "year int"))
    warehouse[child_spec].replace(
        sales((1, 2020, 1), (1, 2020, 2), (2, 2021, 1), (3, 2022, 1))
    )
    assert sorted(
        build_integrity_report(warehouse, [parent_spec, child_spec]).collect()
    ) == [
        ("sales", "parent_years", 2),
        ("sales", "primary_key", 1),
        ("years", "primary_key", 0),
    ]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_keeps_other_tables(
    spark, sales, configure, tmp_path
):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    configure({"spark.checkpoint.dir": tmp_path})
    Warehouse(spark, tmp_path / "kept")[UNPARTITIONED_SPEC].replace(sales())
    assert materialize(sales((1, 2020, 1)), "sales").collect() == [(1, 2020, 1)]
    assert len(list(tmp_path.glob("titlemart-sales-*"))) == 1

    release_scratch(spark)
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
