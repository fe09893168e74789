"""Test incremental jobs against a warehouse preloaded with the mart and document models."""

import json
import shutil
from datetime import datetime

import pytest

from tests.counting import CountingReader
from tests.tables import write_tables
from titlemart.plans.documents.collection import GAME_DOCUMENTS
from titlemart.plans.documents.rebuild import document_elt
from titlemart.plans.documents.updates import game_documents_upsert, timeline_refresh
from titlemart.plans.mart import loads
from titlemart.plans.mart.increments import (
    mart_delivery_append,
    monthly_facts_append,
    name_dimensions_extend,
)
from titlemart.plans.mart.rebuild import mart_rebuild
from titlemart.plans.mart.schema import (
    LINK_TABLES,
    MODEL_TABLES,
    NAME_TABLES,
    VIEWING_MONTH,
)
from titlemart.sources.tables import TEXT_COLUMNS
from titlemart.storage.audit import build_integrity_report
from titlemart.storage.warehouse import Warehouse

EARLY = datetime(2023, 1, 1)
LATE = datetime(2025, 6, 1)


def make_chart_row(
    line_no: int, game: str, month: int, hours: int, received_at: datetime
) -> dict:
    stats = {"year": "2022", "month": str(month), "hours_watched": str(hours)}
    return {"line_no": line_no, "game": game, "received_at": received_at, **stats}


def make_crawl_row(fetched_at: datetime, listings: dict) -> dict:
    return {"fetched_at": fetched_at, "body": json.dumps(listings)}


def make_delivery_row(source: str, **fields: str) -> dict:
    line = ",".join(fields.get(column, "") for column in TEXT_COLUMNS[source])
    return {
        "source_name": source,
        "file_name": "f",
        "line_pos": 2,
        "raw_line": line.encode(),
    }


INITIAL_ROWS = {
    "catalogue": [
        {"app_id": str(n), "name": f"Game {n}", "developers": f"Studio {n}"}
        for n in range(1, 300)
    ],
    "catalogue_json": [
        make_crawl_row(
            EARLY, {n: {"name": f"Game {n}", "price": 5} for n in range(1, 300)}
        )
    ],
    "monthly_stats": [
        make_chart_row(5, "Game 1", 1, 10, EARLY),
        make_chart_row(6, "Newcomer", 1, 7, EARLY),
    ],
    "monthly_totals": [{"year": "2022", "month": month} for month in "12"],
    "critic_reviews": [{"name": "Game 1", "meta_score": "80"}, {"name": "Game 300"}],
}
INCREMENTAL_ROWS = {
    "catalogue": [
        {"app_id": str(n), "name": f"Game {n}", "developers": f"A {n}", "mac": "true"}
        for n in range(300, 2000)
    ],
    "catalogue_json": [
        make_crawl_row(
            LATE,
            {1: {"name": "GAME 1"}, 5000: {"name": "Game 1", "developers": ["Fresh"]}},
        )
    ],
    "monthly_stats": [
        make_chart_row(1, "Game 1", 1, 99, LATE),
        make_chart_row(5, "Game 1", 1, 10, EARLY),
        make_chart_row(9, "Game 1", 2, 20, LATE),
    ],
}


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("built")
    data_dir = write_tables(base_dir / "input", **INITIAL_ROWS)
    mart_rebuild(spark, data_dir, base_dir / "output")
    document_elt(spark, data_dir, base_dir / "output")
    return base_dir / "output"


@pytest.fixture
def warehouse(spark, built, tmp_path) -> Warehouse:
    return Warehouse(spark, shutil.copytree(built, tmp_path / "output"))


@pytest.fixture(scope="module")
def grown_dir(tmp_path_factory) -> str:
    tables = {
        name: rows + INCREMENTAL_ROWS.get(name, [])
        for name, rows in INITIAL_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("grown"), **tables)


def get_developers_by_app_id(warehouse: Warehouse) -> dict[int, str]:
    links_df, names_df = (
        warehouse[tables["developer"]].read() for tables in (LINK_TABLES, NAME_TABLES)
    )
    return dict(
        links_df.join(names_df, "developer_id")
        .select("app_id", "developer_name")
        .collect()
    )


@pytest.mark.parametrize("job", [name_dimensions_extend, loads.name_dimensions_load])
def test_dimension_loads_preserve_existing_links(
    spark, warehouse, grown_dir, empty_dir, job
):
    for data_dir in (grown_dir, empty_dir, grown_dir):
        dimension_rows = job(spark, data_dir, warehouse.folder).collect()
        assert get_developers_by_app_id(warehouse) == {
            n: f"Studio {n}" for n in range(1, 300)
        }
    assert len({row.name_id for row in dimension_rows}) == len(dimension_rows) >= 1999


def test_append_does_not_modify_existing_facts(spark, warehouse, grown_dir):
    for origin in ("added", "stored"):
        facts_df = monthly_facts_append(spark, grown_dir, warehouse.folder)
        actual = sorted(
            facts_df.select("app_id", "month", "hours_watched", "origin").collect()
        )
        assert actual == [(1, 1, 10, "stored"), (1, 2, 20, origin)]


def test_upsert_replaces_store_fields_and_preserves_timelines_and_reviews(
    spark, warehouse, grown_dir
):
    for action in ("inserted", "replaced"):
        result_df = game_documents_upsert(spark, grown_dir, warehouse.folder)
        subset_df = result_df.where("app_id in (1, 2, 5000)").select(
            "app_id", "action", "price_usd"
        )
        assert sorted(subset_df.collect()) == [
            (1, "replaced", 0),
            (2, "kept", 5),
            (5000, action, 0),
        ]
    with_timeline_df = warehouse[GAME_DOCUMENTS].read().where("timeline_length > 0")
    arrays_df = with_timeline_df.select(
        "app_id", "timeline.hours_watched", "reviews.meta_score"
    )
    assert sorted(arrays_df.collect()) == [(1, [10], [80]), (5000, [10], [80])]


def test_refresh_appends_redelivered_rows_once_and_writes_only_changes(
    spark, warehouse, grown_dir
):
    (changed_document,) = timeline_refresh(spark, grown_dir, warehouse.folder).collect()
    assert changed_document.added == 3
    assert [entry.hours_watched for entry in changed_document.timeline] == [
        99,
        10,
        10,
        20,
    ]
    assert timeline_refresh(spark, grown_dir, warehouse.folder).isEmpty()

    documents_df = warehouse[GAME_DOCUMENTS].read()
    assert documents_df.count() == 299
    game_df = documents_df.where("app_id = 1").select(
        "reviews.meta_score", "timeline_length"
    )
    assert game_df.collect() == [([80], 4)]
    assert (
        spark.read.parquet(warehouse.path("game_documents", "_changes", "*")).count()
        == 1
    )


def test_refresh_parses_each_chart_row_once(spark, grown_dir, monkeypatch):
    reader = CountingReader(spark, "monthly_stats", "hours_watched")
    monkeypatch.setattr("titlemart.plans.documents.updates.read_table", reader)
    changed_df = timeline_refresh(spark, grown_dir).select(
        "app_id", "added", "timeline.hours_watched"
    )
    assert sorted(changed_df.collect()) == [
        (1, 2, [99, 10, 10, 20]),
        (5000, 2, [99, 10, 10, 20]),
    ]
    assert reader.reads.value == len(
        INITIAL_ROWS["monthly_stats"] + INCREMENTAL_ROWS["monthly_stats"]
    )


def test_child_table_loads_include_only_existing_games(spark, warehouse, grown_dir):
    assert loads.game_platforms_load(spark, grown_dir, warehouse.folder).isEmpty()
    assert loads.review_entries_load(spark, grown_dir, warehouse.folder).count() == 1
    assert loads.game_links_load(spark, grown_dir, warehouse.folder).count() == 299


def test_rebuild_removes_games_missing_from_input(spark, warehouse, tmp_path):
    data_dir = write_tables(
        tmp_path / "input", catalogue_json=[make_crawl_row(LATE, {7000: {}})]
    )
    metrics = dict(document_elt(spark, data_dir, warehouse.folder).collect())
    assert (metrics["game_documents"], metrics["totals_documents"]) == (1, 0)


def test_delivery_append_inserts_and_backfills_new_games_without_modifying_existing_rows(
    spark, warehouse, tmp_path
):
    def append_delivery(subdir: str, *lines: dict) -> dict[str, int]:
        data_dir = write_tables(tmp_path / subdir, **INITIAL_ROWS, source_lines=lines)
        counts = mart_delivery_append(spark, data_dir, warehouse.folder).collect()
        return {
            table: after - before for table, before, after in counts if after != before
        }

    first_batch = [
        make_delivery_row(
            "catalogue", app_id="1", name="Renamed", developers="Impostor"
        ),
        make_delivery_row(
            "catalogue",
            app_id="900",
            name="Newcomer",
            developers="STUDIO 2",
            mac="true",
        ),
        make_delivery_row(
            "monthly_stats", game="Game 1", year="2022", month="1", hours_watched="99"
        ),
        make_delivery_row(
            "monthly_stats", game="Latecomer", year="2022", month="2", hours_watched="3"
        ),
    ]
    assert append_delivery("a", *first_batch) == {
        "game": 1,
        "game_developer": 1,
        "game_platform": 1,
        "viewing_month": 1,
    }
    second_batch = [
        make_delivery_row(
            "catalogue", app_id="900", name="Newcomer", developers="Impostor"
        ),
        make_delivery_row(
            "catalogue", app_id="901", name="Latecomer", developers="Fresh"
        ),
        *first_batch[:3],
    ]
    assert append_delivery("b", *second_batch) == {
        "game": 1,
        "developer": 1,
        "game_developer": 1,
        "viewing_month": 1,
    }

    initial_developers = {n: f"Studio {n}" for n in range(1, 300)}
    assert get_developers_by_app_id(warehouse) == initial_developers | {
        900: "Studio 2",
        901: "Fresh",
    }
    hours_df = warehouse[VIEWING_MONTH].read().select("app_id", "hours_watched")
    assert sorted(hours_df.collect()) == [(1, 10), (900, 7), (901, 3)]
    assert (
        build_integrity_report(warehouse, MODEL_TABLES).where("breaches > 0").collect()
        == []
    )


def test_delivery_append_on_new_model_links_chart_rows_without_reparsing(
    spark, tmp_path, monkeypatch
):
    chart_rows = [
        *INITIAL_ROWS["monthly_stats"],
        make_chart_row(7, "Game 2", 3, 30, EARLY),
    ]
    lines = [
        make_delivery_row(
            "catalogue", app_id="001", name="Newcomer", developers="Impostor"
        ),
        make_delivery_row(
            "catalogue", app_id="900", name="Newcomer", developers="STUDIO 2"
        ),
        make_delivery_row(
            "catalogue", app_id="901", name="Game 300", developers="Fresh"
        ),
        make_delivery_row("monthly_totals", year="2022", month="3"),
        make_delivery_row(
            "monthly_stats", game="Game 1", year="2022", month="1", hours_watched="99"
        ),
        make_delivery_row(
            "monthly_stats", game="Game 2", year="2022", month="3", hours_watched="99"
        ),
        make_delivery_row(
            "monthly_stats", game="Newcomer", year="2022", month="1", hours_watched="99"
        ),
        make_delivery_row(
            "monthly_stats", game="Game 3", year="2022", month="2", hours_watched="4"
        ),
    ]
    tables = INITIAL_ROWS | {"monthly_stats": chart_rows, "source_lines": lines}
    data_dir = write_tables(tmp_path / "input", **tables)
    warehouse = Warehouse(spark)
    reader = CountingReader(spark, "monthly_stats", "hours_watched")
    monkeypatch.setattr("titlemart.model.read_table", reader)

    counts = mart_delivery_append(spark, data_dir, warehouse.folder).collect()

    assert {
        table: after - before for table, before, after in counts if after != before
    } == {
        "game": 2,
        "developer": 1,
        "game_developer": 2,
        "review_entry": 1,
        "viewing_total": 1,
        "viewing_month": 3,
    }
    hours_df = warehouse[VIEWING_MONTH].read().select("app_id", "hours_watched")
    assert sorted(hours_df.collect()) == [(1, 10), (2, 30), (3, 4), (900, 7)]
    assert reader.reads.value == len(chart_rows)
