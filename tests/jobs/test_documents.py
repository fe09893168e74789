import json
from datetime import date, datetime

import pytest

from tests.comparing import assert_matches_sql, assert_same_rows, run_reference_sql
from tests.odd_rows import UNREADABLE
from tests.tables import write_tables
from titlemart.expected_sql import expected_sql
from titlemart.functions.dates import is_before
from titlemart.model import Model
from titlemart.operators.nesting import PART_SIZE_SETTING
from titlemart.plans.documents import showcase
from titlemart.plans.documents.collection import (
    GAME_DOCUMENTS,
    game_documents,
    build_review_elements,
    build_timeline_elements,
)
from titlemart.plans.documents.reads import (
    document_coverage,
    language_support_search,
    timeline_share,
)
from titlemart.plans.documents.rebuild import document_elt, game_documents_load
from titlemart.plans.documents.rules import document_rule_violations
from titlemart.plans.documents.totals import (
    REJECTED_TOTALS,
    TOTALS_DOCUMENTS,
    totals_documents_merge,
)
from titlemart.plans.documents.updates import refresh_timelines, timeline_refresh
from titlemart.plans.staging.json_loads import typed_sources
from titlemart.storage.warehouse import Warehouse


@pytest.mark.parametrize(
    "query", [timeline_refresh, timeline_share, document_rule_violations]
)
def test_query_matches_reference_sql_when_documents_are_split_into_parts(
    spark, odd_dir, configure, query
):
    configure({PART_SIZE_SETTING: 30})
    assert_matches_sql(query(spark, odd_dir), expected_sql(query), odd_dir)


def test_document_contains_listing_reviews_and_sorted_timeline(spark, tmp_path):
    listing = {
        "name": "Iron Harbor™",
        "release_date": "7 Mar, 2019",
        "price": "4.99",
        "discount": 10,
        "estimated_owners": "0 - 20000",
        "about_the_game": "",
        "windows": True,
        "critic_score": 0,
        "user_score": 80,
        "positive": 5,
        "tags": {"Naval": 9, "Co-op": 3},
        "developers": ["Oak"],
        "supported_languages": ["Velmish"],
        "median_playtime_forever": 30,
    }
    data_dir = write_tables(
        tmp_path,
        catalogue_json=[
            {"fetched_at": datetime(2025, 1, 1), "body": json.dumps({"10": listing})}
        ],
        monthly_stats=[
            {
                "game": "iron harbor",
                "year": "2020",
                "month": month,
                "hours_watched": "3",
            }
            for month in ("10", "9")
        ],
        critic_reviews=[
            {"name": "IRON HARBOR", "platform": " PC", "user_review": "tbd"}
        ],
    )
    (document,) = game_documents_load(spark, data_dir).collect()

    assert document[:12] == (
        10,
        1,
        datetime(2025, 1, 1),
        "Iron Harbor™",
        "iron harbor",
        date(2019, 3, 7),
        0,
        4.99,
        10,
        0,
        None,
        None,
    )
    assert (document.owners, document.platforms) == ((0, 20000), (True, False, False))
    assert (document.store_scores, document.playtime_min) == ((None, 80, 5, 0), (0, 30))
    assert (document.tags, document.genres) == (["Naval", "Co-op"], [])
    assert document.languages == (["Velmish"], [])
    assert document.reviews == [(1, "PC", None, None, None, None)]
    assert [(entry.month, entry.hours_watched) for entry in document.timeline] == [
        (9, 3),
        (10, 3),
    ]


def test_document_elt_reports_correct_counts_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    def get_expected_rows(query) -> list[tuple]:
        return run_reference_sql(expected_sql(query), odd_dir)[1]

    metrics = dict(document_elt(spark, odd_dir, tmp_path).collect())
    coverage = {row[0]: row[1:3] for row in get_expected_rows(document_coverage)}
    assert (metrics["game_documents"], metrics["with_timeline"]) == coverage["timeline"]
    assert (metrics["game_documents"], metrics["with_reviews"]) == coverage["reviews"]
    assert metrics["with_warnings"] == len(
        {row[0] for row in get_expected_rows(document_rule_violations)}
    )
    assert metrics["totals_documents"] == len(get_expected_rows(totals_documents_merge))
    assert metrics["unreadable_dumps"] == UNREADABLE
    assert dict(document_elt(spark, odd_dir, tmp_path).collect()) == metrics


def test_refresh_matches_rebuild_preserves_reviews_and_is_idempotent(
    spark, odd_dir, configure, tmp_path
):
    configure({PART_SIZE_SETTING: 30})
    sources = typed_sources(Model.read(spark, odd_dir))
    listings_df = sources["catalogue_json"]
    chart_df = sources["monthly_stats"]
    reviews_df = build_review_elements(sources["critic_reviews"])
    initial_timeline_df = build_timeline_elements(
        chart_df.where(is_before("received_at", datetime(2025, 3, 1)))
    )
    collection = Warehouse(spark, tmp_path)[GAME_DOCUMENTS]
    collection.replace(game_documents(listings_df, initial_timeline_df, reviews_df))

    assert not refresh_timelines(
        collection, build_timeline_elements(chart_df)
    ).isEmpty()
    assert refresh_timelines(collection, build_timeline_elements(chart_df)).isEmpty()

    rebuilt_df = game_documents(
        listings_df, build_timeline_elements(chart_df), reviews_df
    )
    stored_df = collection.read()
    assert_same_rows(
        stored_df.collect(), rebuilt_df.select(*stored_df.columns).collect()
    )


def test_strict_merge_fails_on_rejected_total_and_leaves_collection_unchanged(
    spark, tmp_path
):
    def write_totals(subdir: str, *hours: str) -> str:
        rows = [
            {"year": "2020", "month": "1", "hours_watched": value} for value in hours
        ]
        return write_tables(tmp_path / subdir, monthly_totals=rows)

    warehouse = Warehouse(spark, tmp_path)
    totals_documents_merge(spark, write_totals("first", "1"), tmp_path, strict=True)
    update_dir = write_totals("second", "2", "-3")
    with pytest.raises(Exception, match="figure_negative"):
        totals_documents_merge(spark, update_dir, tmp_path, strict=True)

    assert [row[:2] for row in warehouse[TOTALS_DOCUMENTS].read().collect()] == [
        ((2020, 1), 1)
    ]
    rejected_df = warehouse[REJECTED_TOTALS].read().select("line_no", "violations")
    assert rejected_df.collect() == [(2, ["figure_negative"])]
    assert (
        totals_documents_merge(spark, update_dir, tmp_path).first().total_hours_watched
        == 2
    )


def test_language_search_accepts_custom_languages(spark, tmp_path):
    listings = {
        "1": {
            "supported_languages": ["Élunese", "B", ""],
            "full_audio_languages": [" ELUNESE"],
        },
        "2": {"supported_languages": ["Elunese"], "full_audio_languages": ["B"]},
    }
    dump = {"fetched_at": datetime(2025, 1, 1), "body": json.dumps(listings)}
    data_dir = write_tables(tmp_path, catalogue_json=[dump])
    result_df = language_support_search(spark, data_dir, ["élunese"])
    assert result_df.collect() == [(1, None, ["elunese"], 2)]


def test_showcase_selects_first_requested_title_present_in_all_sources(spark, tmp_path):
    months = [(year, month) for year in range(2024, 2017, -1) for month in range(1, 13)]
    game = {"name": "Émber II", "release_date": "Mar 7, 2019", "tags": "b, a,,b"}
    data_dir = write_tables(
        tmp_path,
        wanted_titles=[
            {"title": title} for title in ("???", "Unreviewed", "ÉMBER: ii", "Moss")
        ],
        catalogue=[
            {"app_id": "1", "name": "Émber II", "discount": "101"},
            {"app_id": "09", "supported_languages": "['Aldric', \"N'karo\"]", **game},
            {"app_id": "3", "name": "Émber II"},
            {"app_id": "20", "name": "???"},
            {"app_id": "21", "name": "Unreviewed"},
            {"app_id": "22", "name": "Moss"},
        ],
        monthly_stats=[
            *({"game": "émber ii", "year": str(y), "month": str(m)} for y, m in months),
            {"game": "émber ii", "year": "2018", "month": "1", "hours_watched": "-5"},
            *(
                {"game": name, "year": "1999"}
                for name in ("émber ii", "???", "Unreviewed", "Moss")
            ),
        ],
        monthly_totals=[{"year": "year"}, {"year": "2020", "month": "5"}],
        critic_reviews=[
            {"name": title} for title in ("Émber II", "Émber II", "???", "Moss")
        ],
    )
    (summary,) = showcase.showcase_document(spark, data_dir, tmp_path).collect()

    assert summary[:4] == ("ÉMBER: ii", 9, "Émber II", date(2019, 3, 7))
    assert summary[4:11] == ([], [], [], ["b", "a", "b"], ["Aldric", "N'karo"], [], 2)
    assert [entry[:2] for entry in summary.timeline] == [
        (2018, 1),
        *sorted(months)[:59],
    ]
    assert [entry.hours_watched for entry in summary.timeline[:2]] == [None, -5]

    text = (tmp_path / showcase.GAME_EXAMPLE).read_text(encoding="utf-8")
    document = json.loads(text)
    assert text == json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    assert (document["release_date"], len(document["reviews"])) == ("2019-03-07", 2)
    totals_document = json.loads(
        (tmp_path / showcase.TOTALS_EXAMPLE).read_text(encoding="utf-8")
    )
    assert totals_document["id"] == {"year": 2020, "month": 5}


@pytest.mark.parametrize("count", [1, 5000])
def test_example_file_contains_all_reviews_in_order(spark, tmp_path, count):
    data_dir = write_tables(
        tmp_path,
        wanted_titles=[{"title": "Moss"}],
        catalogue=[{"app_id": "1", "name": "Moss"}],
        monthly_stats=[{"game": "Moss"}],
        critic_reviews=[{"name": "Moss", "summary": '"Émerald"\n'}] * count,
    )
    summary = showcase.showcase_document(spark, data_dir, tmp_path).first()
    assert (summary.review_count, summary.timeline) == (count, [])
    document = json.loads(
        (tmp_path / showcase.GAME_EXAMPLE).read_text(encoding="utf-8")
    )
    actual = [(review["line_no"], review["summary"]) for review in document["reviews"]]
    assert actual == [(line_no, '"Émerald"') for line_no in range(1, count + 1)]


def test_showcase_logs_when_no_title_qualifies(spark, empty_dir, caplog):
    assert showcase.showcase_document(spark, empty_dir).isEmpty()
    assert "No wanted title" in caplog.text
