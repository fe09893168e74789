"""Check each query against hand-computed results for a small synthetic dataset.

Each validation rule has one boundary row that passes and one that fails.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.comparing import assert_same_rows
from tests.tables import write_tables
from titlemart.jobs import JOBS

HARBOR_KEY = "iron harbor"
RELEASE = date(2019, 12, 5)
SEQUEL_RELEASE = date(2021, 1, 1)
DECEMBER = date(2019, 12, 1)
JANUARY = date(2020, 1, 1)
MARCH = date(2020, 3, 1)
CRAWL_TIMES = [datetime(2025, month, 1) for month in (1, 3, 4, 5)]
ARRIVAL_TIMES = [datetime(2020, month, 2) for month in (1, 3, 4)]


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


INPUT_TABLES = {
    "catalogue": [
        {
            "app_id": "1",
            "name": "Iron Harbor™",
            "release_date": "Dec 5, 2019",
            "estimated_owners": "0 - 200",
            "price": "4.995",
            "discount": "100",
            "windows": "True",
            "mac": " true",
            "critic_score": "100",
            "user_score": "0",
            "positive": "3",
            "negative": "1",
            "developers": "Oak",
            "publishers": "Élm",
            "genres": "Naval",
            "tags": "a,B,A",
            "supported_languages": "['Aldric', \"N'karo\"]",
            "full_audio_languages": "['ALDRIC'",
        },
        {
            "app_id": "002",
            "name": "iron: harbor",
            "release_date": "Feb 30, 2020",
            "price": "free",
            "linux": "1",
            "positive": "-5",
            "developers": "Ash",
            "publishers": "elm",
            "genres": "naval",
            "tags": "a",
        },
        {
            "app_id": "3",
            "name": "Iron Harbor 2",
            "release_date": "2021-01-01",
            "price": "1",
            "estimated_owners": "8 - 8",
            "developers": "OAK",
            "tags": "a,b,c",
        },
        {"app_id": "4", "name": "Moss", "discount": "101"},
        {"app_id": "5", "name": "Moss", "estimated_owners": "9 - 8"},
        {"app_id": " 6", "name": "Moss"},
        {"app_id": "1", "name": "A later row"},
    ],
    "monthly_stats": make_rows(
        "line_no game year month hours_watched received_at",
        (1, "IRON HARBOR", "2019", "12", "100", ARRIVAL_TIMES[0]),
        (2, "Iron Harbor", "2019", "12", "900", ARRIVAL_TIMES[1]),
        (3, "Iron Harbor", "2020", "1", "50", ARRIVAL_TIMES[1]),
        (4, "Iron Harbor", "2020", "3", "x", ARRIVAL_TIMES[2]),
        (5, "Moss", "2019", "12", "300", ARRIVAL_TIMES[0]),
        (5, "Moss", "2019", "12", "300", ARRIVAL_TIMES[0]),
        (6, "Iron Harbour", "1999", "12", "5", ARRIVAL_TIMES[0]),
        (7, "????", "2019", "12", "7", ARRIVAL_TIMES[0]),
    ),
    "monthly_totals": make_rows(
        "year month hours_watched viewer_ratio",
        ("2019", "12", "1000", "1.005"),
        ("2019", "12", "1"),
        ("2020", "3", "-1"),
        ("2020", "13", "1"),
    ),
    "critic_reviews": make_rows(
        "name platform meta_score user_review release_date",
        ("Iron Harbor", " PC", "80", "8.25", "Dec 5, 2019"),
        ("Iron Harbor", "pc", "10", "10"),
        ("Iron Harbor", "Box", "100", "tbd"),
        ("Iron Harbor", "Pad", "101"),
        ("Iron Harbor: Gold", "PC", None, "10.01", "soon"),
    ),
    "platform_aliases": make_rows(
        "spelling platform_name", ("pc", " Desktop"), ("PC", "Other"), ("Box",)
    ),
    "catalogue_json": make_rows(
        "fetched_at body",
        (
            CRAWL_TIMES[0],
            json.dumps(
                {1: {"name": "Iron Harbor", "price": 5}, 9: {"name": "Moss"}, "x": {}}
            ),
        ),
        (CRAWL_TIMES[1], json.dumps({1: {"name": "Iron Harbor", "price": "5.00"}})),
        (
            CRAWL_TIMES[2],
            json.dumps(
                {
                    1: {
                        "name": "Iron Harbor",
                        "discount": "101",
                        "tags": {"a": 3, "b": 1, "c": -1},
                    },
                    8: {},
                }
            ),
        ),
        (CRAWL_TIMES[3], '{"1": {'),
    ),
    "source_lines": make_rows(
        "source_name file_name line_pos raw_line",
        ("catalogue", "c", 1, b"\xef\xbb\xbfid, name"),
        ("catalogue", "c", 2, b'7,"A, ""B"""'),
        ("catalogue", "c", 3, b'8,"open'),
        ("monthly_stats", "s", 2, b"1, It\x92s ,13,2020,-5\r"),
        ("monthly_stats", "s", 3, b"2, ,1,2020"),
        ("critic_reviews", "r", 2, b"Moss, PC,2020-01-01, Good ,101,tbd"),
        ("critic_reviews", "r", 3, b"Caf\xe9,\x81"),
        ("monthly_totals", "t", 2, b"2020,1,7"),
        ("monthly_totals", "t", 3, b"year,month"),
    ),
}

# Query name -> (columns to compare, *expected rows).
EXPECTED = {
    "catalogue_csv_load": (
        "line_id status app_id name",
        (2, "short", "7", 'A, "B"'),
        (3, "broken", None, None),
    ),
    "monthly_stats_csv_load": (
        "line_id game name_normalized month hours_watched streamers avg_viewer_ratio",
        (4, "It’s", "it s", 13, -5, None, 0.0),
    ),
    "monthly_totals_csv_load": ("*", (8, 2020, 1, 7, 0, 0, 0, 0, 0, 0.0)),
    "critic_reviews_csv_load": (
        "*",
        (6, "Moss", "moss", "PC", JANUARY, "Good", 101, None),
    ),
    "detected_encoding_load": (
        "line_id encoding status fields[1]",
        (2, "utf-8", "short", 'A, "B"'),
        (3, "utf-8", "broken", None),
        (4, "cp1252", "short", " It’s "),
        (5, "cp1252", "short", " "),
        (6, "latin-1", "ok", " PC"),
        (7, "latin-1", "short", "\x81"),
        (8, "utf-8", "short", "1"),
        (9, "utf-8", "short", "month"),
    ),
    "source_file_overview": (
        "file_name size_bytes data_lines encoding has_bom header_names",
        ("c", 33, 2, "utf-8", True, ["id", "name"]),
        ("s", 32, 2, "cp1252", False, []),
        ("r", 42, 2, "latin-1", False, []),
        ("t", 20, 2, "utf-8", False, []),
    ),
    "catalogue_json_unnest": (
        "dump_id app_id name_normalized price discount tags",
        (1, 1, HARBOR_KEY, 5.0, None, []),
        (1, 9, "moss", None, None, []),
        (2, 1, HARBOR_KEY, 5.0, None, []),
        (3, 1, HARBOR_KEY, None, 101, ["a", "b", "c"]),
        (3, 8, "", None, None, []),
    ),
    "game_table_load": (
        """app_id name_normalized release_date price_usd discount_pct owners_max store_meta_score
        store_user_score store_positive_reviews""",
        (1, HARBOR_KEY, RELEASE, Decimal("5.00"), 100, 200, 100, None, 3),
        (2, HARBOR_KEY, None, Decimal("0.00"), 0, None, None, None, 0),
        (3, "iron harbor 2", SEQUEL_RELEASE, Decimal("1.00"), 0, 8, None, None, 0),
    ),
    "name_dimensions_load": (
        "kind name_key spellings games",
        ("developer", "oak", 2, 2),
        ("developer", "ash", 1, 1),
        ("publisher", "elm", 2, 2),
        ("genre", "naval", 2, 2),
        ("tag", "a", 2, 3),
        ("tag", "b", 2, 2),
        ("tag", "c", 1, 1),
        ("language", "aldric", 2, 1),
        ("language", "n'karo", 1, 1),
    ),
    "game_languages_load": (
        "app_id role language_key",
        (1, "supported", "aldric"),
        (1, "supported", "n'karo"),
        (1, "full_audio", "aldric"),
    ),
    "game_platforms_load": ("*", (1, "Windows"), (1, "Mac")),
    "monthly_totals_load": (
        "year month total_hours_watched viewer_ratio",
        (2019, 12, 1000, Decimal("1.01")),
        (2020, 3, 0, Decimal("0.00")),
    ),
    "monthly_facts_load": (
        "app_id month hours_watched",
        (1, 12, 100),
        (1, 3, 0),
        (2, 12, 100),
        (2, 3, 0),
    ),
    "review_entries_load": (
        "app_id platform meta_score user_review",
        (1, "PC", 80, Decimal("8.3")),
        (1, "Box", 100, None),
        (2, "PC", 80, Decimal("8.3")),
        (2, "Box", 100, None),
    ),
    "mart_table_listing": (
        "table_name size(parent_tables) row_count",
        ("game", 0, 3),
        ("developer", 0, 2),
        ("publisher", 0, 1),
        ("genre", 0, 1),
        ("category", 0, 0),
        ("tag", 0, 3),
        ("language", 0, 2),
        ("platform", 0, 3),
        ("game_developer", 2, 3),
        ("game_publisher", 2, 2),
        ("game_genre", 2, 2),
        ("game_category", 2, 0),
        ("game_tag", 2, 6),
        ("game_language", 2, 3),
        ("game_platform", 2, 2),
        ("viewing_total", 0, 2),
        ("viewing_month", 2, 4),
        ("review_entry", 1, 4),
    ),
    "game_documents_upsert": (
        "*",
        (1, "replaced", 3, "Iron Harbor", 0.0, 101, 0, ["a", "b", "c"]),
        (8, "inserted", 3, None, 0.0, 0, 0, []),
        (9, "kept", 1, "Moss", 0.0, 0, 0, []),
    ),
    "document_rule_violations": (
        "*",
        (1, "discount_range", 1),
        (1, "review_score", 1),
        (8, "name_required", 1),
    ),
    "timeline_share": (
        "*",
        (1, 2019, 2, 2, 0.5, 0.9, 12),
        (1, 2020, 2, 0, None, None, None),
        (9, 2019, 2, 2, 0.3, 0.3, 12),
    ),
    "price_history": (
        "*",
        (1, 1, Decimal("5.00"), 0, 2, CRAWL_TIMES[0], CRAWL_TIMES[2]),
        (1, 2, Decimal("0.00"), 101, 1, CRAWL_TIMES[2], None),
        (8, 1, Decimal("0.00"), 0, 1, CRAWL_TIMES[2], None),
        (9, 1, Decimal("0.00"), 0, 1, CRAWL_TIMES[0], None),
    ),
    "json_field_profile": (
        "field json_type listings share",
        ("name", "string", 4, 0.8),
        ("price", "number", 1, 0.2),
        ("price", "string", 1, 0.2),
        ("discount", "string", 1, 0.2),
        ("tags", "object", 1, 0.2),
    ),
    "tag_vote_shares": ("*", (1, "a", 3, 0.75, 1), (1, "b", 1, 0.25, 2)),
    "mart_document_parity": (
        "*",
        (1, "different", ["discount", "genres", "price", "release_date", "tags"]),
        (2, "only_mart", []),
        (3, "only_mart", []),
        (8, "only_documents", []),
        (9, "only_documents", []),
    ),
    "date_parse_failures": (
        "*",
        ("catalogue", 2, "Feb 30, 2020"),
        ("critic_reviews", 5, "soon"),
    ),
    "duplicate_keys_report": (
        "key_text row_count versions first_line_no",
        ("1", 2, 2, 1),
        ("2019-12", 2, 2, 1),
        ("iron harbor|2019-12", 2, 2, 1),
        ("moss|2019-12", 2, 1, 5),
        ("iron harbor|pc", 2, 2, 1),
    ),
    "period_span": (
        "*",
        ("monthly_stats", "2019-12", "2020-03", 3, ["2020-02"], 5),
        ("monthly_totals", "2019-12", "2020-03", 2, ["2020-01", "2020-02"], None),
    ),
    "top_review_platforms": (
        "*",
        (1, "PC", 2),
        (2, "Box", 1),
        (3, "Pad", 1),
        (4, "pc", 1),
    ),
    "core_titles": ("*", (HARBOR_KEY, 2, 4, 4, True)),
    "ambiguous_titles": ("*", (HARBOR_KEY, 2, 1, 2, 3, 2, 150)),
    "unmatched_titles": (
        "title_key row_count example",
        ("moss", 2, "Moss"),
        ("iron harbour", 1, "Iron Harbour"),
        ("", 1, "????"),
        ("iron harbor gold", 1, "Iron Harbor: Gold"),
    ),
    "misspelt_title_matches": (
        "title_key app_id",
        ("iron harbour", 1),
        ("iron harbour", 2),
    ),
    "subtitle_title_matches": (
        "*",
        ("critic_reviews", "iron harbor gold", HARBOR_KEY, "gold", 2, 1),
    ),
    "best_review_per_title": ("*", (HARBOR_KEY, "PC", 80, Decimal("8.3"), 100, 2)),
    "review_platform_mapping": (
        "line_no platform mapped",
        (1, "Desktop", True),
        (2, "Desktop", True),
        (3, "Box", False),
        (4, "Pad", False),
        (5, "Desktop", True),
    ),
    "share_of_total": (
        "app_id month share",
        (1, 12, 0.1),
        (1, 3, None),
        (2, 12, 0.1),
        (2, 3, None),
    ),
    "genre_monthly_hours": (
        "genre month titles hours_watched share",
        ("naval", 12, 1, 100, 0.1),
        ("naval", 1, 1, 50, None),
        ("naval", 3, 1, 0, None),
    ),
    "genre_yearly_top_games": (
        "year position app_id hours_watched",
        (2019, 1, 1, 100),
        (2019, 2, 2, 100),
        (2020, 1, 1, 0),
        (2020, 2, 2, 0),
    ),
    "attention_concentration": (
        "*",
        (2019, 12, 2, 400, 1.0, 0.625, 0.25, 0.4),
        (2020, 1, 1, 50, 1.0, 1.0, 0.0, None),
        (2020, 3, 1, 0, None, None, None, None),
    ),
    "chart_rank_moves": (
        "title_key month hours_rank movement places_gained",
        ("moss", 12, 1, "new", None),
        (HARBOR_KEY, 12, 2, "new", None),
        (HARBOR_KEY, 1, 1, "stayed", 1),
        (HARBOR_KEY, 3, 1, "returned", None),
    ),
    "chart_streaks": (
        "*",
        (HARBOR_KEY, DECEMBER, JANUARY, 2, 150, DECEMBER),
        (HARBOR_KEY, MARCH, MARCH, 1, 0, MARCH),
        ("moss", DECEMBER, DECEMBER, 1, 300, DECEMBER),
    ),
    "timeline_gap_fill": (
        "title_key month charted hours_change hours_12m",
        (HARBOR_KEY, 12, True, None, 100),
        (HARBOR_KEY, 1, True, -50, 150),
        (HARBOR_KEY, 2, False, -50, 150),
        (HARBOR_KEY, 3, True, 0, 150),
        ("moss", 12, True, None, 300),
    ),
    "launch_decay_curve": (
        "age games still_charted retention",
        (0, 1, 1, 1.0),
        (1, 1, 1, 0.5),
        (2, 1, 0, 0.0),
        (3, 1, 1, 0.0),
    ),
    "game_scorecard": (
        "*",
        (1, "Iron Harbor™", Decimal("5.00"), 100.0, 0.75, 100, 2, 100, 0.1, 1.0),
        (2, "iron: harbor", Decimal("0.00"), None, None, 100, 2, 100, 0.1, None),
    ),
    "critic_user_gap": ("*", ("pc", 2019, 1, 80.0, 83.0, 3.0, 0, 1)),
    "publisher_portfolio": ("*", ("elm", 2, 2, RELEASE, RELEASE, 2.5, 0.75, 1, 150)),
    "game_series": ("*", (1, 1, 2, RELEASE), (2, 2, 1, None), (3, 1, 2, RELEASE)),
    "studio_networks": (
        "*",
        ("ash", "ash", 3, 1),
        ("elm", "ash", 3, 2),
        ("oak", "ash", 3, 1),
    ),
    "tag_cooccurrence": (
        "*",
        ("a", "b", 2, 3, 2, 1.0),
        ("a", "c", 1, 3, 1, 1.0),
        ("b", "c", 1, 2, 1, 1.5),
    ),
    "stream_monthly_facts": (
        "app_id month hours_watched",
        (1, 12, 900),
        (1, 3, 0),
        (2, 12, 900),
        (2, 3, 0),
    ),
    "stream_monthly_leaders": (
        "month position title_key hours_watched versions",
        (12, 1, HARBOR_KEY, 900, 2),
        (12, 2, "moss", 300, 1),
        (1, 1, HARBOR_KEY, 50, 1),
        (3, 1, HARBOR_KEY, 0, 1),
    ),
    "stream_arrival_monitor": (
        "month(received_day) lines resent no_title no_period late max_delay",
        (1, 4, 1, 1, 1, 0, 1),
        (3, 2, 0, 0, 0, 2, 3),
        (4, 1, 0, 0, 0, 0, 1),
    ),
    "stream_document_upsert": (
        "app_id dump_id listings first_seen",
        (1, 3, 3, CRAWL_TIMES[0]),
        (8, 3, 1, CRAWL_TIMES[2]),
        (9, 1, 1, CRAWL_TIMES[0]),
    ),
    "stream_title_matches": (
        "*",
        (1, HARBOR_KEY, CRAWL_TIMES[0], ARRIVAL_TIMES[0], CRAWL_TIMES[0]),
        (9, "moss", CRAWL_TIMES[0], ARRIVAL_TIMES[0], CRAWL_TIMES[0]),
    ),
}


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, example_dir, name):
    columns, *expected = EXPECTED[name]
    assert_same_rows(
        JOBS[name](spark, example_dir).selectExpr(*columns.split()).collect(), expected
    )


def test_spike_requires_three_prior_entries_and_triple_their_median(spark, tmp_path):
    hours_by_game = {
        "Spike": (10, 20, 90, 60),
        "Nearly": (10, 20, 90, 59),
        "Young": (10, 20, 900),
    }
    rows = [
        (game, "2020", str(month), str(hours))
        for game, monthly_hours in hours_by_game.items()
        for month, hours in enumerate(monthly_hours, 1)
    ]
    data_dir = write_tables(
        tmp_path, monthly_stats=make_rows("game year month hours_watched", *rows)
    )
    assert JOBS["viewing_spikes"](spark, data_dir).collect() == [
        ("spike", 2020, 4, 60, 20.0, 3.0)
    ]


def test_ranking_handles_total_hours_overflowing_int64(spark, tmp_path):
    hours_by_game = {"1": "5", "2": "7", "3": str(2**63 - 1)}
    data_dir = write_tables(
        tmp_path,
        catalogue=make_rows(
            "app_id name genres estimated_owners",
            *[(n, n, "g", f"0 - {9 - int(n)}") for n in hours_by_game],
        ),
        monthly_stats=make_rows(
            "game year month hours_watched",
            *[
                (n, "2020", month, hours_by_game[n])
                for n in hours_by_game
                for month in "12"
            ],
        ),
        monthly_totals=make_rows(
            "year month hours_watched", ("2020", "1", "9"), ("2020", "2", "9")
        ),
        critic_reviews=make_rows("name meta_score", *[(n, n) for n in hours_by_game]),
    )
    assert JOBS["score_attention_correlation"](spark, data_dir).collect() == [
        ("g", 3, 1.0, -1.0)
    ]
    assert JOBS["attention_return_index"](spark, data_dir).count() == 3
