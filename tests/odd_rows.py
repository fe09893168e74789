"""Generators for small input tables with many edge-case values.

All data is synthetic, including the corrupt lines and crawl bodies. Values are sampled from short
lists to make duplicate keys and tied values frequent.
"""

from __future__ import annotations

import csv
import io
import json
from datetime import datetime
from random import Random

from titlemart.sources.crawls import ARRAY_FIELDS, FLAG_FIELDS, INTEGER_FIELDS
from titlemart.sources.tables import TEXT_COLUMNS

STORE_TITLES = [
    "Iron Harbor",
    "IRON  HARBOR™",
    "Iron Harbor 2",
    "Iron Harbor: Deep Water",
    "Iron",
    "Ir™on Gate",
    "Néon Ember",
    "Moss & Stone",
    "Moss",
    "A",
    "Route 66",
    "[Redacted]",
    '{"Braces"}',
    "Paper | Kite",
    "Lone\nStar",
    "Long Road " * 60,
    "東方",
    "???",
    "",
    None,
]
OTHER_TITLES = [
    "Iron Harbour",
    "Iron Harbor 3",
    "IronHarbor",
    "Iron Harbor Deep Water Gold",
    "Moss Stone II",
    "Mos",
    "B",
    "Route 6",
    "Rout 66",
    "Iron Fist",
    " \t",
    "😀 " * 40,
    "Long Road " * 60 + "s",
]
COUNTS = [
    "0",
    "1",
    "7",
    "7",
    "40",
    "100",
    "101",
    "300",
    "70000",
    " 42\t",
    "+3",
    "007",
    "-0",
]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "-5",
    "12abc",
    "1,200",
    "12.7",
    "1e3",
    "nan",
    "٣",
    "\x0b5",
    "9" * 23,
]
DECIMALS = [
    "0.0",
    "4.995",
    "9.99",
    "-1.005",
    "10.04",
    "-0.04",
    "999999.995",
    "7.1\r",
    "5.",
    ".5",
]
DATES = [
    "Nov 7, 2023",
    "07 dec, 2023",
    "JANUARY 31, 2024",
    "2024-02-29",
    " May 1, 2019 ",
    "2023-02-29",
    "7 March, 2019",
    "2019-3-7",
    "Mar 7, 19",
    "Sept 7, 2019",
    "Mar 2019",
    "Coming soon",
    "",
    None,
]
RANGES = [
    "0 - 0",
    "0 - 20000",
    " 20000 - 50000 ",
    "50000  -  100000",
    "1 - 2",
    "9 - 3",
    "5",
    "1-2",
    "1 - 2 - 3",
    "-1 - 5",
    "1 - " + "9" * 23,
    "",
    None,
]
NAMES = [
    "Oak Works",
    "oak works ",
    "ÓAK WORKS",
    "Pine, Ltd.",
    "Ltd.",
    "Élan",
    "elan",
    "N'karo",
    "Øst",
    "All",
    "none",
    "Velmish",
    " vélmish",
    "OSTRANI",
    "",
    " ",
    "Birch",
    "Cedar",
    "Fir",
    "東",
]
PLATFORMS = [
    "PC",
    " pc",
    "Windows",
    "Zénode",
    "zenode",
    "NX4",
    "",
    " ",
    None,
    *"ABCDEF",
]
FLAGS = ["True", " true ", "TRUE", "False", "1", "yes", "", None]
YEARS = [
    "2023",
    "2023",
    "2024",
    "2024",
    " 2024",
    "+02023",
    "1999",
    "2101",
    "9" * 12,
    None,
]
MONTHS = [*map(str, range(1, 13)), "01", " 12", "0", "13", "5000000001", None]
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2024, 2, 3, 12),
    datetime(2024, 6, 30, 23),
    datetime(2024, 7, 1),
    datetime(2025, 1, 31, 23, 30),
    datetime(2025, 2, 1),
    datetime(2025, 2, 1, 0, 0, 0, 7),
    datetime(2025, 5, 5),
]
# Number of trailing dumps whose body is not a valid JSON object.
UNREADABLE = 7


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    draw = Random(seed)
    chart_rows = [
        {
            "line_no": line_no,
            "received_at": draw.choice(TIMESTAMPS),
            **_random_chart_row(draw),
        }
        for line_no in draw.sample(range(1, 5000), 900)
    ]
    return {
        "catalogue": [_random_catalogue_row(draw) for _ in range(160)],
        "catalogue_json": _random_crawl_rows(draw),
        "monthly_stats": chart_rows
        + draw.choices(chart_rows, k=60)
        + chart_rows[:1] * 40,
        "monthly_totals": [_random_totals_row(draw) for _ in range(60)],
        "critic_reviews": [_random_review_row(draw) for _ in range(250)],
        "source_lines": _random_delivery_rows(draw),
        "platform_aliases": [
            {
                "spelling": draw.choice(PLATFORMS),
                "platform_name": draw.choice(PLATFORMS),
            }
            for _ in range(12)
        ],
        "wanted_titles": [
            {"title": title} for title in ("東方", "Iron Fist", "iron harbor!", "Moss")
        ],
        "title_labels": [
            {
                "source_title": _random_title(draw),
                "store_title": draw.choice(STORE_TITLES),
                "same_game": draw.choice([True, False, None]),
            }
            for _ in range(80)
        ],
    }


def _random_title(draw: Random) -> str | None:
    return draw.choice(STORE_TITLES + OTHER_TITLES)


def _random_numeric_fields(draw: Random, source: str) -> dict:
    return {
        column: draw.choice(COUNTS * 3 + INVALID_NUMBERS)
        for column in TEXT_COLUMNS[source]
    }


def _random_decimal(draw: Random) -> str | None:
    return draw.choice(DECIMALS * 3 + INVALID_NUMBERS)


def _random_names(draw: Random) -> list[str]:
    return draw.choices(NAMES, k=draw.choice([0, 1, 1, 2, 5, 9]))


def _random_catalogue_row(draw: Random) -> dict:
    app_id = str(draw.randrange(90))
    many_tags = [f"Tag {i}" for i in range(130) if draw.random() < 0.95]
    studio = f"Studio {draw.randrange(70)}"
    return _random_numeric_fields(draw, "catalogue") | {
        "app_id": draw.choice(
            [app_id] * 20 + [f"00{app_id}", f" {app_id}", "7\n", "9" * 20, None]
        ),
        "name": draw.choice(STORE_TITLES),
        "release_date": draw.choice(DATES),
        "estimated_owners": draw.choice(RANGES),
        "price": _random_decimal(draw),
        "about_the_game": draw.choice(
            ['Say "hi", C:\\games\\', "x" * 70000, "", " ", None]
        ),
        "supported_languages": draw.choice(
            [str(_random_names(draw)), str(_random_names(draw))[:-2], None]
        ),
        "full_audio_languages": draw.choice([str(_random_names(draw)), "[]", ""]),
        "developers": draw.choice([studio, studio, draw.choice(NAMES), None]),
        "publishers": draw.choice(
            [studio, f"Studio {draw.randrange(70)}", "Pine, Ltd.", None]
        ),
        "categories": ",".join(_random_names(draw)),
        "genres": draw.choice([",".join(_random_names(draw))] * 5 + [None]),
        "tags": ",".join(many_tags if draw.random() < 0.05 else _random_names(draw)),
        "movies": None,
        **{flag: draw.choice(FLAGS) for flag in FLAG_FIELDS},
    }


def _random_chart_row(draw: Random) -> dict:
    period = {"year": draw.choice(YEARS), "month": draw.choice(MONTHS)}
    chart_fields = {
        "game": _random_title(draw),
        "avg_viewer_ratio": _random_decimal(draw),
    }
    return _random_numeric_fields(draw, "monthly_stats") | period | chart_fields


def _random_totals_row(draw: Random) -> dict:
    period = {"year": draw.choice(YEARS), "month": draw.choice(MONTHS)}
    return (
        _random_numeric_fields(draw, "monthly_totals")
        | period
        | {"viewer_ratio": _random_decimal(draw)}
    )


def _random_review_row(draw: Random) -> dict:
    return _random_numeric_fields(draw, "critic_reviews") | {
        "name": _random_title(draw),
        "platform": draw.choice(PLATFORMS),
        "release_date": draw.choice(DATES),
        "summary": draw.choice(
            ['It’s "fine", \\ really\r\n', "a\u2028b", " ", "", None]
        ),
        "user_review": draw.choice([_random_decimal(draw), "tbd", "7", "4.05"]),
    }


def _random_listing(draw: Random) -> str:
    scalars = [
        0,
        5,
        "5",
        " 7 ",
        -1,
        25,
        101,
        5.0,
        "x",
        "",
        None,
        True,
        [5],
        {"a": 5},
        5 * 10**9,
    ]
    tag_votes = _format_json_object(
        [(name, json.dumps(draw.choice(scalars))) for name in _random_names(draw)]
    )
    values = {
        "name": draw.choice([*STORE_TITLES, 66, ["Iron"]]),
        "release_date": draw.choice(DATES),
        "price": draw.choice(
            [0, 4.995, 4.995, "5.00", -1.5, 12345678.25, "Free", None, [1]]
        ),
        "extra": draw.choice([{"name": "inner"}, "{}", 1.5]),
        **{field: draw.choice(scalars) for field in (*INTEGER_FIELDS, *FLAG_FIELDS)},
        "discount": draw.choice([0, 0, 0, "0", None, 101]),
        **{
            field: draw.choice(
                [_random_names(draw)] * 4 + [[None, 3, ["a"]], '["a"]', {"a": 1}, None]
            )
            for field in ARRAY_FIELDS
        },
    }
    ascii_only = draw.random() < 0.5
    members = [
        (name, json.dumps(value, ensure_ascii=ascii_only))
        for name, value in values.items()
    ]
    members += [("tags", tag_votes), ("name", '"Moss"')][: draw.choice([0, 1, 1, 1, 2])]
    return _format_json_object([member for member in members if draw.random() < 0.9])


def _format_json_object(members: list[tuple[str, str]]) -> str:
    return (
        "{"
        + ",\n ".join(f"{json.dumps(name)} : {value}" for name, value in members)
        + "}"
    )


def _random_crawl_rows(draw: Random) -> list[dict]:
    def random_member() -> tuple[str, str]:
        app_id = draw.randrange(60, 120)
        key = draw.choice(
            [str(app_id)] * 6 + ["7", "07", " +7", "-3", f"bundle_{app_id}", ""]
        )
        return key, draw.choice(
            [_random_listing(draw)] * 12 + ["{}", "null", "[{}]", '"{}"']
        )

    bodies = [
        _format_json_object([random_member() for _ in range(12)]) for _ in range(25)
    ]
    bodies += [bodies[0], "{}", bodies[1][:-1], bodies[2] + " x", f"[{bodies[3]}]"]
    bodies += [bodies[4][:-1] + ", }", "", "5", None]
    return [{"fetched_at": draw.choice(TIMESTAMPS), "body": body} for body in bodies]


def _random_delivery_rows(draw: Random) -> list[dict]:
    row_factories = {
        "catalogue": _random_catalogue_row,
        "monthly_stats": _random_chart_row,
        "monthly_totals": _random_totals_row,
        "critic_reviews": _random_review_row,
    }

    def random_csv_line(source: str) -> bytes:
        buffer = io.StringIO()
        csv.DictWriter(buffer, TEXT_COLUMNS[source]).writerow(
            row_factories[source](draw)
        )
        encoding = "cp1252" if source == "monthly_stats" else "utf-8"
        raw = buffer.getvalue()[:-2].replace("\n", " ").encode(encoding, "replace")
        corrupt = [
            raw[: len(raw) // 2],
            raw + b",x",
            raw + b'"',
            b"\x81" + raw,
            raw + b"\r\r",
            b"",
        ]
        return draw.choice([raw] * 20 + [raw + b"\r"] * 10 + corrupt)

    files = {
        (source, "big.csv"): [
            b"a, b ,,c\r",
            *(random_csv_line(source) for _ in range(120)),
        ]
        for source in row_factories
    } | {
        ("catalogue", "header.csv"): [b"\xef\xbb\xbfid,n\xc3\xa4me"],
        ("critic_reviews", "wrong.csv"): [b"\xef\xbb\xbfn\x99me", b"Caf\xe9,PC,,,1,2"],
        ("news", "big.csv"): [b"", b"a,b"],
        ("monthly_stats", "headless.csv"): [None, b"1,It\x92s \x99\x8d,1,2024"],
    }
    return [
        {
            "source_name": source,
            "file_name": file_name,
            "line_pos": line_pos,
            "raw_line": raw,
            "announced_rows": draw.choice([None, 0, 110, 114]),
        }
        for (source, file_name), lines in files.items()
        for line_pos, raw in enumerate(lines, 1)
        if raw is not None
    ]
