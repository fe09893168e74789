"""Schemas, keys, parent tables and check constraints for the normalised model's 18 tables."""

from __future__ import annotations

from titlemart.model.names import NAME_KINDS
from titlemart.model.viewing import CHART_COUNTS, PERIOD, TOTAL_COUNTS
from titlemart.sources.tables import columns_ddl
from titlemart.storage.warehouse import TableSpec

_PERIOD_CHECKS = {
    "year_range": "year between 2000 and 2100",
    "month_range": "month between 1 and 12",
}

GAME = TableSpec(
    "game",
    "One row per store game; the hub that all links, facts and reviews point to.",
    """
    app_id bigint not null, name string not null, name_normalized string not null,
    release_date date, required_age bigint not null, price_usd decimal(8,2) not null,
    discount_pct int not null, dlc_count bigint not null, about string, header_image_url string,
    owners_min bigint, owners_max bigint, peak_ccu bigint not null,
    store_meta_score int, store_user_score int,
    store_positive_reviews bigint not null, store_negative_reviews bigint not null,
    achievements bigint not null, recommendations bigint not null,
    avg_playtime_forever_min bigint not null, median_playtime_forever_min bigint not null
    """,
    key=("app_id",),
    checks={
        "discount_range": "discount_pct between 0 and 100",
        "meta_score_range": "store_meta_score between 1 and 100",
        "user_score_range": "store_user_score between 1 and 100",
        "owners_order": "owners_min <= owners_max",
    },
)

NAME_TABLES = {
    kind: TableSpec(
        kind,
        f"One row per {kind}, whatever the case or accents of its spellings.",
        f"{kind}_id bigint not null, {kind}_name string not null, name_key string not null",
        key=(f"{kind}_id",),
        unique=("name_key",),
    )
    for kind in NAME_KINDS
}

LINK_TABLES = {
    kind: TableSpec(
        f"game_{kind}",
        f"Which games list which {kind}.",
        f"app_id bigint not null, {kind}_id bigint not null",
        key=("app_id", f"{kind}_id"),
        parents=(GAME, NAME_TABLES[kind]),
    )
    for kind in NAME_KINDS
    if kind != "language"
} | {
    "language": TableSpec(
        "game_language",
        "Which games support or voice which language.",
        "app_id bigint not null, language_id bigint not null, role string not null",
        key=("app_id", "language_id", "role"),
        parents=(GAME, NAME_TABLES["language"]),
        checks={"role_value": "role in ('supported', 'full_audio')"},
    )
}

PLATFORM = TableSpec(
    "platform",
    "The three operating systems.",
    "platform_name string not null",
    key=("platform_name",),
)

GAME_PLATFORM = TableSpec(
    "game_platform",
    "Which games run on which operating system.",
    "app_id bigint not null, platform_name string not null",
    key=("app_id", "platform_name"),
    parents=(GAME, PLATFORM),
)

VIEWING_TOTAL = TableSpec(
    "viewing_total",
    "The whole video site's figures per month.",
    f"""
    {columns_ddl(PERIOD, "int not null")}, {columns_ddl(TOTAL_COUNTS, "bigint not null")},
    viewer_ratio decimal(10,2) not null
    """,
    key=PERIOD,
    checks=_PERIOD_CHECKS,
)

VIEWING_MONTH = TableSpec(
    "viewing_month",
    "The facts: a game's viewing figures per month.",
    f"""
    app_id bigint not null, {columns_ddl(PERIOD, "int not null")},
    {columns_ddl(CHART_COUNTS, "bigint not null")}, avg_viewer_ratio decimal(10,2) not null
    """,
    key=("app_id", *PERIOD),
    parents=(GAME, VIEWING_TOTAL),
    checks=_PERIOD_CHECKS,
    partition_by="year",
)

REVIEW_ENTRY = TableSpec(
    "review_entry",
    "A game's critic review per platform.",
    """
    app_id bigint not null, platform string not null, meta_score int, user_review decimal(3,1),
    summary string, review_release_date date
    """,
    key=("app_id", "platform"),
    parents=(GAME,),
    checks={
        "meta_score_range": "meta_score between 0 and 100",
        "user_review_range": "user_review between 0 and 10",
    },
)

MODEL_TABLES = (
    GAME,
    *NAME_TABLES.values(),
    PLATFORM,
    *LINK_TABLES.values(),
    GAME_PLATFORM,
    VIEWING_TOTAL,
    VIEWING_MONTH,
    REVIEW_ENTRY,
)
