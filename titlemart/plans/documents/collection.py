"""Schema and builders for game documents.

A document is stored as one or more rows, numbered by ``part`` from 0. Each row has the store
fields, the total lengths of both arrays, and the next chunk of their sorted elements. Only titles
with very large arrays need more than part 0. ``merge_array_parts`` reassembles a chunked array.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
    struct,
    when,
)

from titlemart.functions.base import built_once, alias_columns, coalesce_zero
from titlemart.functions.dates import as_date
from titlemart.functions.numbers import as_range
from titlemart.functions.text import has_title_key, null_if_empty
from titlemart.model import Model
from titlemart.model.viewing import MEASURES
from titlemart.operators.merge import upsert
from titlemart.operators.nesting import nest_children
from titlemart.plans.staging.typed_rows import (
    typed_chart_rows,
    typed_listings,
    typed_review_rows,
)
from titlemart.sources.crawls import FLAG_FIELDS, get_latest_listings
from titlemart.sources.tables import columns_ddl
from titlemart.storage.scratch import materialize
from titlemart.storage.warehouse import TableSpec, Warehouse

TITLE_KEY_COLUMN = "name_normalized"
# The embedded arrays are sorted by the leading fields of their elements.
TIMELINE_ORDER = ("year", "month", "line_no")
ARRAY_ORDER = {"reviews": ("line_no",), "timeline": TIMELINE_ORDER}
TIMELINE_METRICS = ("rank", *MEASURES, "avg_viewer_ratio")
NAME_ARRAYS = ("developers", "publishers", "genres", "categories", "tags")

REVIEW_FIELDS = """
    line_no bigint, platform string, meta_score bigint, user_review double, summary string,
    release_date date
"""
TIMELINE_FIELDS = f"""
    {columns_ddl((*TIMELINE_ORDER, "rank", *MEASURES), "bigint")}, avg_viewer_ratio double
"""
EMBEDDED_COLUMNS = ("part", "reviews", "timeline", "reviews_length", "timeline_length")

STORE_COLUMNS = f"""
    app_id bigint not null, dump_id bigint, fetched_at timestamp_ntz,
    name string, name_normalized string, release_date date, required_age bigint, price_usd double,
    discount_pct bigint, dlc_count bigint, about string, header_image_url string,
    owners struct<min bigint, max bigint>, peak_ccu bigint,
    platforms struct<{columns_ddl(FLAG_FIELDS, "boolean")}>,
    store_scores struct<
        meta_score int, user_score int, positive_reviews bigint, negative_reviews bigint>,
    playtime_min struct<avg_forever bigint, median_forever bigint>,
    achievements bigint, recommendations bigint, {columns_ddl(NAME_ARRAYS, "array<string>")},
    languages struct<supported array<string>, full_audio array<string>>
"""

GAME_DOCUMENTS = TableSpec(
    "game_documents",
    "One document per game: its current listing, its title's reviews and its viewing timeline.",
    f"""
    {STORE_COLUMNS}, part int not null,
    reviews array<struct<{REVIEW_FIELDS}>>, timeline array<struct<{TIMELINE_FIELDS}>>,
    reviews_length bigint not null, timeline_length bigint not null
    """,
    key=("app_id", "part"),
    merge_key=("app_id",),
)


def build_store_documents(listings: DataFrame) -> DataFrame:
    """Project typed listings onto the nested document schema, without reviews or timeline."""
    return listings.select("app_id", "dump_id", "fetched_at", *_store_fields())


def build_timeline_elements(
    chart_rows: DataFrame,
    metrics: Sequence[str] = TIMELINE_METRICS,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the title key and a ``timeline`` struct for each typed chart row that has a key."""
    rows = chart_rows.where(has_title_key("game")).withColumnRenamed(
        "rank_in_month", "rank"
    )
    return rows.select(
        TITLE_KEY_COLUMN, struct(*TIMELINE_ORDER, *metrics).alias("timeline"), *carried
    )


def build_review_elements(review_rows: DataFrame) -> DataFrame:
    """Return the title key and a ``reviews`` struct for each typed review row that has a key."""
    return review_rows.where(has_title_key("name")).selectExpr(
        TITLE_KEY_COLUMN,
        "struct(line_no, platform, meta_score, user_review, summary, release_date) reviews",
    )


def embed_elements(documents: DataFrame, elements: Iterable[DataFrame]) -> DataFrame:
    """Nest elements into document arrays by title key, splitting large arrays into parts.

    ``documents`` is scanned more than once, so it should be materialized.
    """
    return nest_children(documents, list(elements), TITLE_KEY_COLUMN, ARRAY_ORDER)


def game_documents(listings: DataFrame, *elements: DataFrame) -> DataFrame:
    """Build complete documents from typed listings and timeline or review elements.

    An array defaults to empty when no elements are provided for it.
    """
    documents = build_store_documents(listings)
    if elements:
        documents = embed_elements(materialize(documents, "store-documents"), elements)
    missing_columns = set(EMBEDDED_COLUMNS).difference(documents.columns)
    return documents.withColumns(
        {name: array() if name in ARRAY_ORDER else lit(0) for name in missing_columns}
    )


def load_documents(model: Model, warehouse: Warehouse) -> DataFrame:
    """Upsert every game's complete document and return the updated collection."""
    collection = warehouse[GAME_DOCUMENTS]
    documents = game_documents(
        typed_listings(get_latest_listings(model.table("catalogue_json"))),
        build_timeline_elements(typed_chart_rows(model.table("monthly_stats"))),
        build_review_elements(typed_review_rows(model.table("critic_reviews"))),
    )
    # The update is about as large as the collection, so rewrite the whole table.
    return collection.replace(
        upsert(collection.read(), documents, GAME_DOCUMENTS.merge_key)
    )


def merge_array_parts(array_name: str) -> Column:
    """Aggregate a document's parts into one sorted array, for outputs that need the full array."""
    return sort_array(flatten(collect_list(array_name)))


@built_once
def _store_fields() -> list[Column]:
    def valid_score(field: str) -> Column:
        return when(col(field).between(1, 100), col(field)).cast("int")

    def named_struct(**fields: Column | str) -> Column:
        return struct(*alias_columns(**fields))

    owners = as_range("estimated_owners")
    return alias_columns(
        name="name",
        name_normalized=TITLE_KEY_COLUMN,
        release_date=as_date("release_date"),
        required_age=coalesce_zero("required_age"),
        price_usd=coalesce_zero("price"),
        discount_pct=coalesce_zero("discount"),
        dlc_count=coalesce_zero("dlc_count"),
        about=null_if_empty("about_the_game"),
        header_image_url=null_if_empty("header_image"),
        owners=named_struct(min=owners["min"], max=owners["max"]),
        peak_ccu=coalesce_zero("peak_ccu"),
        platforms=struct(*FLAG_FIELDS),
        store_scores=named_struct(
            meta_score=valid_score("critic_score"),
            user_score=valid_score("user_score"),
            positive_reviews=coalesce_zero("positive"),
            negative_reviews=coalesce_zero("negative"),
        ),
        playtime_min=named_struct(
            avg_forever=coalesce_zero("average_playtime_forever"),
            median_forever=coalesce_zero("median_playtime_forever"),
        ),
        achievements=coalesce_zero("achievements"),
        recommendations=coalesce_zero("recommendations"),
        **{name: name for name in NAME_ARRAYS},
        languages=named_struct(
            supported="supported_languages", full_audio="full_audio_languages"
        ),
    )
