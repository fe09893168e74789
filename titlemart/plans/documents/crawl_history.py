"""Reports on crawl data that the documents omit: schema drift, tag votes and price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    count,
    desc,
    expr,
    inline,
    lit,
    row_number,
)

from titlemart.functions.base import alias_columns
from titlemart.functions.json_values import (
    json_type,
    last_per_key,
    members,
    scalar_text,
)
from titlemart.functions.numbers import (
    as_count,
    as_decimal,
    as_double,
    as_integer,
    safe_divide,
)
from titlemart.operators.runs import find_consecutive_runs
from titlemart.sources.crawls import (
    CRAWL_ORDER,
    get_latest_tokens,
    parse_listings,
    explode_raw_listings,
)
from titlemart.sources.tables import read_table
from titlemart.storage.scratch import materialize


def json_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile schema drift: report how often and when each field occurs with each JSON type."""
    # Append a null sentinel entry to each listing so the same pass also counts the listings.
    fields = array_append(last_per_key(members("listing")), lit(None))
    field_stats = materialize(
        explode_raw_listings(read_table(spark, data_dir, "catalogue_json"))
        .select("fetched_at", inline(fields))
        .groupBy(*alias_columns(field="key", json_type=json_type("value")))
        .agg(
            *alias_columns(
                listings=count("*"),
                first_seen=F.min("fetched_at"),
                last_seen=F.max("fetched_at"),
            )
        ),
        "json-fields",
    )
    share = safe_divide(
        "listings", field_stats.where("field is null").select("listings").scalar()
    )
    return field_stats.where("field is not null").select(
        "field",
        "json_type",
        "listings",
        share.alias("share"),
        "first_seen",
        "last_seen",
    )


def tag_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the latest listings' tag votes and compute each tag's share and rank per game."""
    votes = (
        get_latest_tokens(read_table(spark, data_dir, "catalogue_json"), ["tags"])
        .select("app_id", inline(last_per_key(members("tokens.tags"))))
        .select(
            "app_id", *alias_columns(tag="key", votes=as_count(scalar_text("value")))
        )
        .where("votes is not null")
    )
    rank_window = Window.partitionBy("app_id").orderBy(desc("votes"), "tag")
    game_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return votes.withColumns(
        {
            "share": safe_divide("votes", F.sum(as_double("votes")).over(game_window)),
            "position": row_number().over(rank_window),
        }
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's intervals of unchanged price and discount across all crawls."""
    prices = parse_listings(
        read_table(spark, data_dir, "catalogue_json"), ["price", "discount"]
    ).select(
        "app_id",
        *CRAWL_ORDER,
        *alias_columns(
            price_usd=as_decimal("price", 8, 2, 0),
            discount_pct=as_integer("discount", 0),
        ),
    )
    fetch_hour = expr("unix_date(date(fetched_at)) * 24L + hour(fetched_at)")
    price_columns = ["price_usd", "discount_pct"]
    intervals = find_consecutive_runs(
        materialize(prices, "prices"), "app_id", CRAWL_ORDER, price_columns, fetch_hour
    )
    return intervals.selectExpr(
        "app_id",
        "int(run_no) as spell_no",
        *price_columns,
        "run_length as listings",
        "start.fetched_at as valid_from",
        "next_start.fetched_at as valid_to",
    )
