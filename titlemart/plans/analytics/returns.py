"""Analyses relating hours watched to game outcomes: owners, player approval and critic scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, log, log1p, when

from titlemart.functions.base import alias_columns, coalesce_zero
from titlemart.functions.numbers import as_double, safe_divide
from titlemart.functions.text import list_keys
from titlemart.model import Model
from titlemart.model.games import (
    approval_ratio,
    owners_mid,
    player_votes,
    filter_titled_games,
)
from titlemart.model.reviews import aggregate_reviews_per_title
from titlemart.model.viewing import sum_hours_per_title, with_site_hours
from titlemart.operators.joins import lookup_join
from titlemart.operators.ranking import centred_rank, count_rows_above, with_value_ranks
from titlemart.storage.scratch import materialize

# Weight of each outcome in the attention return index.
OUTCOME_WEIGHTS = {"owners": 0.5, "approval": 0.3, "critics": 0.2}
# Pseudocount added to both positive and negative votes to smooth the odds for games with few votes.
PRIOR_VOTES = 5
MIN_GAMES_TO_CORRELATE = 3
# Hours summed in this type cannot overflow.
HOURS_DECIMAL_TYPE = "decimal(19,0)"


def game_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price, owners, approval, critic score and viewing for each charted and reviewed game."""
    games = _get_games_with_facts(Model.read(spark, data_dir)).where(
        "review_entries is not null"
    )
    return games.select(
        "app_id",
        "name",
        "price_usd",
        *alias_columns(owners_mid=owners_mid(), approval=approval_ratio()),
        "meta_score",
        "months",
        "hours_watched",
        "peak_share",
        safe_divide("hours_watched", owners_mid()).alias("hours_per_owner"),
    )


def attention_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank watched games by their outcomes relative to their hours watched.

    Three outcomes are each regressed on log hours watched: log owners, the log-odds of a positive
    vote, and the critic score. A game's return on an outcome is its standardised residual; a
    missing outcome is null and counts as average. ``return_index`` is the weighted sum of the
    returns, so a game above 0 outperformed equally watched ones. ``position`` 1 is the best; ties
    share a position.
    """
    odds = (as_double("store_positive_reviews") + PRIOR_VOTES) / (
        as_double("store_negative_reviews") + PRIOR_VOTES
    )
    display_columns = alias_columns(
        owners_mid=owners_mid(), player_approval=approval_ratio()
    )
    regression_columns = alias_columns(
        attention=log1p("hours_watched"),
        owners=when(owners_mid() > 0, log(owners_mid())),
        approval=when(player_votes() > 0, log(odds)),
        critics=as_double("meta_score"),
    )
    games = materialize(
        _get_games_with_facts(Model.read(spark, data_dir), HOURS_DECIMAL_TYPE)
        .where("hours_watched > 0")
        .select(
            "app_id",
            "name",
            "months",
            "hours_watched",
            *display_columns,
            "meta_score",
            *regression_columns,
        ),
        "watched-games",
    )

    fits = games.agg(
        *[_linear_fit(outcome).alias(outcome) for outcome in OUTCOME_WEIGHTS]
    )
    residuals = {
        outcome: _standardised_residual(outcome, *fit)
        for outcome, fit in fits.first().asDict().items()
    }
    return_index = sum(
        coalesce_zero(residuals[name]) * weight
        for name, weight in OUTCOME_WEIGHTS.items()
    )
    scores = {f"{name}_return": value for name, value in residuals.items()} | {
        "return_index": return_index
    }
    scored = games.withColumns(
        {name: F.round(value, 6) for name, value in scores.items()}
    )
    scored = scored.drop("attention", *OUTCOME_WEIGHTS)

    ranked = with_value_ranks(scored, [], "return_index")
    return ranked.select((count_rows_above() + 1).alias("position"), *scored.columns)


def score_attention_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman's rho of hours watched against critic score and against owners, per genre."""
    model = Model.read(spark, data_dir)
    titles = sum_hours_per_title(model.chart_entries, HOURS_DECIMAL_TYPE).join(
        aggregate_reviews_per_title(model.review_entries).where(
            "meta_score is not null"
        ),
        "title_key",
    )
    # The sum of the owner bounds gives the same ranks as their mean, and is exact.
    measures = {
        "hours": "hours_watched",
        "score": "meta_score",
        "owners": "cast(owners_min as decimal(19,0)) + owners_max",
    }
    games = lookup_join(
        filter_titled_games(model.games).where("owners_min is not null"),
        titles,
        "title_key",
    ).select(
        "app_id",
        explode(list_keys("genres")).alias("genre"),
        *[
            expr(f"cast({value} as decimal(29,0)) as {name}")
            for name, value in measures.items()
        ],
    )
    unpivoted = materialize(games, "rated-games").unpivot(
        ["app_id", "genre"], list(measures), "measure", "value"
    )
    rank_by_measure = {
        name: F.max(when(col("measure") == name, centred_rank())) for name in measures
    }
    ranks = (
        with_value_ranks(unpivoted, ["genre", "measure"], "value")
        .groupBy("genre", "app_id")
        .agg(*alias_columns(**rank_by_measure))
    )
    return ranks.groupBy("genre").agg(
        *alias_columns(
            games=count("*"),
            score_rho=_rank_correlation("hours", "score"),
            owners_rho=_rank_correlation("hours", "owners"),
        )
    )


def _get_games_with_facts(model: Model, hours_type: str = "bigint") -> DataFrame:
    """Return the games that have viewing facts, with their title's viewing and review metrics."""
    viewing_aggregations = alias_columns(
        months=count("*"),
        hours_watched=F.sum(col("hours_watched").cast(hours_type)),
        peak_share=F.max(safe_divide("hours_watched", "total_hours_watched")),
    )
    titles = (
        with_site_hours(model.chart_entries, model.totals)
        .groupBy("title_key")
        .agg(*viewing_aggregations)
        .join(aggregate_reviews_per_title(model.review_entries), "title_key", "left")
    )
    return lookup_join(filter_titled_games(model.games), titles, "title_key")


def _linear_fit(outcome: str) -> Column:
    """Regress an outcome on attention by least squares; return slope, intercept and residual variance."""
    regr_args = f"{outcome}, attention"
    slope = f"coalesce(regr_slope({regr_args}), 0)"
    intercept = f"regr_avgy({regr_args}) - {slope} * regr_avgx({regr_args})"
    variance = f"try_divide(regr_syy({regr_args}) - {slope} * regr_sxy({regr_args}), regr_count({regr_args}))"
    return expr(f"array({slope}, coalesce({intercept}, 0), coalesce({variance}, 0))")


def _standardised_residual(
    outcome: str, slope: float, intercept: float, variance: float
) -> Column:
    residual = col(outcome) - intercept - col("attention") * slope
    return residual * (variance**-0.5 if variance > 1e-12 else 0.0)


def _rank_correlation(left: str, right: str) -> Column:
    """Compute Pearson's correlation of ranks that are already centred on zero."""
    denominator = expr(f"sqrt(sum({left} * {left}) * sum({right} * {right}))")
    rho = F.round(safe_divide(expr(f"sum({left} * {right})"), denominator), 9)
    return when(count("*") >= MIN_GAMES_TO_CORRELATE, rho)
