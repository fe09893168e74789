"""Evaluate the ML models on holdout data."""

import math
from collections import Counter
from statistics import fmean

import pytest

from tests.odd_rows import make_edge_case_tables
from tests.tables import write_tables
from titlemart.model import Model
from titlemart.model.names import build_tag_sets
from titlemart.plans.learning.fitting import with_holdout
from titlemart.plans.learning.forecast import next_month_hours_forecast
from titlemart.plans.learning.games import (
    chart_entry_model,
    critic_score_model,
    game_segments,
)
from titlemart.plans.learning.title_pairs import title_match_model


def roc_auc(rows, label_col: str) -> float:
    positives = [row.probability for row in rows if row[label_col]]
    negatives = [row.probability for row in rows if not row[label_col]]
    return fmean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def get_holdout_rows(labelled_rows: list) -> list:
    holdout_rows = [row for row in labelled_rows if row.held_out]
    assert len(holdout_rows) / len(labelled_rows) == pytest.approx(0.2, abs=0.01)
    return holdout_rows


def test_holdout_split_handles_skewed_groups(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id div 10) family", "id < 2400 known"
    )
    split_rows = with_holdout(df, df.family, df.known).collect()
    get_holdout_rows([row for row in split_rows if row.known])
    assert not any(row.held_out for row in split_rows if not row.known)
    assignments = {(row.family, row.held_out) for row in split_rows if row.known}
    assert len(assignments) == len(dict(assignments))


def test_title_match_model_meets_auc_threshold(spark, large_dir):
    pairs = title_match_model(spark, large_dir).collect()
    holdout_rows = get_holdout_rows(
        [pair for pair in pairs if pair.same_game is not None]
    )
    assert roc_auc(holdout_rows, "same_game") >= 0.9


def test_chart_entry_model_meets_auc_threshold(spark, large_dir):
    holdout_rows = get_holdout_rows(chart_entry_model(spark, large_dir).collect())
    assert roc_auc(holdout_rows, "charted") >= 0.78


def test_critic_score_model_beats_mean_baseline(spark, large_dir):
    scored_games = (
        critic_score_model(spark, large_dir).where("meta_score is not null").collect()
    )
    train_mean = fmean(game.meta_score for game in scored_games if not game.held_out)
    holdout_rows = get_holdout_rows(scored_games)
    scores = [game.meta_score for game in holdout_rows]
    error = math.dist(scores, [game.predicted_score for game in holdout_rows])
    assert error <= 0.85 * math.dist(scores, [train_mean] * len(scores))


def test_forecast_beats_previous_month_baseline(spark, large_dir):
    rows = (
        next_month_hours_forecast(spark, large_dir)
        .where("actual_hours is not null")
        .collect()
    )

    def mean_abs_log_error(column: str) -> float:
        return fmean(
            abs(math.log1p(row[column]) - math.log1p(row.actual_hours)) for row in rows
        )

    assert mean_abs_log_error("predicted_hours") <= 0.95 * mean_abs_log_error(
        "previous_hours"
    )


def test_segments_reduce_inertia_and_are_deterministic(spark, large_dir, configure):
    segments = {
        game.app_id: game.segment for game in game_segments(spark, large_dir).collect()
    }
    tags = dict(build_tag_sets(Model.read(spark, large_dir).games).collect())

    def inertia(app_ids: list[int]) -> float:
        weight_sums = Counter()
        for app_id in app_ids:
            weight_sums.update(dict.fromkeys(tags[app_id], len(tags[app_id]) ** -0.5))
        return len(app_ids) - sum(total**2 for total in weight_sums.values()) / len(
            app_ids
        )

    labels = set(segments.values())
    clusters = [
        [app_id for app_id in tags if segments[app_id] == label] for label in labels
    ]
    assert labels <= set(range(12))
    assert sum(map(inertia, clusters)) <= 0.93 * inertia(list(tags))

    configure({"spark.sql.shuffle.partitions": 3})
    assert dict(game_segments(spark, large_dir).drop("tag_count").collect()) == segments


def test_holdout_labels_do_not_leak_into_training(spark, odd_dir, tmp_path):
    before = sorted(title_match_model(spark, odd_dir).collect())
    labels = make_edge_case_tables()["title_labels"]
    for label, pair in zip(labels, before, strict=True):
        if pair.held_out:
            label["same_game"] = not label["same_game"]

    after = sorted(
        title_match_model(spark, write_tables(tmp_path, title_labels=labels)).collect()
    )
    assert any(pair.held_out for pair in before)
    assert all(0 < pair.probability < 1 for pair in before)
    assert [pair[2:] for pair in after] == [pair[2:] for pair in before]


def test_target_month_does_not_leak_into_forecast(spark, odd_dir, tmp_path):
    before = next_month_hours_forecast(spark, odd_dir).drop("actual_hours").collect()
    modified_stats = [
        (
            row | {"hours_watched": "987654"}
            if (row["year"], row["month"]) == ("2024", "12")
            else row
        )
        for row in make_edge_case_tables()["monthly_stats"]
    ]
    after = next_month_hours_forecast(
        spark, write_tables(tmp_path, monthly_stats=modified_stats)
    )
    assert before and all(0 <= title.predicted_hours < math.inf for title in before)
    assert sorted(after.drop("actual_hours").collect()) == sorted(before)


@pytest.mark.parametrize(
    ("model", "highest"),
    [(chart_entry_model, 1), (critic_score_model, 100), (game_segments, 11)],
)
def test_predictions_stay_in_range_on_edge_cases(spark, odd_dir, model, highest):
    games = model(spark, odd_dir).collect()
    assert games and all(0 <= game[-1] <= highest for game in games)


@pytest.mark.parametrize(
    "model",
    [
        chart_entry_model,
        critic_score_model,
        game_segments,
        title_match_model,
        next_month_hours_forecast,
    ],
)
def test_prediction_is_constant_with_insufficient_training_data(spark, tmp_path, model):
    data_dir = write_tables(
        tmp_path,
        catalogue=[
            {"app_id": n, "name": f"Game {n}", "positive": n, "tags": "a"}
            for n in "123"
        ],
        critic_reviews=[{"name": "Game 1", "meta_score": "0"}],
        monthly_stats=[
            {"game": "Other", "year": "2020", "month": month} for month in "123"
        ],
        title_labels=[{"same_game": True}, {}],
    )
    (prediction,) = {row[-1] for row in model(spark, data_dir).collect()}
    assert math.isfinite(prediction)
