"""Predict a video's views from its channel size, duration, strategy segment and title."""

from __future__ import annotations

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from nichescope.config import ACTIVE_SINCE, OWN_STRATEGY, KeywordRules
from nichescope.models.linear import (
    INTERCEPT,
    Weights,
    fit_weights,
    linear_score,
    load_weights,
    save_weights,
)
from nichescope.operators.eligibility import flag_titles, title_matches
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed, run_concurrently
from nichescope.sources.tables import StoredTable

_SHARED_FEATURES = {
    "log_subscribers": "log_subscribers",
    "log_seconds": "log_seconds",
    "own_strategy": f"strategy_segment = '{OWN_STRATEGY}'",
    "names_genre": "names_genre",
    "names_footage": "names_footage",
}
# Shorts behave differently from regular videos, so each feature also gets a shorts interaction term.
FEATURES = {
    **_SHARED_FEATURES,
    "shorts": "video_type = 'shorts'",
    **{
        f"shorts_{name}": f"if(video_type = 'shorts', double({expr}), 0)"
        for name, expr in _SHARED_FEATURES.items()
    },
}

_MODEL_NAME = "log_views"
_RIDGE_PENALTY = 0.005


def prepare_video_features(eligible: DataFrame, rules: KeywordRules) -> DataFrame:
    """Build the model's input columns for videos with a valid publish date, subscriber count and view count."""
    valid_videos = eligible.filter(
        "published_at IS NOT NULL AND channel_subscriber_count > 0 AND view_count >= 0"
    )
    flagged = flag_titles(
        valid_videos,
        names_genre=title_matches(rules.genre),
        names_footage=title_matches(rules.footage),
    )
    return flagged.selectExpr(
        "video_id",
        "strategy_segment",
        "video_type",
        "published_at",
        "names_genre",
        "names_footage",
        "log1p(channel_subscriber_count) AS log_subscribers",
        "log1p(duration_seconds) AS log_seconds",
        "log1p(view_count) AS log_views",
    )


def train_and_score(
    video_features: DataFrame, base_path: str, split_date: date = ACTIVE_SINCE
) -> DataFrame:
    """Train on videos published before `split_date` and score the rest. Save the model and its error metrics."""
    spark = video_features.sparkSession
    videos = checkpointed(video_features)
    train_df = videos.filter(f"published_at < DATE'{split_date}'")
    if train_df.isEmpty():
        return _score(train_df, {INTERCEPT: 0.0})
    weights = fit_weights(
        LinearRegression(labelCol="log_views", regParam=_RIDGE_PENALTY),
        train_df,
        FEATURES,
    )
    scored = _score(videos.filter(f"published_at >= DATE'{split_date}'"), weights)
    metrics = aggregate(
        scored,
        ["video_type"],
        video_count="count(*)",
        rmse="sqrt(avg(pow(log_views - expected_log_views, 2)))",
    )
    run_concurrently(
        spark,
        lambda: save_weights(
            StoredTable(spark, f"{base_path}/model"), {_MODEL_NAME: weights}
        ),
        lambda: StoredTable(spark, f"{base_path}/quality").replace(metrics),
    )
    return scored


def score_with_saved_model(video_features: DataFrame, base_path: str) -> DataFrame:
    """Score a new batch of videos with the model saved by `train_and_score`."""
    return _score(
        video_features,
        load_weights(StoredTable(video_features.sparkSession, f"{base_path}/model"))[
            _MODEL_NAME
        ],
    )


def _score(videos: DataFrame, weights: Weights) -> DataFrame:
    prediction_expr = f"{linear_score(weights, FEATURES)} AS expected_log_views"
    return videos.selectExpr(
        "video_id", "strategy_segment", "video_type", "log_views", prediction_expr
    )
