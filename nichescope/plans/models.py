"""Model fitting. Plans that take a `target` save the model there, plus a `quality` report if labels are available."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis.market import genre_mart
from nichescope.models import (
    channel_effects,
    expected_views,
    footage,
    forecast,
    genres,
    peer_groups,
    promotion,
    strategy_effect,
    title_strategy,
)
from nichescope.operators.cleaning import COMPETITOR, SELF_CONTENT, SELF_DAILY
from nichescope.plans.inputs import Inputs
from nichescope.session import new_scratch_path
from nichescope.sources.tables import StoredTable


def expected_views_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Train an expected-views model on baseline-period videos and score later videos against it."""
    data = Inputs(spark, data_dir)
    features_df = expected_views.prepare_video_features(data.eligible(), data.rules)
    return expected_views.train_and_score(
        features_df, target or new_scratch_path(spark)
    )


def footage_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that each thumbnail shows camera footage."""
    return footage.learn_and_score(
        Inputs(spark, data_dir).table("thumbnails"), target or new_scratch_path(spark)
    )


def strategy_title_classifier(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that each video follows the niche strategy, using only its title."""
    data = Inputs(spark, data_dir)
    labelled_df = title_strategy.label_videos(data.clean(COMPETITOR), data.rules)
    return title_strategy.learn_and_score(
        labelled_df, target or new_scratch_path(spark)
    )


def strategy_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of the niche strategy on views, controlling for channel size and video age."""
    return strategy_effect.estimate_strategy_effect(Inputs(spark, data_dir).eligible())


def channel_month_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-channel effects, controlling for market-wide variation by publish month."""
    return channel_effects.channel_month_effects(Inputs(spark, data_dir).eligible())


def channel_peer_groups(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Cluster competitor channels into eight peer groups, and save the centroids and cluster sizes."""
    clusters_df = peer_groups.channel_peer_groups(Inputs(spark, data_dir).eligible())
    StoredTable(spark, f"{target or new_scratch_path(spark)}/model").replace(
        peer_groups.peer_group_centroids(clusters_df)
    )
    return clusters_df


def weekly_views_forecast(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backtest the weekly views forecast, holding out each subject's last four full weeks."""
    backtest_df = forecast.backtest(
        forecast.smooth_weekly_views(Inputs(spark, data_dir).clean(SELF_DAILY))
    )
    StoredTable(spark, f"{target or new_scratch_path(spark)}/quality").replace(
        forecast.forecast_errors(backtest_df)
    )
    return backtest_df.drop("last_week_views")


def weekly_views_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast views for the four weeks after each subject's last full week."""
    return forecast.forecast_future_weeks(
        forecast.smooth_weekly_views(Inputs(spark, data_dir).clean(SELF_DAILY))
    )


def title_genre_discovery(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Discover and score families of genre keywords in titles, and save each video's genre."""
    discovered_genres = genres.discover_genres(
        Inputs(spark, data_dir).clean(COMPETITOR)
    )
    StoredTable(spark, f"{target or new_scratch_path(spark)}/video_genres").replace(
        discovered_genres.of_videos()
    )
    return discovered_genres.summary()


def discovered_genre_filter(
    spark: SparkSession, data_dir: str, family_no: int = 1
) -> DataFrame:
    """Build the market mart filtered by a discovered genre family instead of the manual keyword list."""
    data = Inputs(spark, data_dir)
    return genre_mart(
        data.eligible(),
        genres.discover_genres(data.clean(COMPETITOR)).as_rules(data.rules, family_no),
    )


def promotion_effect_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison excluding views that appear to be paid or recommendation-driven."""
    data = Inputs(spark, data_dir)
    return promotion.organic_comparison(
        data.eligible(), data.clean(SELF_CONTENT), data.baselines()
    )
