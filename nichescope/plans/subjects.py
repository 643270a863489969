"""Trend analyses and market benchmarks for the subject channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis import standing, trends
from nichescope.operators import marts
from nichescope.operators.cleaning import COMPETITOR, SELF_CONTENT, SELF_DAILY
from nichescope.operators.eligibility import filter_by_keywords
from nichescope.plans.inputs import Inputs


def relative_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subject and competitor performance, adjusted for channel size."""
    return standing.relative_performance(Inputs(spark, data_dir).comparison())


def small_sample_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag comparison rows whose cohort has fewer than ten videos."""
    return standing.small_sample_flags(Inputs(spark, data_dir).comparison())


def genre_filtered_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison mart with both subject and competitor videos filtered to the subjects' genre."""
    data = Inputs(spark, data_dir)
    market_df = marts.market_summary(
        filter_by_keywords(data.eligible(), data.rules.genre)
    )
    content_df = filter_by_keywords(data.clean(SELF_CONTENT), data.rules.genre)
    return marts.strategy_comparison(market_df, content_df, data.baselines())


def scale_matched_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market metrics for competitors matched to each subject's size instead of a fixed threshold."""
    data = Inputs(spark, data_dir)
    return standing.scale_matched_comparison(data.eligible(), data.baselines())


def self_video_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject video's percentile rank by views among similar-scale competitor videos."""
    data = Inputs(spark, data_dir)
    return standing.self_video_percentile(data.clean(SELF_CONTENT), data.eligible())


def self_videos_in_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subject videos that also appear in the competitor feed."""
    data = Inputs(spark, data_dir)
    return standing.self_competitor_overlap(
        data.clean(SELF_CONTENT), data.raw(COMPETITOR), data.rules
    )


def weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each subject's week-over-week change, four-week moving average and cumulative subscriber gain."""
    return trends.weekly_trend(Inputs(spark, data_dir).clean(SELF_DAILY))


def upload_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in a subject's daily views around each of its uploads."""
    data = Inputs(spark, data_dir)
    return trends.upload_lift(data.clean(SELF_DAILY), data.clean(SELF_CONTENT))
