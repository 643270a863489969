"""Individual pipeline steps, run in isolation to debug why a row was kept, dropped or enriched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.config import MARKET_GROUP, Bounds
from nichescope.operators import dedup, eligibility, marts, tasks
from nichescope.operators import responses as api
from nichescope.operators.cleaning import COMPETITOR, SELF_CONTENT, SELF_DAILY
from nichescope.plans.inputs import Inputs


def dated_daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw daily rows whose date matches the expected format, excluding totals and notes."""
    return Inputs(spark, data_dir).raw(SELF_DAILY).filter(SELF_DAILY.is_data_row)


def content_without_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw per-video rows that identify a video, excluding totals."""
    return Inputs(spark, data_dir).raw(SELF_CONTENT).filter(SELF_CONTENT.is_data_row)


def identified_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feed rows that have a video ID and a title."""
    return Inputs(spark, data_dir).raw(COMPETITOR).filter(COMPETITOR.is_data_row)


def first_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping the first row per video across all segments."""
    return dedup.first_sightings(Inputs(spark, data_dir).raw(COMPETITOR))


def first_sightings_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw feed, keeping the first row per video and segment."""
    return dedup.first_per_key(
        Inputs(spark, data_dir).raw(COMPETITOR), COMPETITOR.raw_key, "row_no"
    )


def videos_naming_the_niche(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean videos in any segment whose title contains both a niche attribute and a skill keyword."""
    data = Inputs(spark, data_dir)
    return eligibility.filter_by_keywords(
        data.clean(COMPETITOR), data.rules.own_attribute, data.rules.skill
    )


def videos_not_blocked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean videos whose title contains no exclusion keyword."""
    data = Inputs(spark, data_dir)
    return eligibility.exclude_by_keywords(data.clean(COMPETITOR), data.rules.exclude)


def videos_on_segment_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean videos whose title matches the rule for the segment they were collected under."""
    data = Inputs(spark, data_dir)
    return eligibility.filter_titles(
        data.clean(COMPETITOR), eligibility.meets_segment_rule(data.rules)
    )


def videos_within_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean competitor videos of ten minutes or less."""
    return (
        Inputs(spark, data_dir)
        .clean(COMPETITOR)
        .filter(eligibility.within_duration(Bounds()))
    )


def own_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subjects' videos of ten minutes or less, labelled as shorts or regular."""
    return eligibility.filter_and_classify_videos(
        Inputs(spark, data_dir).clean(SELF_CONTENT)
    )


def self_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean video performance per subject, including subjects with no known subscriber count."""
    return marts.self_segment(Inputs(spark, data_dir).clean(SELF_CONTENT))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market mart with similar-scale cohort metrics for each group."""
    return marts.market_summary(Inputs(spark, data_dir).eligible())


def similar_scale_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean views and video count for small channels in each market group."""
    cohorts_df = market_summary(spark, data_dir).filter(
        "similar_scale_video_count IS NOT NULL"
    )
    return cohorts_df.selectExpr(*MARKET_GROUP, *marts.COHORT_METRICS)


def market_at_subject_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market summary per subject, with its subscriber count and views scaled to that count."""
    return marts.market_at_subject_size(
        market_summary(spark, data_dir), Inputs(spark, data_dir).baselines()
    )


def plan_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each plan's keyword lists into the terms used for searching and matching."""
    return tasks.plan_keywords(Inputs(spark, data_dir).table("collection_plans"))


def on_topic_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search hits from valid attempts whose title contains the plan's topic."""
    return Inputs(spark, data_dir).topic_hits()


def hits_with_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every search hit with the video statistics and duration fetched in the same attempt."""
    data = Inputs(spark, data_dir)
    hits_df = api.search_hits(data.responses_of("search"))
    videos_df = api.video_stats(data.responses_of("video"))
    return api.enrich_video_stats(hits_df, videos_df).selectExpr(
        *api.HIT_KEY, *videos_df.drop(*api.ATTEMPT_KEY).columns
    )


def hits_with_channel_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every search hit with the subscriber count fetched in the same attempt."""
    data = Inputs(spark, data_dir)
    hits_df = api.search_hits(data.responses_of("search"))
    channels_df = api.channel_stats(data.responses_of("channel"))
    return api.enrich_channel_size(hits_df, channels_df).selectExpr(
        *api.HIT_KEY, "channel_id", "channel_subscriber_count"
    )
