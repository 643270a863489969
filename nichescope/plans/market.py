"""Analyses of the competitor market, its channels and its eligibility rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis import channels, keywords, market, snapshots
from nichescope.operators.cleaning import COMPETITOR
from nichescope.plans.inputs import Inputs
from nichescope.session import new_scratch_path
from nichescope.sources.tables import StoredTable


def genre_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the market mart for videos in the subjects' genre."""
    data = Inputs(spark, data_dir)
    return market.genre_mart(data.eligible(), data.rules)


def genre_subset_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metrics for same-genre videos alongside each segment's totals."""
    data = Inputs(spark, data_dir)
    return market.genre_subset_metrics(data.eligible(), data.rules)


def segment_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos by segment and video type to show whether the niche has less competition."""
    return market.segment_type_crosstab(Inputs(spark, data_dir).eligible())


def format_mix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the live streams and shorts that would skew a segment's overall averages."""
    return market.format_mix_profile(Inputs(spark, data_dir).clean(COMPETITOR))


def segment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find videos that belong to multiple segments."""
    return market.segment_overlap(Inputs(spark, data_dir).sightings())


def period_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the collected videos and channels per publish period."""
    data = Inputs(spark, data_dir)
    return market.period_counts(data.clean(COMPETITOR), data.table("publish_periods"))


def niche_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos, channels and new entrants per strategy and month to track niche saturation."""
    return market.niche_share_by_month(Inputs(spark, data_dir).eligible())


def footage_strategy_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate videos by strategy and presence of camera footage."""
    data = Inputs(spark, data_dir)
    return market.footage_strategy_crosstab(
        data.eligible(), data.table("thumbnails"), data.rules
    )


def top_similar_scale_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 videos from small channels per publish period, segment and video type."""
    data = Inputs(spark, data_dir)
    return market.top_similar_scale_videos(
        data.eligible(), data.table("publish_periods")
    )


def keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often titles contain a footage keyword."""
    data = Inputs(spark, data_dir)
    return keywords.keyword_coverage(data.raw(COMPETITOR), data.rules)


def eligibility_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the drop-off at each filter stage from the raw feed to the cohort."""
    data = Inputs(spark, data_dir)
    return keywords.eligibility_funnel(data.raw(COMPETITOR), data.rules)


def keyword_pair_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video counts and mean views for each pair of attribute and skill keywords."""
    data = Inputs(spark, data_dir)
    return keywords.keyword_pair_performance(data.eligible(), data.rules)


def exclusion_word_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the otherwise eligible videos removed by each exclusion keyword."""
    data = Inputs(spark, data_dir)
    return keywords.exclusion_word_impact(data.raw(COMPETITOR), data.rules)


def segment_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often a video's title does not match the segment it was collected under."""
    data = Inputs(spark, data_dir)
    return keywords.segment_label_audit(data.raw(COMPETITOR), data.rules)


def approx_keyword_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keywords to expand the sample, using frequent terms in titles that the rules do not match."""
    data = Inputs(spark, data_dir)
    return keywords.keyword_candidates(data.clean(COMPETITOR), data.rules)


def channel_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and maximum competitor subscriber counts."""
    return channels.channel_size_profile(Inputs(spark, data_dir).clean(COMPETITOR))


def approx_channel_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of competitor channel size to help choose a similar-scale threshold."""
    return channels.channel_size_quantiles(Inputs(spark, data_dir).clean(COMPETITOR))


def channel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile of each competitor channel."""
    return channels.channel_profile(Inputs(spark, data_dir).eligible())


def channel_subscriber_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each competitor's subscriber count history as validity date ranges (SCD Type 2)."""
    table = StoredTable(
        spark,
        f"{target or new_scratch_path(spark)}/subscriber_history",
        ["channel_id", "valid_from"],
    )
    return table.replace(
        snapshots.channel_subscriber_history(Inputs(spark, data_dir).sightings())
    )


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each competitor video's view growth rate to show how stale its first snapshot becomes."""
    return snapshots.video_view_growth(Inputs(spark, data_dir).sightings())


def approx_collection_saturation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate whether continued collection still finds new videos and channels."""
    return snapshots.collection_saturation(Inputs(spark, data_dir).sightings())
