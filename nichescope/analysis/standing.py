"""Benchmarks of each subject against its competitors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.config import (
    MARKET_GROUP,
    STRATEGIES,
    VIDEO_TYPES,
    Bounds,
    KeywordRules,
)
from nichescope.functions.decimals import rounded_ratio
from nichescope.functions.sql import text_array
from nichescope.operators.eligibility import (
    flagged_competitors,
    is_eligible,
    is_similar_scale,
    filter_and_classify_videos,
)
from nichescope.operators.marts import COMPARISON_KEY
from nichescope.operators.ranks import lookup_running_totals

_EXPLODE_STRATEGIES = f"explode({text_array(STRATEGIES)}) AS strategy_segment"


def relative_performance(comparison: DataFrame) -> DataFrame:
    """Return the ratio of each competitor segment's average views to the subject's, and which side leads.

    Regular videos use views normalized to the subject's subscriber count. Shorts use the similar-scale cohort.
    """
    self_metrics = "max(if(segment = 'self', struct(avg_view_count), NULL)) OVER (PARTITION BY subject_id, video_type)"
    pairs = comparison.selectExpr("*", f"{self_metrics} AS own").filter(
        "segment <> 'self' AND own IS NOT NULL"
    )
    return pairs.selectExpr(
        *COMPARISON_KEY,
        "own.avg_view_count AS self_views",
        "if(video_type = 'regular', normalized_avg_view_count, similar_scale_avg_view_count) AS competitor_views",
    ).selectExpr(
        "*",
        f"{rounded_ratio('competitor_views', 'self_views')} AS ratio",
        """CASE WHEN competitor_views > self_views THEN 'competitor' WHEN competitor_views < self_views THEN 'self'
                WHEN competitor_views = self_views THEN 'tie' END AS leader""",
    )


def small_sample_flags(comparison: DataFrame, min_rows: int = 10) -> DataFrame:
    """Flag comparison rows whose cohort has fewer than `min_rows` videos, where one outlier could dominate the mean."""
    cohort_size = "coalesce(similar_scale_video_count, 0)"
    return comparison.selectExpr(
        *COMPARISON_KEY,
        f"{cohort_size} AS cohort_size",
        "similar_scale_avg_view_count",
        f"{cohort_size} < {min_rows} AS small_sample",
    )


def scale_matched_comparison(eligible: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute per-subject cohort metrics over videos from channels with up to twice the subject's subscribers."""
    videos = eligible.selectExpr(
        *MARKET_GROUP,
        "greatest(channel_subscriber_count, 0) AS max_subscribers",
        "1 AS listed",
        "if(channel_subscriber_count >= 0, 1, 0) AS sized",
        "if(channel_subscriber_count >= 0 AND view_count IS NOT NULL, 1, 0) AS known",
        "if(channel_subscriber_count >= 0, CAST(view_count AS DECIMAL(20, 0)), NULL) AS views",
    )
    subjects = baselines.selectExpr(
        "subject_id", "2 * subscribers AS max_subscribers", _EXPLODE_STRATEGIES
    )
    probes = subjects.selectExpr(
        "*", f"explode({text_array(VIDEO_TYPES)}) AS video_type"
    )
    cohorts = lookup_running_totals(
        probes,
        videos,
        MARKET_GROUP,
        "max_subscribers",
        ["listed", "sized", "known", "views"],
    )
    return cohorts.filter("listed_in_group > 0").selectExpr(
        "subject_id",
        *MARKET_GROUP,
        "max_subscribers",
        "sized_so_far AS cohort_video_count",
        f"{rounded_ratio('views_so_far', 'known_so_far')} AS cohort_avg_view_count",
    )


def self_video_percentile(
    content: DataFrame, eligible: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return each subject video's view percentile among each strategy's similar-scale videos. Ties count as half."""
    peers = eligible.filter(
        f"{is_similar_scale(bounds)} AND view_count IS NOT NULL"
    ).selectExpr("*", "1 AS n")
    self_videos = filter_and_classify_videos(
        content.filter("view_count IS NOT NULL"), bounds
    )
    probes = self_videos.selectExpr(
        "subject_id", "video_id", _EXPLODE_STRATEGIES, "video_type", "view_count"
    )
    return lookup_running_totals(
        probes, peers, MARKET_GROUP, "view_count", ["n"]
    ).selectExpr(
        *probes.columns,
        "n_in_group AS peer_count",
        "try_divide(n_so_far - n / 2, n_in_group) AS percentile",
    )


def self_competitor_overlap(
    content: DataFrame,
    competitor_raw: DataFrame,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Return subject videos that also appear in the competitor feed, flagging those included in the marts."""
    self_videos = content.filter("video_id <> ''").selectExpr(
        "subject_id", "video_id", "view_count AS self_views"
    )
    competitors = flagged_competitors(
        competitor_raw, in_marts=is_eligible(rules, bounds)
    )
    return self_videos.join(competitors, "video_id").selectExpr(
        "subject_id",
        "video_id",
        "strategy_segment",
        "channel_id",
        "self_views",
        "view_count AS market_views",
        "view_count - self_views AS view_gap",
        "in_marts",
    )
