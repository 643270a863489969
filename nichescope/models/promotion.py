"""Exclude estimated promoted and recommended views from the comparison.

The inputs have no traffic source data, so both are estimated from engagement and reach, using the same rules for
subjects and competitors:

- Paid views are assumed to generate no likes. If a video's like rate is a low outlier, its unpromoted views are
  estimated from its likes at the median like rate, and the remainder count as promoted.
- Recommendations reach viewers well beyond a channel's audience. Unpromoted views above the upper outlier
  threshold for the channel's size count as recommended.

Thresholds are computed per video type from competitor videos, using Tukey's fences on a log scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nichescope.config import Bounds
from nichescope.functions.decimals import rounded_mean
from nichescope.operators import marts
from nichescope.operators.eligibility import filter_and_classify_videos
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed

# Minimum expected like count for a low like rate to be treated as evidence of promotion.
_MIN_EXPECTED_LIKES = 20

_VIDEO_COLUMNS = ("video_type", "view_count", "like_count", "channel_subscriber_count")
_HAS_SUBSCRIBERS_AND_VIEWS = "channel_subscriber_count > 0 AND view_count >= 0"
_LOG_SUBSCRIBERS = "log1p(channel_subscriber_count)"
_MEANS = {
    "avg_view_count": "view_count",
    "avg_promoted_views": "view_count - unpromoted_views",
    "avg_recommended_views": "unpromoted_views - organic_views",
    "avg_organic_views": "organic_views",
}


def _quartiles(expr: str) -> str:
    """Build a quartile aggregate. Rounding log values limits `percentile` state to a few thousand distinct values."""
    return f"percentile(round({expr}, 2), array(0.25, 0.5, 0.75))"


def market_benchmarks(videos: DataFrame) -> DataFrame:
    """Return the median like rate, its lower fence and the upper fence line for log views, per video type."""
    type_stats = aggregate(
        videos,
        ["video_type"],
        # A like count of zero usually means that likes are hidden.
        rates=_quartiles(
            "CASE WHEN like_count > 0 AND view_count > 0 THEN ln(like_count / view_count) END"
        ),
        slope=f"round(coalesce(regr_slope(log1p(view_count), {_LOG_SUBSCRIBERS}) FILTER (WHERE {_HAS_SUBSCRIBERS_AND_VIEWS}), 0), 6)",
    )
    residual = f"CASE WHEN {_HAS_SUBSCRIBERS_AND_VIEWS} THEN log1p(view_count) - slope * {_LOG_SUBSCRIBERS} END"
    stats = aggregate(
        videos.join(broadcast(type_stats), "video_type"),
        type_stats.columns,
        reach=_quartiles(residual),
    )
    return stats.selectExpr(
        "video_type",
        "exp(rates[1]) AS usual_like_rate",
        "exp(rates[0] - 1.5 * (rates[2] - rates[0])) AS lowest_like_rate",
        "reach[2] + 1.5 * (reach[2] - reach[0]) AS highest_intercept",
        "slope",
    )


def decompose_views(videos: DataFrame, benchmarks: DataFrame) -> DataFrame:
    """Add `unpromoted_views` and its organic portion, `organic_views`. Broadcasts the benchmarks (at most two rows)."""
    is_promoted = f"""like_count > 0 AND like_count < view_count * lowest_like_rate
                   AND view_count * usual_like_rate >= {_MIN_EXPECTED_LIKES}"""
    organic_cap = f"CASE WHEN {_HAS_SUBSCRIBERS_AND_VIEWS} THEN ceil(exp(highest_intercept + slope * {_LOG_SUBSCRIBERS})) END"
    return (
        videos.join(broadcast(benchmarks), "video_type", "left")
        .selectExpr(
            "*",
            f"if({is_promoted}, ceil(like_count / usual_like_rate), view_count) AS unpromoted_views",
        )
        .selectExpr(
            *videos.columns,
            "unpromoted_views",
            f"least(unpromoted_views, {organic_cap}) AS organic_views",
        )
    )


def organic_comparison(
    eligible: DataFrame,
    content: DataFrame,
    baselines: DataFrame,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Build comparison mart rows with mean views by traffic source and organic views normalized for channel size."""
    competitors = checkpointed(eligible.selectExpr("strategy_segment", *_VIDEO_COLUMNS))
    benchmarks = checkpointed(market_benchmarks(competitors))
    subject_videos = lookup_join(
        filter_and_classify_videos(content, bounds), baselines, ["subject_id"], "inner"
    )
    subject_videos = subject_videos.withColumnRenamed(
        "subscribers", "channel_subscriber_count"
    ).selectExpr("subject_id", *_VIDEO_COLUMNS)
    metrics = {"video_count": "count(*)"} | {
        name: rounded_mean(expr) for name, expr in _MEANS.items()
    }

    market = aggregate(
        decompose_views(competitors, benchmarks),
        ["strategy_segment AS segment", "video_type"],
        avg_channel_subscriber_count=rounded_mean("channel_subscriber_count"),
        **metrics,
    )
    summaries = [
        marts.market_at_subject_size(market, baselines, views="avg_organic_views"),
        aggregate(
            decompose_views(subject_videos, benchmarks),
            ["subject_id", "'self' AS segment", "video_type"],
            **metrics,
        ),
    ]
    return union_by_name(summaries).selectExpr(
        *marts.COMPARISON_KEY, *metrics, "normalized_avg_organic_views"
    )
