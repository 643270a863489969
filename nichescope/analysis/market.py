"""Market structure: competition per strategy, format mix, and top-performing videos."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.config import (
    MAINSTREAM,
    MARKET_GROUP,
    OWN_STRATEGY,
    VIDEO_TYPES,
    Bounds,
    KeywordRules,
)
from nichescope.functions.decimals import rounded_mean, rounded_ratio
from nichescope.operators.dedup import top_per_key
from nichescope.operators.eligibility import (
    flag_genre,
    flag_titles,
    filter_by_keywords,
    is_similar_scale,
    title_matches,
)
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import publish_period_join
from nichescope.operators.marts import GENRE_METRICS, competitor_segment, market_summary


def genre_mart(eligible: DataFrame, rules: KeywordRules) -> DataFrame:
    """Build the market mart from only the videos in the subjects' genre."""
    return competitor_segment(filter_by_keywords(eligible, rules.genre))


def genre_subset_metrics(eligible: DataFrame, rules: KeywordRules) -> DataFrame:
    """Compare the count and mean views of same-genre videos with those of the whole group."""
    market = market_summary(flag_genre(eligible, rules), **GENRE_METRICS)
    return market.select(
        *MARKET_GROUP,
        "video_count",
        "avg_view_count",
        "genre_video_count",
        "genre_avg_view_count",
    )


def segment_type_crosstab(eligible: DataFrame) -> DataFrame:
    """Count each segment's regular videos and shorts, with one column per video type."""
    type_counts = {
        f"{name}_count": f"count_if(video_type = '{name}')" for name in VIDEO_TYPES
    }
    return aggregate(
        eligible, ["strategy_segment"], **type_counts, total_count="count(*)"
    )


def format_mix_profile(competitors: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Profile each segment's formats with no duration cap. Live streams inflate mean duration; shorts inflate views."""
    is_short = f"duration_seconds <= {bounds.shorts_seconds}"
    is_long = f"duration_seconds > {bounds.max_seconds}"
    is_regular = f"NOT ({is_short} OR {is_long})"
    return aggregate(
        competitors,
        ["strategy_segment"],
        shorts_count=f"count_if({is_short})",
        regular_count=f"count_if({is_regular})",
        long_count=f"count_if({is_long})",
        unknown_count="count_if(duration_seconds IS NULL)",
        avg_duration_seconds=rounded_mean("duration_seconds"),
        shorts_avg_views=rounded_mean("view_count", where=is_short),
        regular_avg_views=rounded_mean("view_count", where=is_regular),
    ).selectExpr(
        "*",
        f"{rounded_ratio('shorts_avg_views', 'regular_avg_views')} AS shorts_to_regular",
    )


def segment_overlap(competitors: DataFrame) -> DataFrame:
    """Return videos found in multiple segments, flagging those in both strategies. Duplicate rows have no effect."""
    videos = aggregate(
        competitors, ["video_id"], segments="sort_array(collect_set(strategy_segment))"
    )
    return videos.filter("size(segments) > 1").selectExpr(
        "*",
        "CAST(size(segments) AS BIGINT) AS segment_count",
        f"array_contains(segments, '{OWN_STRATEGY}') AND array_contains(segments, '{MAINSTREAM}') "
        "AS in_both_strategies",
    )


def period_counts(competitors: DataFrame, periods: DataFrame) -> DataFrame:
    """Count rows, videos and channels per publish period, including empty periods."""
    measures = {
        "row_count": "count(*)",
        "video_count": "count(DISTINCT video_id)",
        "channel_count": "count(DISTINCT channel_id)",
    }
    counts = aggregate(
        publish_period_join(competitors, periods), ["period_name"], **measures
    )
    zero_filled = (f"coalesce({name}, 0) AS {name}" for name in measures)
    return periods.join(counts, "period_name", "left").selectExpr(
        "period_name", *zero_filled
    )


def niche_share_by_month(eligible: DataFrame) -> DataFrame:
    """Count each strategy's videos, active channels and new channels per publish month.

    Videos are pre-aggregated by channel and month, so the windows only process monthly aggregates.
    """
    channel_months = aggregate(
        eligible.filter("published_at IS NOT NULL"),
        [
            "strategy_segment",
            "channel_id",
            "trunc(published_at, 'month') AS month_start",
        ],
        videos="count(*)",
    ).selectExpr(
        "*",
        "min(month_start) OVER (PARTITION BY strategy_segment, channel_id) AS debut",
    )
    return aggregate(
        channel_months,
        ["strategy_segment", "month_start"],
        video_count="sum(videos)",
        channel_count="count(channel_id)",
        new_channels="count_if(channel_id IS NOT NULL AND month_start = debut)",
    ).selectExpr(
        "strategy_segment",
        "month_start",
        "video_count",
        "video_count / sum(video_count) OVER (PARTITION BY month_start) AS video_share",
        "channel_count",
        "new_channels",
        "sum(new_channels) OVER (PARTITION BY strategy_segment ORDER BY month_start) AS channels_to_date",
    )


def footage_strategy_crosstab(
    eligible: DataFrame,
    thumbnails: DataFrame,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
) -> DataFrame:
    """Compare strategies across videos with and without camera footage. Manual labels override title matches."""
    labels = thumbnails.filter("shows_footage IS NOT NULL").selectExpr(
        "video_id", "shows_footage"
    )
    videos = flag_titles(eligible, names_footage=title_matches(rules.footage)).join(
        labels, "video_id", "left"
    )
    footage = """CASE WHEN coalesce(shows_footage, names_footage) THEN 'yes'
                      WHEN shows_footage IS NULL THEN 'unknown' ELSE 'no' END AS footage"""
    return aggregate(
        videos,
        [*MARKET_GROUP, footage],
        video_count="count(*)",
        avg_view_count=rounded_mean("view_count"),
        similar_scale_video_count=f"count_if({is_similar_scale(bounds)})",
        similar_scale_avg_view_count=rounded_mean(
            "view_count", where=is_similar_scale(bounds)
        ),
    )


def top_similar_scale_videos(
    eligible: DataFrame, periods: DataFrame, top_n: int = 20, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return the most viewed videos of small channels, per publish period, segment and video type."""
    cohort = publish_period_join(
        eligible.filter(f"{is_similar_scale(bounds)} AND view_count IS NOT NULL"),
        periods,
    )
    group_cols = ["period_name", *MARKET_GROUP]
    return top_per_key(
        cohort, group_cols, "view_count DESC, video_id", top_n
    ).selectExpr(
        *group_cols,
        "place",
        "video_id",
        "title",
        "channel_id",
        "channel_subscriber_count",
        "view_count",
    )
