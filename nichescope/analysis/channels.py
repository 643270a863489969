"""Competitor channel profiles and size distributions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nichescope.config import MAINSTREAM, OWN_STRATEGY
from nichescope.operators.frames import (
    SEGMENT_OR_TOTAL,
    aggregate,
    union_by_name,
    with_total_group,
)
from nichescope.operators.ranks import median, cumulative_histogram, running_totals
from nichescope.session import checkpointed


def channel_size_profile(competitors: DataFrame) -> DataFrame:
    """Compute the exact median and maximum subscriber count across videos, per segment and overall."""
    size_expr = "channel_subscriber_count AS subscribers"
    sizes = checkpointed(
        aggregate(
            with_total_group(competitors),
            [*SEGMENT_OR_TOTAL, size_expr],
            n="count(video_id)",
        )
    )
    ranked = running_totals(
        sizes.filter("subscribers IS NOT NULL"), SEGMENT_OR_TOTAL, "subscribers", ["n"]
    )
    return aggregate(
        union_by_name([ranked, sizes.filter("subscribers IS NULL")]),
        SEGMENT_OR_TOTAL,
        video_count="sum(n)",
        known_count="coalesce(max(n_in_group), 0)",
        median_subscribers=f"CAST({median('subscribers')} AS DOUBLE)",
        max_subscribers="max(subscribers)",
    )


def channel_size_quantiles(
    competitors: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate subscriber quantiles per segment and overall, using a mergeable sketch with rank error 1/`accuracy`."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles = aggregate(
        with_total_group(competitors).filter("channel_subscriber_count IS NOT NULL"),
        SEGMENT_OR_TOTAL,
        value_count="count(*)",
        quantiles=f"percentile_approx(channel_subscriber_count, array({fractions}), {accuracy})",
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), quantiles)"
    )
    return quantiles.selectExpr(
        "*", f"explode({percentile_map}) AS (percent_point, subscribers)"
    ).selectExpr(*SEGMENT_OR_TOTAL, "percent_point", "value_count", "subscribers")


def channel_profile(eligible: DataFrame) -> DataFrame:
    """Return one row per competitor channel: latest title and size, video and view stats, and dominant strategy."""
    # The minimum of this struct is the latest snapshot, with ties broken by the lowest video id and segment.
    snapshot = """struct(collected_at IS NULL, TIMESTAMP_NTZ'1970-01-01' - collected_at, video_id, strategy_segment,
                         channel_title, channel_subscriber_count)"""
    videos = checkpointed(
        aggregate(
            eligible.filter("channel_id IS NOT NULL"),
            ["channel_id", "video_id"],
            latest=f"min({snapshot})",
            own=f"count_if(strategy_segment = '{OWN_STRATEGY}')",
            mainstream=f"count_if(strategy_segment = '{MAINSTREAM}')",
            views="max(view_count)",
        )
    )
    channels = aggregate(
        videos,
        ["channel_id"],
        latest="min(latest)",
        own="sum(own)",
        mainstream="sum(mainstream)",
        video_count="count(*)",
        total_views="sum(views)",
    )
    medians = aggregate(
        cumulative_histogram(videos, ["channel_id"], "views"),
        ["channel_id"],
        middle=median("views"),
    )
    return channels.join(medians, "channel_id", "left").selectExpr(
        "channel_id",
        "latest.channel_title",
        "latest.channel_subscriber_count AS subscribers",
        "own AS own_strategy_videos",
        "mainstream AS mainstream_videos",
        f"""CASE WHEN own > mainstream THEN '{OWN_STRATEGY}' WHEN own < mainstream THEN '{MAINSTREAM}'
                 ELSE 'mixed' END AS leaning""",
        "video_count",
        "total_views",
        "CAST(middle AS DOUBLE) AS median_views",
    )
