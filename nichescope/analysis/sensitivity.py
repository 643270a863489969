"""Sensitivity of market metrics to methodology choices, dominant channels and viral outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nichescope.config import MARKET_GROUP, Bounds, KeywordRules
from nichescope.functions.decimals import exact_sum, rounded_mean, rounded_ratio
from nichescope.operators.cleaning import COMPETITOR, filter_valid_rows
from nichescope.operators.eligibility import (
    IN_STRATEGY_SEGMENT,
    eligible_from_raw,
    flag_titles,
    flagged_competitors,
    is_eligible,
    is_similar_scale,
    video_type,
)
from nichescope.operators.frames import aggregate
from nichescope.operators.marts import MARKET_MEASURES, SEGMENT_METRICS
from nichescope.operators.ranks import median, cumulative_histogram, running_totals
from nichescope.session import checkpointed


def pattern_rule_impact(
    competitor_raw: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Build the market mart with wildcard matching, and count the videos added and removed versus literal matching."""
    rule_variants = {
        "as_pattern": replace(rules, wildcards=True),
        "as_text": replace(rules, wildcards=False),
    }
    flags = {
        name: is_eligible(variant, bounds) for name, variant in rule_variants.items()
    }
    videos = flagged_competitors(
        competitor_raw.filter(IN_STRATEGY_SEGMENT), **flags
    ).filter("as_pattern OR as_text")
    return aggregate(
        videos.selectExpr("*", video_type(bounds)),
        MARKET_GROUP,
        **{
            f"avg_{name}": rounded_mean(name, where="as_pattern")
            for name in MARKET_MEASURES
        },
        video_count="count_if(as_pattern)",
        entered_count="count_if(NOT as_text)",
        left_count="count_if(NOT as_pattern)",
    ).select(*MARKET_GROUP, *SEGMENT_METRICS, "entered_count", "left_count")


def dedup_policy_impact(
    competitor_raw: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Compare market metrics under three deduplication policies in a single pass over the feed."""
    snapshots = flag_titles(
        filter_valid_rows(competitor_raw, COMPETITOR),
        eligible=is_eligible(rules, bounds),
    )
    video_struct = (
        "struct(eligible, duration_seconds, view_count, channel_subscriber_count)"
    )
    deduped = aggregate(
        snapshots,
        COMPETITOR.key,
        arrived="min(row_no)",
        earliest=f"min_by({video_struct}, row_no)",
        latest=f"max_by({video_struct}, struct(collected_at, row_no))",
    ).selectExpr(
        "*", "arrived = min(arrived) OVER (PARTITION BY video_id) AS found_first"
    )
    policies = """map('first_per_segment', earliest, 'first_per_video', if(found_first, earliest, NULL),
                      'latest_per_segment', latest)"""
    videos = deduped.selectExpr(
        "strategy_segment", f"explode({policies}) AS (policy, video)"
    )
    return aggregate(
        videos.filter("video.eligible").selectExpr("*", "video.*"),
        ["policy", "strategy_segment", video_type(bounds)],
        video_count="count(*)",
        avg_view_count=rounded_mean("view_count"),
        avg_channel_subscriber_count=rounded_mean("channel_subscriber_count"),
    )


def threshold_sensitivity(
    competitor_raw: DataFrame,
    rules: KeywordRules,
    duration_caps: Sequence[int] = (300, 600, 1200),
    size_caps: Sequence[int] = (100, 200, 400, 800, 1600, 10000),
) -> DataFrame:
    """Compute similar-scale cohort metrics for every combination of duration cap and channel size cap.

    Each video is aggregated once, in the bucket of the lowest caps it meets; only buckets are exploded to higher caps.
    """

    def bucketize(column: str, caps: Sequence[int]) -> str:
        return f"CASE {' '.join(f'WHEN {column} <= {cap} THEN {cap}' for cap in sorted(caps))} END"

    def explode_caps_from(min_cap: str, caps: Sequence[int]) -> str:
        return f"explode(filter(array({', '.join(map(str, sorted(set(caps))))}), looser -> looser >= {min_cap}))"

    buckets = aggregate(
        eligible_from_raw(
            competitor_raw, rules, Bounds(max_seconds=max(duration_caps))
        ),
        [
            *MARKET_GROUP,
            f"{bucketize('duration_seconds', duration_caps)} AS duration_cap",
            f"{bucketize('channel_subscriber_count', size_caps)} AS size_cap",
        ],
        videos="count(*)",
        views=exact_sum("view_count"),
        known="count(view_count)",
    )
    by_duration = buckets.selectExpr(
        "*", f"{explode_caps_from('duration_cap', duration_caps)} AS max_seconds"
    )
    return aggregate(
        by_duration.selectExpr(
            "*", f"{explode_caps_from('size_cap', size_caps)} AS max_subscribers"
        ),
        ["max_seconds", "max_subscribers", *MARKET_GROUP],
        video_count="sum(videos)",
        avg_view_count=rounded_ratio("sum(views)", "sum(known)"),
    )


def hidden_subscriber_impact(
    eligible: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Compare each cohort with and without videos from zero-subscriber channels.

    A channel with a hidden count, or whose lookup returned nothing, is recorded as 0 and so is classified as small.
    """
    return aggregate(
        eligible.filter(is_similar_scale(bounds)),
        MARKET_GROUP,
        video_count="count(*)",
        zero_count="count_if(channel_subscriber_count = 0)",
        avg_view_count=rounded_mean("view_count"),
        avg_views_without_zeros=rounded_mean(
            "view_count", where="channel_subscriber_count <> 0"
        ),
    )


def channel_weighted_segment(eligible: DataFrame) -> DataFrame:
    """Compute each group's means with channels weighted equally, and the concentration of views across channels."""
    channels = aggregate(
        eligible.filter("channel_id IS NOT NULL AND view_count >= 0"),
        [*MARKET_GROUP, "channel_id"],
        views="sum(CAST(view_count AS DOUBLE))",
        mean_views="avg(view_count)",
        mean_subscribers="avg(channel_subscriber_count)",
    )
    return aggregate(
        channels,
        MARKET_GROUP,
        channel_count="count(*)",
        avg_views_per_channel="avg(mean_views)",
        avg_subscribers_per_channel="avg(mean_subscribers)",
        top_channel_share="try_divide(max(views), sum(views))",
        concentration="try_divide(sum(views * views), sum(views) * sum(views))",
    )


def viral_outlier_impact(eligible: DataFrame, bounds: Bounds = Bounds()) -> DataFrame:
    """Compute mean, median and trimmed mean views (top 1% of videos removed), and the top video's share of views."""
    cohorts = f"explode(if({is_similar_scale(bounds)}, array('all', 'similar_scale'), array('all'))) AS cohort"
    group_cols = [*MARKET_GROUP, "cohort"]
    ranked = cumulative_histogram(
        eligible.filter("view_count >= 0").selectExpr("*", cohorts),
        group_cols,
        "view_count",
    )
    retained_count = "n_in_group - (n_in_group + 99) DIV 100"
    histogram = ranked.selectExpr(
        "*",
        "CAST(view_count AS DOUBLE) AS views",
        f"greatest(0, least(n, {retained_count} - (n_so_far - n))) AS kept",
    )
    return aggregate(
        histogram,
        group_cols,
        video_count="sum(n)",
        mean_views="sum(n * views) / sum(n)",
        median_views=f"CAST({median('view_count')} AS DOUBLE)",
        trimmed_mean_views="try_divide(sum(kept * views), sum(kept))",
        top_video_share="try_divide(max(views), sum(n * views))",
    )


def robust_mean_views(eligible: DataFrame) -> DataFrame:
    """Compute each group's Huber location estimate, clipping residuals at twice the median absolute deviation.

    The score (sum of clipped residuals) decreases piecewise linearly in the estimate, with breakpoints only at
    a view count plus or minus the clip width. Running totals give the score at every breakpoint, so the root is found
    exactly and without iterating. The broadcast summaries have at most four rows.
    """
    keys = list(MARKET_GROUP)
    histogram = checkpointed(
        aggregate(
            eligible.filter("view_count IS NOT NULL"),
            [*keys, "view_count"],
            n="count(*)",
        )
    )
    medians = aggregate(
        running_totals(histogram, keys, "view_count", ["n"]),
        keys,
        centre=median("view_count"),
    )

    deviations = histogram.join(broadcast(medians), keys).selectExpr(
        "*", "abs(view_count - centre) AS distance"
    )
    group_stats = aggregate(
        cumulative_histogram(deviations, [*keys, "centre"], "distance", weight="n"),
        [*keys, "centre"],
        video_count="sum(n)",
        width=f"CAST(2 * {median('distance')} AS DECIMAL(21, 1))",
    )

    clip_bounds = "array(struct(view_count - width AS bend, n AS step), struct(view_count + width AS bend, -n AS step))"
    breakpoints = aggregate(
        histogram.join(broadcast(group_stats), keys).selectExpr(
            *group_stats.columns, f"inline({clip_bounds})"
        ),
        [*group_stats.columns, "bend"],
        slope="sum(step)",
        moment="sum(step * bend)",
    )
    scores = running_totals(
        breakpoints, group_stats.columns, "bend", ["slope", "moment"]
    ).selectExpr(
        "*", "video_count * width + moment_so_far - bend * slope_so_far AS pull"
    )
    root = "CAST(bend AS DOUBLE) + try_divide(CAST(pull AS DOUBLE), slope_so_far)"
    return aggregate(
        scores, group_stats.columns, root=f"max_by({root}, if(pull > 0, bend, NULL))"
    ).selectExpr(
        *keys,
        "video_count",
        "CAST(centre AS DOUBLE) AS median_views",
        "CAST(width AS DOUBLE) AS clip_width",
        "coalesce(root, CAST(centre AS DOUBLE)) AS robust_mean",
    )
