"""Build the marts: weekly metrics per subject, market metrics per segment, and the strategy comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nichescope.config import MARKET_GROUP, VIDEO_TYPES, Bounds
from nichescope.functions.dates import week_start
from nichescope.functions.decimals import (
    METRIC_DECIMAL_TYPE,
    exact_sum,
    rounded_mean,
    rounded_ratio,
    size_normalized_views,
)
from nichescope.functions.forms import INTEGER
from nichescope.functions.sql import text_array
from nichescope.operators.cleaning import matches_date_pattern
from nichescope.operators.dedup import first_per_key
from nichescope.operators.eligibility import (
    is_similar_scale,
    filter_and_classify_videos,
)
from nichescope.operators.frames import aggregate, union_by_name

WEEKLY_KEY = ("subject_id", "week_start")
COMPARISON_KEY = ("subject_id", "segment", "video_type")

# Maps each weekly total to its daily source column.
WEEKLY_TOTALS = {
    "total_views": "views",
    "total_watch_time_minutes": "watch_time_minutes",
    "total_subscribers_net": "subscribers_net",
    "total_engaged_views": "engaged_views",
    "total_likes": "likes",
    "total_shares": "shares",
    "total_comments": "comments_added",
}

_VIDEO_MEASURES = ("view_count", "like_count", "comment_count", "duration_seconds")
MARKET_MEASURES = (*_VIDEO_MEASURES, "channel_subscriber_count")

SEGMENT_METRICS = (
    *(f"avg_{name}" for name in _VIDEO_MEASURES),
    "video_count",
    "avg_channel_subscriber_count",
)
COHORT_METRICS = ("similar_scale_avg_view_count", "similar_scale_video_count")
COMPARISON_METRICS = (*SEGMENT_METRICS, "normalized_avg_view_count", *COHORT_METRICS)
# Optional mart metrics for videos flagged by `flag_genre`.
GENRE_METRICS = {
    "genre_avg_view_count": rounded_mean("view_count", where="in_genre"),
    "genre_video_count": "count_if(in_genre)",
}


def weekly_totals(daily_df: DataFrame) -> DataFrame:
    """Sum each subject's daily metrics by week (starting Monday) and add the week's `day_count`."""
    total_exprs = {total: f"sum({column})" for total, column in WEEKLY_TOTALS.items()}
    total_exprs["total_watch_time_minutes"] = (
        f"CAST(sum(watch_time_minutes) AS {METRIC_DECIMAL_TYPE})"
    )
    return aggregate(
        daily_df,
        ["subject_id", f"{week_start('date')} AS week_start"],
        day_count="count(*)",
        **total_exprs,
    )


def self_weekly(daily_df: DataFrame) -> DataFrame:
    """Build the weekly mart. Partial weeks are kept, and weeks with no data are not filled in."""
    return weekly_totals(daily_df).drop("day_count")


def additive_measures(bounds: Bounds = Bounds()) -> dict[str, str]:
    """Return the sum and count expressions for `market_summary`. They are additive across disjoint sets of videos."""
    measures = {name: name for name in MARKET_MEASURES}
    measures["cohort_views"] = f"if({is_similar_scale(bounds)}, view_count, NULL)"
    return {
        "video_count": "count(*)",
        "cohort_count": f"count_if({is_similar_scale(bounds)})",
        **{f"{name}_sum": exact_sum(expr) for name, expr in measures.items()},
        **{f"{name}_known": f"count({expr})" for name, expr in measures.items()},
    }


def market_totals(
    eligible: DataFrame, bounds: Bounds = Bounds(), **extra_metrics: str
) -> DataFrame:
    """Aggregate the `additive_measures` by segment and video type."""
    return aggregate(
        eligible, MARKET_GROUP, **additive_measures(bounds), **extra_metrics
    )


def summarize_totals(totals_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive the `market_summary` metrics from `market_totals`."""
    return totals_df.selectExpr(
        *MARKET_GROUP,
        "video_count",
        *(
            f"{rounded_ratio(f'{name}_sum', f'{name}_known')} AS avg_{name}"
            for name in MARKET_MEASURES
        ),
        f"{rounded_ratio('cohort_views_sum', 'cohort_views_known')} AS similar_scale_avg_view_count",
        "nullif(cohort_count, 0) AS similar_scale_video_count",
        *extra_cols,
    ).selectExpr(*MARKET_GROUP, *SEGMENT_METRICS, *COHORT_METRICS, *extra_cols)


def market_summary(
    eligible: DataFrame, bounds: Bounds = Bounds(), **extra_metrics: str
) -> DataFrame:
    """Compute overall and similar-scale cohort averages per segment and video type in one pass.

    Subscribers are averaged over videos, so a channel counts once per video. Both cohort metrics are null when the
    cohort is empty. `extra_metrics` adds named aggregates, such as `GENRE_METRICS`.
    """
    return summarize_totals(
        market_totals(eligible, bounds, **extra_metrics), *extra_metrics
    )


def competitor_segment(eligible: DataFrame) -> DataFrame:
    """Build the market mart: `market_summary` without the cohort metrics."""
    return market_summary(eligible).drop(*COHORT_METRICS)


def latest_subscribers(daily_raw_df: DataFrame) -> DataFrame:
    """Return each subject's latest subscriber count from the raw export.

    `subscribers` comes from the greatest `date_raw` in string order, so a total row or a row with a null date takes
    precedence over dated rows. `dated_subscribers` uses dated rows only, to show where this changes the result.
    """
    reported_df = daily_raw_df.filter(
        f"subject_id IS NOT NULL AND {INTEGER.well_formed('channel_subscribers')}"
    ).selectExpr(
        "subject_id",
        "row_no",
        "date_raw",
        f"{matches_date_pattern('date_raw')} AS dated",
        f"{INTEGER.convert('channel_subscribers')} AS level",
    )
    latest_df = first_per_key(
        reported_df, ["subject_id", "dated"], "date_raw DESC NULLS FIRST, row_no"
    )
    return aggregate(
        latest_df,
        ["subject_id"],
        subscribers="max_by(level, struct(date_raw IS NULL, date_raw))",
        dated_subscribers="max(if(dated, level, NULL))",
    )


def subjects_without_subscribers(
    daily_raw_df: DataFrame, content: DataFrame
) -> DataFrame:
    """Return subjects that have an export but no subscriber count, which excludes them from the comparison."""
    flagged_df = daily_raw_df.selectExpr(
        "subject_id", f"{INTEGER.well_formed('channel_subscribers')} AS reported"
    )
    subjects_df = aggregate(
        union_by_name([flagged_df, content.select("subject_id")]),
        ["subject_id"],
        reports="count_if(reported)",
    )
    return subjects_df.filter("reports = 0 AND subject_id IS NOT NULL").select(
        "subject_id"
    )


def self_segment(
    content: DataFrame, bounds: Bounds = Bounds(), **extra_metrics: str
) -> DataFrame:
    """Compute average metrics for each subject's own videos by video type. Keyword rules are not applied."""
    metrics = {f"avg_{name}": rounded_mean(name) for name in _VIDEO_MEASURES} | {
        "video_count": "count(*)"
    }
    return aggregate(
        filter_and_classify_videos(content, bounds),
        ["subject_id", "video_type"],
        **metrics,
        **extra_metrics,
    )


def market_at_subject_size(
    market: DataFrame, baselines_df: DataFrame, views: str = "avg_view_count"
) -> DataFrame:
    """Join each subject to every `market_summary` row and add `normalized_<views>`, scaled to its `subscribers`."""
    subjects_df = baselines_df.selectExpr(
        "subject_id", "subscribers", f"explode({text_array(VIDEO_TYPES)}) AS video_type"
    )
    normalized_expr = size_normalized_views(
        views, "avg_channel_subscriber_count", "subscribers", "video_type"
    )
    # Broadcast the market summary, which has at most four rows (two strategies by two video types).
    joined_df = subjects_df.join(broadcast(market), "video_type")
    return joined_df.selectExpr(
        "subject_id",
        "subscribers",
        *market.columns,
        f"{normalized_expr} AS normalized_{views}",
    )


def strategy_comparison(
    market: DataFrame,
    content: DataFrame,
    baselines_df: DataFrame,
    bounds: Bounds = Bounds(),
    **extra_metrics: str,
) -> DataFrame:
    """Build the final mart, comparing each subject's own videos (segment `self`) with both competitor segments.

    `market` is a `market_summary` built with the same `extra_metrics`. `baselines_df` provides each subject's
    `subscribers`, e.g. from `latest_subscribers`; subjects missing from it are excluded. In the `self` segment, the
    similar-scale cohort is the subject itself.
    """
    competitors_df = market_at_subject_size(market, baselines_df).withColumnRenamed(
        "strategy_segment", "segment"
    )
    self_df = (
        self_segment(content, bounds, **extra_metrics)
        .join(baselines_df, "subject_id")
        .selectExpr(
            "*",
            "'self' AS segment",
            f"CAST(subscribers AS {METRIC_DECIMAL_TYPE}) AS avg_channel_subscriber_count",
            "avg_view_count AS similar_scale_avg_view_count",
            "video_count AS similar_scale_video_count",
        )
    )
    return union_by_name([competitors_df, self_df]).selectExpr(
        *COMPARISON_KEY, *COMPARISON_METRICS, *extra_metrics
    )


def comparison_report(comparison_df: DataFrame) -> DataFrame:
    """Sort the comparison for display and number each subject's rows (at most six)."""
    line_no_expr = "row_number() OVER (PARTITION BY subject_id ORDER BY segment, video_type) AS line_no"
    numbered_df = comparison_df.selectExpr(
        "subject_id", line_no_expr, "segment", "video_type", *COMPARISON_METRICS
    )
    return numbered_df.orderBy("subject_id", "line_no")
