"""Changes over time, derived from repeated snapshots. Inputs are the feed's valid rows, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.functions.dates import days_between
from nichescope.operators.frames import aggregate

# 2^14 registers give a standard error of 0.8% on distinct counts.
_HLL_LG_CONFIG_K = 14


def channel_subscriber_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each channel's subscriber count.

    Only the last snapshot of each day is used, so the windows process one row per channel and day. `valid_to` is the
    next interval's first day, or null for the current interval.
    """
    daily = aggregate(
        snapshots.dropna(
            subset=["channel_id", "collected_at", "channel_subscriber_count"]
        ),
        ["channel_id", "to_date(collected_at) AS day"],
        subscribers="max_by(channel_subscriber_count, struct(collected_at, row_no))",
    )
    window = "OVER (PARTITION BY channel_id ORDER BY day)"
    changes = daily.selectExpr(
        "*",
        f"lag(subscribers) {window} AS previous",
        f"row_number() {window} AS day_no",
        "count(*) OVER (PARTITION BY channel_id) AS day_count",
    ).filter("NOT subscribers <=> previous")
    return changes.selectExpr(
        "channel_id",
        "day AS valid_from",
        f"lead(day) {window} AS valid_to",
        "subscribers",
        f"coalesce(lead(day_no) {window}, day_count + 1) - day_no AS observed_days",
    )


def video_view_growth(snapshots: DataFrame) -> DataFrame:
    """Compute each video's views gained per day between its first and last snapshots."""
    valid = snapshots.filter(
        "video_id <> '' AND collected_at IS NOT NULL AND view_count IS NOT NULL"
    )
    deduped = aggregate(
        valid, ["video_id", "collected_at"], views="max_by(view_count, row_no)"
    )
    videos = aggregate(
        deduped,
        ["video_id"],
        snapshot_count="count(*)",
        first_collected_at="min(collected_at)",
        last_collected_at="max(collected_at)",
        first_views="min_by(views, collected_at)",
        last_views="max_by(views, collected_at)",
    )
    days = days_between("first_collected_at", "last_collected_at")
    return videos.filter("snapshot_count > 1").selectExpr(
        "*", f"(last_views - first_views) / {days} AS views_per_day"
    )


def collection_saturation(snapshots: DataFrame) -> DataFrame:
    """Estimate cumulative distinct videos and channels per segment and day. A plateau means collection is complete.

    Each day is aggregated into two HyperLogLog sketches, which are then merged cumulatively by date.
    """

    def build_sketch_expr(column: str) -> str:
        # The sketch ignores empty strings, so add a prefix to count them like any other id.
        return f"hll_sketch_agg(concat('#', {column}), {_HLL_LG_CONFIG_K})"

    def count_to_date(sketch_col: str) -> str:
        merged = f"hll_union_agg({sketch_col}) OVER (PARTITION BY strategy_segment ORDER BY collected_on)"
        return f"hll_sketch_estimate({merged}) AS {sketch_col}_to_date"

    daily = aggregate(
        snapshots.filter("collected_at IS NOT NULL"),
        ["strategy_segment", "to_date(collected_at) AS collected_on"],
        row_count="count(*)",
        videos=build_sketch_expr("video_id"),
        channels=build_sketch_expr("channel_id"),
    )
    return daily.selectExpr(
        "strategy_segment",
        "collected_on",
        "row_count",
        count_to_date("videos"),
        count_to_date("channels"),
    )
