"""Time series analysis of each subject's metrics.

Windows are partitioned by subject over data already reduced to one or two rows per day, so the date range bounds
the partition size even if the raw export is heavily skewed toward one subject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.operators.frames import union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.operators.marts import weekly_totals


def daily_gaps(daily: DataFrame) -> DataFrame:
    """Return the missing date ranges between each subject's first and last date."""
    with_next_date = daily.selectExpr(
        "*", "lead(date) OVER (PARTITION BY subject_id ORDER BY date) AS resumed"
    )
    return with_next_date.filter("datediff(resumed, date) > 1").selectExpr(
        "subject_id",
        "date_add(date, 1) AS gap_start",
        "date_sub(resumed, 1) AS gap_end",
        "datediff(resumed, date) - 1L AS missing_days",
    )


def _day_range_window(date_col: str, start: int, end: int) -> str:
    """Build a per-subject range window from `start` to `end` calendar days relative to the current row."""
    return f"OVER (PARTITION BY subject_id ORDER BY unix_date({date_col}) RANGE BETWEEN {_frame_bound(start)} AND {_frame_bound(end)})"


def _frame_bound(offset: int) -> str:
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"


def weekly_trend(daily: DataFrame) -> DataFrame:
    """Compute the week-over-week change and four-week moving average of views, and cumulative net subscribers."""
    cumulative_window = "OVER (PARTITION BY subject_id ORDER BY unix_date(week_start))"
    return weekly_totals(daily).selectExpr(
        "subject_id",
        "week_start",
        "day_count",
        "total_views",
        f"try_divide(total_views, max(total_views) {_day_range_window('week_start', -7, -7)}) - 1 AS views_change",
        f"avg(total_views) {_day_range_window('week_start', -21, 0)} AS avg_views_4w",
        f"coalesce(sum(total_subscribers_net) {cumulative_window}, 0) AS subscribers_net_to_date",
    )


def upload_lift(
    daily: DataFrame, content: DataFrame, window_days: int = 7
) -> DataFrame:
    """Compare a subject's mean daily views in the `window_days` starting at each upload with the preceding period.

    Upload dates are deduplicated before the union, so videos published on the same day add only one timeline row.
    """
    uploads = content.filter("published_at IS NOT NULL").selectExpr(
        "subject_id", "video_id", "published_at"
    )
    timeline = union_by_name(
        [
            daily.selectExpr("subject_id", "date AS published_at", "views"),
            uploads.selectExpr(
                "subject_id", "published_at", "true AS is_upload"
            ).distinct(),
        ]
    )
    before = _day_range_window("published_at", -window_days, -1)
    after = _day_range_window("published_at", 0, window_days - 1)
    metrics = {
        "days_before": f"count(views) {before}",
        "days_after": f"count(views) {after}",
        "avg_views_before": f"avg(views) {before}",
        "avg_views_after": f"avg(views) {after}",
    }
    upload_metrics = timeline.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in metrics.items())
    ).filter("is_upload")
    return lookup_join(
        uploads, upload_metrics, ["subject_id", "published_at"], "inner"
    ).selectExpr(
        *uploads.columns,
        *metrics,
        "try_divide(avg_views_after, avg_views_before) AS lift",
    )
