"""Queries that show derived values alongside their raw inputs, for tracing warehouse metrics back to the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.functions import dates, decimals, forms
from nichescope.functions.forms import DATE, DECIMAL, DURATION, EXPORT_DATE, INTEGER
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_CONTENT,
    SELF_DAILY,
    net_subscribers,
)
from nichescope.plans.inputs import Inputs


def typed_feed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw and parsed view count, flagging malformed values as `refused`."""
    raw_df = (
        Inputs(spark, data_dir)
        .raw(COMPETITOR)
        .selectExpr("*", f"{INTEGER.malformed('view_count')} AS refused")
    )
    views_expr = (
        f"if(refused, NULL, {forms.blank_safe_cast('view_count', INTEGER)}) AS views"
    )
    return raw_df.selectExpr("row_no", "view_count", views_expr, "refused")


def typed_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each daily row's raw and parsed date, flagging blank or malformed values as `refused`."""
    raw_df = (
        Inputs(spark, data_dir)
        .raw(SELF_DAILY)
        .selectExpr("*", f"{DATE.empty_or_malformed('date_raw')} AS refused")
    )
    date_expr = f"if(refused, NULL, {forms.strict_cast('date_raw', DATE)}) AS date"
    return raw_df.selectExpr("row_no", "date_raw", date_expr, "refused")


def export_publish_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the publish date (e.g. `Mar 7, 2025`) of each raw per-video row."""
    raw_df = Inputs(spark, data_dir).raw(SELF_CONTENT)
    return raw_df.selectExpr(
        "row_no", "published_at", f"{EXPORT_DATE.parse('published_at')} AS published_on"
    )


def feed_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw feed row's ISO 8601 duration (e.g. `PT8M38S`) to seconds."""
    raw_df = Inputs(spark, data_dir).raw(COMPETITOR)
    return raw_df.selectExpr(
        "row_no", "duration", f"{DURATION.parse('duration')} AS duration_seconds"
    )


def daily_watch_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw daily row's watch time from hours to minutes, returning both."""
    minutes_expr = f"{decimals.hours_to_minutes(DECIMAL.parse('watch_time_hours'))} AS watch_time_minutes"
    return (
        Inputs(spark, data_dir)
        .raw(SELF_DAILY)
        .selectExpr("row_no", "watch_time_hours", minutes_expr)
    )


def daily_net_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscribers gained, subscribers lost and the net change for each raw daily row."""
    net_expr = net_subscribers(
        INTEGER.parse("subscribers_gained"), INTEGER.parse("subscribers_lost")
    )
    return (
        Inputs(spark, data_dir)
        .raw(SELF_DAILY)
        .selectExpr("row_no", "subscribers_gained", "subscribers_lost", net_expr)
    )


def daily_week_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `week_start` that each clean daily row is aggregated under."""
    daily_df = Inputs(spark, data_dir).clean(SELF_DAILY)
    return daily_df.selectExpr(
        *SELF_DAILY.key, f"{dates.week_start('date')} AS week_start"
    )
