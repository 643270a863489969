"""Explicit schemas for all inputs. Schema inference is not used, and CSV fields are mapped by position."""

from __future__ import annotations

from collections.abc import Iterable

# The fields of the daily analytics export, in file order.
DAILY_FIELDS = tuple("""
    date_raw core_viewers engaged_views channel_subscribers avg_playback_pct videos_added videos_published
    impressions impression_ctr retention_pct unique_viewers avg_views_per_viewer new_viewers returning_viewers
    light_viewers subscribers_gained subscribers_lost likes dislikes like_rate_pct shares comments_added
    card_clicks card_impressions card_ctr teaser_clicks teaser_impressions teaser_ctr endscreen_clicks
    endscreen_impressions endscreen_ctr views watch_time_hours avg_view_duration
    """.split())

# The fields of the per-video analytics export, in file order.
CONTENT_FIELDS = tuple("""
    video_id title published_at duration_seconds subscribers_gained subscribers_lost like_count dislike_count
    like_rate_pct shares comment_count engaged_views avg_playback_pct retention_pct view_count watch_time_hours
    channel_subscribers avg_view_duration impressions impression_ctr
    """.split())

# The fields of the competitor feed, in file order. Newer files omit the deprecated `has_footage` field.
COMPETITOR_FIELDS = tuple("""
    video_id title published_at channel_id channel_title channel_subscriber_count view_count like_count
    comment_count duration strategy_segment has_footage collected_at
    """.split())
FEED_FIELDS = tuple(name for name in COMPETITOR_FIELDS if name != "has_footage")

ENDPOINTS = ("search", "video", "channel")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema that declares each column as STRING."""
    return ", ".join(f"{name} STRING" for name in columns)


DAILY_RAW = f"row_no BIGINT, subject_id BIGINT, {build_string_schema(DAILY_FIELDS)}"
CONTENT_RAW = f"row_no BIGINT, subject_id BIGINT, {build_string_schema(CONTENT_FIELDS)}"
COMPETITOR_RAW = f"row_no BIGINT, {build_string_schema(COMPETITOR_FIELDS)}"
PAGES = (
    "response_id BIGINT, plan_id BIGINT, task_key STRING, strategy_segment STRING, run_at TIMESTAMP_NTZ, "
    "page_no INT, fetched_at TIMESTAMP_NTZ, response STRING"
)

INPUT_TABLES = {
    "self_daily_raw": DAILY_RAW,
    "self_content_raw": CONTENT_RAW,
    "competitor_raw": COMPETITOR_RAW,
    "landed_files": "file_id BIGINT, kind STRING, subject_id BIGINT, body STRING",
    "search_pages": PAGES,
    "video_pages": PAGES,
    "channel_pages": PAGES,
    "collection_plans": (
        "plan_id BIGINT, topic STRING, own_attributes STRING, mainstream_attributes STRING, "
        "skill_keywords STRING, title_keywords STRING, start_date DATE"
    ),
    "task_ledger": "plan_id BIGINT, task_key STRING, saved_at TIMESTAMP_NTZ",
    "thumbnails": "video_id STRING, features ARRAY<FLOAT>, shows_footage BOOLEAN",
    "keyword_rules": "list_name STRING, keyword STRING",
    "publish_periods": "period_name STRING, first_day DATE, last_day DATE",
}
