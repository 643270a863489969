"""Transform landed API responses into enriched search hits.

An *attempt* is one run of one task: a search plus the video and channel lookups for its hits. Counters are
snapshots, so a hit is only enriched from lookups in the same attempt.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nichescope.functions.dates import iso_seconds, publish_date_prefix
from nichescope.functions.forms import INTEGER
from nichescope.functions.sql import all_of
from nichescope.functions.text import contains_any_element, keyword_list
from nichescope.operators.dedup import first_per_key
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.schemas import FEED_FIELDS

TASK_KEY = ("plan_id", "task_key")
ATTEMPT_KEY = (*TASK_KEY, "run_at")
RESPONSE_KEY = ("endpoint", "response_id")
HIT_KEY = ("response_id", "item_no")
HIT_ORDER = ", ".join(HIT_KEY)

# Maximum number of IDs per lookup request.
_IDS_PER_LOOKUP = 50

# Item fields to parse for each endpoint. Other fields are ignored.
_ITEM_SCHEMAS = {
    "search": "id STRUCT<videoId STRING>, "
    "snippet STRUCT<title STRING, publishedAt STRING, channelId STRING, channelTitle STRING>",
    "video": "id STRING, statistics STRUCT<viewCount STRING, likeCount STRING, commentCount STRING>, "
    "contentDetails STRUCT<duration STRING>",
    "channel": "id STRING, statistics STRUCT<subscriberCount STRING>",
}
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"


def parse_pages(pages_df: DataFrame, endpoint: str) -> DataFrame:
    """Parse one endpoint's responses into `<endpoint>_items`. Supports streaming DataFrames.

    A response is `readable` if it is a single JSON object whose `items` is an array. Quota errors, truncated JSON
    and error pages are unreadable. The raw `response` is kept only for unreadable responses.
    """
    schema = f"pages ARRAY<STRUCT<items ARRAY<STRUCT<{_ITEM_SCHEMAS[endpoint]}>>, nextPageToken STRING, _seal BIGINT>>"
    # Spark stops parsing after the first JSON value, so wrap the response to make trailing content an error. The
    # `_seal` sentinels on both sides hold its hash, so a payload cannot close the wrapper early and spoof the rest.
    wrapped_json_expr = """concat('{"pages":[{"_seal":', seal, '},', response, ',{"_seal":', seal, '}]}')"""
    sentinels_match = "size(parsed.pages) = 3 AND get(parsed.pages, 0)._seal = seal AND get(parsed.pages, 2)._seal = seal"
    # `from_json` is faster but rejects valid JSON with an unexpected field type, so fall back to variant parsing.
    fallback_expr = (
        f"try_variant_get(try_parse_json(typed.corrupt), '$', 'STRUCT<{schema}>')"
    )
    return (
        pages_df.selectExpr("*", "xxhash64(response) AS seal")
        .selectExpr(
            "*",
            f"from_json({wrapped_json_expr}, '{schema}, corrupt STRING', {_STRICT_JSON_OPTIONS}) AS typed",
        )
        .selectExpr(
            "*",
            f"if(typed.corrupt IS NULL, struct(typed.pages), {fallback_expr}) AS parsed",
        )
        .selectExpr(
            "*", f"if({sentinels_match}, get(parsed.pages, 1).items, NULL) AS items"
        )
        .selectExpr(
            f"'{endpoint}' AS endpoint",
            "response_id",
            *ATTEMPT_KEY,
            "strategy_segment",
            "page_no",
            "fetched_at",
            "items IS NOT NULL AS readable",
            "(get(parsed.pages, 1).nextPageToken <> '') IS TRUE AS has_next_page",
            "coalesce(array_size(items), 0) AS item_count",
            "if(items IS NULL, response, NULL) AS response",
            f"items AS {endpoint}_items",
        )
    )


def parse_responses(pages_by_endpoint: Mapping[str, DataFrame]) -> DataFrame:
    """Parse and union the responses of several endpoints without deduplicating. Supports streaming DataFrames."""
    return union_by_name(
        parse_pages(pages_df, endpoint)
        for endpoint, pages_df in pages_by_endpoint.items()
    )


def deduplicate_responses(parsed_df: DataFrame) -> DataFrame:
    """Keep the earliest fetched copy of each response. The operators below expect deduplicated input."""
    return first_per_key(parsed_df, ["response_id", "endpoint"], "fetched_at")


def unreadable_responses(responses_df: DataFrame) -> DataFrame:
    """Return the responses to quarantine, with their raw text."""
    return responses_df.filter("NOT readable").selectExpr(
        *RESPONSE_KEY, *ATTEMPT_KEY, "fetched_at", "response"
    )


def _explode_items(responses_df: DataFrame, endpoint: str) -> DataFrame:
    endpoint_df = responses_df.filter(f"endpoint = '{endpoint}'")
    return endpoint_df.selectExpr(
        "*", f"posexplode({endpoint}_items) AS (position, item)"
    )


def search_hits(responses_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Flatten search responses to one row per item, keeping the task, segment and any `passthrough_cols`."""
    return _explode_items(responses_df, "search").selectExpr(
        "response_id",
        "position + 1 AS item_no",
        *ATTEMPT_KEY,
        "strategy_segment",
        "item.id.videoId AS video_id",
        "item.snippet.title AS title",
        f"{publish_date_prefix('item.snippet.publishedAt')} AS published_at",
        "item.snippet.channelId AS channel_id",
        "item.snippet.channelTitle AS channel_title",
        *passthrough_cols,
    )


def _parse_counter(field_name: str) -> str:
    """Return SQL that parses a counter: 0 if absent (the API omits hidden counters), null if malformed."""
    field_path = f"item.statistics.{field_name}"
    return f"if({field_path} IS NULL, 0, {INTEGER.parse(field_path)})"


def _latest_items(
    responses_df: DataFrame, endpoint: str, **column_exprs: str
) -> DataFrame:
    id_col = f"{endpoint}_id"
    items_df = _explode_items(responses_df, endpoint).filter("item.id IS NOT NULL")
    items_df = items_df.selectExpr(
        "*",
        f"item.id AS {id_col}",
        *(f"{expr} AS {name}" for name, expr in column_exprs.items()),
    )
    latest_df = first_per_key(
        items_df, [id_col, *ATTEMPT_KEY], "response_id DESC, position DESC"
    )
    return latest_df.selectExpr(*ATTEMPT_KEY, id_col, *column_exprs)


def video_stats(responses_df: DataFrame) -> DataFrame:
    """Return counters and duration per attempt and video, keeping the last item for duplicate videos."""
    return _latest_items(
        responses_df,
        "video",
        view_count=_parse_counter("viewCount"),
        like_count=_parse_counter("likeCount"),
        comment_count=_parse_counter("commentCount"),
        duration="item.contentDetails.duration",
    )


def channel_stats(responses_df: DataFrame) -> DataFrame:
    """Return the subscriber count per attempt and channel, keeping the last item for duplicate channels."""
    return _latest_items(
        responses_df,
        "channel",
        channel_subscriber_count=_parse_counter("subscriberCount"),
    )


def distinct_channels(hits: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the distinct channels in each attempt's hits, flagged `answered` if the lookup returned them."""
    key_cols = [*ATTEMPT_KEY, "channel_id"]
    hit_channels_df = hits.filter("channel_id IS NOT NULL").selectExpr(
        *key_cols, "true AS is_hit"
    )
    combined_df = union_by_name(
        [hit_channels_df, channels.selectExpr(*key_cols, "false AS is_hit")]
    )
    return aggregate(
        combined_df,
        key_cols,
        hit_count="count_if(is_hit)",
        answered="bool_or(NOT is_hit)",
    ).filter("hit_count > 0")


def readable_attempts(responses_df: DataFrame) -> DataFrame:
    """Return attempts with at least one search response and no unreadable responses."""
    attempts_df = aggregate(
        responses_df,
        ATTEMPT_KEY,
        sound="bool_and(readable) AND bool_or(endpoint = 'search')",
    )
    return attempts_df.filter("sound").drop("sound")


def attempt_health(responses_df: DataFrame) -> DataFrame:
    """Return each attempt's `hit_count` and `verdict`: `broken`, `search_incomplete`, `lookups_missing` or `whole`.

    A complete (`whole`) attempt has consecutive search pages from 1 to a page with no next-page token. It also has
    all the lookup pages needed to cover its video IDs (including duplicates) and distinct channel IDs.
    """
    explode_channels_expr = "posexplode_outer(array_distinct(search_items.snippet.channelId)) AS (position, channel_id)"
    video_count_expr = (
        "array_size(array_compact(search_items.id.videoId)) AS video_count"
    )
    search_filter = "FILTER (WHERE endpoint = 'search' AND coalesce(position, 0) = 0)"
    attempts_df = aggregate(
        responses_df.selectExpr("*", video_count_expr).selectExpr(
            "*", explode_channels_expr
        ),
        ATTEMPT_KEY,
        readable="bool_and(readable)",
        hit_count=f"coalesce(sum(item_count) {search_filter}, 0)",
        video_ids=f"coalesce(sum(video_count) {search_filter}, 0)",
        channel_ids="count(DISTINCT channel_id)",
        last_page=f"max(if(has_next_page, NULL, page_no)) {search_filter}",
        **{
            f"{name}_pages": f"collect_set(page_no) FILTER (WHERE endpoint = '{name}')"
            for name in _ITEM_SCHEMAS
        },
    )

    def has_all_pages(endpoint: str, page_count: str) -> str:
        return f"size(filter({endpoint}_pages, page -> page BETWEEN 1 AND {page_count})) = {page_count}"

    search_complete = (
        f"size(search_pages) = last_page AND {has_all_pages('search', 'last_page')}"
    )
    lookups_complete = all_of(
        has_all_pages(name, f"ceil({name}_ids / {_IDS_PER_LOOKUP})")
        for name in ("video", "channel")
    )
    verdict_expr = f"""CASE WHEN NOT readable THEN 'broken'
                       WHEN ({search_complete}) IS NOT TRUE THEN 'search_incomplete'
                       WHEN NOT {lookups_complete} THEN 'lookups_missing'
                       ELSE 'whole' END"""
    return attempts_df.selectExpr(
        *ATTEMPT_KEY, "hit_count", f"{verdict_expr} AS verdict"
    )


def on_topic_hits(
    responses_df: DataFrame, attempts_df: DataFrame, plans_df: DataFrame
) -> DataFrame:
    """Return hits from the given attempts whose title contains one of the plan's title keywords (case-sensitive).

    The search API ranks by relevance, so it also returns off-topic videos.
    """
    keywords_df = plans_df.selectExpr(
        "plan_id", f"{keyword_list('title_keywords')} AS spellings"
    )
    attempt_keywords_df = lookup_join(attempts_df, keywords_df, ["plan_id"], "inner")
    pages_df = lookup_join(responses_df, attempt_keywords_df, ATTEMPT_KEY, "inner")
    is_on_topic = (
        f"video_id IS NOT NULL AND {contains_any_element('title', 'spellings')}"
    )
    return search_hits(pages_df, "spellings").filter(is_on_topic).drop("spellings")


def enrich_video_stats(hits: DataFrame, videos: DataFrame) -> DataFrame:
    """Add counters and duration to hits. They are null for videos missing from the lookup."""
    return lookup_join(hits, videos, [*ATTEMPT_KEY, "video_id"])


def enrich_channel_size(
    hits: DataFrame, channels: DataFrame, unanswered: int | None = 0
) -> DataFrame:
    """Add the subscriber count to hits.

    Channels missing from the lookup default to `unanswered`. Pass None to exclude them from the similar-scale cohort.
    """
    lookup_df = channels.selectExpr(
        *ATTEMPT_KEY,
        "channel_id",
        "channel_subscriber_count AS answer",
        "true AS answered",
    )
    subscribers_expr = f"if(answered, answer, {'NULL' if unanswered is None else unanswered}) AS channel_subscriber_count"
    return lookup_join(hits, lookup_df, [*ATTEMPT_KEY, "channel_id"]).selectExpr(
        *hits.columns, subscribers_expr
    )


def enrich_hits(hits: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Join video and channel stats to hits, returning the attempt key, hit key and all feed columns."""
    return (
        hits.transform(enrich_video_stats, video_stats(responses_df))
        .transform(enrich_channel_size, channel_stats(responses_df))
        .selectExpr("*", f"{iso_seconds('run_at')} AS collected_at")
        .selectExpr(*ATTEMPT_KEY, *HIT_KEY, *FEED_FIELDS)
    )


def enriched_hits(
    responses_df: DataFrame, plans_df: DataFrame, attempts_df: DataFrame | None = None
) -> DataFrame:
    """Return the enriched on-topic hits for `attempts_df`, which defaults to all readable attempts."""
    attempts_df = (
        readable_attempts(responses_df) if attempts_df is None else attempts_df
    )
    return enrich_hits(on_topic_hits(responses_df, attempts_df, plans_df), responses_df)
