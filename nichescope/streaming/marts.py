"""Incremental updates of the marts from streams of raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.config import MARKET_GROUP, Bounds, KeywordRules
from nichescope.functions.dates import week_start
from nichescope.operators import marts
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_DAILY,
    invalid_rows,
    filter_valid_rows,
)
from nichescope.operators.eligibility import (
    IN_STRATEGY_SEGMENT,
    flag_titles,
    is_eligible,
    video_type,
)
from nichescope.operators.frames import aggregate
from nichescope.session import cached, run_concurrently
from nichescope.sources.tables import StoredTable
from nichescope.streaming.batches import (
    merge_totals,
    run_batches,
    deduplicate_stream,
    append_stream_to_parquet,
)


def update_weekly_mart(daily_raw: DataFrame, target: str) -> DataFrame:
    """Update the weekly mart from a stream of raw daily rows, and return it.

    Each week's state holds the latest record for each of its seven days, so a restated day replaces its earlier
    metrics instead of being double counted. Only the weeks affected by a batch are emitted and rewritten.
    """
    spark = daily_raw.sparkSession
    mart_table = StoredTable(spark, f"{target}/self_weekly", marts.WEEKLY_KEY)
    metrics_struct = f"struct(date, {', '.join(marts.WEEKLY_TOTALS.values())})"
    day_exprs = {
        f"day_{day}": f"max_by({metrics_struct}, if(weekday(date) = {day}, row_no, NULL))"
        for day in range(7)
    }
    weekly_df = aggregate(
        filter_valid_rows(daily_raw, SELF_DAILY),
        ["subject_id", f"{week_start('date')} AS week_start"],
        **day_exprs,
    )

    def upsert_weeks(batch_df: DataFrame, label: str) -> None:
        daily_df = batch_df.selectExpr(
            "subject_id", f"inline(array_compact(array({', '.join(day_exprs)})))"
        )
        with cached(marts.weekly_totals(daily_df)) as totals_df:
            mart_table.replace_groups(
                totals_df.selectExpr(*marts.WEEKLY_KEY), totals_df
            )

    mart_df, _ = run_concurrently(
        spark,
        lambda: run_batches(weekly_df, upsert_weeks, mart_table, mode="update"),
        lambda: append_stream_to_parquet(
            invalid_rows(daily_raw, SELF_DAILY), f"{target}/quarantine"
        ),
    )
    return mart_df


def update_market_mart(
    feed: DataFrame, rules: KeywordRules, target: str, bounds: Bounds = Bounds()
) -> DataFrame:
    """Update the market mart and its cohort from a raw feed stream, and return the mart.

    Only the first valid row per video and segment counts, so every key is tracked, eligible or not. The mart's
    means are derived from running totals, which each batch increments with its new videos.
    """
    spark = feed.sparkSession
    seen_table = StoredTable(spark, f"{target}/seen_videos")
    totals_table = StoredTable(spark, f"{target}/market_totals", MARKET_GROUP)
    mart_table = StoredTable(spark, f"{target}/competitor_segment")
    quarantine_table = StoredTable(spark, f"{target}/quarantine")

    def aggregate_new_videos(new_videos_df: DataFrame, label: str) -> None:
        batch_totals_df = marts.market_totals(
            new_videos_df.filter("eligible").selectExpr("*", video_type(bounds)), bounds
        )
        mart_table.replace(
            marts.summarize_totals(merge_totals(totals_table, batch_totals_df, label))
        )

    flagged_df = flag_titles(
        filter_valid_rows(feed.filter(IN_STRATEGY_SEGMENT), COMPETITOR),
        eligible=is_eligible(rules, bounds),
    )
    videos_df = flagged_df.selectExpr(
        "row_no", *COMPETITOR.key, "eligible", *marts.MARKET_MEASURES
    )
    run_concurrently(
        spark,
        lambda: deduplicate_stream(
            videos_df, COMPETITOR.key, seen_table, aggregate_new_videos
        ),
        lambda: run_batches(
            invalid_rows(feed, COMPETITOR), quarantine_table.append, quarantine_table
        ),
    )
    return mart_table.read()
