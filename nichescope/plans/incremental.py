"""Backfills that replay an input table through an incremental job in batches, stopping the job after each batch."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from nichescope.jobs import merges
from nichescope.operators.cleaning import COMPETITOR, SELF_DAILY
from nichescope.operators.responses import ATTEMPT_KEY
from nichescope.plans.inputs import Inputs
from nichescope.session import new_scratch_path
from nichescope.streaming import feed, marts, responses
from nichescope.streaming.backfill import backfill, cut_deliveries

_NUM_MERGE_BATCHES = 3


def _backfill_table(
    table: DataFrame, job: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    target = new_scratch_path(table.sparkSession)
    return backfill(
        {"rows": table},
        "row_no",
        f"{target}/landing",
        lambda streams: job(streams["rows"], target),
    )


def _backfill_pages(
    data: Inputs, job: Callable[[Mapping[str, DataFrame], str], DataFrame]
) -> DataFrame:
    target = new_scratch_path(data.spark)
    return backfill(
        data.pages(),
        "response_id",
        f"{target}/landing",
        lambda streams: job(streams, target),
    )


def _merge_table(
    table: DataFrame, merge_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    target = new_scratch_path(table.sparkSession)
    for batch_df in cut_deliveries(table, "row_no", _NUM_MERGE_BATCHES):
        merged_df = merge_fn(batch_df, target)
    return merged_df


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the raw layer with exactly-once semantics."""
    return _backfill_table(Inputs(spark, data_dir).raw(COMPETITOR), feed.ingest)


def incremental_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed stream, emitting the first record for each video."""
    return _backfill_table(
        Inputs(spark, data_dir).raw(COMPETITOR), feed.emit_first_sightings
    )


def competitor_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a table holding the latest snapshot of each video."""
    return _merge_table(
        Inputs(spark, data_dir).raw(COMPETITOR), merges.merge_competitors
    )


def daily_restatement_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily exports, overwriting earlier metrics for restated days."""
    return _merge_table(
        Inputs(spark, data_dir).raw(SELF_DAILY), merges.merge_days
    ).drop("first_row_no")


def stream_self_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the daily exports into the weekly mart, applying late-arriving data and restatements."""
    return _backfill_table(
        Inputs(spark, data_dir).raw(SELF_DAILY), marts.update_weekly_mart
    )


def stream_competitor_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the market mart and its similar-scale cohort."""
    data = Inputs(spark, data_dir)
    rules = data.rules
    return _backfill_table(
        data.raw(COMPETITOR),
        lambda df, target: marts.update_market_mart(df, rules, target),
    )


def stream_feed_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the responses from all three endpoints into enriched search hits."""
    data = Inputs(spark, data_dir)
    plans_df = data.table("collection_plans")
    hits_df = _backfill_pages(
        data,
        lambda pages, target: responses.update_enriched_hits(pages, plans_df, target),
    )
    return hits_df.drop(*ATTEMPT_KEY)


def stream_collection_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the response streams into hourly counts of responses, items and failures."""
    return _backfill_pages(Inputs(spark, data_dir), responses.update_hourly_monitor)
