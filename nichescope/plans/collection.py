"""Queries that plan searches and build the competitor feed from landed responses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis import searches, task_clusters, task_cover
from nichescope.jobs import feed
from nichescope.jobs.collection import Collection, load_warehouse
from nichescope.jobs.warehouse import Warehouse
from nichescope.operators import responses as api
from nichescope.operators import tasks
from nichescope.operators.cleaning import SELF_CONTENT, SELF_DAILY
from nichescope.plans.inputs import Inputs
from nichescope.schemas import ENDPOINTS, FEED_FIELDS
from nichescope.session import checkpointed, new_scratch_path

# Default date for progress reports. It is fixed to keep results reproducible.
PROGRESS_AS_OF = date(2026, 4, 30)


def _build_collection(data: Inputs, target: str) -> Collection:
    return Collection(
        target,
        data.table("collection_plans"),
        data.table("publish_periods"),
        data.table("task_ledger"),
    )


def _load_endpoint(
    spark: SparkSession, data_dir: str, endpoint: str, target: str | None
) -> DataFrame:
    return feed.load_responses(
        spark,
        Inputs(spark, data_dir).page_folders([endpoint]),
        target or new_scratch_path(spark),
    )


def search_task_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every plan's search tasks, numbered in execution order."""
    data = Inputs(spark, data_dir)
    return tasks.search_task_grid(
        data.table("collection_plans"), data.table("publish_periods")
    )


def pending_tasks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the fetcher's work list: the tasks not yet recorded in the ledger."""
    return _build_collection(
        Inputs(spark, data_dir), target or new_scratch_path(spark)
    ).publish_work_list()


def collection_progress(
    spark: SparkSession, data_dir: str, as_of: date = PROGRESS_AS_OF
) -> DataFrame:
    """Return each plan's progress and estimated total days."""
    data = Inputs(spark, data_dir)
    tasks_df = search_task_grid(spark, data_dir)
    return tasks.collection_progress(
        data.table("collection_plans"), tasks_df, data.table("task_ledger"), as_of
    )


def collection_resume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = PROGRESS_AS_OF,
) -> DataFrame:
    """Save and record the tasks that have landed since the last ledger update, and return each task's status."""
    data = Inputs(spark, data_dir)
    return _build_collection(data, target or new_scratch_path(spark)).resume(
        data.pages(), as_of
    )


def collection_cycles(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    as_of: date = PROGRESS_AS_OF,
) -> DataFrame:
    """Process every collection cycle in each plan's landed runs and return a summary per cycle."""
    data = Inputs(spark, data_dir)
    plans_df = data.table("collection_plans")
    periods_df = data.table("publish_periods")
    return Collection(
        target or new_scratch_path(spark), plans_df, periods_df
    ).collect_cycles(data.pages(), as_of)


def collection_to_warehouse(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    feed_key: str = "video-and-segment",
) -> DataFrame:
    """Resume a collection halfway and at the end, load its feed into the warehouse, and return the comparison mart."""
    data = Inputs(spark, data_dir)
    warehouse = Warehouse(spark, target)
    plans_df = data.table("collection_plans")
    periods_df = data.table("publish_periods")
    pages_by_endpoint = data.pages()
    collection = Collection(
        f"{warehouse.root}/collection", plans_df, periods_df, feed_key=feed_key
    )
    median_run_at = (
        pages_by_endpoint["search"]
        .selectExpr("string(percentile_approx(run_at, 0.5))")
        .first()[0]
    )
    if median_run_at:
        is_first_half = f"run_at <= TIMESTAMP_NTZ '{median_run_at}'"
        collection.resume(
            {
                endpoint: df.filter(is_first_half)
                for endpoint, df in pages_by_endpoint.items()
            },
            PROGRESS_AS_OF,
        )
    collection.resume(pages_by_endpoint, PROGRESS_AS_OF)
    exports = {source.name: data.raw(source) for source in (SELF_DAILY, SELF_CONTENT)}
    load_warehouse(collection, warehouse, exports, data.rules)
    return warehouse.read("mart.strategy_comparison")


def search_results_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one row per search hit. Unreadable responses are quarantined."""
    return api.search_hits(_load_endpoint(spark, data_dir, "search", target))


def video_stats_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return counters and duration per attempt and video. Unreadable responses are quarantined."""
    return api.video_stats(_load_endpoint(spark, data_dir, "video", target))


def channel_stats_flatten(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the subscriber count per attempt and channel. Unreadable responses are quarantined."""
    return api.channel_stats(_load_endpoint(spark, data_dir, "channel", target))


def distinct_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct channels in each attempt's hits and whether the lookup returned them."""
    data = Inputs(spark, data_dir)
    hits_df = api.search_hits(data.responses_of("search"))
    return api.distinct_channels(
        hits_df, api.channel_stats(data.responses_of("channel"))
    )


def competitor_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the CSV feed from the landed responses, one row per video, and return its rows."""
    data = Inputs(spark, data_dir)
    result = feed.build_feed(
        spark,
        data.page_folders(),
        data.table("collection_plans"),
        target or new_scratch_path(spark),
    )
    return result.kept.selectExpr(*FEED_FIELDS)


def feed_csv_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new enriched hits to the CSV feed and return all enriched hits from the input directory."""
    hits_df = checkpointed(
        Inputs(spark, data_dir).enriched_hits().drop(*api.ATTEMPT_KEY)
    )
    feed.append_to_feed(
        feed.feed_table(spark, target or new_scratch_path(spark)), hits_df
    )
    return hits_df


def feed_compaction(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the CSV feed with the first occurrence of each video in the raw feed, and return those rows."""
    raw_df = (
        Inputs(spark, data_dir)
        .table("competitor_raw")
        .selectExpr("row_no", *FEED_FIELDS)
    )
    feed_table = feed.feed_table(spark, target or new_scratch_path(spark))
    return feed.overwrite_with_deduplicated(feed_table, raw_df).kept


def exported_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new raw feed rows to the CSV feed, then read back the full feed."""
    feed_table = feed.feed_table(spark, target or new_scratch_path(spark))
    feed.append_to_feed(
        feed_table, Inputs(spark, data_dir).table("competitor_raw"), arrival=["row_no"]
    )
    return feed_table.read()


def compacted_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the raw feed to the CSV feed, compact the CSV files in place, then read back the feed."""
    target = target or new_scratch_path(spark)
    exported_feed(spark, data_dir, target)
    feed_table = feed.feed_table(spark, target)
    feed.compact_feed(feed_table)
    return feed_table.read()


def task_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search task's yield relative to its quota cost."""
    data = Inputs(spark, data_dir)
    return searches.task_yield(data.responses, data.topic_hits())


def attempt_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each attempt as complete, failed, or readable but missing responses."""
    return api.attempt_health(Inputs(spark, data_dir).responses_of(*ENDPOINTS))


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plan's daily quota usage, including the amount spent on failed attempts."""
    return searches.quota_usage(Inputs(spark, data_dir).responses_of(*ENDPOINTS))


def quota_saving_task_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use greedy set cover to select a small set of searches per plan that still finds all of its videos."""
    return task_cover.greedy_task_cover(
        searches.distinct_task_videos(Inputs(spark, data_dir).topic_hits())
    )


def redundant_task_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster search tasks that return largely the same videos."""
    return task_clusters.task_clusters(
        searches.distinct_task_videos(Inputs(spark, data_dir).topic_hits())
    )
