"""Plans that load the warehouse and build its clean tables and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.jobs import deliveries
from nichescope.jobs import warehouse as jobs
from nichescope.operators import joins, marts, quality
from nichescope.operators.cleaning import COMPETITOR, SELF_CONTENT, SELF_DAILY
from nichescope.operators.frames import union_by_name
from nichescope.plans.inputs import Inputs
from nichescope.session import new_scratch_path
from nichescope.sources.landing import restore_files, restore_landing
from nichescope.streaming.backfill import cut_deliveries


def _prepare_landing_folder(data: Inputs) -> str:
    folder = new_scratch_path(data.spark)
    restore_landing(data.table("landed_files"), folder)
    return folder


def warehouse_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the raw, clean and mart layers from the archived CSV files, and return the comparison mart."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)
    jobs.refresh(warehouse, _prepare_landing_folder(data), data.rules)
    return warehouse.read("mart.strategy_comparison")


def warehouse_rebuild(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the clean tables and marts from the raw layer, and return row counts for all nine tables."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)
    jobs.rebuild(warehouse, data.raw_layer(), data.rules)
    row_counts_df = warehouse.read("report.quality").filter("check_name = 'row_count'")
    return row_counts_df.selectExpr("table_name", "result AS row_count")


def warehouse_incremental_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived CSV files into an existing warehouse in two batches, and return the comparison mart."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)
    if not all(warehouse.table(f"raw.{name}").exists() for name in data.raw_layer()):
        deliveries.seed_raw_layer(warehouse, data.raw_layer())
    archive_df = data.table("landed_files").selectExpr(
        "*", "concat('totals (', file_id, ').csv') AS path"
    )
    for batch_df in cut_deliveries(archive_df, "file_id", 2):
        restore_files(batch_df, folder := new_scratch_path(spark))
        deliveries.load_delivery(warehouse, folder, data.rules, manifest=batch_df)
    return warehouse.read("mart.strategy_comparison")


def warehouse_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the nine tables in the catalog's raw, clean and mart schemas, and write their data dictionary."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)
    jobs.rebuild(warehouse, jobs.publish_raw(warehouse, data.raw_layer()), data.rules)
    warehouse.register()
    profiles = (
        quality.column_profile(name, spark.table(name), jobs.TABLE_KEYS.get(name, ()))
        for name in jobs.TABLES
    )
    return warehouse.publish("report.dictionary", union_by_name(profiles))


def raw_csv_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the archived CSV files into the raw tables, and return every stored record with its fields."""
    warehouse = jobs.Warehouse(spark, target)
    jobs.load_raw(warehouse, _prepare_landing_folder(Inputs(spark, data_dir)))
    return union_by_name(
        warehouse.read(f"raw.{source.name}").selectExpr(
            "row_no.*",
            f"'{kind}' AS kind",
            "subject_id",
            "array(* EXCEPT (row_no, subject_id)) AS fields",
        )
        for kind, source in jobs.SOURCE_BY_KIND.items()
    )


def clean_self_daily(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the typed daily metrics, one row per subject and day."""
    return jobs.publish_clean(
        jobs.Warehouse(spark, target),
        Inputs(spark, data_dir).raw(SELF_DAILY),
        SELF_DAILY,
    )


def clean_self_content(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the typed lifetime metrics, one row per subject and video."""
    return jobs.publish_clean(
        jobs.Warehouse(spark, target),
        Inputs(spark, data_dir).raw(SELF_CONTENT),
        SELF_CONTENT,
    )


def clean_competitor(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the typed competitor videos, one row per video and segment."""
    return jobs.publish_clean(
        jobs.Warehouse(spark, target),
        Inputs(spark, data_dir).raw(COMPETITOR),
        COMPETITOR,
    )


def self_weekly(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish weekly metric totals for each subject."""
    weekly_df = marts.self_weekly(Inputs(spark, data_dir).clean(SELF_DAILY))
    return jobs.Warehouse(spark, target).publish("mart.self_weekly", weekly_df)


def competitor_segment(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the mean performance of competitor videos by segment and video type."""
    market_df = marts.competitor_segment(Inputs(spark, data_dir).eligible())
    return jobs.Warehouse(spark, target).publish("mart.competitor_segment", market_df)


def strategy_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish each subject's comparison with both competitor segments, adjusted for channel size."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)
    market_df = marts.market_summary(data.eligible())
    return jobs.publish_comparison(
        warehouse, market_df, data.clean(SELF_CONTENT), data.raw_layer()
    )


def comparison_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the comparison as a sorted CSV report, and return its rows."""
    report_df = marts.comparison_report(Inputs(spark, data_dir).comparison())
    return jobs.Warehouse(spark, target).publish("report.comparison", report_df)


def eligible_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitor videos eligible for comparison, labelled as shorts or regular."""
    return Inputs(spark, data_dir).eligible()


def latest_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's latest subscriber count, the baseline for the channel size adjustment."""
    return Inputs(spark, data_dir).baselines()


def publish_period_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join competitor videos to their publish periods."""
    data = Inputs(spark, data_dir)
    joined_df = joins.publish_period_join(
        data.clean(COMPETITOR), data.table("publish_periods")
    )
    return joined_df.selectExpr(
        *COMPETITOR.key, "period_name", "published_at", "channel_id", "view_count"
    )
