"""Data quality checks for source data and warehouse tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis import trends
from nichescope.jobs import warehouse as jobs
from nichescope.operators import csv_records, quality
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_CONTENT,
    SELF_DAILY,
    SOURCES,
    SourceSpec,
)
from nichescope.operators.frames import union_by_name
from nichescope.plans.inputs import Inputs
from nichescope.session import run_concurrently


def _get_or_build_warehouse(
    data: Inputs, target: str | None
) -> tuple[jobs.Warehouse, jobs.RawLayer]:
    """Return the warehouse and its raw layer, building it only if empty. Missing raw tables fall back to the inputs."""
    warehouse = jobs.Warehouse(data.spark, target)
    existing_tables = [name for name in jobs.TABLES if warehouse.table(name).exists()]
    raw_layer = {
        name: (
            warehouse.read(f"raw.{name}")
            if f"raw.{name}" in existing_tables
            else input_df
        )
        for name, input_df in data.raw_layer().items()
    }
    if not existing_tables:
        jobs.rebuild(
            warehouse,
            raw_layer,
            data.rules,
            stages=[stage for stage in jobs.STAGES if stage != "checks"],
        )
    return warehouse, raw_layer


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Check warehouse row counts, nulls in daily data and duplicate keys. An empty warehouse is built first."""
    warehouse, raw_layer = _get_or_build_warehouse(Inputs(spark, data_dir), target)
    jobs.publish_checks(warehouse, raw_layer)
    return warehouse.read("report.quality")


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (video, segment) keys in the raw feed and whether their values conflict."""
    return quality.duplicate_keys(
        Inputs(spark, data_dir).raw(COMPETITOR), COMPETITOR.raw_key
    )


def export_load_gate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load each subject's exports on an all-or-nothing basis, and return the validation results."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)

    def load_exports(kind: str) -> DataFrame:
        source = jobs.SOURCE_BY_KIND[kind]
        validation_df = jobs.load_exports_strictly(warehouse, data.raw(source), source)
        return validation_df.selectExpr(
            "subject_id", f"'{kind}' AS export_kind", "* EXCEPT (subject_id)"
        )

    return union_by_name(
        run_concurrently(
            spark, partial(load_exports, "daily"), partial(load_exports, "content")
        )
    )


def cast_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and malformed values for every column that the clean layer casts."""
    data = Inputs(spark, data_dir)
    return union_by_name(
        quality.cast_violations(data.raw(source), source) for source in SOURCES
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine every raw row excluded from the clean layer, and return the rejection reasons."""
    data = Inputs(spark, data_dir)
    warehouse = jobs.Warehouse(spark, target)

    def quarantine(source: SourceSpec) -> DataFrame:
        df = jobs.publish_rejections(warehouse, data.raw(source), source)
        return df.selectExpr(
            f"'{source.raw_name}' AS source_table",
            "row_no",
            "reason",
            "bad_columns",
            "kept_row_no",
        )

    return union_by_name(
        run_concurrently(spark, *(partial(quarantine, source) for source in SOURCES))
    )


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every archived CSV file and flag duplicate files."""
    return csv_records.csv_load_audit(Inputs(spark, data_dir).table("landed_files"))


def daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing dates in each subject's export, which silently lower its weekly totals."""
    return trends.daily_gaps(Inputs(spark, data_dir).clean(SELF_DAILY))


def export_total_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the views in each export's total row against the clean layer."""
    data = Inputs(spark, data_dir)
    exports = [(SELF_DAILY, "views"), (SELF_CONTENT, "view_count")]
    return union_by_name(
        quality.reconcile_export_totals(data.raw(source), source, views_col)
        for source, views_col in exports
    )


def table_row_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the rows in all nine warehouse tables without writing a report. An empty warehouse is built first."""
    return quality.table_row_counts(
        jobs.all_tables(*_get_or_build_warehouse(Inputs(spark, data_dir), target))
    )


def null_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clean daily rows with null views or watch time."""
    return quality.null_row_count(
        Inputs(spark, data_dir).clean(SELF_DAILY), quality.REQUIRED_DAILY_COLUMNS
    )


def raw_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null and duplicate keys that would fail validation if the raw feed were published as is."""
    return quality.key_violations(
        Inputs(spark, data_dir).raw(COMPETITOR), COMPETITOR.raw_key
    )
