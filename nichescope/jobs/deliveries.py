"""Scheduled incremental load of newly landed CSV files into an existing warehouse.

Unlike a full refresh, which keeps the first row per key, this load upserts the latest values. Every step is
idempotent and files are marked as loaded last, so an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nichescope.config import Bounds, KeywordRules
from nichescope.jobs.warehouse import (
    SOURCE_BY_KIND,
    RawLayer,
    Warehouse,
    publish_checks,
    publish_market,
    publish_raw,
)
from nichescope.operators import marts
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_DAILY,
    SourceSpec,
    invalid_rows,
    filter_valid_rows,
)
from nichescope.operators.dedup import first_per_key
from nichescope.operators.joins import lookup_join
from nichescope.session import run_concurrently, staged
from nichescope.sources.appends import (
    append_unseen,
    build_range_predicate,
    filter_new_rows,
)
from nichescope.sources.landing import LandingResult, read_landing
from nichescope.sources.tables import reduce_by_key

_CONTENT_KEY_EXPR = "to_json(struct(kind, subject_id, digest))"


def seed_raw_layer(warehouse: Warehouse, raw: RawLayer) -> None:
    """Seed a new warehouse's raw layer with historical rows numbered by a scalar `row_no`, ordered before all files."""

    def to_raw_schema(rows: DataFrame) -> DataFrame:
        row_no_expr = "struct(bigint(NULL) AS file_id, row_no AS record_no) AS row_no"
        subject_expr = (
            "subject_id"
            if "subject_id" in rows.columns
            else "bigint(NULL) AS subject_id"
        )
        return rows.selectExpr(
            row_no_expr, subject_expr, *rows.drop("row_no", "subject_id").columns
        )

    publish_raw(warehouse, {name: to_raw_schema(rows) for name, rows in raw.items()})


def load_delivery(
    warehouse: Warehouse,
    folder: str,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
    manifest: DataFrame | None = None,
) -> None:
    """Ingest the files in a delivery folder and update the clean tables, marts and reports.

    Files are deduplicated on kind, subject and content, regardless of name. The raw layer must be absent, loaded from
    files or created by `seed_raw_layer`, because rows from a feed have no file ID to sort by.
    """
    spark = warehouse.spark
    loaded_files = warehouse.table("raw.files")
    landing = read_landing(spark, folder, manifest=manifest)
    files = first_per_key(
        landing.files.filter("file_id IS NOT NULL"), [_CONTENT_KEY_EXPR], "file_id"
    )
    if loaded_files.exists():
        files = filter_new_rows(
            files,
            loaded_files.read().filter("file_id IS NOT NULL"),
            [_CONTENT_KEY_EXPR],
        )
    files = staged(files.unionByName(landing.files.filter("file_id IS NULL")))
    new_batch = LandingResult(
        files,
        lookup_join(landing.records, files.select("file_id"), ["file_id"], "left_semi"),
    )

    same_files = build_range_predicate(files, "file_id", stored_as="row_no.file_id")
    steps = [
        partial(_ingest_rows, warehouse, new_batch.raw_table(kind), source, same_files)
        for kind, source in SOURCE_BY_KIND.items()
    ]
    quarantine_files = partial(
        append_unseen,
        warehouse.table("quarantine.files"),
        new_batch.refused,
        ["struct(path, file_id)"],
    )
    run_concurrently(spark, quarantine_files, *steps)
    warehouse.update_catalog("mart.self_weekly")
    publish_market(warehouse, raw := warehouse.raw_layer(), rules, bounds)
    publish_checks(warehouse, raw)
    loaded_files.append(files)


def _ingest_rows(
    warehouse: Warehouse, rows: DataFrame, source: SourceSpec, same_files: str
) -> None:
    raw, clean, quarantine = (
        warehouse.table(f"{layer}.{source.name}")
        for layer in ("raw", "clean", "quarantine")
    )
    append_unseen(raw, rows, ["row_no.file_id"], near=same_files)
    latest_row_agg = f"max_by(struct(*), {'struct(collected_at, row_no)' if source is COMPETITOR else 'row_no'})"

    # A full refresh keeps the first row per key and drops `row_no`, so its tables need a one-time rebuild.
    if clean.exists() and "row_no" in clean.read().columns:
        append_unseen(
            quarantine, invalid_rows(rows, source), ["row_no.file_id"], near=same_files
        )
        latest_rows = clean.merge(filter_valid_rows(rows, source), latest_row_agg)
        if source is SELF_DAILY:
            subjects = rows.select("subject_id").distinct()
            weekly_metrics = marts.self_weekly(
                latest_rows.join(subjects, "subject_id", "left_semi")
            )
            warehouse.table("mart.self_weekly").replace_groups(subjects, weekly_metrics)
    else:
        quarantine.replace(invalid_rows(raw.read(), source))
        latest_rows = reduce_by_key(
            filter_valid_rows(raw.read(), source), source.key, [latest_row_agg]
        )
        if source is SELF_DAILY:
            warehouse.table("mart.self_weekly").replace(marts.self_weekly(latest_rows))
        clean.replace(latest_rows)
    warehouse.update_catalog(f"raw.{source.name}", f"clean.{source.name}")
