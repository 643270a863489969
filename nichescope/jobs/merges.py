"""Upsert deliveries into stored tables, keeping the latest values per key.

Tables are merge-on-read: each merge writes only its own delivery, reduced to one row per key, and the same aggregate
resolves conflicts between deliveries at read time. The aggregate is order-independent and idempotent, so deliveries
may arrive out of order or more than once, and an interrupted merge can be completed by rerunning it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_DAILY,
    SourceSpec,
    invalid_rows,
    filter_valid_rows,
)
from nichescope.session import run_concurrently
from nichescope.sources.tables import StoredTable

_LATEST_SNAPSHOT_AGGS = (
    "max_by(struct(* EXCEPT (first_collected_at)), struct(collected_at, row_no))",
    "struct(min(first_collected_at) AS first_collected_at)",
)
_LATEST_RECORD_AGGS = (
    "max_by(struct(* EXCEPT (first_views, first_row_no)), row_no)",
    "min_by(struct(first_views, first_row_no), first_row_no)",
)
# For tables where rows with the same key are exact duplicates.
ANY_ROW_AGG = "min(struct(*))"


def merge_competitors(delivery: DataFrame, target: str) -> DataFrame:
    """Upsert a raw feed delivery and return the merged table. Late-arriving rows never overwrite newer ones."""
    updates = filter_valid_rows(delivery, COMPETITOR).selectExpr(
        "*", "collected_at AS first_collected_at"
    )
    return _merge(delivery, COMPETITOR, updates, _LATEST_SNAPSHOT_AGGS, target)


def merge_days(delivery: DataFrame, target: str) -> DataFrame:
    """Upsert a daily export delivery and return the merged table. `first_views` keeps the first reported view count."""
    updates = filter_valid_rows(delivery, SELF_DAILY).selectExpr(
        "*", "views AS first_views", "row_no AS first_row_no"
    )
    return _merge(delivery, SELF_DAILY, updates, _LATEST_RECORD_AGGS, target)


def _merge(
    delivery: DataFrame,
    source: SourceSpec,
    updates: DataFrame,
    agg_exprs: tuple[str, ...],
    target: str,
) -> DataFrame:
    spark = delivery.sparkSession
    table = StoredTable(spark, f"{target}/{source.name}", source.key)
    quarantine = StoredTable(spark, f"{target}/{source.name}_quarantine", ["row_no"])
    steps = partial(table.merge, updates, *agg_exprs), partial(
        quarantine.merge, invalid_rows(delivery, source), ANY_ROW_AGG
    )
    return run_concurrently(spark, *steps)[0]
