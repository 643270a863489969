"""Build, append to and compact the CSV feed of competitor videos."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nichescope.operators import responses as api
from nichescope.operators.dedup import first_sightings
from nichescope.schemas import PAGES
from nichescope.session import checkpointed, run_concurrently, staged
from nichescope.sources.appends import build_range_predicate, filter_new_rows
from nichescope.sources.feed import csv_table, to_feed_layout, read_feed
from nichescope.sources.tables import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Compaction:
    """Compaction result: the deduplicated rows with all their columns (`kept`), and the row counts before and after."""

    kept: DataFrame
    rows_before: int
    rows_after: int


def read_pages(
    spark: SparkSession, landing_paths: Mapping[str, str], file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Read the unparsed responses from each endpoint's landing folder, as Parquet or JSON Lines."""
    return {
        endpoint: spark.read.load(path, file_format, PAGES, mode="FAILFAST")
        for endpoint, path in landing_paths.items()
    }


def load_responses(
    spark: SparkSession,
    landing_paths: Mapping[str, str],
    target: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Parse, deduplicate and store each endpoint's landed responses, and quarantine the unreadable ones.

    The result is materialized because parsing is expensive and downstream steps repeatedly read subsets of its columns.
    """
    pages = read_pages(spark, landing_paths, file_format)
    responses = StoredTable(spark, f"{target}/responses").replace(
        api.deduplicate_responses(api.parse_responses(pages))
    )
    StoredTable(spark, f"{target}/quarantine").replace(
        api.unreadable_responses(responses)
    )
    return responses


def feed_table(spark: SparkSession, target: str) -> StoredTable:
    """Return the feed table under the target folder."""
    return csv_table(spark, f"{target}/feed")


def build_feed(
    spark: SparkSession,
    landing_paths: Mapping[str, str],
    plans: DataFrame,
    target: str,
    file_format: str = "parquet",
    key: str = "video",
) -> Compaction:
    """Overwrite the feed with the first enriched hit per `key` from the landed responses.

    Deduplication runs before enrichment, because the lookups never affect which hit comes first.
    """
    responses = load_responses(spark, landing_paths, target, file_format)
    hits = api.on_topic_hits(responses, api.readable_attempts(responses), plans)
    enriched_hits = api.enrich_hits(
        first_sightings(hits, api.HIT_ORDER, key), responses
    )
    return _replace(feed_table(spark, target), hits, enriched_hits, api.HIT_KEY)


def append_to_feed(
    feed: StoredTable, rows: DataFrame, arrival: Sequence[str] = api.HIT_KEY
) -> None:
    """Append rows to the end of the feed, skipping any that were appended before.

    Rows are identified by their `arrival` columns. The CSV schema omits these, so they are tracked in a sidecar append
    log that survives compaction. The log is written first, under the next append number, and an entry counts as
    committed only once the feed reaches that number. A failure between the two writes therefore loses no data.
    """
    append_log = StoredTable(feed.spark, f"{feed.path}_record")
    append_no = int(feed.last_label() or 0) + 1
    rows = rows.selectExpr(
        "*",
        f"{arrival[0]} AS _arrival",
        f"to_json(struct({', '.join(arrival)})) AS _row",
    )
    if append_no > 1:
        committed_entries = append_log.read().filter(
            f"append_no < {append_no} AND {build_range_predicate(rows, '_arrival')}"
        )
        rows = staged(filter_new_rows(rows, committed_entries, ["_arrival", "_row"]))
        if rows.isEmpty():
            return
    append_no_expr = f"{append_no} AS append_no"
    append_log.replace_groups(
        feed.spark.sql(f"SELECT {append_no_expr}"),
        rows.selectExpr(append_no_expr, "_arrival", "_row"),
    )
    feed.append(to_feed_layout(rows, arrival), str(append_no))


def compact_feed(feed: StoredTable, key: str = "video") -> Compaction:
    """Deduplicate a stored feed, keeping the first row per `key`. The old feed stays intact until the write commits."""
    rows = read_feed(feed)
    return _replace(
        feed, rows, first_sightings(rows, key=key), ["row_no"], feed.last_label()
    )


def overwrite_with_deduplicated(
    feed: StoredTable, rows: DataFrame, key: str = "video"
) -> Compaction:
    """Overwrite a feed with `rows`, keeping the first row per `key` in `row_no` order."""
    return _replace(feed, rows, first_sightings(rows, key=key), ["row_no"])


def _replace(
    feed: StoredTable,
    rows: DataFrame,
    deduplicated: DataFrame,
    arrival: Sequence[str],
    label: str | None = None,
) -> Compaction:
    def write_feed() -> tuple[DataFrame, int]:
        output_rows = checkpointed(deduplicated)
        count, _ = run_concurrently(
            feed.spark,
            output_rows.count,
            lambda: feed.replace(to_feed_layout(output_rows, arrival), label),
        )
        return output_rows, count

    rows_before, (output_rows, rows_after) = run_concurrently(
        feed.spark, rows.count, write_feed
    )
    log.info("feed deduplicated from %d to %d rows", rows_before, rows_after)
    return Compaction(output_rows, rows_before, rows_after)
