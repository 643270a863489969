"""Incremental ingestion of the competitor feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.operators.dedup import FEED_VIDEO_KEY
from nichescope.schemas import FEED_FIELDS
from nichescope.sources.tables import StoredTable
from nichescope.streaming.batches import deduplicate_stream, append_stream_to_parquet


def ingest(feed: DataFrame, target: str) -> DataFrame:
    """Append the new rows of a stream to the raw layer, unchanged and exactly once, and return the table."""
    append_stream_to_parquet(feed, f"{target}/raw")
    return feed.sparkSession.read.schema(feed.schema).parquet(f"{target}/raw")


def emit_first_sightings(feed: DataFrame, target: str) -> DataFrame:
    """Write the first record of each video in a raw feed stream to an append-only table, and return the table."""
    first_seen_table = StoredTable(feed.sparkSession, f"{target}/first_sightings")
    return deduplicate_stream(
        feed.selectExpr("row_no", *FEED_FIELDS), [FEED_VIDEO_KEY], first_seen_table
    )
