"""Test that incremental jobs match the batch result regardless of how input is split or where a run is interrupted."""

from __future__ import annotations

import shutil
from unittest.mock import patch

import pytest

from nichescope.jobs import merges
from nichescope.operators.cleaning import COMPETITOR, SELF_DAILY, invalid_rows
from nichescope.operators.responses import ATTEMPT_KEY
from nichescope.plans.inputs import Inputs
from nichescope.sources.tables import StoredTable
from nichescope.streaming import feed, marts, responses
from nichescope.streaming.backfill import cut_deliveries
from nichescope.streaming.batches import read_landing_stream
from tests.support import (
    assert_matches_definition,
    assert_rows,
    run_sql_definition,
    count_parquet_rows,
    collect_sorted_rows,
    stopped_before_publishing,
)


@pytest.fixture(scope="module")
def data(spark, odd_folder) -> Inputs:
    return Inputs(spark, odd_folder)


def land_and_read_stream(df, folder: str):
    """Append a DataFrame to a landing folder and return a streaming DataFrame over that folder."""
    df.write.parquet(folder, mode="append")
    return read_landing_stream(df.sparkSession, folder, df.schema)


def split_into_deliveries(df) -> list:
    """Randomly split rows into three unordered deliveries. Duplicate rows may land in different deliveries."""
    return df.randomSplit([1.0, 1.0, 1.0], seed=3)


def test_ingest_loads_rows_exactly_once_and_rerun_is_noop(data, tmp_path):
    for delivery in split_into_deliveries(data.raw(COMPETITOR)):
        stream = land_and_read_stream(delivery, f"{tmp_path}/landing")
        feed.ingest(stream, str(tmp_path))
    assert_matches_definition(
        feed.ingest(stream, str(tmp_path)), "incremental_ingest", data.folder
    )


def test_streaming_deduplication_is_append_only(data, tmp_path):
    emitted = set()
    for delivery in cut_deliveries(data.raw(COMPETITOR), "row_no", 3):
        stream = land_and_read_stream(delivery, f"{tmp_path}/landing")
        with stopped_before_publishing("first_sightings"):
            feed.emit_first_sightings(stream, str(tmp_path))
        deduplicated = feed.emit_first_sightings(stream, str(tmp_path))
        assert emitted < set(collect_sorted_rows(deduplicated))
        emitted = set(collect_sorted_rows(deduplicated))
    assert_matches_definition(deduplicated, "incremental_dedup", data.folder)


def test_backlog_is_processed_in_micro_batches_without_reading_stored_keys(
    spark, data, tmp_path
):
    raw = data.raw(COMPETITOR)
    original_read = StoredTable.read
    for delivery in cut_deliveries(raw, "row_no", 2):
        delivery.coalesce(1).write.parquet(f"{tmp_path}/landing", mode="append")
    stream = read_landing_stream(
        spark, f"{tmp_path}/landing", raw.schema, batch_bytes="1"
    )

    def guarded_read(table: StoredTable):
        in_batch = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        assert not (
            in_batch and table.path.endswith(("first_sightings", "seen_videos"))
        )
        return original_read(table)

    with patch.object(StoredTable, "read", guarded_read):
        deduplicated = feed.emit_first_sightings(stream, str(tmp_path))
        market = marts.update_market_mart(stream, data.rules, str(tmp_path))
    assert len(StoredTable(spark, f"{tmp_path}/first_sightings").folders()) == 2
    assert_matches_definition(deduplicated, "incremental_dedup", data.folder)
    assert_matches_definition(market, "stream_competitor_segment", data.folder)


def test_moving_table_without_checkpoint_does_not_skip_batches(data, tmp_path):
    earlier, later = cut_deliveries(data.raw(COMPETITOR), "row_no", 2)
    feed.emit_first_sightings(
        land_and_read_stream(earlier, f"{tmp_path}/landing"), f"{tmp_path}/old"
    )
    shutil.copytree(tmp_path / "old/first_sightings", tmp_path / "new/first_sightings")
    deduplicated = feed.emit_first_sightings(
        land_and_read_stream(later, f"{tmp_path}/landing"), f"{tmp_path}/new"
    )
    assert_matches_definition(deduplicated, "incremental_dedup", data.folder)


def test_market_mart_does_not_double_count_replayed_batches(spark, data, tmp_path):
    failure_points = ["market_totals", "competitor_segment", "quarantine"]
    for table_name, delivery in zip(
        failure_points, cut_deliveries(data.raw(COMPETITOR), "row_no", 3)
    ):
        stream = land_and_read_stream(delivery, f"{tmp_path}/landing")
        with stopped_before_publishing(table_name):
            marts.update_market_mart(stream, data.rules, str(tmp_path))
        market = marts.update_market_mart(stream, data.rules, str(tmp_path))
    assert_matches_definition(market, "stream_competitor_segment", data.folder)
    quarantined = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(
        quarantined, collect_sorted_rows(invalid_rows(data.raw(COMPETITOR), COMPETITOR))
    )


def land_page_deliveries(data: Inputs, landing: str):
    deliveries = {
        endpoint: split_into_deliveries(pages)
        for endpoint, pages in data.pages().items()
    }
    for i in range(3):
        yield {
            endpoint: land_and_read_stream(splits[i], f"{landing}/{endpoint}")
            for endpoint, splits in deliveries.items()
        }


def test_enrichment_handles_out_of_order_hits_and_lookups(spark, data, tmp_path):
    plans = data.table("collection_plans")
    for i, streams in enumerate(land_page_deliveries(data, f"{tmp_path}/landing")):
        if i == 1:
            with stopped_before_publishing("enriched_hits"):
                responses.update_enriched_hits(streams, plans, str(tmp_path))
        hits = responses.update_enriched_hits(streams, plans, str(tmp_path))
    assert_matches_definition(
        hits.drop(*ATTEMPT_KEY), "stream_feed_enrichment", data.folder
    )
    malformed = (
        run_sql_definition("landed_responses", data.folder)
        .filter("items IS NULL")
        .select("endpoint, response_id")
    )
    quarantined = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert_rows(quarantined.select("endpoint", "response_id"), malformed.fetchall())


def test_hourly_monitor_counts_each_response_once(data, tmp_path):
    for streams in land_page_deliveries(data, f"{tmp_path}/landing"):
        with stopped_before_publishing("hours"):
            responses.update_hourly_monitor(streams, str(tmp_path))
        hourly_metrics = responses.update_hourly_monitor(streams, str(tmp_path))
    assert_matches_definition(hourly_metrics, "stream_collection_monitor", data.folder)


@pytest.mark.parametrize(
    ("source", "merge", "name"),
    [
        (COMPETITOR, merges.merge_competitors, "competitor_upsert"),
        (SELF_DAILY, merges.merge_days, "daily_restatement_merge"),
    ],
    ids=["competitor", "daily"],
)
def test_merge_is_order_independent_and_idempotent(
    spark, data, tmp_path, source, merge, name
):
    first, second, third = split_into_deliveries(data.raw(source))
    committed_rows = collect_sorted_rows(merge(first, str(tmp_path)))
    with stopped_before_publishing(source.name):
        merge(second, str(tmp_path))
    assert_rows(StoredTable(spark, f"{tmp_path}/{source.name}").read(), committed_rows)

    for delivery in (second, third, first):
        merged = merge(delivery, str(tmp_path))
    assert_matches_definition(merged.drop("first_row_no"), name, data.folder)
    quarantined = StoredTable(spark, f"{tmp_path}/{source.name}_quarantine").read()
    assert_rows(
        quarantined, collect_sorted_rows(invalid_rows(data.raw(source), source))
    )


def test_small_merge_does_not_rewrite_whole_table(data, tmp_path):
    merges.merge_competitors(data.raw(COMPETITOR), str(tmp_path))
    initial_count = count_parquet_rows(tmp_path)
    merges.merge_competitors(
        data.raw(COMPETITOR).orderBy("row_no").limit(20), str(tmp_path)
    )
    assert (
        initial_count > 400 and 0 < count_parquet_rows(tmp_path) - initial_count <= 20
    )
