"""Incremental processing of search, video and channel API responses from ongoing collection runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nichescope.functions.dates import hour_start
from nichescope.operators import responses as api
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.session import cached, run_concurrently
from nichescope.sources.appends import append_unseen, build_range_predicate
from nichescope.sources.tables import StoredTable
from nichescope.streaming.batches import merge_totals, run_batches


def update_enriched_hits(
    pages: Mapping[str, DataFrame], plans_df: DataFrame, target: str
) -> DataFrame:
    """Update the enriched hits from one response stream per endpoint, and return them.

    A lookup may arrive days before or after its hit, and an unreadable response retracts a whole attempt, which a
    stream-stream join cannot express. Responses are therefore stored on arrival, and the attempts affected by a batch
    are recomputed from all of their stored responses.
    """
    spark = plans_df.sparkSession
    responses_table = StoredTable(spark, f"{target}/responses")
    hits_table = StoredTable(spark, f"{target}/enriched_hits", api.HIT_KEY)
    quarantine_table = StoredTable(spark, f"{target}/quarantine")

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(api.deduplicate_responses(batch_df)) as responses_df:
            run_predicate = build_range_predicate(responses_df, "run_at")
            append_unseen(
                responses_table,
                responses_df,
                api.RESPONSE_KEY,
                label,
                near=run_predicate,
            )
        new_responses_df = responses_table.read_part(label)
        affected_keys = new_responses_df.selectExpr(*api.ATTEMPT_KEY).distinct()
        with cached(
            lookup_join(
                responses_table.read().filter(run_predicate),
                affected_keys,
                api.ATTEMPT_KEY,
                "left_semi",
            )
        ) as attempts_df:
            run_concurrently(
                spark,
                lambda: hits_table.replace_groups(
                    affected_keys, api.enriched_hits(attempts_df, plans_df)
                ),
                lambda: quarantine_table.append(
                    api.unreadable_responses(new_responses_df), label
                ),
            )

    return run_batches(api.parse_responses(pages), process_batch, hits_table)


def update_hourly_monitor(pages: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Update and return the hourly response, failure and item counts for each endpoint."""
    stream = api.parse_responses(pages).selectExpr(
        *api.RESPONSE_KEY, "fetched_at", "readable", "item_count"
    )
    seen_table = StoredTable(stream.sparkSession, f"{target}/seen_responses")
    hourly_table = StoredTable(
        stream.sparkSession, f"{target}/hours", ["endpoint", "hour_start"]
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(api.deduplicate_responses(batch_df)) as responses_df:
            append_unseen(
                seen_table,
                responses_df,
                api.RESPONSE_KEY,
                label,
                near=build_range_predicate(responses_df, "fetched_at"),
            )
        counts_df = aggregate(
            seen_table.read_part(label),
            ["endpoint", f"{hour_start('fetched_at')} AS hour_start"],
            response_count="count(*)",
            unreadable_count="count_if(NOT readable)",
            item_count="sum(item_count)",
        )
        merge_totals(hourly_table, counts_df, label)

    return run_batches(stream, process_batch, hourly_table)
