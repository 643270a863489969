"""Access to the input tables and the derived DataFrames shared by most queries."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nichescope.config import KeywordRules
from nichescope.operators import marts
from nichescope.operators import responses as api
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_CONTENT,
    SELF_DAILY,
    SOURCES,
    SourceSpec,
    clean_rows,
    filter_valid_rows,
)
from nichescope.operators.eligibility import eligible_from_raw
from nichescope.schemas import ENDPOINTS, INPUT_TABLES
from nichescope.session import staged


class Inputs:
    """Reader for a folder of `<name>.parquet` tables with declared schemas."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of an input table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self.path(name))

    @cached_property
    def rules(self) -> KeywordRules:
        """The keyword rules for matching video titles."""
        return KeywordRules.from_table(self.table("keyword_rules"))

    def raw(self, source: SourceSpec) -> DataFrame:
        """Read the raw table for a source."""
        return self.table(source.raw_name)

    def raw_layer(self) -> dict[str, DataFrame]:
        """Return all three raw tables, keyed by source name."""
        return {source.name: self.raw(source) for source in SOURCES}

    def clean(self, source: SourceSpec) -> DataFrame:
        """Read and clean the raw table for a source."""
        return clean_rows(self.raw(source), source)

    def sightings(self) -> DataFrame:
        """Return the valid competitor feed rows without deduplicating them."""
        return filter_valid_rows(self.raw(COMPETITOR), COMPETITOR)

    def eligible(self) -> DataFrame:
        """Return the competitor videos eligible for comparison."""
        return eligible_from_raw(self.raw(COMPETITOR), self.rules)

    def baselines(self) -> DataFrame:
        """Return each subject's latest subscriber count."""
        return marts.latest_subscribers(self.raw(SELF_DAILY))

    def comparison(self) -> DataFrame:
        """Compute the comparison mart without writing to storage."""
        market_df = marts.market_summary(self.eligible())
        return marts.strategy_comparison(
            market_df, self.clean(SELF_CONTENT), self.baselines()
        )

    def page_folders(self, endpoints: Sequence[str] = ENDPOINTS) -> dict[str, str]:
        """Return the landing path for each endpoint's responses."""
        return {endpoint: self.path(f"{endpoint}_pages") for endpoint in endpoints}

    def pages(self, endpoints: Sequence[str] = ENDPOINTS) -> dict[str, DataFrame]:
        """Read the raw response pages for each endpoint."""
        return {endpoint: self.table(f"{endpoint}_pages") for endpoint in endpoints}

    def responses_of(self, *endpoints: str) -> DataFrame:
        """Parse and deduplicate the given endpoints' responses, for queries that read them only once."""
        return api.deduplicate_responses(api.parse_responses(self.pages(endpoints)))

    @cached_property
    def responses(self) -> DataFrame:
        """The responses from all endpoints, parsed once and staged as Parquet in the shared folder."""
        return staged(self.responses_of(*ENDPOINTS))

    def topic_hits(self) -> DataFrame:
        """Return the on-topic search hits from all valid attempts."""
        attempts_df = api.readable_attempts(self.responses)
        return api.on_topic_hits(
            self.responses, attempts_df, self.table("collection_plans")
        )

    def enriched_hits(self) -> DataFrame:
        """Return `topic_hits` enriched with video and channel statistics."""
        return api.enriched_hits(self.responses, self.table("collection_plans"))
