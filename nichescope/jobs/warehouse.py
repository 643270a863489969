"""Warehouse pipeline: load landed files through the raw, clean and mart layers, then write the quality reports.

Each table is fully overwritten, and only after its key has been validated. A failed step aborts the run but leaves
all tables readable, and rerunning from any point produces the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nichescope.config import MARKET_GROUP, Bounds, KeywordRules
from nichescope.functions.sql import literal
from nichescope.operators import cleaning, marts, quality
from nichescope.operators.cleaning import (
    COMPETITOR,
    SELF_CONTENT,
    SELF_DAILY,
    SOURCES,
    SourceSpec,
)
from nichescope.operators.eligibility import eligible_competitors, flag_genre
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed, run_concurrently, new_scratch_path, staged
from nichescope.sources.feed import csv_table
from nichescope.sources.folders import Folder
from nichescope.sources.landing import read_landing
from nichescope.sources.tables import StoredTable

log = logging.getLogger(__name__)

OUTPUT_TABLE_BY_STAGE = {
    "own_channel": "clean.self_daily",
    "competitor": "clean.competitor",
    "marts": "mart.strategy_comparison",
    "checks": "report.quality",
}
STAGES = tuple(OUTPUT_TABLE_BY_STAGE)
SOURCE_BY_KIND = {
    "daily": SELF_DAILY,
    "content": SELF_CONTENT,
    "competitor": COMPETITOR,
}

# Key columns of the tables downstream of the raw layer.
TABLE_KEYS = {
    **{f"clean.{source.name}": source.key for source in SOURCES},
    "mart.self_weekly": marts.WEEKLY_KEY,
    "mart.competitor_segment": MARKET_GROUP,
    "mart.strategy_comparison": marts.COMPARISON_KEY,
}

TABLES = (*(f"raw.{source.name}" for source in SOURCES), *TABLE_KEYS)

_CATALOG_MARKER = "_catalog"

# Raw tables keyed by source name.
RawLayer = Mapping[str, DataFrame]


class Warehouse:
    """A set of tables under one root folder, named `<layer>.<table>`. Layers are created on first write.

    If `root` is omitted, a new warehouse is created in the session's shared scratch folder.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or new_scratch_path(spark)).rstrip("/")
        self._folder = Folder(spark, self.root)

    def table(self, name: str) -> StoredTable:
        """Return a handle to the named table, whether or not it has been published."""
        path = f"{self.root}/{name.replace('.', '/')}"
        if name == "report.comparison":
            return csv_table(self.spark, path)
        return StoredTable(self.spark, path, TABLE_KEYS.get(name, ()))

    def read(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.table(name).read()

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored result."""
        stored_df = self.table(name).replace(df)
        self.update_catalog(name)
        log.info("published %s", name)
        return stored_df

    def publish_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            *(partial(self.publish, name, df) for name, df in tables.items()),
        )

    def raw_layer(self) -> RawLayer:
        """Read the raw tables, keyed by source name."""
        return {source.name: self.read(f"raw.{source.name}") for source in SOURCES}

    def create_views(self) -> None:
        """Create temporary views, such as `mart_self_weekly`, for the published raw, clean and mart tables."""
        for name in TABLES:
            if self.table(name).exists():
                self.read(name).createOrReplaceTempView(name.replace(".", "_"))

    def register(self) -> None:
        """Register the tables in the session catalog's `raw`, `clean` and `mart` schemas for SQL access.

        Registration is persisted, so any later job that changes a table also updates its catalog entry.
        """
        if not self._folder.has(_CATALOG_MARKER):
            self._folder.create_text(_CATALOG_MARKER, "")
        self.update_catalog(*(name for name in TABLES if self.table(name).exists()))

    def update_catalog(self, *names: str) -> None:
        """Point the given tables' catalog entries at their published data, if the warehouse is registered.

        The entries are persistent views, because a view is replaced in one step and dropping it cannot delete data.
        """
        for name in names:
            if name in TABLES and self._folder.has(_CATALOG_MARKER):
                schema = name.partition(".")[0]
                location = literal(f"{self._folder.address()}/schemas/{schema}")
                self.spark.sql(
                    f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}"
                )
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {name} AS {self.table(name).definition()}"
                )


def refresh(
    warehouse: Warehouse,
    landing_folder: str,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
    feed: DataFrame | None = None,
    manifest: DataFrame | None = None,
    genre_columns: bool = False,
) -> None:
    """Fully refresh all nine tables from the files in a landing folder, and write the quality reports."""
    load_raw(warehouse, landing_folder, feed, manifest)
    rebuild(
        warehouse, warehouse.raw_layer(), rules, bounds, genre_columns=genre_columns
    )


def rebuild(
    warehouse: Warehouse,
    raw: RawLayer,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
    stages: Sequence[str] = STAGES,
    genre_columns: bool = False,
) -> None:
    """Rebuild all or selected `stages` downstream of the raw layer. Keyword changes need only `marts` and `checks`."""
    if unknown_stages := set(stages) - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {STAGES}"
        )
    sources = [SELF_DAILY, SELF_CONTENT] if "own_channel" in stages else []
    if "competitor" in stages:
        sources.append(COMPETITOR)
    run_concurrently(
        warehouse.spark,
        *(
            partial(publish_clean, warehouse, raw[source.name], source)
            for source in sources
        ),
    )
    if "marts" in stages:
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.publish(
                "mart.self_weekly",
                marts.self_weekly(warehouse.read("clean.self_daily")),
            ),
            lambda: publish_market(warehouse, raw, rules, bounds, genre_columns),
        )
    if "checks" in stages:
        publish_checks(warehouse, raw)


def load_raw(
    warehouse: Warehouse,
    landing_folder: str,
    feed: DataFrame | None = None,
    manifest: DataFrame | None = None,
) -> None:
    """Overwrite the three raw tables with records from valid files, and quarantine the invalid files.

    If a `feed` built from landed responses is provided, it is used instead of the competitor files.
    """
    landing = read_landing(warehouse.spark, landing_folder, manifest=manifest)
    tables = {
        f"raw.{source.name}": landing.raw_table(kind)
        for kind, source in SOURCE_BY_KIND.items()
    }
    if feed is not None:
        tables["raw.competitor"] = feed
    warehouse.publish_all(
        {**tables, "raw.files": landing.files, "quarantine.files": landing.refused}
    )


def publish_raw(warehouse: Warehouse, raw: RawLayer) -> RawLayer:
    """Overwrite raw tables from existing DataFrames and return the stored results."""
    return dict(
        zip(raw, warehouse.publish_all({f"raw.{name}": df for name, df in raw.items()}))
    )


def publish_clean(
    warehouse: Warehouse, raw: DataFrame, source: SourceSpec
) -> DataFrame:
    """Overwrite a source's clean table and its quarantine table of rejected rows."""
    get_quarantine_rows = (
        cleaning.invalid_rows if source.repeats_expected else cleaning.rejected_rows
    )
    clean, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            f"clean.{source.name}", cleaning.clean_rows(raw, source)
        ),
        lambda: warehouse.publish(
            f"quarantine.{source.name}", get_quarantine_rows(raw, source)
        ),
    )
    return clean


def publish_market(
    warehouse: Warehouse,
    raw: RawLayer,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
    genre_columns: bool = False,
) -> None:
    """Overwrite the market and comparison marts from the stored clean layer, computing the market summary once."""
    eligible = eligible_competitors(warehouse.read("clean.competitor"), rules, bounds)
    content, extra_metrics = warehouse.read("clean.self_content"), {}
    if genre_columns:
        eligible, content, extra_metrics = (
            flag_genre(eligible, rules),
            flag_genre(content, rules),
            marts.GENRE_METRICS,
        )
    market = checkpointed(marts.market_summary(eligible, bounds, **extra_metrics))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.publish(
            "mart.competitor_segment", market.drop(*marts.COHORT_METRICS)
        ),
        lambda: publish_comparison(
            warehouse, market, content, raw, bounds, **extra_metrics
        ),
    )


def publish_comparison(
    warehouse: Warehouse,
    market: DataFrame,
    content: DataFrame,
    raw: RawLayer,
    bounds: Bounds = Bounds(),
    **extra_metrics: str,
) -> DataFrame:
    """Overwrite the comparison mart, and warn about subjects excluded for having no subscriber count."""
    daily_raw = raw[SELF_DAILY.name]

    def publish_mart() -> DataFrame:
        comparison = marts.strategy_comparison(
            market,
            content,
            marts.latest_subscribers(daily_raw),
            bounds,
            **extra_metrics,
        )
        return warehouse.publish("mart.strategy_comparison", comparison)

    def warn_excluded_subjects() -> None:
        excluded_subjects = marts.subjects_without_subscribers(
            daily_raw, raw[SELF_CONTENT.name]
        )
        count, example_id = excluded_subjects.selectExpr(
            "count(*)", "min(subject_id)"
        ).first()
        if count:
            log.warning(
                "%d subjects, such as %d, have no subscriber count and get no comparison",
                count,
                example_id,
            )

    return run_concurrently(warehouse.spark, publish_mart, warn_excluded_subjects)[0]


def all_tables(warehouse: Warehouse, raw: RawLayer) -> dict[str, DataFrame]:
    """Return the given raw tables and the six stored downstream tables, keyed by name."""
    return {f"raw.{name}": df for name, df in raw.items()} | {
        name: warehouse.read(name) for name in TABLE_KEYS
    }


def publish_checks(warehouse: Warehouse, raw: RawLayer) -> None:
    """Write the quality, duplicate competitor key and human-readable comparison reports. Input tables are unchanged."""
    tables = all_tables(warehouse, raw)
    warehouse.publish_all(
        {
            "report.quality": quality.quality_report(tables),
            "report.repeated_keys": quality.duplicate_key_counts(
                tables["clean.competitor"], COMPETITOR.key
            ),
            "report.comparison": marts.comparison_report(
                tables["mart.strategy_comparison"]
            ),
        }
    )


def publish_rejections(
    warehouse: Warehouse, raw: DataFrame, source: SourceSpec
) -> DataFrame:
    """Quarantine every row excluded from the clean table, including duplicates, with its reason and raw values."""
    reasons = staged(
        cleaning.rejected_rows(raw, source).selectExpr(
            "row_no", "reason", "bad_columns", "kept_row_no"
        )
    )
    return warehouse.publish(f"quarantine.{source.name}", raw.join(reasons, "row_no"))


def load_exports_strictly(
    warehouse: Warehouse, raw: DataFrame, source: SourceSpec
) -> DataFrame:
    """Overwrite the clean rows of each subject whose export passes validation, and return the validation results.

    A rejected export leaves its subject's existing rows unchanged.
    """
    validation_results = staged(quality.validate_exports(raw, source))
    accepted_subjects = validation_results.filter("accepted").select("subject_id")
    valid_rows = cleaning.filter_valid_rows(raw, source).drop("row_no")
    accepted_rows = lookup_join(
        valid_rows, accepted_subjects, ["subject_id"], "left_semi"
    )
    warehouse.table(f"clean.{source.name}").replace_groups(
        accepted_subjects, accepted_rows
    )
    warehouse.update_catalog(f"clean.{source.name}")
    return validation_results
