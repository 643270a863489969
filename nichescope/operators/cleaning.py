"""Convert raw text to typed, deduplicated tables and report every rejected row.

Each raw table is defined once, by a `SourceSpec`. Cleaning, quarantining and data quality checks all derive from
that spec, so they stay consistent. Raw rows include `row_no`, any unique value that sorts in arrival order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nichescope.functions.decimals import hours_to_minutes
from nichescope.functions.forms import (
    DATE,
    DATE_PATTERN,
    DECIMAL,
    DURATION,
    EXPORT_DATE,
    INTEGER,
    TIMESTAMP,
    TextFormat,
)
from nichescope.functions.sql import all_of, any_of, literal, full_match
from nichescope.operators.dedup import find_duplicates, first_per_key
from nichescope.operators.frames import union_by_name
from nichescope.session import checkpointed

# The label of the summary row in an analytics export ("total").
TOTAL_LABEL = "合計"


def matches_date_pattern(column: str) -> str:
    """Build a predicate for date-formatted text, which excludes totals and notes. The date need not be valid."""
    return f"({column} IS NOT NULL AND {full_match(column, DATE_PATTERN)})"


def is_not_total(column: str, label: str = TOTAL_LABEL) -> str:
    """Build a predicate that checks a key is neither null nor the summary row label."""
    return f"({column} IS NOT NULL AND {column} <> {literal(label)})"


def all_not_null(*columns: str) -> str:
    """Build a predicate that checks all given columns are non-null. Empty strings count as non-null."""
    return all_of(f"{column} IS NOT NULL" for column in columns)


@dataclass(frozen=True)
class SourceSpec:
    """Cleaning rules for one raw table.

    `is_data_row` filters out totals and other non-data rows, `forms` lists the columns to validate and cast,
    and `columns` projects the clean table from the typed columns. `raw_key` is `key` with its raw column names.
    If `repeats_expected` is set, duplicate keys are not errors and need not be quarantined.
    """

    name: str
    is_data_row: str
    forms: Mapping[str, TextFormat]
    raw_key: tuple[str, ...]
    key: tuple[str, ...]
    columns: tuple[str, ...]
    repeats_expected: bool = False

    @property
    def raw_name(self) -> str:
        """The name of the raw table."""
        return f"{self.name}_raw"

    @property
    def is_malformed(self) -> str:
        """A predicate for rows in which any validated column is malformed."""
        return any_of(
            text_format.malformed(column) for column, text_format in self.forms.items()
        )

    @property
    def is_valid(self) -> str:
        """A predicate for data rows with no null key columns and no malformed values."""
        return f"{self.is_data_row} AND {all_not_null(*self.raw_key)} AND NOT {self.is_malformed}"


def net_subscribers(
    gained: str = "subscribers_gained", lost: str = "subscribers_lost"
) -> str:
    """Build the `subscribers_net` expression, which is null if either count is null."""
    return f"{gained} - {lost} AS subscribers_net"


SELF_DAILY = SourceSpec(
    name="self_daily",
    is_data_row=matches_date_pattern("date_raw"),
    forms={
        "date_raw": DATE,
        "views": INTEGER,
        "watch_time_hours": DECIMAL,
        "subscribers_gained": INTEGER,
        "subscribers_lost": INTEGER,
        "engaged_views": INTEGER,
        "impressions": INTEGER,
        "impression_ctr": DECIMAL,
        "likes": INTEGER,
        "shares": INTEGER,
        "comments_added": INTEGER,
    },
    raw_key=("subject_id", "date_raw"),
    key=("subject_id", "date"),
    columns=(
        "subject_id",
        "date_raw AS date",
        "views",
        f"{hours_to_minutes('watch_time_hours')} AS watch_time_minutes",
        net_subscribers(),
        "engaged_views",
        "impressions",
        "impression_ctr",
        "likes",
        "shares",
        "comments_added",
    ),
)

SELF_CONTENT = SourceSpec(
    name="self_content",
    is_data_row=is_not_total("video_id"),
    forms={
        "published_at": EXPORT_DATE,
        "duration_seconds": INTEGER,
        "view_count": INTEGER,
        "like_count": INTEGER,
        "comment_count": INTEGER,
        "shares": INTEGER,
        "engaged_views": INTEGER,
        "subscribers_gained": INTEGER,
        "subscribers_lost": INTEGER,
        "impressions": INTEGER,
        "impression_ctr": DECIMAL,
    },
    raw_key=("subject_id", "video_id"),
    key=("subject_id", "video_id"),
    columns=(
        "subject_id",
        "video_id",
        "title",
        "published_at",
        "duration_seconds",
        "view_count",
        "like_count",
        "comment_count",
        "shares",
        "engaged_views",
        net_subscribers(),
        "impressions",
        "impression_ctr",
    ),
)

COMPETITOR = SourceSpec(
    name="competitor",
    is_data_row=all_not_null("video_id", "title"),
    forms={
        "published_at": DATE,
        "channel_subscriber_count": INTEGER,
        "view_count": INTEGER,
        "like_count": INTEGER,
        "comment_count": INTEGER,
        "duration": DURATION,
        "collected_at": TIMESTAMP,
    },
    raw_key=("video_id", "strategy_segment"),
    key=("video_id", "strategy_segment"),
    columns=(
        "video_id",
        "title",
        "published_at",
        "channel_id",
        "channel_title",
        "channel_subscriber_count",
        "view_count",
        "like_count",
        "comment_count",
        "duration AS duration_seconds",
        "strategy_segment",
        "collected_at",
    ),
    repeats_expected=True,
)

SOURCES = (SELF_DAILY, SELF_CONTENT, COMPETITOR)


def filter_valid_rows(raw: DataFrame, source: SourceSpec) -> DataFrame:
    """Return the valid rows with typed columns and `row_no`. Does not deduplicate."""
    formats = source.forms
    typed_columns = [
        f"{formats[name].convert(name)} AS {name}" if name in formats else name
        for name in raw.columns
    ]
    return (
        raw.filter(source.is_valid)
        .selectExpr(*typed_columns)
        .selectExpr(*source.columns, "row_no")
    )


def deduplicate_rows(valid_df: DataFrame, source: SourceSpec) -> DataFrame:
    """Deduplicate valid rows by key, keeping the first to arrive."""
    return first_per_key(valid_df, source.key, "row_no").drop("row_no")


def clean_rows(raw: DataFrame, source: SourceSpec) -> DataFrame:
    """Return the first valid row for each key, with typed columns."""
    return deduplicate_rows(filter_valid_rows(raw, source), source)


def invalid_rows(raw: DataFrame, source: SourceSpec) -> DataFrame:
    """Return the invalid raw rows with `reason` and `bad_columns` added. Also supports streaming DataFrames."""
    invalid_df = raw.filter(f"NOT ({source.is_valid})").selectExpr(
        "*", f"{_rejection_reason(source)} AS reason"
    )
    return invalid_df.selectExpr("*", _malformed_columns(source))


def rejected_rows(raw: DataFrame, source: SourceSpec) -> DataFrame:
    """Return all rows excluded from the clean table: `invalid_rows`, and duplicates with their key's `kept_row_no`.

    Duplicates retain only their key and `row_no`. Any valid row could be a duplicate, so retaining the other
    columns would require shuffling the entire raw table.
    """
    id_columns = ["row_no", *source.raw_key]
    payload = (
        f"struct({', '.join(name for name in raw.columns if name not in id_columns)})"
    )
    validated_df = checkpointed(
        raw.selectExpr(
            "*", f"if({source.is_valid}, NULL, {_rejection_reason(source)}) AS fault"
        ).selectExpr(
            *id_columns,
            "fault",
            f"CASE WHEN fault IS NOT NULL THEN {payload} END AS text",
        )
    )
    duplicates = find_duplicates(
        validated_df.filter("fault IS NULL"), source.raw_key, "row_no", "kept_row_no"
    )
    invalid_df = validated_df.filter("fault IS NOT NULL").selectExpr(
        *id_columns, "text.*", "fault AS reason"
    )
    return union_by_name(
        [
            invalid_df.selectExpr(*raw.columns, "reason", _malformed_columns(source)),
            duplicates.selectExpr("*", "'repeated_key' AS reason"),
        ]
    )


def _rejection_reason(source: SourceSpec) -> str:
    """Build an expression for the reason an invalid row is rejected."""
    return f"""CASE WHEN NOT {source.is_data_row} THEN 'filtered'
                    WHEN NOT {all_not_null(*source.raw_key)} THEN 'null_key' ELSE 'malformed' END"""


def _malformed_columns(source: SourceSpec) -> str:
    checks = ", ".join(
        f"'{name}', {source.forms[name].malformed(name)}"
        for name in sorted(source.forms)
    )
    malformed_names = (
        f"map_keys(map_filter(map({checks}), (name, malformed) -> malformed))"
    )
    return f"CASE WHEN reason = 'malformed' THEN array_join({malformed_names}, ',') END AS bad_columns"
