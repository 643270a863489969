"""Data quality checks for row counts, nulls, key violations and cast failures."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from nichescope.functions.forms import INTEGER, missing
from nichescope.functions.sql import literal
from nichescope.operators.cleaning import (
    COMPETITOR,
    TOTAL_LABEL,
    SourceSpec,
    clean_rows,
    all_not_null,
)
from nichescope.operators.frames import aggregate, union_by_name

REQUIRED_DAILY_COLUMNS = ("date", "views", "watch_time_minutes")


class KeyViolation(ValueError):
    """Raised when a table has a null or duplicate key."""


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` for each `table_name`, including empty tables."""
    return union_by_name(
        df.selectExpr(f"{literal(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def null_row_count(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows with a null in any of the columns, returning a single `null_count` row."""
    return df.selectExpr(f"count_if(NOT {all_not_null(*columns)}) AS null_count")


def duplicate_key_counts(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count`."""
    return aggregate(df, key_cols, row_count="count(*)").filter("row_count > 1")


def key_violations(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return keys that are duplicated or contain a null, with their `row_count`."""
    return aggregate(df, key_cols, row_count="count(*)").filter(
        f"row_count > 1 OR NOT {all_not_null(*key_cols)}"
    )


def enforce_primary_key(
    df: DataFrame, key_cols: Sequence[str], table_name: str
) -> None:
    """Raise `KeyViolation` with an example if any key is duplicated or contains a null."""
    violation = key_violations(df, key_cols).first()
    if violation:
        raise KeyViolation(
            f"{table_name} has a null or repeated key, such as {violation.asDict()}"
        )


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the standard warehouse checks as rows of `check_name`, `table_name` and `result`."""
    row_counts_df = table_row_counts(tables).selectExpr(
        "'row_count'", "table_name", "row_count"
    )
    null_count_df = null_row_count(tables["clean.self_daily"], REQUIRED_DAILY_COLUMNS)
    duplicates_df = duplicate_key_counts(tables["clean.competitor"], COMPETITOR.key)
    return (
        row_counts_df.union(
            null_count_df.selectExpr("'null_rows'", "'clean.self_daily'", "null_count")
        )
        .union(
            duplicates_df.selectExpr(
                "'duplicate_keys'", "'clean.competitor'", "count(*)"
            )
        )
        .toDF("check_name", "table_name", "result")
    )


def column_profile(
    table_name: str, df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Profile each column for the data dictionary. Exact counts take one scan and one shuffle of distinct values."""
    casts_sql = ", ".join(f"CAST({column} AS STRING)" for column in df.columns)
    unpivoted_df = df.selectExpr(f"posexplode(array({casts_sql})) AS (place, value)")
    counts_df = aggregate(
        aggregate(unpivoted_df, ["place", "value"], copies="count(*)"),
        ["place + 1 AS position"],
        row_count="sum(copies)",
        null_count="sum(if(value IS NULL, copies, 0))",
        distinct_count="count(value)",
    )
    schema_values_sql = ", ".join(
        f"({literal(table_name)}, {literal(column)}, {position}, {literal(data_type)}, {column in key_cols})"
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    schema_df = df.sparkSession.sql(
        f"VALUES {schema_values_sql} AS t (table_name, column_name, position, data_type, is_key)"
    )
    metric_exprs = (
        f"coalesce({metric}, 0) AS {metric}" for metric in counts_df.columns[1:]
    )
    return schema_df.join(counts_df, "position", "left").selectExpr(
        *schema_df.columns, *metric_exprs
    )


def duplicate_keys(raw_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the duplicate keys in a raw table. A `variant_count` above 1 means the rows have conflicting values."""
    variants_df = aggregate(
        raw_df.filter(all_not_null(*key_cols)),
        [name for name in raw_df.columns if name != "row_no"],
        copies="count(*)",
        first_row_no="min(row_no)",
        last_row_no="max(row_no)",
    )
    return aggregate(
        variants_df,
        key_cols,
        row_count="sum(copies)",
        variant_count="count(*)",
        first_row_no="min(first_row_no)",
        last_row_no="max(last_row_no)",
    ).filter("row_count > 1")


def cast_violations(raw_df: DataFrame, source: SourceSpec) -> DataFrame:
    """Count the data rows with missing and malformed values for each typed column in one pass."""
    count_structs_sql = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS checked_rows, count_if({missing(name)}) AS missing_rows, "
        f"count_if({form.malformed(name)}) AS bad_rows)"
        for name, form in source.forms.items()
    )
    counts_df = raw_df.filter(source.is_data_row).selectExpr(
        f"array({count_structs_sql}) AS tallies"
    )
    return counts_df.selectExpr(
        f"{literal(source.raw_name)} AS source_table", "inline(tallies)"
    )


def validate_exports(raw_df: DataFrame, source: SourceSpec) -> DataFrame:
    """Validate each subject's export. It is `accepted` only if it has no malformed rows or duplicate keys."""
    key_counts_df = aggregate(
        raw_df,
        source.raw_key,
        data_rows=f"count_if({source.is_data_row})",
        malformed_rows=f"count_if({source.is_data_row} AND {source.is_malformed})",
    )
    return aggregate(
        key_counts_df,
        ["subject_id"],
        data_rows="sum(data_rows)",
        malformed_rows="sum(malformed_rows)",
        repeated_keys="count_if(data_rows > 1)",
    ).selectExpr("*", "malformed_rows = 0 AND repeated_keys = 0 AS accepted")


def reconcile_export_totals(
    raw_df: DataFrame, source: SourceSpec, views_col: str
) -> DataFrame:
    """Reconcile the views in each subject's total row with the sum of its clean rows.

    A difference means rows are missing from the export or were quarantined. The first well-formed total is used.
    """
    is_total = f"{source.raw_key[-1]} = {literal(TOTAL_LABEL)} AND {INTEGER.well_formed(views_col)}"
    totals_df = raw_df.filter(is_total).selectExpr(
        "subject_id", "row_no", f"{INTEGER.convert(views_col)} AS stated"
    )
    subjects_df = aggregate(
        union_by_name(
            [totals_df, clean_rows(raw_df, source).select("subject_id", views_col)]
        ),
        ["subject_id"],
        stated_views="min_by(stated, row_no)",
        loaded_views=f"coalesce(sum({views_col}), 0)",
    )
    return subjects_df.filter("stated_views IS NOT NULL").selectExpr(
        f"{literal(source.raw_name)} AS source_table",
        "*",
        "stated_views - loaded_views AS missing_views",
    )
