"""Insert-only writes that skip rows whose key already exists in a stored table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nichescope.functions.sql import literal
from nichescope.sources.tables import StoredTable


def build_range_predicate(
    rows: DataFrame, column: str, stored_as: str | None = None
) -> str:
    """Build a BETWEEN predicate from a column's min and max in `rows`, so that a scan can skip files outside that range."""
    min_value, max_value = rows.selectExpr(
        f"CAST(min({column}) AS STRING)", f"CAST(max({column}) AS STRING)"
    ).first()
    return (
        "false"
        if min_value is None
        else f"{stored_as or column} BETWEEN {literal(min_value)} AND {literal(max_value)}"
    )


def filter_new_rows(
    rows: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key, a list of SQL expressions, is not in `stored_df`.

    The stored keys are first semi-joined to the incoming keys, so that a small batch never shuffles the whole table.
    """
    key_columns = [f"_key_{index}" for index in range(len(key))]
    key_exprs = [f"{expr} AS {name}" for expr, name in zip(key, key_columns)]
    existing_keys = stored_df.selectExpr(*key_exprs).join(
        rows.selectExpr(*key_exprs).distinct(), key_columns, "left_semi"
    )
    return (
        rows.selectExpr("*", *key_exprs)
        .join(existing_keys, key_columns, "left_anti")
        .drop(*key_columns)
    )


def append_unseen(
    table: StoredTable,
    rows: DataFrame,
    key: Sequence[str],
    label: str | None = None,
    near: str = "true",
) -> None:
    """Append the rows whose key is not yet in the table. Only stored rows matching the `near` predicate are checked."""
    table.append(
        (
            filter_new_rows(rows, table.read().filter(near), key)
            if table.exists()
            else rows
        ),
        label,
    )
