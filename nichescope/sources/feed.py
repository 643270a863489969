"""CSV storage for the competitor feed and for reports read by people and external tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from nichescope.schemas import FEED_FIELDS
from nichescope.sources.tables import FileFormat, StoredTable

# UTF-8 with a header in every file and RFC 4180 quoting. Null is written as an empty field and an empty string as
# `""`. To distinguish them on read, `nullValue` must be a sentinel that never occurs in the data.
CSV = FileFormat(
    "csv",
    read_options={
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "nullValue": "\uffff\ufffe",
        "mode": "FAILFAST",
    },
    write_options={
        "header": "true",
        "escape": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
)


def csv_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a stored table backed by CSV files."""
    return StoredTable(spark, path, file_format=CSV)


def to_feed_layout(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Select the twelve feed columns as strings, sorted by `order_by` both across and within output files."""
    return df.orderBy(*order_by).selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in FEED_FIELDS)
    )


def read_feed(feed: StoredTable) -> DataFrame:
    """Read a feed and add a `row_no` column that sorts its rows in append order."""
    sort_exprs = {
        "append": "bigint(left(substring_index(_metadata.file_path, '/', -2), 10))",
        "part": "int(split_part(_metadata.file_name, '-', 2))",
        "file": "int(substring_index(substring_index(_metadata.file_name, '-c', -1), '.', 1))",
        "position": "monotonically_increasing_id()",
    }
    row_no_expr = f"struct({', '.join(f'{expr} AS {name}' for name, expr in sort_exprs.items())}) AS row_no"
    return feed.read().selectExpr(row_no_expr, "*")
