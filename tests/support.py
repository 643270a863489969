"""Test helpers for building small input tables and comparing results."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichescope.plans.definitions import definition
from nichescope.schemas import INPUT_TABLES
from nichescope.sources.folders import Folder

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def sample_folder(name: str) -> str:
    """Return the path to the named sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES.get(schema, schema)))
    records = [
        (
            row
            if isinstance(row, Mapping)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(schema: str, rows: Iterable[Mapping | Sequence]) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(schema, rows), INPUT_TABLES.get(schema, schema)
    )


def make_eligible_videos(rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame of eligible competitor videos, using defaults for unspecified columns."""
    defaults = {
        "title": "",
        "channel_id": "c",
        "strategy_segment": "own_strategy",
        "video_type": "regular",
        "published_at": date(2025, 1, 1),
        "channel_subscriber_count": 100,
        "view_count": 10,
        "duration_seconds": 100,
    }
    schema = """video_id STRING, title STRING, channel_id STRING, strategy_segment STRING, video_type STRING,
        published_at DATE, channel_subscriber_count LONG, view_count LONG, like_count LONG, duration_seconds LONG"""
    return make_df(
        schema, ({"video_id": f"v{i}", **defaults, **row} for i, row in enumerate(rows))
    )


def write_tables(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all input tables to `folder` as Parquet. Any missing from `tables` are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql_definition(name: str, folder: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the input tables in `folder`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection.sql(definition(name))


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return rows as tuples, sorted by their non-float values so floating-point error can't affect the order."""
    return sorted(
        map(tuple, rows),
        key=lambda row: [str(value) for value in row if not isinstance(value, float)],
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting the given column expressions first."""
    return sort_rows((df.selectExpr(*columns) if columns else df).collect())


def assert_rows(
    result: DataFrame | Iterable, expected: Iterable, tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows in any order, comparing floats within `tolerance`."""
    actual = (
        collect_sorted_rows(result)
        if isinstance(result, DataFrame)
        else sort_rows(result)
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        approx_row = (
            (
                pytest.approx(v, rel=tolerance, abs=tolerance)
                if isinstance(v, float)
                else v
            )
            for v in expected_row
        )
        assert actual_row == expected_row or actual_row == tuple(
            approx_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_definition(df: DataFrame, name: str, folder: str) -> None:
    """Assert that the columns, types and rows of `df` match the output of the named SQL definition."""
    expected = run_sql_definition(name, folder)
    expected_dtypes = [
        (n, _SPARK_TYPES.get(str(t), str(t).lower()))
        for n, t in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_rows(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final adaptive query execution plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def assert_plan_scales(rows: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, broadcast nested loop joins or row-at-a-time Python UDFs."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan


def get_broadcast_plans(rows: DataFrame) -> list[str]:
    """Return the subplans that Spark plans to broadcast based on size estimates."""
    matches = re.findall(
        r"(?m)^([ :]*)[:+]- BroadcastExchange.*((?:\n\1[: ] .*)+)",
        get_physical_plan(rows),
    )
    return [subplan for _, subplan in matches]


@contextmanager
def stored_plans_checked(
    check: Callable[[DataFrame], None] = assert_plan_scales,
) -> Iterator[None]:
    """Run `check` on every written or checkpointed DataFrame, since the final plan omits their lineage."""
    original_write = ClassicDataFrame.write.fget
    original_checkpoint = ClassicDataFrame.checkpoint

    def run_check(rows: DataFrame) -> DataFrame:
        check(rows)
        return rows

    with (
        patch.object(
            ClassicDataFrame,
            "write",
            property(lambda rows: original_write(run_check(rows))),
        ),
        patch.object(
            ClassicDataFrame,
            "checkpoint",
            lambda rows: original_checkpoint(run_check(rows)),
        ),
    ):
        yield


def count_parquet_rows(folder: str | Path) -> int:
    """Count the rows in all Parquet files under a folder, including files from earlier writes."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("*.parquet")
    )


@contextmanager
def session_settings(settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override configuration on the shared Spark session."""
    conf = SparkSession.active().conf
    original_settings = {name: conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a crash between writing and publishing the table's files, and assert that the block raises."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table_name}"):
            raise RuntimeError("stopped on purpose")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
