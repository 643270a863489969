"""DataFrame helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

SEGMENT_OR_TOTAL = ("is_total", "strategy_segment")


def aggregate(rows: DataFrame, keys: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by columns or aliased expressions, and compute named aggregates."""
    return rows.groupBy(*map(expr, keys)).agg(
        *(expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune joins and unions with it."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def with_total_group(rows: DataFrame) -> DataFrame:
    """Emit every row twice: under its own `strategy_segment`, and under `all` with `is_total` set.

    Unlike `rollup`, this also works with windows and joins. A placeholder row, whose other columns are null, ensures
    that the total group exists even for empty input, so count a column rather than `*`.
    """
    groups = "array(struct(false, strategy_segment), struct(true, 'all' AS strategy_segment))"
    expanded_df = rows.selectExpr(
        f"inline({groups}) AS (is_total, strategy_segment)",
        "* EXCEPT (strategy_segment)",
    )
    return union_by_name(
        [
            expanded_df,
            rows.sparkSession.sql("SELECT true AS is_total, 'all' AS strategy_segment"),
        ]
    )
