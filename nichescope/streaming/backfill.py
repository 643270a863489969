"""Backfill an incremental job by replaying archived tables through it, one batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from nichescope.functions.sql import all_of
from nichescope.session import run_concurrently
from nichescope.streaming.batches import read_landing_stream


def cut_deliveries(table: DataFrame, arrival: str, count: int) -> list[DataFrame]:
    """Split a table into `count` batches of roughly equal size, by consecutive ranges of the integer column `arrival`."""
    percentages = ", ".join(f"{index / count}D" for index in range(count))
    quantiles = (
        table.selectExpr(
            f"percentile_approx({arrival}, array({percentages}), 100)"
        ).first()[0]
        or [0] * count
    )
    boundaries = quantiles[1:]
    lower_bounds = ["true", *(f"{arrival} > {boundary}" for boundary in boundaries)]
    upper_bounds = [*(f"{arrival} <= {boundary}" for boundary in boundaries), "true"]
    return [
        table.filter(all_of(predicates))
        for predicates in zip(lower_bounds, upper_bounds)
    ]


def backfill(
    tables: Mapping[str, DataFrame],
    arrival: str,
    landing_path: str,
    job: Callable[[Mapping[str, DataFrame]], DataFrame],
    num_batches: int = 2,
) -> DataFrame:
    """Write the tables to `landing_path` in batches, run the job after each batch, and return its last result.

    The job receives one stream per table and resumes from its checkpoint on every run.
    """
    spark = next(iter(tables.values())).sparkSession
    stream_sources = {
        name: (f"{landing_path}/{name}", table.schema) for name, table in tables.items()
    }
    table_batches = run_concurrently(
        spark,
        *(
            partial(cut_deliveries, table, arrival, num_batches)
            for table in tables.values()
        ),
    )
    for batch_dfs in zip(*table_batches):
        writes = (
            partial(df.write.parquet, f"{landing_path}/{name}", "append")
            for name, df in zip(tables, batch_dfs)
        )
        run_concurrently(spark, *writes)
        result = job(
            {
                name: read_landing_stream(spark, *source)
                for name, source in stream_sources.items()
            }
        )
    return result
