"""Exact ranks, medians and running totals for groups that are too large for one task.

A market has four groups, so a window partitioned by group would sort a quarter of the data in one task. These
operators instead use a histogram with one row per group and value, and split each group into narrow value buckets
(`_band`). One window sums the rows within each bucket, and another sums the bucket totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed

# A bucket's width is under 0.07% of its values' magnitude. About 130,000 buckets cover the full 64-bit range.
_BANDS_PER_DOUBLING = 1024


def running_totals(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add each measure's inclusive running total by value (`<measure>_so_far`) and group total (`<measure>_in_group`).

    The histogram must have one row per group and numeric value. Groups, values and measures must not be null.
    """
    bucket_expr = f"CAST(signum({value_col}) * ceil(log2(1 + abs(CAST({value_col} AS DOUBLE))) * {_BANDS_PER_DOUBLING}) AS INT)"
    bucketed_df = checkpointed(histogram_df.selectExpr("*", f"{bucket_expr} AS _band"))
    partition_clause = f"PARTITION BY {', '.join(group_cols)}"
    offsets_df = aggregate(
        bucketed_df,
        [*group_cols, "_band"],
        **{name: f"sum({name})" for name in measures},
    ).selectExpr(
        *group_cols,
        "_band",
        *(
            f"sum({name}) OVER ({partition_clause} ORDER BY _band) - {name} AS _{name}_before"
            for name in measures
        ),
        *(
            f"sum({name}) OVER ({partition_clause}) AS {name}_in_group"
            for name in measures
        ),
    )
    bucket_window = f"OVER ({partition_clause}, _band ORDER BY {value_col})"
    return bucketed_df.join(offsets_df, [*group_cols, "_band"]).selectExpr(
        *histogram_df.columns,
        *(
            f"_{name}_before + sum({name}) {bucket_window} AS {name}_so_far"
            for name in measures
        ),
        *(f"{name}_in_group" for name in measures),
    )


def cumulative_histogram(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return one row per group and non-null value, with its count `n`, `n_so_far` and `n_in_group`."""
    histogram_df = aggregate(
        df.filter(f"{value_col} IS NOT NULL"),
        [*group_cols, value_col],
        n=f"sum({weight})",
    )
    return running_totals(histogram_df, group_cols, value_col, ["n"])


def median(value_col: str) -> str:
    """Return an aggregate expression for the exact median of a `cumulative_histogram`, as a decimal.

    For an even count, the two middle values are averaged.
    """
    lower = f"min(if(2 * n_so_far >= n_in_group, {value_col}, NULL))"
    upper = f"min(if(2 * n_so_far > n_in_group, {value_col}, NULL))"
    return f"((CAST({lower} AS DECIMAL(21, 1)) + {upper}) * 0.5)"


def lookup_running_totals(
    probe_df: DataFrame,
    population_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Look up the population's `<measure>`, `<measure>_so_far` and `<measure>_in_group` at each probe row's value.

    To avoid a range join, the probe values are added to the population's histogram with zero weight. The running
    totals are then joined back on group and value.
    """
    join_keys = [*group_cols, value_col]
    combined_df = union_by_name(
        [population_df.select(*join_keys, *measures), probe_df.select(*join_keys)]
    )
    histogram_df = aggregate(
        combined_df,
        join_keys,
        **{name: f"coalesce(sum({name}), 0)" for name in measures},
    )
    return lookup_join(
        probe_df,
        running_totals(histogram_df, group_cols, value_col, measures),
        join_keys,
        "inner",
    )
