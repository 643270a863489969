"""Joins that handle skewed keys and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join to a lookup table in a way that lets adaptive query execution (AQE) split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle. A lookup that was just grouped by
    the join keys reuses its aggregation's shuffle instead. Adding a hash of the keys to the join forces a separate
    shuffle and gives the sort a cheap leading column. A small lookup is still broadcast.
    """
    key_hash = f"xxhash64({', '.join(join_keys)}) AS _key_hash"
    joined_df = df.selectExpr("*", key_hash).join(
        lookup.selectExpr("*", key_hash), ["_key_hash", *join_keys], how
    )
    return joined_df.drop("_key_hash")


def publish_period_join(videos: DataFrame, periods: DataFrame) -> DataFrame:
    """Add `period_name` to videos, with one row for each period that contains the `published_at` date.

    Each period is exploded into the months it overlaps, which turns the range join into an equi-join.
    """
    period_months = periods.filter("first_day <= last_day").selectExpr(
        "period_name",
        "first_day",
        "last_day",
        "explode(sequence(trunc(first_day, 'month'), last_day, INTERVAL 1 MONTH)) AS _month",
    )
    return (
        videos.selectExpr("*", "trunc(published_at, 'month') AS _month")
        .join(period_months, "_month")
        .filter("published_at BETWEEN first_day AND last_day")
        .drop("_month", "first_day", "last_day")
    )
