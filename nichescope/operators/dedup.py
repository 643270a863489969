"""Deduplication that handles heavily skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nichescope.operators.frames import aggregate

_NUM_SALT_BUCKETS = 4096

# Null and empty ids are indistinguishable in a CSV feed, so they are treated as the same video.
FEED_VIDEO_KEY = "coalesce(video_id, '')"
# Deduplication keys for a feed. Including the segment keeps a video once in each segment it appears in.
FEED_KEYS = {
    "video": (FEED_VIDEO_KEY,),
    "video-and-segment": (FEED_VIDEO_KEY, "strategy_segment"),
}


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first `limit` rows per key, ranked from 1 by the SQL ordering `order_by`.

    Spark applies limits below 1,000 within each input partition before the shuffle, so the task for a hot key
    receives `limit` rows per input partition rather than all of the key's rows.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_column}"
    return df.selectExpr("*", rank_expr).filter(f"{rank_column} <= {limit}")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the first row per key, with all columns. Unlike `dropDuplicates`, the result is deterministic."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


def first_sightings(
    feed: DataFrame, order_by: str = "row_no", key: str = "video"
) -> DataFrame:
    """Deduplicate a feed by `FEED_KEYS[key]`, keeping the first row even if it is invalid."""
    return first_per_key(feed, FEED_KEYS[key], order_by)


def find_duplicates(
    df: DataFrame, keys: Sequence[str], order_column: str, first_alias: str
) -> DataFrame:
    """Return the keys and `order_column` of each duplicate, with its key's first `order_column` value as `first_alias`.

    Keys must be non-null and `order_column` must be unique. Salting spreads a hot key's rows across the cluster, so
    only one small row per salt bucket is shuffled to a single partition. The hint forces a sort-merge join, which
    can spill: Spark greatly underestimates a narrow projection of a wide, compressed table and would broadcast it.
    """
    salted_df = df.selectExpr(
        *keys,
        order_column,
        f"pmod(xxhash64({order_column}), {_NUM_SALT_BUCKETS}) AS _salt",
    )
    buckets = aggregate(
        salted_df,
        [*keys, "_salt"],
        _earliest=f"min({order_column})",
        _latest=f"max({order_column})",
    )
    with_key_min = buckets.selectExpr(
        "*", f"min(_earliest) OVER (PARTITION BY {', '.join(keys)}) AS {first_alias}"
    )
    return (
        salted_df.join(
            with_key_min.filter(f"_latest > {first_alias}").hint("merge"),
            [*keys, "_salt"],
        )
        .filter(f"{order_column} > {first_alias}")
        .selectExpr(*keys, order_column, first_alias)
    )
