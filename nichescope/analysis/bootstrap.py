"""Bootstrap confidence intervals for the mean views of similar-scale cohorts.

A resample of n videos is a multinomial draw over the distinct view counts. Sampling runs in two stages, first
across shards of those values and then within each shard, which is exact and lets shards be processed independently.
Shards are assigned by hashing only the value, so each cohort's interval is independent of the other cohorts.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from nichescope.config import MARKET_GROUP, Bounds
from nichescope.operators.eligibility import is_similar_scale
from nichescope.operators.frames import aggregate
from nichescope.schemas import build_string_schema
from nichescope.session import checkpointed

_MAX_DRAWS_PER_BATCH = 2_000_000


def bootstrap_mean_interval(
    eligible: DataFrame,
    bounds: Bounds = Bounds(),
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 0,
    shards: int = 16,
) -> DataFrame:
    """Compute a percentile interval for each cohort's mean views. Deterministic for a given input and seed."""
    cohort = eligible.where(f"{is_similar_scale(bounds)} AND view_count IS NOT NULL")
    histogram = checkpointed(
        aggregate(cohort, [*MARKET_GROUP, "view_count"], n="count(*)")
    )
    sharded = histogram.selectExpr(
        "*", f"pmod(xxhash64(view_count), {shards}) AS shard"
    )
    shard_key = [*MARKET_GROUP, "shard"]

    def make_rng(key: tuple) -> np.random.Generator:
        return np.random.default_rng(
            [seed, *(zlib.crc32(str(part).encode()) for part in key)]
        )

    def sample_across_shards(group: tuple, sizes: pd.DataFrame) -> pd.DataFrame:
        sizes = sizes.sort_values("shard")
        draws = make_rng(group).multinomial(
            sizes.videos.sum(), sizes.videos / sizes.videos.sum(), resamples
        )
        return sizes[shard_key].assign(draws=list(draws.T))

    def sample_within_shard(
        key: tuple, counts: pd.DataFrame, allocation: pd.DataFrame
    ) -> pd.DataFrame:
        counts = counts.sort_values("view_count")
        draws = allocation.draws.iloc[0]
        rng = make_rng(key)
        probabilities = (counts.n / counts.n.sum()).to_numpy()
        views = counts.view_count.to_numpy(float)
        batches = np.array_split(
            draws,
            min(math.ceil(resamples * len(counts) / _MAX_DRAWS_PER_BATCH), resamples),
        )
        sums = np.concatenate(
            [
                (rng.multinomial(batch, probabilities) * views).sum(axis=1)
                for batch in batches
            ]
        )
        group = dict(zip(MARKET_GROUP, key))
        return pd.DataFrame(
            {**group, "resample": range(resamples), "videos": draws, "views": sums}
        )

    group_schema = build_string_schema(MARKET_GROUP)
    sizes = aggregate(sharded, shard_key, videos="sum(n)").groupBy(*MARKET_GROUP)
    allocations = sizes.applyInPandas(
        sample_across_shards, f"{group_schema}, shard LONG, draws ARRAY<LONG>"
    )
    cogrouped = sharded.groupBy(*shard_key).cogroup(allocations.groupBy(*shard_key))
    samples = cogrouped.applyInPandas(
        sample_within_shard, f"{group_schema}, resample INT, videos LONG, views DOUBLE"
    )
    means = aggregate(
        samples, [*MARKET_GROUP, "resample"], mean="sum(views) / sum(videos)"
    )
    tail_prob = (1 - confidence) / 2
    intervals = aggregate(
        means,
        MARKET_GROUP,
        ci_low=f"percentile(mean, {tail_prob}D)",
        ci_high=f"percentile(mean, {1 - tail_prob}D)",
    )
    observed = aggregate(
        histogram,
        MARKET_GROUP,
        video_count="sum(n)",
        mean_views="sum(n * CAST(view_count AS DOUBLE)) / sum(n)",
    )
    return observed.join(intervals, list(MARKET_GROUP))
