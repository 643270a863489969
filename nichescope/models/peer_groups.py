"""Cluster competitor channels by size, views and format mix, as an alternative to a single subscriber threshold."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from nichescope.functions.sql import double
from nichescope.models.linear import assemble_features, fit_to_convergence
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed

CHANNEL_FEATURES = {
    "log_subscribers": "log1p(max(channel_subscriber_count))",
    # Sum as decimals to avoid floating-point error that depends on row order.
    "mean_log_views": "double(sum(CAST(log1p(view_count) AS DECIMAL(18, 15)))) / count(*)",
    "shorts_share": "count_if(video_type = 'shorts') / count(*)",
}

_CHANNELS_PER_PARTITION = 25_000


def channel_peer_groups(
    eligible: DataFrame, group_count: int = 8, seed: int = 0
) -> DataFrame:
    """Return each channel's features and k-means `peer_group`, with groups numbered by ascending channel size."""
    valid_videos = eligible.filter(
        "channel_id IS NOT NULL AND channel_subscriber_count > 0 AND view_count >= 0"
    )
    channels = checkpointed(aggregate(valid_videos, ["channel_id"], **CHANNEL_FEATURES))
    moment_exprs = (
        f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
        for name in CHANNEL_FEATURES
    )
    count, *moments = channels.selectExpr("count(*)", *moment_exprs).first()
    scaled_features = [
        f"({name} - {double(round(mean, 6))}) / {stddev:.6e}"
        for name, (mean, stddev) in zip(CHANNEL_FEATURES, moments)
        if stddev
    ]
    if not scaled_features:
        return channels.selectExpr("*", "0 AS peer_group")

    # K-means initialization depends on partitioning and row order, so repartition and sort deterministically.
    repartitioned = channels.repartition(
        math.ceil(count / _CHANNELS_PER_PARTITION), "channel_id"
    )
    train_df = assemble_features(
        repartitioned.sortWithinPartitions("channel_id"), scaled_features
    )
    model = fit_to_convergence(
        KMeans(k=group_count, seed=seed, maxIter=1000, tol=0.01), train_df
    )
    distance_exprs = ", ".join(
        " + ".join(
            f"pow({feature} - {double(coordinate)}, 2)"
            for feature, coordinate in zip(scaled_features, centroid)
        )
        for centroid in sorted(
            tuple(centroid.round(8)) for centroid in model.clusterCenters()
        )
    )
    return channels.selectExpr("*", f"array({distance_exprs}) AS distances").selectExpr(
        *channels.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS peer_group",
    )


def peer_group_centroids(channels: DataFrame) -> DataFrame:
    """Return the channel count and mean feature values of each peer group."""
    return aggregate(
        channels,
        ["peer_group"],
        channel_count="count(*)",
        **{name: f"avg({name})" for name in CHANNEL_FEATURES},
    )
