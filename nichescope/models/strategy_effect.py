"""Estimate the niche strategy's effect on views, adjusting for its smaller channels and newer videos.

Inverse propensity weighting balances the two segments: each video is weighted by the inverse probability of its
strategy, given its channel size and age.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Row

from nichescope.config import ACTIVE_SINCE, OWN_STRATEGY, VIDEO_TYPES
from nichescope.models.linear import fit_weights, linear_score
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed, run_concurrently


def estimate_strategy_effect(
    eligible: DataFrame, recent_from: date = ACTIVE_SINCE
) -> DataFrame:
    """Return the raw and weighted ratios of niche to mainstream geometric mean views, per video type."""
    # Pre-aggregate videos with identical features and labels, so that each fitting iteration reads few rows.
    cells = checkpointed(
        aggregate(
            eligible.filter(
                "published_at IS NOT NULL AND channel_subscriber_count > 0 AND view_count >= 0"
            ),
            [
                "video_type",
                f"strategy_segment = '{OWN_STRATEGY}' AS own",
                f"published_at >= DATE'{recent_from}' AS recent",
                "ln(channel_subscriber_count) AS log_size",
            ],
            videos="count(*)",
            log_views="sum(log1p(view_count))",
        )
    )
    age_groups = aggregate(
        cells,
        ["video_type", "recent"],
        own_low="min(if(own, log_size, NULL))",
        own_high="max(if(own, log_size, NULL))",
        other_low="min(if(own, NULL, log_size))",
        other_high="max(if(own, NULL, log_size))",
        sizes_vary="min(log_size) < max(log_size)",
    ).collect()
    fit_tasks = (
        partial(
            _fit_propensity_log_odds,
            cells.filter(f"video_type = '{name}'"),
            [row for row in age_groups if row.video_type == name],
        )
        for name in VIDEO_TYPES
    )
    log_odds_by_type = zip(
        VIDEO_TYPES, run_concurrently(cells.sparkSession, *fit_tasks)
    )
    log_odds = f"CASE video_type {' '.join(f'WHEN {name!r} THEN {expr}' for name, expr in log_odds_by_type)} END"

    def geometric_mean_ratio(weight: str) -> str:
        mean_template = f"try_divide(sum({weight} * log_views) FILTER ({{0}}), sum({weight} * videos) FILTER ({{0}}))"
        return f"exp({mean_template.format('WHERE own')} - {mean_template.format('WHERE NOT own')})"

    return aggregate(
        cells.selectExpr("*", f"1 + exp(if(own, -1, 1) * {log_odds}) AS weight"),
        ["video_type"],
        own_count="sum(if(own, videos, 0))",
        mainstream_count="sum(if(own, 0, videos))",
        raw_ratio=geometric_mean_ratio("1"),
        adjusted_ratio=geometric_mean_ratio("weight"),
    ).filter("own_count > 0 AND mainstream_count > 0")


def _fit_propensity_log_odds(cells: DataFrame, ages: list[Row]) -> str:
    """Return a SQL expression for the fitted log odds of the niche strategy, which is null if no finite fit exists.

    This happens exactly when the data is separable: an age group has only one strategy, or channel size separates
    the strategies in the same direction in every age group.
    """
    if any(row.own_low is None or row.other_low is None for row in ages):
        return "double(NULL)"
    features = {"recent": "recent"} if len(ages) > 1 else {}
    if any(row.sizes_vary for row in ages):
        if all(row.own_high <= row.other_low for row in ages) or all(
            row.other_high <= row.own_low for row in ages
        ):
            return "double(NULL)"
        features["log_size"] = "log_size"
    if not features:
        # A constant weight cancels out of both means.
        return "0D"
    estimator = GeneralizedLinearRegression(
        family="binomial", weightCol="videos", maxIter=100, tol=1e-9
    )
    return linear_score(
        fit_weights(estimator, cells.selectExpr("*", "double(own) AS label"), features),
        features,
    )
