"""Statistical tests of the benchmark's assumptions and of the differences it reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nichescope.config import MAINSTREAM, MARKET_GROUP, OWN_STRATEGY, Bounds
from nichescope.operators.eligibility import (
    is_similar_scale,
    filter_and_classify_videos,
)
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join, publish_period_join
from nichescope.operators.ranks import cumulative_histogram, running_totals
from nichescope.session import checkpointed


def _has_distinct_values(column: str) -> str:
    """Build a SQL aggregate that checks a column is not constant. Rounding error makes a variance check unreliable."""
    return f"min({column}) < max({column})"


def subscriber_view_correlation(eligible: DataFrame) -> DataFrame:
    """Correlate views with subscribers (Pearson and Spearman). Excludes 0 subscribers, which may be a hidden count."""
    valid = eligible.filter("view_count >= 0 AND channel_subscriber_count > 0")
    videos = checkpointed(
        valid.selectExpr(
            *MARKET_GROUP, "channel_subscriber_count AS x", "view_count AS y"
        )
    )
    ranked = videos
    for column in ("x", "y"):
        histogram = cumulative_histogram(videos, MARKET_GROUP, column)
        mid_ranks = histogram.selectExpr(
            *MARKET_GROUP, column, f"n_so_far - (n - 1) / 2 AS {column}_rank"
        )
        ranked = lookup_join(ranked, mid_ranks, [*MARKET_GROUP, column], "inner")

    def build_correlation_expr(x: str, y: str) -> str:
        ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        return f"CASE WHEN {_has_distinct_values('x')} AND {_has_distinct_values('y')} THEN {ratio} END"

    return aggregate(
        ranked,
        MARKET_GROUP,
        video_count="count(*)",
        pearson=build_correlation_expr("x", "y"),
        spearman=build_correlation_expr("x_rank", "y_rank"),
    )


def view_elasticity_fit(eligible: DataFrame, at_subscribers: int = 201) -> DataFrame:
    """Fit a power law of views against subscribers. The size correction assumes an `elasticity` of 1."""
    log_values = eligible.filter(
        "view_count > 0 AND channel_subscriber_count > 0"
    ).selectExpr(
        *MARKET_GROUP, "ln(channel_subscriber_count) AS x", "ln(view_count) AS y"
    )
    slope = (
        f"if({_has_distinct_values('y')}, try_divide(covar_pop(x, y), var_pop(x)), 0)"
    )
    fits = aggregate(
        log_values,
        MARKET_GROUP,
        video_count="count(*)",
        mean_x="avg(x)",
        mean_y="avg(y)",
        elasticity=f"CASE WHEN {_has_distinct_values('x')} THEN {slope} END",
        variance_ratio=f"CASE WHEN {_has_distinct_values('y')} THEN try_divide(var_pop(x), var_pop(y)) END",
    )
    return fits.selectExpr(
        *MARKET_GROUP,
        "video_count",
        "mean_y - elasticity * mean_x AS intercept",
        "elasticity",
        "elasticity * elasticity * variance_ratio AS r_squared",
        f"exp(mean_y + elasticity * (ln({at_subscribers}) - mean_x)) AS views_at_{at_subscribers}",
    )


def segment_rank_test(eligible: DataFrame, periods: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test of whether niche videos get more views than mainstream ones, per period and type.

    U is computed from the cumulative count of mainstream videos below each view count, which avoids a pairwise join.
    """
    group_cols = ["period_name", "video_type"]
    histogram = aggregate(
        publish_period_join(eligible.filter("view_count IS NOT NULL"), periods),
        [*group_cols, "view_count"],
        own=f"count_if(strategy_segment = '{OWN_STRATEGY}')",
        mainstream=f"count_if(strategy_segment = '{MAINSTREAM}')",
    )
    stats = aggregate(
        running_totals(histogram, group_cols, "view_count", ["mainstream"]),
        group_cols,
        own_count="sum(own)",
        mainstream_count="sum(mainstream)",
        u_statistic="sum(own * (mainstream_so_far - mainstream / 2))",
        pairs="CAST(sum(own) AS DOUBLE) * sum(mainstream)",
        n="CAST(sum(own + mainstream) AS DOUBLE)",
        ties="sum(pow(own + mainstream, 3) - (own + mainstream))",
        varies="count(*) > 1",
    )
    u_stddev = "sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1))))"
    return stats.filter("pairs > 0").selectExpr(
        *group_cols,
        "own_count",
        "mainstream_count",
        "u_statistic",
        "u_statistic / pairs AS win_probability",
        f"CASE WHEN varies THEN (u_statistic - pairs / 2) / {u_stddev} END AS z_score",
    )


def self_vs_market_test(
    content: DataFrame, eligible: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Run Welch's t-test of each subject's log views against those of each similar-scale cohort."""
    subject_stats = _log_view_stats(
        filter_and_classify_videos(content, bounds),
        ["subject_id", "video_type"],
        "self",
    )
    cohort_stats = _log_view_stats(
        eligible.filter(is_similar_scale(bounds)), MARKET_GROUP, "market"
    )
    diff_variance = "(self_error + market_error)"
    dof_denominator = "pow(self_error, 2) / (self_count - 1) + pow(market_error, 2) / (market_count - 1)"
    return subject_stats.join(broadcast(cohort_stats), "video_type").selectExpr(
        "subject_id",
        *MARKET_GROUP,
        "self_count",
        "market_count",
        "exp(self_mean - market_mean) AS view_ratio",
        f"try_divide(self_mean - market_mean, sqrt({diff_variance})) AS t_statistic",
        f"try_divide(pow({diff_variance}, 2), {dof_denominator}) AS degrees_of_freedom",
    )


def _log_view_stats(videos: DataFrame, keys: Sequence[str], prefix: str) -> DataFrame:
    """Compute the count, mean and squared standard error of log views for each group with at least two rows."""
    log_views = videos.filter("view_count >= 0").selectExpr(
        *keys, "log1p(view_count) AS y"
    )
    aggs = {
        "count": "count(*)",
        "mean": "avg(y)",
        "error": f"if({_has_distinct_values('y')}, var_samp(y), 0) / count(*)",
    }
    return aggregate(
        log_views, keys, **{f"{prefix}_{name}": sql for name, sql in aggs.items()}
    ).filter(f"{prefix}_count > 1")
