"""Robustness checks for the findings: sensitivity analyses, significance tests and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichescope.analysis import bootstrap, history, inference, sensitivity
from nichescope.config import MARKET_GROUP
from nichescope.operators.cleaning import COMPETITOR, SELF_CONTENT
from nichescope.plans.inputs import Inputs
from nichescope.session import new_scratch_path
from nichescope.sources.tables import StoredTable


def dedup_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the deduplication key and the choice of retained snapshot affect the market mart."""
    data = Inputs(spark, data_dir)
    return sensitivity.dedup_policy_impact(data.raw(COMPETITOR), data.rules)


def pattern_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how matching keywords as wildcard patterns affects the market mart."""
    data = Inputs(spark, data_dir)
    return sensitivity.pattern_rule_impact(data.raw(COMPETITOR), data.rules)


def market_history_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill market metrics as of each collection date to show whether the findings have stabilised."""
    data = Inputs(spark, data_dir)
    table = StoredTable(
        spark,
        f"{target or new_scratch_path(spark)}/market_history",
        ["as_of", *MARKET_GROUP],
    )
    return table.replace(history.market_history(data.sightings(), data.rules))


def market_size_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market size to distinguish a small niche from an under-sampled one."""
    data = Inputs(spark, data_dir)
    return history.market_size_estimate(data.sightings(), data.rules)


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort metrics over a grid of duration and channel size thresholds."""
    data = Inputs(spark, data_dir)
    return sensitivity.threshold_sensitivity(data.raw(COMPETITOR), data.rules)


def hidden_subscriber_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how channels with hidden subscriber counts, which are treated as small, affect each cohort's mean."""
    return sensitivity.hidden_subscriber_impact(Inputs(spark, data_dir).eligible())


def channel_weighted_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute segment metrics with every channel weighted equally."""
    return sensitivity.channel_weighted_segment(Inputs(spark, data_dir).eligible())


def viral_outlier_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much viral outliers skew each mean."""
    return sensitivity.viral_outlier_impact(Inputs(spark, data_dir).eligible())


def robust_mean_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an outlier-robust mean view count per segment."""
    return sensitivity.robust_mean_views(Inputs(spark, data_dir).eligible())


def bootstrap_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each similar-scale mean."""
    return bootstrap.bootstrap_mean_interval(Inputs(spark, data_dir).eligible())


def subscriber_view_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether views correlate with subscribers, as the channel size adjustment assumes."""
    return inference.subscriber_view_correlation(Inputs(spark, data_dir).eligible())


def view_elasticity_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of views with respect to subscriber count."""
    return inference.view_elasticity_fit(Inputs(spark, data_dir).eligible())


def segment_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a rank test of whether niche videos get more views than mainstream ones."""
    data = Inputs(spark, data_dir)
    return inference.segment_rank_test(data.eligible(), data.table("publish_periods"))


def self_vs_market_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each subject's videos differ significantly from those of similar-scale competitors."""
    data = Inputs(spark, data_dir)
    return inference.self_vs_market_test(data.clean(SELF_CONTENT), data.eligible())
