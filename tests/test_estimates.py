"""Test sketches, confidence intervals and statistics against brute-force results and on small or constant groups."""

from __future__ import annotations

import numpy as np
import pytest

from nichescope.analysis import bootstrap, inference, sensitivity
from nichescope.config import MARKET_GROUP
from nichescope.plans import evidence, market
from nichescope.plans.inputs import Inputs
from tests.support import (
    assert_rows,
    run_sql_definition,
    make_eligible_videos,
    collect_sorted_rows,
    sample_folder,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder) -> str:
    return odd_folder if request.param == "odd" else sample_folder("sf0.01")


def views_by_group(folder: str, condition: str = "true") -> dict[tuple, np.ndarray]:
    videos = (
        run_sql_definition("eligible_competitors", folder)
        .filter(f"view_count IS NOT NULL AND {condition}")
        .df()
    )
    return {
        key: group.view_count.to_numpy(float)
        for key, group in videos.groupby(list(MARKET_GROUP))
    }


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    videos = (
        run_sql_definition("clean_competitor", folder)
        .filter("channel_subscriber_count IS NOT NULL")
        .df()
    )
    rows = market.approx_channel_size_quantiles(spark, folder).collect()
    assert len(rows) == 6 * (videos.strategy_segment.nunique() + 1)
    for row in rows:
        sizes = videos[
            row.is_total | (videos.strategy_segment == row.strategy_segment)
        ].channel_subscriber_count
        min_rank = (sizes < row.subscribers).sum() + 1
        max_rank = (sizes <= row.subscribers).sum()
        tolerance = 0.002 * len(sizes) + 1
        assert row.value_count == len(sizes) and min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(sizes) * row.percent_point / 100
            <= max_rank + tolerance
        )


def test_saturation_is_within_five_percent(spark, folder):
    records = (
        run_sql_definition("valid_competitor", folder)
        .filter("collected_at IS NOT NULL")
        .df()
    )
    records["day"] = records.collected_at.dt.date
    rows = market.approx_collection_saturation(spark, folder).collect()
    assert len(rows) == records.groupby(["strategy_segment", "day"]).ngroups
    for row in rows:
        seen = records[
            (records.strategy_segment == row.strategy_segment)
            & (records.day <= row.collected_on)
        ]
        assert row.row_count == (seen.day == row.collected_on).sum()
        assert row.videos_to_date == pytest.approx(seen.video_id.nunique(), rel=0.05)
        assert row.channels_to_date == pytest.approx(
            seen.channel_id.nunique(), rel=0.05
        )


def huber_by_bisection(views: np.ndarray) -> tuple:
    median = np.median(views)
    delta = 2 * np.median(np.abs(views - median))
    low, high = (views.min(), views.max()) if delta else (median, median)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if np.clip(views - middle, -delta, delta).sum() > 0
            else (low, middle)
        )
    return len(views), median, delta, low


def test_robust_mean_matches_huber_location(spark, folder):
    expected = [
        (*key, *huber_by_bisection(views))
        for key, views in views_by_group(folder).items()
    ]
    assert_rows(evidence.robust_mean_views(spark, folder), expected)


def test_robust_mean_handles_small_and_skewed_groups(spark):
    groups = {
        "one": [7],
        "two": [-3, 4],
        "mostly equal": [5, 5, 5, 10**15],
        "far apart": [0, 1, 10**12, 10**12 + 3],
    }
    videos = make_eligible_videos(
        {"strategy_segment": name, "view_count": v}
        for name in groups
        for v in groups[name]
    )
    expected = [
        (name, "regular", *huber_by_bisection(np.array(views, float)))
        for name, views in groups.items()
    ]
    assert_rows(sensitivity.robust_mean_views(videos), expected)


@pytest.mark.parametrize("shards", [1, 16])
def test_bootstrap_matches_numpy_resampling_and_is_deterministic(spark, folder, shards):
    eligible = Inputs(spark, folder).eligible()
    rows = collect_sorted_rows(
        bootstrap.bootstrap_mean_interval(eligible, shards=shards)
    )
    cohorts = views_by_group(folder, "channel_subscriber_count <= 400")
    assert len(rows) == len(cohorts) == 4
    for *key, count, mean, ci_low, ci_high in rows:
        views = cohorts[tuple(key)]
        means = (
            np.random.default_rng(0).choice(views, (20_000, len(views))).mean(axis=1)
        )
        assert (count, mean) == (len(views), pytest.approx(views.mean()))
        assert np.percentile(means, 1) <= ci_low <= np.percentile(means, 4)
        assert np.percentile(means, 96) <= ci_high <= np.percentile(means, 99)
    assert_rows(
        bootstrap.bootstrap_mean_interval(eligible.repartition(3), shards=shards), rows
    )


def test_bootstrap_interval_is_independent_of_other_cohorts(spark):
    cohort = [{"view_count": views * views} for views in range(30)]
    large_cohort = [
        {"video_type": "shorts", "view_count": views} for views in range(20_001)
    ]
    baseline, combined = (
        collect_sorted_rows(
            bootstrap.bootstrap_mean_interval(
                make_eligible_videos(videos), resamples=50
            )
        )
        for videos in (cohort, cohort + large_cohort)
    )
    assert combined[:1] == baseline


def test_undefined_statistics_are_null_for_constant_columns(spark, odd_folder):
    videos = make_eligible_videos(
        [{"view_count": 7, "channel_subscriber_count": size} for size in range(1, 12)]
        + [
            {
                "strategy_segment": "mainstream",
                "view_count": 7,
                "channel_subscriber_count": 3,
            }
        ]
        * 7
    ).repartition(3)
    assert (
        collect_sorted_rows(
            inference.subscriber_view_correlation(videos), "pearson", "spearman"
        )
        == [(None, None)] * 2
    )
    fits = inference.view_elasticity_fit(videos).select(
        "video_count", "elasticity", "r_squared", "views_at_201"
    )
    assert_rows(fits, [(7, None, None, None), (11, 0.0, None, 7.0)])
    rank_test = inference.segment_rank_test(
        videos, Inputs(spark, odd_folder).table("publish_periods")
    )
    assert collect_sorted_rows(rank_test, "win_probability", "z_score") == [(0.5, None)]
    self_videos = videos.selectExpr("1 AS subject_id", "view_count", "duration_seconds")
    welch_test = inference.self_vs_market_test(self_videos, videos)
    assert_rows(
        welch_test.select("view_ratio", "t_statistic", "degrees_of_freedom"),
        [(1.0, None, None)] * 2,
    )
    assert (
        collect_sorted_rows(
            bootstrap.bootstrap_mean_interval(videos), "ci_low", "ci_high"
        )
        == [(7.0, 7.0)] * 2
    )
