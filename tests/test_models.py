"""Test models against dense solutions where available, otherwise by holdout accuracy and synthetic ground truth."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import GeneralizedLinearRegression

from nichescope.models import (
    expected_views,
    footage,
    forecast,
    genres,
    linear,
    peer_groups,
    promotion,
    strategy_effect,
    title_strategy,
)
from nichescope.operators.cleaning import COMPETITOR
from nichescope.plans import models
from nichescope.plans.inputs import Inputs
from nichescope.sources.tables import StoredTable
from tests.support import (
    assert_rows,
    run_sql_definition,
    make_eligible_videos,
    make_df,
    collect_sorted_rows,
    sample_folder,
)

MODEL_INPUT_FILTER = (
    "published_at IS NOT NULL AND channel_subscriber_count > 0 AND view_count >= 0"
)


@pytest.fixture(scope="module")
def sample(spark) -> Inputs:
    return Inputs(spark, sample_folder("sf0.01"))


@pytest.fixture(params=["sample", "odd"])
def folder(request, sample, odd_folder) -> str:
    return odd_folder if request.param == "odd" else sample.folder


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.to_numpy(bool)
    return (
        np.sign(scores.to_numpy()[labels, None] - scores.to_numpy()[~labels]).mean() + 1
    ) / 2


def read_quality_rows(spark, output_folder) -> list:
    return StoredTable(spark, f"{output_folder}/quality").read().collect()


def test_channel_and_month_effects_match_ridge_solution(spark, folder):
    condition = "video_type = 'regular' AND channel_id IS NOT NULL AND published_at IS NOT NULL AND view_count >= 0"
    videos = run_sql_definition("eligible_competitors", folder).filter(condition).df()
    keys = {
        "channel": videos.channel_id,
        "month": videos.published_at.dt.strftime("%Y-%m"),
    }
    design = pd.concat(
        {kind: pd.get_dummies(key, dtype=float) for kind, key in keys.items()}, axis=1
    )
    x = design.to_numpy()
    y = np.log1p(videos.view_count.to_numpy(float))
    effects = np.linalg.solve(x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (y - y.mean()))
    expected = [
        (*key, int(design[key].sum()), np.exp(effect))
        for key, effect in zip(design.columns, effects)
    ]
    assert_rows(models.channel_month_effects(spark, folder), expected, tolerance=1e-8)


def test_strategy_effect_matches_dense_logistic_fit(spark, folder):
    expected = []
    for video_type, videos in (
        run_sql_definition("eligible_competitors", folder)
        .filter(MODEL_INPUT_FILTER)
        .df()
        .groupby("video_type")
    ):
        treated = (videos.strategy_segment == "own_strategy").to_numpy()
        y = np.log1p(videos.view_count.to_numpy(float))
        log_sizes = np.log(videos.channel_subscriber_count.to_numpy(float))
        x = np.c_[np.ones(len(y)), log_sizes, videos.published_at >= "2024-07-01"]
        weights = np.zeros(3)
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ weights))
            weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (treated - p))
        adjusted = np.average(y[treated], weights=1 / p[treated]) - np.average(
            y[~treated], weights=1 / (1 - p[~treated])
        )
        unadjusted = y[treated].mean() - y[~treated].mean()
        expected.append(
            (
                video_type,
                treated.sum(),
                (~treated).sum(),
                np.exp(unadjusted),
                np.exp(adjusted),
            )
        )
    assert_rows(
        models.strategy_effect_estimate(spark, folder), expected, tolerance=1e-8
    )


@pytest.mark.parametrize(
    ("own", "mainstream", "finite"),
    [
        ([(1, 2020), (2, 2020)], [(3, 2020), (4, 2020)], False),
        ([(3, 2020), (2, 2020)], [(2, 2020), (1, 2020)], False),
        ([(1, 2020), (3, 2020), (2, 2025)], [(2, 2020), (4, 2020)], False),
        ([(1, 2020), (5, 2025)], [(2, 2020), (6, 2025)], False),
        ([(1, 2020), (6, 2025)], [(2, 2020), (5, 2025)], True),
        ([(1, 2020), (5, 2025), (5, 2025)], [(1, 2020), (5, 2025)], True),
        ([(5, 2020), (5, 2020)], [(5, 2020)], True),
    ],
    ids=[
        "apart",
        "touching",
        "one-sided age",
        "apart in each age",
        "crossed",
        "size follows age",
        "all alike",
    ],
)
def test_strategy_effect_is_null_iff_strategies_are_separable(
    spark, own, mainstream, finite
):
    videos = make_eligible_videos(
        {
            "strategy_segment": segment,
            "channel_subscriber_count": size,
            "published_at": date(year, 1, 1),
        }
        for segment, covariates in [("own_strategy", own), ("mainstream", mainstream)]
        for size, year in covariates
    )
    expected = ("regular", len(own), len(mainstream), 1.0, 1.0 if finite else None)
    assert_rows(strategy_effect.estimate_strategy_effect(videos), [expected])


def test_expected_views_meet_linear_baseline_without_target_leakage(
    spark, sample, tmp_path
):
    scored = models.expected_views_model(spark, sample.folder, str(tmp_path))
    results = scored.toPandas()
    reported_rmse = {
        row.video_type: row.rmse for row in read_quality_rows(spark, tmp_path)
    }
    model_input = (
        run_sql_definition("eligible_competitors", sample.folder)
        .filter(MODEL_INPUT_FILTER)
        .df()
    )
    for video_type, videos in model_input.groupby("video_type"):
        x, y = (
            np.log1p(videos[name].to_numpy(float))
            for name in ("channel_subscriber_count", "view_count")
        )
        is_holdout = (videos.published_at >= "2024-07-01").to_numpy()
        baseline_errors = (
            np.polyval(np.polyfit(x[~is_holdout], y[~is_holdout], 1), x[is_holdout])
            - y[is_holdout]
        )
        errors = results[results.video_type == video_type].eval(
            "expected_log_views - log_views"
        )
        assert len(errors) == is_holdout.sum()
        assert reported_rmse[video_type] == pytest.approx(np.sqrt(np.mean(errors**2)))
        assert reported_rmse[video_type] <= 1.05 * np.sqrt(np.mean(baseline_errors**2))

    features = expected_views.prepare_video_features(sample.eligible(), sample.rules)
    is_holdout = "published_at >= DATE'2024-07-01'"
    assert_rows(
        expected_views.score_with_saved_model(
            features.where(is_holdout), str(tmp_path)
        ),
        collect_sorted_rows(scored),
    )
    masked = features.selectExpr(
        "* EXCEPT (log_views)", f"if({is_holdout}, 0, log_views) AS log_views"
    )
    rescored = expected_views.train_and_score(masked, f"{tmp_path}/again")
    assert_rows(
        rescored.drop("log_views"),
        collect_sorted_rows(scored.drop("log_views")),
        tolerance=1e-8,
    )


def test_footage_scores_are_accurate_and_calibrated(spark, sample, tmp_path):
    scored = models.footage_classifier(spark, sample.folder, str(tmp_path))
    labelled = scored.where("usable AND shows_footage IS NOT NULL").toPandas()
    auc = roc_auc(labelled.shows_footage, labelled.footage_score)
    assert auc >= 0.82
    assert labelled.footage_score.mean() == pytest.approx(
        labelled.shows_footage.mean(), abs=0.05
    )
    assert read_quality_rows(spark, tmp_path)[0].roc_auc == pytest.approx(auc, abs=1e-3)
    assert_rows(
        footage.score_with_saved_model(sample.table("thumbnails"), str(tmp_path)),
        collect_sorted_rows(scored),
    )


def test_footage_scores_have_no_label_leakage(spark, tmp_path):
    rng = Random(0)
    other_rows = [
        (f"v{n}", [rng.gauss(n % 2, 2) for _ in range(12)], n % 2 == 1)
        for n in range(90)
    ]
    invalid_features = [
        None,
        [],
        [1.0] * 13,
        *([1.0] * 11 + [value] for value in (None, float("nan"), float("-inf"))),
    ]
    other_rows += [
        (f"odd{i}", features, True) for i, features in enumerate(invalid_features)
    ]
    scores = []
    for label in (True, False):
        thumbnails = make_df("thumbnails", [("probe", [0.5] * 12, label), *other_rows])
        scored = footage.learn_and_score(thumbnails, f"{tmp_path}/{label}")
        scores.append(dict(collect_sorted_rows(scored, "video_id", "footage_score")))
    assert scores[0]["probe"] == pytest.approx(scores[1]["probe"], abs=1e-9)
    assert scores[0] != scores[1]
    assert {video_id for video_id, score in scores[0].items() if score is None} == {
        f"odd{n}" for n in range(6)
    }


def test_title_scores_are_accurate_even_without_attribute_keywords(
    spark, sample, tmp_path
):
    results = models.strategy_title_classifier(spark, sample.folder, str(tmp_path))
    own, mainstream = (
        f"bool_or(strategy_segment = '{name}')"
        for name in ("own_strategy", "mainstream")
    )
    expected = run_sql_definition("matched_competitors", sample.folder).aggregate(
        f"""video_id,
            CASE WHEN {own} > {mainstream} THEN 'own_strategy' WHEN {own} < {mainstream} THEN 'mainstream' END,
            arg_min(names_own OR names_mainstream, title)""",
        "video_id",
    )
    assert_rows(results.drop("own_score"), expected.fetchall())

    labelled = results.where("label IS NOT NULL").toPandas()
    without_attribute = labelled[~labelled.names_attribute]
    auc = roc_auc(labelled.label == "own_strategy", labelled.own_score)
    assert (
        auc >= 0.88
        and roc_auc(
            without_attribute.label == "own_strategy", without_attribute.own_score
        )
        >= 0.68
    )
    assert read_quality_rows(spark, tmp_path)[0].roc_auc == pytest.approx(auc, abs=1e-3)


def test_title_scores_have_no_label_leakage(spark, odd_folder, tmp_path):
    data = Inputs(spark, odd_folder)
    other_videos = data.clean(COMPETITOR).select(
        "video_id", "title", "strategy_segment"
    )
    scores = []
    for title, segment in [
        ("Game RED ring", "own_strategy"),
        ("game red RING", "mainstream"),
    ]:
        probe = make_df(
            "video_id STRING, title STRING, strategy_segment STRING",
            [("probe", title, segment)],
        )
        videos = title_strategy.label_videos(other_videos.union(probe), data.rules)
        scored = title_strategy.learn_and_score(videos, f"{tmp_path}/{segment}")
        scores.append(dict(collect_sorted_rows(scored, "video_id", "own_score")))
    assert scores[0]["probe"] == scores[1]["probe"] and scores[0] != scores[1]
    assert all(0 < score < 1 for score in scores[0].values())


def test_forecast_outperforms_naive_baseline(spark, tmp_path):
    folder = sample_folder("sf0.1")
    forecasts = models.weekly_views_forecast(spark, folder, str(tmp_path)).collect()
    group_keys = "subject_id, date_trunc('week', date)::DATE"
    weeks = (
        run_sql_definition("clean_self_daily", folder)
        .filter("views >= 0")
        .aggregate(f"{group_keys}, sum(views), count(*) n", group_keys)
    )
    history = {}
    for subject_id, week_start, views, _ in sorted(weeks.filter("n = 7").fetchall()):
        history.setdefault(subject_id, []).append((subject_id, week_start, views))
    assert_rows(
        [row[:3] for row in forecasts],
        [w for series in history.values() if len(series) >= 12 for w in series[-4:]],
    )

    error = np.mean(
        [
            abs(np.log1p(row.forecast_views) - np.log1p(row.actual_views))
            for row in forecasts
        ]
    )
    naive_error = np.mean(
        [
            abs(np.log1p(history[row.subject_id][-5][2]) - np.log1p(row.actual_views))
            for row in forecasts
        ]
    )
    assert error <= 0.95 * naive_error
    assert_rows(
        read_quality_rows(spark, tmp_path), [(len(forecasts), error, naive_error)]
    )


def test_holdout_weeks_do_not_leak_into_backtest_forecasts(spark):
    def run_backtest(holdout_views: int) -> list[tuple]:
        days = [
            (
                subject_id,
                date(2024, 1, 1) + timedelta(day),
                holdout_views if day >= 56 else subject_id * day % 17,
            )
            for subject_id, day_count in [(1, 84), (2, 90), (3, 83)]
            for day in range(day_count)
        ]
        smoothed = forecast.smooth_weekly_views(
            make_df("subject_id LONG, date DATE, views LONG", days)
        )
        return collect_sorted_rows(
            forecast.backtest(smoothed), "subject_id", "week_start", "forecast_views"
        )

    baseline = run_backtest(0)
    assert [subject_id for subject_id, _, _ in baseline] == [1] * 4 + [2] * 4
    assert_rows(run_backtest(10**9), baseline)


def test_future_forecast_tracks_recent_weeks_even_with_short_history(spark):
    days = [
        (1, date(2024, 1, 1) + timedelta(day), 100 if day >= 56 else 10)
        for day in range(87)
    ]
    days += [(2, date(2024, 1, 1) + timedelta(day), 5) for day in range(7)]
    smoothed = forecast.smooth_weekly_views(
        make_df("subject_id LONG, date DATE, views LONG", days)
    )
    expected = [
        (1, date(2024, 3, 25) + timedelta(weeks=week), 700.0) for week in range(4)
    ]
    expected += [
        (2, date(2024, 1, 8) + timedelta(weeks=week), 35.0) for week in range(4)
    ]
    assert_rows(forecast.forecast_future_weeks(smoothed), expected, tolerance=0.02)


def test_peer_groups_are_compact_and_deterministic(spark, sample, tmp_path):
    clustered = models.channel_peer_groups(spark, sample.folder, str(tmp_path))
    condition = (
        "channel_id IS NOT NULL AND channel_subscriber_count > 0 AND view_count >= 0"
    )
    feature_exprs = "ln(1 + max(channel_subscriber_count)), avg(ln(1 + view_count)), avg((video_type = 'shorts')::INT)"
    expected = (
        run_sql_definition("eligible_competitors", sample.folder)
        .filter(condition)
        .aggregate(f"channel_id, {feature_exprs}")
    )
    assert_rows(clustered.drop("peer_group"), expected.fetchall())

    channels = clustered.toPandas()
    points = channels[list(peer_groups.CHANNEL_FEATURES)].transform(
        lambda feature: (feature - feature.mean()) / feature.std(ddof=0)
    )
    distances = (
        (
            points.to_numpy()[:, None]
            - points.groupby(channels.peer_group).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert (
        distances[channels.index, channels.peer_group].sum()
        <= 0.3 * (points**2).to_numpy().sum()
    )
    assert (distances.argmin(axis=1) == channels.peer_group).mean() >= 0.95
    centroids = StoredTable(spark, f"{tmp_path}/model").read()
    assert (
        dict(collect_sorted_rows(centroids, "peer_group", "channel_count"))
        == channels.peer_group.value_counts().to_dict()
    )
    assert_rows(
        peer_groups.channel_peer_groups(sample.eligible().repartition(5)),
        collect_sorted_rows(clustered),
    )


@pytest.mark.parametrize(
    ("sizes", "groups"), [([5], [0]), ([5, 5], [0, 0]), ([900, 5, 5], [1, 0, 0])]
)
def test_peer_group_count_is_capped_by_distinct_points(spark, sizes, groups):
    videos = make_eligible_videos(
        {"channel_id": f"c{n}", "channel_subscriber_count": size}
        for n, size in enumerate(sizes)
    )
    assert [
        row[-1] for row in collect_sorted_rows(peer_groups.channel_peer_groups(videos))
    ] == groups


@pytest.mark.parametrize("estimator", [KMeans, GeneralizedLinearRegression])
def test_fit_raises_on_non_convergence(spark, estimator):
    training_df = linear.assemble_features(
        spark.range(200).selectExpr("id", "double(id * id % 7) AS label"), ["id"]
    )
    params = {"k": 9, "tol": 0.0} if estimator is KMeans else {"family": "poisson"}
    with pytest.raises(ArithmeticError, match="did not converge"):
        linear.fit_to_convergence(estimator(maxIter=1, **params), training_df)


def test_synthetic_genres_are_discovered_scored_and_assigned_to_all_videos(spark):
    rng = Random(0)
    formats = ["Montage", "review", "best of", "名場面"]
    modes = ["solo", "duo"]
    true_genres = [rng.choice([*formats, ""]) for _ in range(800)]
    titles = [
        f"Game {genre} x{n}, {rng.choice([*modes, '', ''])} #{n % 3}"
        for n, genre in enumerate(true_genres)
    ]
    discovered = genres.discover_genres(
        make_eligible_videos(
            {
                "title": title + rng.choice([" wow", "", ""]),
                "view_count": rng.randrange(300 if genre else 100),
            }
            for title, genre in zip([*titles, ""], [*true_genres, ""])
        )
    )
    assert list(map(set, discovered.families)) == [
        {name.lower() for name in formats},
        set(modes),
    ]
    assert_rows(
        discovered.of_videos(),
        [
            (f"v{n}", genre.lower() or "none")
            for n, genre in enumerate([*true_genres, ""])
        ],
    )
    assert collect_sorted_rows(
        discovered.summary().groupBy("family_no").sum("video_count")
    ) == [(1, 801), (2, 801)]


def test_decompose_views_removes_synthetic_promotion_and_recommendation_lift(spark):
    rng = Random(0)

    def make_video(
        title: str,
        promotion_lift: int = 1,
        recommendation_lift: int = 1,
        likes_shown: bool = True,
    ) -> dict:
        size = rng.randrange(500, 5000)
        views = int(10 * size * rng.uniform(0.7, 1.4)) * recommendation_lift
        likes = int(views * rng.uniform(0.02, 0.03)) * likes_shown
        return {
            "title": title,
            "channel_subscriber_count": size,
            "view_count": views * promotion_lift,
            "like_count": likes,
        }

    anomalies = [
        make_video("bought", promotion_lift=20),
        make_video("pushed", recommendation_lift=50),
        make_video("hidden", likes_shown=False),
    ]
    anomalies.append({"title": "unknown", "view_count": None})
    videos = make_eligible_videos(
        [*anomalies, *(make_video("plain") for _ in range(300))]
    )
    decomposed = promotion.decompose_views(videos, promotion.market_benchmarks(videos))
    shares = set(
        collect_sorted_rows(
            decomposed,
            "title",
            "unpromoted_views / view_count",
            "organic_views / unpromoted_views",
        )
    )
    expected = [
        ("bought", 0.05, 1),
        ("pushed", 1, 0.04),
        ("hidden", 1, 1),
        ("plain", 1, 1),
        ("unknown", None, None),
    ]
    assert_rows(shares, expected, tolerance=0.02)
