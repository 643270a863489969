"""Detect camera footage from thumbnail descriptors, since titles rarely mention it.

Videos are assigned to folds by id hash, and each fold is scored by a logistic regression trained on the other folds.
All scores are out-of-fold, so the model can be evaluated on every labelled row without label leakage.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from nichescope.models import linear
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed, run_concurrently
from nichescope.sources.tables import StoredTable

NUM_DESCRIPTORS = 12
FEATURES = {
    f"descriptor_{position:02d}": f"features[{position}]"
    for position in range(NUM_DESCRIPTORS)
}

_NUM_FOLDS = 3
_FOLD_EXPR = f"pmod(xxhash64(video_id), {_NUM_FOLDS})"
_RIDGE_PENALTY = 0.001

# In Spark, NaN sorts above infinity, so one comparison rules out both.
_HAS_VALID_FEATURES = f"(size(features) = {NUM_DESCRIPTORS} AND forall(features, value -> abs(value) < float('inf'))) IS TRUE"


def learn_and_score(thumbnails: DataFrame, base_path: str) -> DataFrame:
    """Train on the manual labels and score every thumbnail. Save the model and its out-of-fold metrics."""
    spark = thumbnails.sparkSession
    labelled = thumbnails.filter(f"shows_footage IS NOT NULL AND {_HAS_VALID_FEATURES}")
    examples = checkpointed(
        labelled.selectExpr(
            f"{_FOLD_EXPR} AS fold", "double(shows_footage) AS label", "features"
        )
    )
    label_counts = aggregate(examples, ["fold", "label"], rows="count(*)").collect()

    def fit_excluding_fold(fold: int) -> linear.Weights:
        n_positive, n_negative = (
            sum(
                row.rows
                for row in label_counts
                if row.fold != fold and row.label == label
            )
            for label in (1, 0)
        )
        if not (n_positive and n_negative):
            return {linear.INTERCEPT: math.log((n_positive + 1) / (n_negative + 1))}
        train_df = examples.filter(f"fold <> {fold}")
        return linear.fit_weights(
            LogisticRegression(regParam=_RIDGE_PENALTY, maxIter=1000),
            train_df,
            FEATURES,
        )

    fold_weights = run_concurrently(
        spark, *(partial(fit_excluding_fold, fold) for fold in range(_NUM_FOLDS))
    )
    models = {str(fold): weights for fold, weights in enumerate(fold_weights)}
    scored = _score(thumbnails, models)
    metrics = linear.evaluate_classifier(scored, "shows_footage", "footage_score")
    run_concurrently(
        spark,
        lambda: linear.save_weights(StoredTable(spark, f"{base_path}/model"), models),
        lambda: StoredTable(spark, f"{base_path}/quality").replace(metrics),
    )
    return scored


def score_with_saved_model(thumbnails: DataFrame, base_path: str) -> DataFrame:
    """Score new thumbnails with the model saved by `learn_and_score`."""
    return _score(
        thumbnails,
        linear.load_weights(StoredTable(thumbnails.sparkSession, f"{base_path}/model")),
    )


def _score(thumbnails: DataFrame, models: Mapping[str, linear.Weights]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {int(fold)} THEN {linear.linear_score(models[fold], FEATURES)}"
        for fold in models
    )
    score_expr = linear.sigmoid(f"CASE {_FOLD_EXPR} {when_clauses} END")
    return thumbnails.selectExpr("*", f"{_HAS_VALID_FEATURES} AS usable").selectExpr(
        "video_id",
        "shows_footage",
        "usable",
        f"CASE WHEN usable THEN {score_expr} END AS footage_score",
    )
