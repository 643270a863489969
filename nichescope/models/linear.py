"""Shared model utilities. A fitted model is a small table of weights, and scoring is a plain column expression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from nichescope.functions.sql import double, literal
from nichescope.operators.frames import aggregate
from nichescope.sources.tables import StoredTable

INTERCEPT = "intercept"

Weights = dict[str, float]


def assemble_features(df: DataFrame, features: Iterable[str]) -> DataFrame:
    """Assemble SQL expressions into the `features` vector that MLlib expects."""
    feature_exprs = ", ".join(f"CAST({feature} AS DOUBLE)" for feature in features)
    return df.withColumn("features", array_to_vector(expr(f"array({feature_exprs})")))


def fit_to_convergence(estimator: Estimator, df: DataFrame) -> Model:
    """Fit an iterative MLlib estimator, raising `ArithmeticError` if it reaches its iteration limit."""
    model = estimator.fit(df)
    iterations_attr = next(
        name
        for name in ("totalIterations", "numIterations", "numIter")
        if hasattr(model.summary, name)
    )
    if getattr(model.summary, iterations_attr) >= estimator.getMaxIter():
        raise ArithmeticError(
            f"{type(estimator).__name__} did not converge in {estimator.getMaxIter()} iterations"
        )
    return model


def fit_weights(
    estimator: Estimator, df: DataFrame, features: Mapping[str, str]
) -> Weights:
    """Fit a linear MLlib estimator to its label column and return the intercept and weights by feature name.

    Weights are rounded so that scores don't depend on task completion order.
    """
    model = fit_to_convergence(estimator, assemble_features(df, features.values()))
    weights = {INTERCEPT: model.intercept, **dict(zip(features, model.coefficients))}
    return {name: round(float(weight), 10) for name, weight in weights.items()}


def linear_score(weights: Weights, features: Mapping[str, str]) -> str:
    """Build the SQL expression for a model's intercept plus its weighted features."""
    feature_exprs = {INTERCEPT: "1", **features}
    return (
        "("
        + " + ".join(
            f"{double(weights[name])} * double({feature_exprs[name]})"
            for name in sorted(weights)
        )
        + ")"
    )


def sigmoid(log_odds: str) -> str:
    """Build the SQL expression that converts log-odds to a probability."""
    return f"(1 / (1 + exp(-({log_odds}))))"


def save_weights(table: StoredTable, models: Mapping[str, Weights]) -> None:
    """Save named models as rows of `model`, `feature` and `weight`."""
    rows = ", ".join(
        f"({literal(model)}, {literal(feature)}, {double(weight)})"
        for model, weights in models.items()
        for feature, weight in weights.items()
    )
    table.replace(
        table.spark.sql(
            f"SELECT * FROM VALUES {rows} AS weights(model, feature, weight)"
        ).coalesce(1)
    )


def load_weights(table: StoredTable) -> dict[str, Weights]:
    """Load the models saved by `save_weights`."""
    models = defaultdict(dict)
    for model, feature, weight in table.read().collect():
        models[model][feature] = weight
    return dict(models)


def evaluate_classifier(scored: DataFrame, label: str, score: str) -> DataFrame:
    """Return one row with the ROC AUC and calibration of a predicted probability over the labelled rows.

    Scores are rounded to four decimal places, so the curve has at most 10,001 points regardless of row count.
    """
    score_buckets = aggregate(
        scored.filter(f"({label}) IS NOT NULL AND {score} IS NOT NULL"),
        [f"round({score}, 4) AS point"],
        positives=f"count_if({label})",
        negatives=f"count_if(NOT ({label}))",
        scores=f"sum({score})",
    )
    concordant_pairs = """aggregate(
        sort_array(collect_list(struct(point, positives, negatives))),
        struct(0D AS won, 0D AS below),
        (tally, next) -> struct(tally.won + next.positives * (tally.below + next.negatives / 2) AS won,
                                tally.below + next.negatives AS below)).won"""
    return score_buckets.selectExpr(
        "coalesce(sum(positives + negatives), 0) AS labelled_rows",
        f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives)) AS roc_auc",
        "sum(scores) / sum(positives + negatives) AS mean_score",
        "sum(positives) / sum(positives + negatives) AS positive_share",
    )
