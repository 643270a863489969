"""Classify a video's strategy from its title.

The model is naive Bayes over title tokens, so training is one aggregation and scoring is one join. Titles are
assigned to folds by hash, and each fold's weights are fitted on the other folds only. This out-of-fold scoring
prevents label leakage from the video itself and from other videos with the same title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.config import MAINSTREAM, OWN_STRATEGY, KeywordRules
from nichescope.functions.sql import double
from nichescope.functions.text import tokenize_words
from nichescope.models.linear import evaluate_classifier, sigmoid
from nichescope.operators.eligibility import add_lowercase_title, title_matches
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed
from nichescope.sources.tables import StoredTable

_NUM_FOLDS = 5
_IS_OWN = f"label = '{OWN_STRATEGY}'"

# Each term is smoothed with `_PRIOR_TITLES` pseudo-counts, split by the class prior, and its weight is shrunk by
# `_SHRINKAGE` standard errors. Most weights become zero and are not stored.
_PRIOR_TITLES = 5
_SHRINKAGE = 1.5


def label_videos(competitors: DataFrame, rules: KeywordRules) -> DataFrame:
    """Return one row per video with `terms`, `fold` and `label`, which is null unless it has exactly one strategy."""
    videos = aggregate(
        competitors,
        ["video_id"],
        title="min(title)",
        own=f"bool_or(strategy_segment = '{OWN_STRATEGY}')",
        mainstream=f"bool_or(strategy_segment = '{MAINSTREAM}')",
    )
    return add_lowercase_title(videos).selectExpr(
        "video_id",
        f"CASE WHEN own <> mainstream THEN if(own, '{OWN_STRATEGY}', '{MAINSTREAM}') END AS label",
        f"{title_matches([*rules.own_attribute, *rules.mainstream_attribute])} AS names_attribute",
        f"pmod(xxhash64(folded_title), {_NUM_FOLDS}) AS fold",
        # Add the empty term to every title. Its weight is the model's intercept.
        f"array_union({tokenize_words('folded_title')}, array('')) AS terms",
    )


def learn_and_score(labelled: DataFrame, base_path: str) -> DataFrame:
    """Train on the output of `label_videos` and score every video. Saves the model and its held-out metrics."""
    spark = labelled.sparkSession
    videos = checkpointed(labelled)
    StoredTable(spark, f"{base_path}/model").replace(
        _fit_term_weights(videos.filter("label IS NOT NULL"))
    )
    scored = checkpointed(score_with_saved_model(videos, base_path))
    StoredTable(spark, f"{base_path}/quality").replace(
        evaluate_classifier(scored, _IS_OWN, "own_score")
    )
    return scored


def score_with_saved_model(videos: DataFrame, base_path: str) -> DataFrame:
    """Compute `own_score` for the output of `label_videos`, using the model saved by `learn_and_score`."""
    weights = StoredTable(videos.sparkSession, f"{base_path}/model").read()
    group_keys = ["video_id", "label", "names_attribute"]
    terms = lookup_join(
        videos.selectExpr(*group_keys, "fold", "explode(terms) AS term"),
        weights,
        ["term", "fold"],
    )
    return aggregate(
        terms, group_keys, own_score=sigmoid("double(coalesce(sum(weight), 0))")
    )


def _fit_term_weights(videos: DataFrame) -> DataFrame:
    """Fit a `weight` per `term` and `fold`. Weights are decimals, so that their sum doesn't depend on row order."""
    class_priors = videos.selectExpr(
        *(
            f"(count_if(fold <> {fold} AND {_IS_OWN}) + 1) / (count_if(fold <> {fold}) + 2)"
            for fold in range(_NUM_FOLDS)
        )
    ).first()
    out_of_fold_stats = ", ".join(
        f"""struct({fold}L AS fold, ln({double(prior / (1 - prior))}) AS base_odds,
                   count_if(fold <> {fold} AND {_IS_OWN}) + {double(_PRIOR_TITLES * prior)} AS own,
                   count_if(fold <> {fold} AND NOT {_IS_OWN}) + {double(_PRIOR_TITLES * (1 - prior))} AS other)"""
        for fold, prior in enumerate(class_priors)
    )
    counts = aggregate(
        videos.selectExpr("*", "explode(terms) AS term"),
        ["term"],
        folds=f"array({out_of_fold_stats})",
    )
    shrunk_weight = f"signum(lean) * greatest(abs(lean) - {_SHRINKAGE} * sqrt(1 / own + 1 / other), 0)"
    return (
        counts.selectExpr("term", "inline(folds)")
        .selectExpr("*", "ln(own / other) - base_odds AS lean")
        .selectExpr(
            "term",
            "fold",
            f"CAST(if(term = '', base_odds, {shrunk_weight}) AS DECIMAL(8, 6)) AS weight",
        )
        .filter("weight <> 0")
    )
