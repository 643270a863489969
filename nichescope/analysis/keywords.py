"""Diagnostics for tuning the keyword rules: what they match, exclude and miss."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from nichescope.config import (
    MAINSTREAM,
    OWN_STRATEGY,
    STRATEGIES,
    VIDEO_TYPES,
    Bounds,
    KeywordRules,
)
from nichescope.functions.decimals import rounded_mean
from nichescope.functions.sql import all_of, text_array
from nichescope.functions.text import split_on_whitespace, matched_words
from nichescope.operators.cleaning import COMPETITOR
from nichescope.operators.eligibility import (
    IN_STRATEGY_SEGMENT,
    flagged_competitors,
    add_lowercase_title,
    is_eligible,
    meets_segment_rule,
    is_similar_scale,
    title_matches,
    within_duration,
)
from nichescope.operators.frames import (
    SEGMENT_OR_TOTAL,
    aggregate,
    union_by_name,
    with_total_group,
)
from nichescope.session import checkpointed


def keyword_coverage(competitor_raw: DataFrame, rules: KeywordRules) -> DataFrame:
    """Count clean videos whose title matches a footage keyword, per segment and overall."""
    videos = flagged_competitors(
        competitor_raw, names_footage=title_matches(rules.footage, rules.wildcards)
    )
    return aggregate(
        with_total_group(videos),
        SEGMENT_OR_TOTAL,
        video_count="count(video_id)",
        footage_count="count_if(names_footage)",
    ).selectExpr("*", "try_divide(footage_count, video_count) AS footage_share")


def eligibility_funnel(
    competitor_raw: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Count each strategy's remaining rows after every step from the raw feed to the similar-scale cohort."""
    raw = competitor_raw.filter(IN_STRATEGY_SEGMENT)
    raw_aggs = {
        "raw_rows": "count(*)",
        "valid_rows": f"count_if({COMPETITOR.is_valid})",
    }
    is_excluded = title_matches(rules.exclude, rules.wildcards)
    clean = flagged_competitors(
        raw, blocked=is_excluded, on_rule=meets_segment_rule(rules)
    )
    steps = {
        "clean_rows": "true",
        "not_excluded": "NOT blocked",
        "within_duration": within_duration(bounds),
        "rule_matched": "on_rule",
        "similar_scale": is_similar_scale(bounds),
    }
    conditions = list(steps.values())
    step_aggs = {
        name: f"count_if({all_of(conditions[:step])})"
        for step, name in enumerate(steps, start=1)
    }
    counts = union_by_name(
        [
            raw.sparkSession.sql(
                f"SELECT explode({text_array(STRATEGIES)}) AS strategy_segment"
            ),
            aggregate(raw, ["strategy_segment"], **raw_aggs),
            aggregate(clean, ["strategy_segment"], **step_aggs),
        ]
    )
    return aggregate(
        counts,
        ["strategy_segment"],
        **{name: f"coalesce(sum({name}), 0)" for name in raw_aggs | step_aggs},
    )


def keyword_pair_performance(eligible: DataFrame, rules: KeywordRules) -> DataFrame:
    """Compute counts and mean views for every attribute-skill pair. A pair with no videos is an unserved niche."""

    def explode_pairs(
        df: DataFrame, to_array: Callable[[Sequence[str]], str]
    ) -> DataFrame:
        own = to_array(rules.own_attribute)
        mainstream = to_array(rules.mainstream_attribute)
        attribute_expr = f"explode(if(strategy_segment = '{OWN_STRATEGY}', {own}, {mainstream})) AS attribute"
        return df.selectExpr("*", attribute_expr).selectExpr(
            "*", f"explode({to_array(rules.skill)}) AS skill"
        )

    segments = eligible.sparkSession.sql(
        f"SELECT explode({text_array(STRATEGIES)}) AS strategy_segment"
    )
    all_pairs = explode_pairs(
        segments.selectExpr("*", f"explode({text_array(VIDEO_TYPES)}) AS video_type"),
        text_array,
    )
    matched_pairs = explode_pairs(
        add_lowercase_title(eligible),
        lambda words: matched_words("folded_title", words),
    )
    return aggregate(
        union_by_name([all_pairs, matched_pairs]),
        ["strategy_segment", "attribute", "skill", "video_type"],
        video_count="count(video_id)",
        channel_count="count(DISTINCT channel_id)",
        avg_view_count=rounded_mean("view_count"),
    )


def exclusion_word_impact(
    competitor_raw: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Count the otherwise eligible videos each exclusion keyword removes, and those removed by that keyword alone."""
    otherwise_eligible = is_eligible(replace(rules, exclude=()), bounds)
    videos = flagged_competitors(
        competitor_raw.filter(IN_STRATEGY_SEGMENT),
        blockers=f"CASE WHEN {otherwise_eligible} THEN {matched_words('folded_title', rules.exclude)} END",
    )
    excluded = videos.selectExpr(
        "explode(blockers) AS keyword", "size(blockers) = 1 AS sole", "view_count"
    )
    keywords = videos.sparkSession.sql(
        f"SELECT explode({text_array(rules.exclude)}) AS keyword"
    )
    return aggregate(
        union_by_name([keywords, excluded]),
        ["keyword"],
        blocked_count="count(sole)",
        sole_count="count_if(sole)",
        sole_views="coalesce(sum(if(sole, view_count, NULL)), 0)",
    )


def segment_label_audit(competitor_raw: DataFrame, rules: KeywordRules) -> DataFrame:
    """Cross-tabulate clean videos by search segment and by the strategy that their title matches."""
    videos = flagged_competitors(
        competitor_raw,
        names_own=title_matches(rules.own_attribute, rules.wildcards),
        names_mainstream=title_matches(rules.mainstream_attribute, rules.wildcards),
        names_skill=title_matches(rules.skill, rules.wildcards),
    )
    label = f"""CASE WHEN names_own AND names_mainstream THEN 'both' WHEN names_own THEN '{OWN_STRATEGY}'
                     WHEN names_mainstream THEN '{MAINSTREAM}' ELSE 'neither' END AS title_strategy"""
    counts = aggregate(
        videos,
        ["strategy_segment", label],
        video_count="count(*)",
        skill_count="count_if(names_skill)",
    )
    share_expr = "video_count / sum(video_count) OVER (PARTITION BY strategy_segment) AS segment_share"
    return counts.selectExpr("*", share_expr)


def keyword_candidates(
    competitors: DataFrame, rules: KeywordRules, min_percent: int = 1
) -> DataFrame:
    """Find non-keyword terms that appear in at least `min_percent` of the titles not matched by a segment's rule.

    Counts are exact. Frequent terms are partially aggregated before the shuffle, so a sketch would save little.
    """
    unmatched = add_lowercase_title(competitors.filter(IN_STRATEGY_SEGMENT)).filter(
        f"NOT {meets_segment_rule(rules)}"
    )
    terms = f"array_except({split_on_whitespace('folded_title')}, {text_array(rules.all_keywords)})"
    # Add an empty-string sentinel term to every title, so its count is the total number of titles.
    occurrences = unmatched.selectExpr(
        "strategy_segment", f"explode(concat({terms}, array(''))) AS term"
    )
    counts = checkpointed(
        aggregate(occurrences, ["strategy_segment", "term"], title_count="count(*)")
    )
    segment_totals = counts.filter("term = ''").selectExpr(
        "strategy_segment", "title_count AS missed_titles"
    )
    return (
        counts.join(broadcast(segment_totals), "strategy_segment")
        .filter(f"term <> '' AND 100 * title_count >= {min_percent} * missed_titles")
        .selectExpr("strategy_segment", "term", "missed_titles", "title_count")
    )
