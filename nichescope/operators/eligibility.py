"""Filter videos for comparison by title keywords and duration.

Keywords match anywhere in the title, case-insensitively. Title predicates require the `folded_title` column from
`add_lowercase_title`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from nichescope.config import STRATEGIES, Bounds, KeywordRules
from nichescope.functions.sql import all_of, any_of, is_one_of, literal
from nichescope.functions.text import contains_any, fits_any
from nichescope.operators.cleaning import (
    COMPETITOR,
    deduplicate_rows,
    filter_valid_rows,
)

IN_STRATEGY_SEGMENT = is_one_of("strategy_segment", STRATEGIES)


def add_lowercase_title(videos: DataFrame) -> DataFrame:
    """Add `folded_title`, the title in Unicode lower case.

    A plain `lower(title)` would be inlined into filters and re-evaluated for every keyword, which makes them four
    times slower. Catalyst doesn't inline the output of a generator such as `explode`.
    """
    return videos.selectExpr("*", "explode(array(lower(title))) AS folded_title")


def title_matches(words: Sequence[str], wildcards: bool = False) -> str:
    """Build a predicate for titles that contain any of the keywords. An empty list matches nothing."""
    return (fits_any if wildcards else contains_any)(
        "folded_title", [word.lower() for word in words if word]
    )


def meets_segment_rule(rules: KeywordRules) -> str:
    """Build a predicate for titles that match a skill and an attribute of their segment. Unknown segments fail."""
    has_segment_attribute = any_of(
        f"strategy_segment = {literal(segment)} AND {title_matches(words, rules.wildcards)}"
        for segment, words in rules.attributes.items()
    )
    return all_of([has_segment_attribute, title_matches(rules.skill, rules.wildcards)])


def within_duration(bounds: Bounds) -> str:
    """Build a predicate that caps duration to exclude live streams and compilations. Null durations fail."""
    return f"duration_seconds <= {bounds.max_seconds}"


def is_similar_scale(bounds: Bounds) -> str:
    """Build a predicate for channels small enough to compare with the subjects. Null subscriber counts fail."""
    return f"channel_subscriber_count <= {bounds.max_subscribers}"


def is_eligible(rules: KeywordRules, bounds: Bounds) -> str:
    """Build a predicate for competitor videos that qualify for the marts. It never evaluates to null."""
    is_excluded = title_matches(rules.exclude, rules.wildcards)
    condition = all_of(
        [within_duration(bounds), meets_segment_rule(rules), f"NOT {is_excluded}"]
    )
    return f"({condition} IS TRUE)"


def video_type(bounds: Bounds) -> str:
    """Build the `video_type` expression. Assumes a non-null duration."""
    return f"if(duration_seconds <= {bounds.shorts_seconds}, 'shorts', 'regular') AS video_type"


def filter_titles(videos: DataFrame, condition: str) -> DataFrame:
    """Keep the videos that meet a condition on `folded_title`."""
    return add_lowercase_title(videos).filter(condition).drop("folded_title")


def filter_by_keywords(videos: DataFrame, *keyword_lists: Sequence[str]) -> DataFrame:
    """Keep the videos whose title contains at least one keyword from each list."""
    return filter_titles(videos, all_of(map(title_matches, keyword_lists)))


def exclude_by_keywords(videos: DataFrame, words: Sequence[str]) -> DataFrame:
    """Drop the videos whose title is null or contains any of the keywords."""
    return filter_titles(videos, f"title IS NOT NULL AND NOT {title_matches(words)}")


def filter_and_classify_videos(
    videos: DataFrame, bounds: Bounds = Bounds()
) -> DataFrame:
    """Keep the videos within the duration cap, and label them shorts or regular."""
    return videos.filter(within_duration(bounds)).selectExpr("*", video_type(bounds))


def eligible_competitors(
    clean_df: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return the clean competitor videos that qualify for the marts, with `video_type` added."""
    return filter_titles(
        filter_and_classify_videos(clean_df.filter(IN_STRATEGY_SEGMENT), bounds),
        is_eligible(rules, bounds),
    )


def flag_titles(videos: DataFrame, **flags: str) -> DataFrame:
    """Add named columns that are computed from `folded_title`."""
    return add_lowercase_title(videos).selectExpr(
        *videos.columns, *(f"{sql} AS {name}" for name, sql in flags.items())
    )


def flag_genre(videos: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add `in_genre`, which indicates whether the title matches a keyword for the subjects' genre."""
    return flag_titles(videos, in_genre=title_matches(rules.genre, rules.wildcards))


def flagged_competitors(raw: DataFrame, **flags: str) -> DataFrame:
    """Build the clean competitor table from the raw feed, with `flag_titles` applied.

    Flags are computed before deduplication, so a query that needs only the flags never shuffles the titles.
    """
    return deduplicate_rows(
        flag_titles(filter_valid_rows(raw, COMPETITOR), **flags), COMPETITOR
    )


def eligible_from_raw(
    raw: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Compute `eligible_competitors` directly from the raw feed, with one scan and one shuffle."""
    flagged_df = flagged_competitors(
        raw.filter(IN_STRATEGY_SEGMENT), eligible=is_eligible(rules, bounds)
    )
    return (
        flagged_df.filter("eligible")
        .drop("eligible")
        .selectExpr("*", video_type(bounds))
    )
