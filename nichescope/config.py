"""Video eligibility settings: title keyword rules, and duration and subscriber limits."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

OWN_STRATEGY = "own_strategy"
MAINSTREAM = "mainstream"
STRATEGIES = (OWN_STRATEGY, MAINSTREAM)
VIDEO_TYPES = ("regular", "shorts")

# The grain of the market marts. This key has at most four distinct values and may be heavily skewed.
MARKET_GROUP = ("strategy_segment", "video_type")

# The first day of the active publish period. Earlier videos form the baseline.
ACTIVE_SINCE = date(2024, 7, 1)

_KEYWORD_LIST_NAMES = (
    "own_attribute",
    "mainstream_attribute",
    "skill",
    "exclude",
    "genre",
    "footage",
    "other",
)


@dataclass(frozen=True)
class Bounds:
    """Inclusive upper bounds on shorts duration, eligible video duration and similar-scale subscriber count."""

    shorts_seconds: int = 60
    max_seconds: int = 600
    max_subscribers: int = 400


@dataclass(frozen=True)
class KeywordRules:
    """Title keyword lists, each lowercased, deduplicated and sorted, with empty keywords removed.

    A competitor video is eligible if its title contains a skill keyword, an attribute keyword for its segment, and
    no excluded keyword. `other` holds keywords from lists that no rule uses, such as drafts. Matching is literal unless
    `wildcards` is set: then `%` matches any text, `_` matches one character, and a backslash escapes the next one.
    """

    own_attribute: Sequence[str] = ()
    mainstream_attribute: Sequence[str] = ()
    skill: Sequence[str] = ()
    exclude: Sequence[str] = ()
    genre: Sequence[str] = ()
    footage: Sequence[str] = ()
    other: Sequence[str] = ()
    wildcards: bool = False

    def __post_init__(self) -> None:
        for name in _KEYWORD_LIST_NAMES:
            object.__setattr__(self, name, _normalize_keywords(getattr(self, name)))

    @classmethod
    def from_table(cls, table: DataFrame, wildcards: bool = False) -> KeywordRules:
        """Load the rules from a manually maintained table with `list_name` and `keyword` columns."""
        keyword_lists = defaultdict(list)
        for list_name, keyword in table.select("list_name", "keyword").collect():
            keyword_lists[
                list_name if list_name in _KEYWORD_LIST_NAMES else "other"
            ].append(keyword)
        return cls(**keyword_lists, wildcards=wildcards)

    @property
    def attributes(self) -> dict[str, Sequence[str]]:
        """Attribute keywords by strategy segment."""
        return {OWN_STRATEGY: self.own_attribute, MAINSTREAM: self.mainstream_attribute}

    @property
    def all_keywords(self) -> tuple[str, ...]:
        """Distinct keywords across all lists, including those that no rule uses."""
        return _normalize_keywords(
            keyword for name in _KEYWORD_LIST_NAMES for keyword in getattr(self, name)
        )


def _normalize_keywords(keywords: Iterable[str | None]) -> tuple[str, ...]:
    if isinstance(keywords, str):
        raise TypeError(
            f"expected a list of keywords, not the single text {keywords!r}"
        )
    return tuple(sorted({keyword.lower() for keyword in keywords if keyword}))
