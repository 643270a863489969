"""Discover genre terms from video titles.

Genre terms are almost mutually exclusive: a video is called a montage or a review, but rarely both. Frequent title
words and collocations are therefore clustered into families whose members co-occur far less often than expected by
chance. Each family is one way of categorizing the market's content. The genre family is the one that matters most for
a fair comparison: its terms correlate with views above or below the channel average, but not with the search segment.

Counting runs in Spark over all titles. Only the frequent terms are collected, and their co-occurrence counts are
streamed to the driver one term at a time.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from nichescope.config import KeywordRules
from nichescope.functions.decimals import rounded_mean
from nichescope.functions.sql import double_array, is_one_of, literal, text_array
from nichescope.functions.text import tokenize_words
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.session import checkpointed

NO_GENRE = "none"

# A bigram is a collocation if it covers at least this share of its rarer word's titles, with at least this lift.
_PHRASE_SHARE = 0.8
_PHRASE_LIFT = 2
# To join a family, a term needs at least this many expected co-occurrences and at most this observed/expected ratio.
_MIN_EXPECTED_COOCCURRENCES = 8
_MAX_COOCCURRENCE_RATIO = 0.3

_LETTER = literal(r"\p{L}")


@dataclass(frozen=True)
class Genres:
    """Families of rarely co-occurring terms, highest score first, with their `scores` and source `videos`."""

    families: list[list[str]]
    scores: list[float]
    videos: DataFrame

    def words(self, family_no: int = 1) -> list[str]:
        """Return a family's terms, most frequent first, or an empty list if `family_no` is out of range."""
        return (
            self.families[family_no - 1] if 0 < family_no <= len(self.families) else []
        )

    def as_rules(self, rules: KeywordRules, family_no: int = 1) -> KeywordRules:
        """Return a copy of `rules` with the hand-written genre list replaced by a family's terms."""
        return replace(rules, genre=self.words(family_no))

    def of_videos(self, family_no: int = 1) -> DataFrame:
        """Return each video's `genre`: the family's most frequent term that appears in its title, or `none`."""
        return self.videos.selectExpr(
            "video_id", f"{_genre_label_expr(self.words(family_no))} AS genre"
        )

    def summary(self) -> DataFrame:
        """Summarize coverage and mean views by family and genre. Each video counts once per family, possibly as `none`."""
        families = self.families or [[]]
        scores = self.scores or [0.0]
        return aggregate(
            _assign_genres(self.videos, families),
            [
                "family + 1 AS family_no",
                f"{double_array(scores)}[family] AS family_score",
                "genre",
            ],
            video_count="count(*)",
            video_share=f"try_divide(count(*), {self.videos.count()})",
            channel_count="count(DISTINCT channel_id)",
            avg_view_count=rounded_mean("view_count"),
        )


def discover_genres(competitors: DataFrame, min_share: float = 0.005) -> Genres:
    """Find and score families among the terms that appear in at least `min_share` of all videos.

    Regardless of input size, the number of such terms is bounded by the average terms per title divided by
    `min_share`. A video that has only rarer terms is reported as having no genre.
    """
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (word, following) -> word || ' ' || following)"
    videos = checkpointed(
        aggregate(
            competitors,
            ["video_id"],
            video="min(struct(title, channel_id, view_count, strategy_segment))",
        )
        .selectExpr(
            "video_id", "video.*", f"{tokenize_words('lower(video.title)')} AS words"
        )
        .selectExpr(
            "* EXCEPT (title, words)",
            f"array_union(words, array_compact({bigrams_expr})) AS terms",
        )
    )
    video_count = videos.count()
    min_count = max(min_share * video_count, _MIN_EXPECTED_COOCCURRENCES)
    term_counts = aggregate(
        videos.selectExpr("explode(terms) AS term"), ["term"], n="count(*)"
    )
    frequent = term_counts.filter(
        f"n >= {min_count} AND term RLIKE {_LETTER} AND term <> '{NO_GENRE}'"
    )
    counts = _select_words_and_collocations(
        dict(sorted(frequent.collect(), key=lambda row: (-row.n, row.term))),
        video_count,
    )
    families = (
        _cluster_term_families(videos, counts, video_count) if len(counts) > 1 else []
    )
    ranked = (
        sorted(zip(_score_families(videos, families), families), reverse=True)
        if families
        else []
    )
    return Genres(
        [family for _, family in ranked], [score for score, _ in ranked], videos
    )


def _genre_label_expr(family: list[str]) -> str:
    return (
        f"coalesce(get(array_intersect({text_array(family)}, terms), 0), '{NO_GENRE}')"
    )


def _assign_genres(videos: DataFrame, families: list[list[str]]) -> DataFrame:
    return videos.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(_genre_label_expr, families))})) AS (family, genre)",
    )


def _score_families(videos: DataFrame, families: list[list[str]]) -> list[float]:
    """Score families by absolute within-channel correlation with log views, discounted by search segment association."""
    with_log_views = videos.selectExpr(
        "*", "log1p(if(view_count >= 0, view_count, NULL)) AS log_views"
    )
    channel_means = aggregate(with_log_views, ["channel_id"], usual="avg(log_views)")
    with_lift = lookup_join(with_log_views, channel_means, ["channel_id"]).selectExpr(
        "*", "coalesce(log_views - usual, 0) AS lift"
    )
    segment_stats = aggregate(
        _assign_genres(with_lift, families),
        ["family", "strategy_segment"],
        n="double(count(*))",
        named=f"double(count_if(genre <> '{NO_GENRE}'))",
        named_lift=f"sum(if(genre <> '{NO_GENRE}', lift, 0))",
        squares="sum(lift * lift)",
    )
    total_sum_squares = "(sum(named) - pow(sum(named), 2) / sum(n))"
    view_correlation = f"try_divide(abs(sum(named_lift)), sqrt({total_sum_squares} * round(sum(squares), 9)))"
    segment_association = f"sqrt(try_divide(abs(sum(named * named / n) - pow(sum(named), 2) / sum(n)), {total_sum_squares}))"
    scores = aggregate(
        segment_stats,
        ["family"],
        score=f"round(coalesce({view_correlation} * (1 - {segment_association}), 0), 6)",
    )
    return [score for _, score in sorted(scores.collect())]


def _select_words_and_collocations(
    counts: dict[str, int], video_count: int
) -> dict[str, int]:
    """Drop bigrams that are not collocations, and words that rarely occur outside collocations."""

    def is_collocation(bigram: str) -> bool:
        min_count, max_count = sorted(counts[word] for word in bigram.split(" "))
        return (
            counts[bigram] >= _PHRASE_SHARE * min_count
            and counts[bigram] >= _PHRASE_LIFT * min_count * max_count / video_count
        )

    collocations = {
        term
        for term in counts
        if " " in term
        and set(term.split(" ")) <= counts.keys()
        and is_collocation(term)
    }

    def is_standalone(word: str) -> bool:
        return (
            sum(counts[phrase] for phrase in collocations if word in phrase.split(" "))
            < _PHRASE_SHARE * counts[word]
        )

    return {
        term: count
        for term, count in counts.items()
        if (term in collocations if " " in term else is_standalone(term))
    }


def _cluster_term_families(
    videos: DataFrame, counts: dict[str, int], video_count: int
) -> list[list[str]]:
    """Cluster terms greedily, most frequent first.

    Each term joins the eligible family with the largest co-occurrence deficit (expected minus observed), or starts a
    new family.
    """
    terms = list(counts)
    ranks_expr = f"""sort_array(transform(filter(terms, term -> {is_one_of("term", terms)}),
                                     term -> array_position({text_array(terms)}, term) - 1))"""
    term_pairs = (
        videos.selectExpr(f"{ranks_expr} AS ranks")
        .selectExpr("ranks", "posexplode(ranks) AS (place, rank)")
        .selectExpr("rank", "explode_outer(slice(ranks, 1, place)) AS commoner")
    )
    pair_counts = aggregate(term_pairs, ["rank", "commoner"], titles="count(*)")
    by_term = aggregate(
        pair_counts, ["rank"], met="collect_list(struct(commoner, titles))"
    ).orderBy("rank")

    families = []
    family_counts = []
    family_by_rank = {}
    for rank, cooccurrences in by_term.toLocalIterator():
        observed = Counter()
        for other_rank, count in cooccurrences:
            observed[family_by_rank.get(other_rank)] += count
        expected = [
            counts[terms[rank]] * family_count / video_count
            for family_count in family_counts
        ]
        deficits = {
            family_index: expected_count - observed[family_index]
            for family_index, expected_count in enumerate(expected)
            if max(
                _MIN_EXPECTED_COOCCURRENCES,
                observed[family_index] / _MAX_COOCCURRENCE_RATIO,
            )
            <= expected_count
        }
        family_by_rank[rank] = family_index = max(
            deficits, key=deficits.get, default=len(families)
        )
        if family_index == len(families):
            families.append([])
            family_counts.append(0)
        families[family_index].append(terms[rank])
        family_counts[family_index] += counts[terms[rank]]
    return [family for family in families if len(family) > 1]
