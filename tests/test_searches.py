"""Compare set cover and search clustering with brute-force results, in single-task and distributed execution."""

from __future__ import annotations

from collections import defaultdict
from random import Random
from unittest.mock import patch

import pytest

from nichescope.analysis import task_clusters as clustering
from nichescope.analysis import task_cover as covering
from nichescope.analysis.searches import MAX_VIDEOS_PER_TASK
from nichescope.analysis.task_clusters import task_clusters
from nichescope.analysis.task_cover import greedy_task_cover
from nichescope.plans import collection
from tests.support import assert_rows, run_sql_definition, make_df

SEARCH_HITS_SCHEMA = "plan_id LONG, task_key STRING, video_id STRING"


def group_video_sets_by_plan(hits) -> dict[int, dict[str, set]]:
    plans = defaultdict(lambda: defaultdict(set))
    for plan_id, task_key, video_id in hits:
        plans[plan_id][task_key].add(video_id)
    return plans


def greedy_set_cover(hits):
    for plan_id, video_sets in group_video_sets_by_plan(hits).items():
        covered = set()
        for pick_no in range(1, len(video_sets) + 1):
            negative_gain, best_key = min(
                (-len(videos - covered), key) for key, videos in video_sets.items()
            )
            covered |= video_sets[best_key]
            if negative_gain:
                yield plan_id, pick_no, best_key, -negative_gain, len(covered)


def single_linkage_clusters(hits):
    for plan_id, video_sets in group_video_sets_by_plan(hits).items():
        clusters = []
        for key, videos in video_sets.items():
            linked = [
                c
                for c in clusters
                if any(
                    2 * len(videos & video_sets[k]) >= len(videos | video_sets[k])
                    for k in c
                )
            ]
            clusters = [cluster for cluster in clusters if cluster not in linked] + [
                {key}.union(*linked)
            ]
        yield from (
            (plan_id, key, len(video_sets[key]), min(c), len(c))
            for c in clusters
            for key in c
        )


def make_edge_case_hits() -> list[tuple]:
    rng = Random(0)
    plans = {
        # A chain in which adjacent searches have a Jaccard similarity of exactly 0.5.
        1: {f"t{rng.random():.3f}": range(start, start + 3) for start in range(12)},
        # Random overlaps, with one hot video accounting for a third of the hits.
        2: {f"t{i}": {0, *rng.sample(range(14), rng.randint(1, 4))} for i in range(40)},
        # Many duplicate searches, plus searches that share a video but fall below the similarity threshold.
        3: {f"copy{i}": "ab" for i in range(30)}
        | {f"t{i}": ["c", i] for i in range(9)},
        # Ties between keys whose order by code point differs from their order in UTF-16.
        4: {"😀": "a", "～": "a", "Z": "b", "a": "b"},
    }
    return [
        (plan_id, key, str(video))
        for plan_id, video_sets in plans.items()
        for key in video_sets
        for video in video_sets[key]
    ]


parametrize_task_limits = pytest.mark.parametrize(
    "limit", [MAX_VIDEOS_PER_TASK, 3], ids=["one task", "many tasks"]
)


@parametrize_task_limits
def test_task_cover_matches_greedy_reference(spark, limit):
    assert_rows(
        greedy_task_cover(make_df(SEARCH_HITS_SCHEMA, make_edge_case_hits()), limit),
        greedy_set_cover(make_edge_case_hits()),
    )


@pytest.mark.parametrize(("chain_length", "limit"), [(1000, 5000), (10, 50)])
def test_oversized_chains_skip_join_based_selection(spark, chain_length, limit):
    hits = [
        (1, f"t{task:04d}", f"{task // chain_length}-{video}")
        for task in range(1000)
        for video in range(10 * task, 10 * task + 20)
    ]
    with patch.object(
        covering, "_pick_unrivalled", wraps=covering._pick_unrivalled
    ) as selection_spy:
        assert_rows(
            greedy_task_cover(make_df(SEARCH_HITS_SCHEMA, hits), limit),
            greedy_set_cover(hits),
        )
    assert selection_spy.call_count == 0


@parametrize_task_limits
def test_task_clusters_match_single_linkage_reference(spark, limit):
    assert_rows(
        task_clusters(make_df(SEARCH_HITS_SCHEMA, make_edge_case_hits()), limit),
        single_linkage_clusters(make_edge_case_hits()),
    )


def test_hot_videos_do_not_generate_candidate_pairs(spark):
    video_patterns = {
        1: ["hot", "own"],
        2: ["hot", "warm", "own"],
        3: ["hot", "warm", "own", "spare"],
    }
    hits = [
        (
            min(pattern_id, 2),
            f"{pattern_id}-{i}",
            video if video in ("hot", "warm") else f"{video}-{pattern_id}-{i}",
        )
        for pattern_id, videos in video_patterns.items()
        for i in range(500)
        for video in videos
    ]
    with patch.object(clustering, "_links", wraps=clustering._links) as links_spy:
        assert_rows(
            task_clusters(make_df(SEARCH_HITS_SCHEMA, hits), 3),
            single_linkage_clusters(hits),
        )
    assert links_spy.call_count == 1


def test_cover_and_cluster_queries_match_reference_on_landed_responses(
    spark, odd_folder
):
    hits = (
        run_sql_definition("on_topic_hits", odd_folder)
        .select("plan_id, task_key, video_id")
        .fetchall()
    )
    assert len(hits) > 100
    assert_rows(
        collection.quota_saving_task_cover(spark, odd_folder), greedy_set_cover(hits)
    )
    assert_rows(
        collection.redundant_task_clusters(spark, odd_folder),
        single_linkage_clusters(hits),
    )
