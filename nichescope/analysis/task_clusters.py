"""Clusters of searches that return much the same videos.

Two tasks of a plan are linked if at least half of the videos that either found were found by both, and a cluster
is what chains of links connect. A plan that has been counted to fit in a task is solved there. Larger plans are
solved by joins, which compare only tasks that share a rare video and are not yet known to be connected.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame

from nichescope.analysis.searches import (
    MAX_VIDEOS_PER_TASK,
    PLAN_VIDEO_KEY,
    split_oversized_plans,
)
from nichescope.operators.components import connected_components, relabel
from nichescope.operators.dedup import top_per_key
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.operators.responses import TASK_KEY
from nichescope.session import checkpointed

# Inside a task, a video that k tasks found costs k squared steps, and this many steps weigh as much as one find.
_STEPS_PER_TASK_VIDEO = 200

# Linked tasks share a third of their summed sizes, so the smaller one shares at least two thirds of its videos.
_PIVOT_CONDITION = "3 * commoner >= 2 * video_count"

# How many pivots each video gets in the first pass, and at most in a later one.
_FIRST_PIVOTS, _MOST_PIVOTS = 4, 256


def task_clusters(
    finds: DataFrame, max_finds_per_task: int = MAX_VIDEOS_PER_TASK
) -> DataFrame:
    """Give each task its `video_count`, and the least task key and the size of its cluster."""
    finds = checkpointed(finds)
    videos = aggregate(finds, PLAN_VIDEO_KEY, finders="count(*)")
    costs = aggregate(
        videos,
        ["plan_id"],
        cost=f"sum(finders + pow(finders, 2) / {_STEPS_PER_TASK_VIDEO})",
    )
    ordinary, large = split_oversized_plans(
        finds, costs.where(f"cost > {max_finds_per_task}")
    )
    clusters = _cluster_each_plan(ordinary)
    return (
        clusters
        if large is None
        else union_by_name([clusters, _cluster_by_joins(checkpointed(large))])
    )


def _cluster_each_plan(finds: DataFrame) -> DataFrame:
    def cluster(plan: pd.DataFrame) -> pd.DataFrame:
        videos = defaultdict(list)
        unplaced_finders = defaultdict(set)
        for task_key, video_id in zip(plan.task_key, plan.video_id):
            videos[task_key].append(video_id)
            unplaced_finders[video_id].add(task_key)
        cluster_of = {}

        def place(task_key: str, cluster_key: str) -> str:
            cluster_of[task_key] = cluster_key
            for video_id in videos[task_key]:
                unplaced_finders[video_id].remove(task_key)
            return task_key

        for cluster_key in sorted(videos):
            frontier = (
                [] if cluster_key in cluster_of else [place(cluster_key, cluster_key)]
            )
            while frontier:
                found, shared = videos[frontier.pop()], Counter()
                for video_id in found:
                    shared.update(unplaced_finders[video_id])
                linked = (
                    other
                    for other, both in shared.items()
                    if 3 * both >= len(found) + len(videos[other])
                )
                frontier.extend(place(other, cluster_key) for other in linked)

        plan_id = plan.plan_id.iloc[0]
        sizes = Counter(cluster_of.values())
        return pd.DataFrame(
            [
                (plan_id, task, len(videos[task]), key, sizes[key])
                for task, key in cluster_of.items()
            ]
        )

    schema = "plan_id BIGINT, task_key STRING, video_count BIGINT, cluster_key STRING, cluster_size BIGINT"
    return finds.groupBy("plan_id").applyInPandas(cluster, schema)


def _cluster_by_joins(finds: DataFrame) -> DataFrame:
    """Compare each video's finders with a few pivots among them, merge what links, and go on with the rest.

    A link is looked for only at the rarest video that its two tasks share. They can have no more in common than
    that video and their commoner ones, which rules most finders out, and nearly all finders of a hot video. A video
    also drops out once its finders are in one cluster, so thousands of copies of a search cost one pass rather than
    millions of pairs. Every finder that could be the smaller of a pair gets its turn as a pivot, so no link is missed.
    """
    tasks = checkpointed(
        aggregate(finds, TASK_KEY, video_count="count(*)").selectExpr(
            "*", "struct(plan_id, task_key) AS cluster"
        )
    )
    waiting = _prefix_filter(finds)
    pivot_count = _FIRST_PIVOTS
    while not (
        finders := _unresolved_candidates(
            lookup_join(waiting, tasks, TASK_KEY, "inner")
        )
    ).isEmpty():
        pivots = top_per_key(
            finders.where(_PIVOT_CONDITION),
            PLAN_VIDEO_KEY,
            "video_count, xxhash64(task_key)",
            pivot_count,
        )
        pivots = checkpointed(pivots)
        tasks = checkpointed(
            relabel(
                tasks, "cluster", connected_components(_links(pivots, finders, finds))
            )
        )
        waiting = finders.join(pivots, finds.columns, "left_anti").selectExpr(
            *waiting.columns
        )
        pivot_count = min(4 * pivot_count, _MOST_PIVOTS)

    sizes = aggregate(tasks, ["cluster"], cluster_size="count(*)")
    return lookup_join(tasks, sizes, ["cluster"], "inner").selectExpr(
        *TASK_KEY, "video_count", "cluster.task_key AS cluster_key", "cluster_size"
    )


def _prefix_filter(finds: DataFrame) -> DataFrame:
    """The shared finds among the rarer half of each task's videos. `commoner` counts the task's no rarer videos."""
    counted = checkpointed(
        lookup_join(
            finds, aggregate(finds, PLAN_VIDEO_KEY, finders="count(*)"), PLAN_VIDEO_KEY
        )
    )
    of_task = f"PARTITION BY {', '.join(TASK_KEY)}"
    rarities = aggregate(counted, [*TASK_KEY, "finders"], videos="count(*)").selectExpr(
        "*",
        f"sum(videos) OVER ({of_task} ORDER BY finders DESC) AS commoner",
        f"sum(videos) OVER ({of_task}) AS size",
    )
    shared = rarities.where("2 * commoner >= size AND finders > 1")
    return lookup_join(counted, shared, [*TASK_KEY, "finders"], "inner").selectExpr(
        *finds.columns, "commoner"
    )


def _unresolved_candidates(finders: DataFrame) -> DataFrame:
    """The finders that could still link with a pivot of their video, where those span more than one cluster."""
    finders = checkpointed(finders)
    smallest = aggregate(
        finders.where(_PIVOT_CONDITION), PLAN_VIDEO_KEY, pivot_size="min(video_count)"
    )
    hopeful = lookup_join(finders, smallest, PLAN_VIDEO_KEY, "inner").where(
        "3 * commoner >= video_count + pivot_size"
    )
    split = aggregate(
        hopeful, PLAN_VIDEO_KEY, split="min(cluster) < max(cluster)"
    ).where("split")
    return checkpointed(lookup_join(hopeful, split, PLAN_VIDEO_KEY, "left_semi"))


def _links(pivots: DataFrame, finders: DataFrame, finds: DataFrame) -> DataFrame:
    """The pairs of clusters that are linked through a pivot and another finder of its video."""
    task = "struct(video_count, task_key, cluster)"
    met = lookup_join(
        finders.selectExpr(*PLAN_VIDEO_KEY, f"{task} AS other"),
        pivots.selectExpr(*PLAN_VIDEO_KEY, f"{task} AS pivot"),
        PLAN_VIDEO_KEY,
        "inner",
    )
    candidates = (
        met.where("pivot.cluster <> other.cluster")
        .selectExpr(
            "plan_id",
            "least(pivot, other) AS smaller",
            "greatest(pivot, other) AS larger",
        )
        .where("2 * smaller.video_count >= larger.video_count")
        .distinct()
    )
    of_smaller = lookup_join(
        candidates.selectExpr("*", "smaller.task_key"), finds, TASK_KEY, "inner"
    )
    asked = of_smaller.selectExpr("* EXCEPT (task_key)", "larger.task_key")
    in_both = lookup_join(asked, finds, finds.columns, "left_semi")
    overlaps = aggregate(in_both, ["smaller", "larger"], shared="count(*)")
    linked = overlaps.where("3 * shared >= smaller.video_count + larger.video_count")
    return linked.selectExpr("smaller.cluster AS a", "larger.cluster AS b")
