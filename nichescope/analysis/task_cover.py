"""A short list of searches that still finds all of a plan's videos: the greedy set cover.

Plans are independent, and a problem whose finds have been counted to fit in a task is solved there. A larger one is
made smaller in ways that change no pick. First the videos that have the same finders become one weighted video, after
which the size depends on how the searches overlap and no longer on how much they find. Then searches that share
nothing are parted. Only what is still too large is whittled down by picking with joins and aggregates.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame

from nichescope.analysis.searches import MAX_VIDEOS_PER_TASK, PLAN_VIDEO_KEY
from nichescope.operators.components import connected_components, relabel
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.operators.responses import TASK_KEY
from nichescope.session import checkpointed, staged

_SUBPROBLEM_KEY = ("plan_id", "part")


def greedy_task_cover(
    finds: DataFrame, max_finds_per_task: int = MAX_VIDEOS_PER_TASK
) -> DataFrame:
    """Pick the task with the most uncovered videos, ties going to the smallest key, until none is uncovered."""
    finds = finds.selectExpr("*", "0L AS part", "1L AS weight")
    picks = []
    reductions = [_collapse_videos, _partition_by_component]
    while True:
        finds = checkpointed(finds)
        oversized = staged(
            aggregate(finds, _SUBPROBLEM_KEY, size="count(*)").where(
                f"size > {max_finds_per_task}"
            )
        )
        if oversized.isEmpty():
            break
        picks.append(
            _solve_subproblems(
                lookup_join(finds, oversized, _SUBPROBLEM_KEY, "left_anti")
            )
        )
        finds = lookup_join(finds, oversized, _SUBPROBLEM_KEY, "left_semi")
        if reductions:
            finds = reductions.pop(0)(finds)
        else:
            unrivalled, finds = _pick_unrivalled(finds)
            picks = [
                checkpointed(union_by_name([*picks, unrivalled]).hint("rebalance"))
            ]

    # A pick never gains more than the one before it, so the order of picking follows from the gains.
    in_order = "OVER (PARTITION BY plan_id ORDER BY new_videos DESC, task_key)"
    return union_by_name([*picks, _solve_subproblems(finds)]).selectExpr(
        "plan_id",
        f"row_number() {in_order} AS pick_no",
        "task_key",
        "new_videos",
        f"sum(new_videos) {in_order} AS covered_videos",
    )


def _collapse_videos(finds: DataFrame) -> DataFrame:
    """Let one video stand for all that have the same finders. A video has no more finders than its plan has tasks."""
    videos = aggregate(
        finds, PLAN_VIDEO_KEY, finders="sort_array(collect_list(task_key))"
    )
    alike = aggregate(
        videos, ["plan_id", "finders"], video_id="min(video_id)", weight="count(*)"
    )
    return alike.selectExpr(
        *PLAN_VIDEO_KEY, "0L AS part", "weight", "explode(finders) AS task_key"
    )


def _partition_by_component(finds: DataFrame) -> DataFrame:
    """Give the tasks that shared videos connect one `part`. If two hashes collide, two parts are solved as one."""
    numbered = finds.selectExpr(
        "* EXCEPT (part)", f"xxhash64({', '.join(TASK_KEY)}) AS part"
    )
    edges = lookup_join(
        numbered,
        aggregate(numbered, PLAN_VIDEO_KEY, b="min(part)"),
        PLAN_VIDEO_KEY,
        "inner",
    )
    return relabel(
        numbered, "part", connected_components(edges.selectExpr("part AS a", "b"))
    )


def _pick_unrivalled(finds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pick at once every task that outranks all tasks it shares a video with, and return the finds left over.

    Its rivals can only lose ground, so the one-at-a-time rule would reach such a task with its gain unchanged.
    """
    rated = lookup_join(finds, aggregate(finds, TASK_KEY, gain="sum(weight)"), TASK_KEY)
    claimed = checkpointed(
        aggregate(
            rated,
            [*PLAN_VIDEO_KEY, "weight"],
            best="min(struct(-gain AS loss, task_key))",
        ).selectExpr(
            *PLAN_VIDEO_KEY, "weight", "best.task_key", "-best.loss AS new_videos"
        )
    )
    claims = aggregate(claimed, [*TASK_KEY, "new_videos"], claims="sum(weight)")
    picks = checkpointed(claims.where("claims = new_videos").drop("claims"))
    covered = lookup_join(claimed, picks, TASK_KEY, "left_semi")
    return picks, lookup_join(finds, covered, PLAN_VIDEO_KEY, "left_anti")


def _solve_subproblems(finds: DataFrame) -> DataFrame:
    def cover(problem: pd.DataFrame) -> pd.DataFrame:
        uncovered = defaultdict(set)
        weights = dict(zip(problem.video_id, problem.weight))
        for task_key, video_id in zip(problem.task_key, problem.video_id):
            uncovered[task_key].add(video_id)
        # Gains only shrink, so a task needs recounting only when it comes to the top of the heap.
        heap = sorted(
            (-sum(map(weights.get, videos)), task_key)
            for task_key, videos in uncovered.items()
        )
        plan_id = problem.plan_id.iloc[0]
        covered = set()
        picks = []
        while heap:
            loss, task_key = heapq.heappop(heap)
            videos = uncovered[task_key] = uncovered[task_key] - covered
            gain = sum(map(weights.get, videos))
            if gain == -loss:
                picks.append((plan_id, task_key, gain))
                covered |= videos
            elif videos:
                heapq.heappush(heap, (-gain, task_key))
        return pd.DataFrame(picks, columns=["plan_id", "task_key", "new_videos"])

    return finds.groupBy(*_SUBPROBLEM_KEY).applyInPandas(
        cover, "plan_id BIGINT, task_key STRING, new_videos BIGINT"
    )
