"""What each search found, as the basis for spending less quota on the next collection."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.operators.dedup import first_per_key
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.operators.responses import ATTEMPT_KEY, HIT_KEY, HIT_ORDER, TASK_KEY
from nichescope.session import checkpointed, staged

PLAN_VIDEO_KEY = ("plan_id", "video_id")

# The most finds of one plan that are solved inside a single task, where they take some 100 MB.
MAX_VIDEOS_PER_TASK = 500_000

# The quota that the platform charges for one request.
_SEARCH_UNITS, _LOOKUP_UNITS = 100, 1


def distinct_task_videos(hits: DataFrame) -> DataFrame:
    """The distinct videos that each search task found, over all its attempts."""
    return hits.selectExpr(*TASK_KEY, "video_id").distinct()


def split_oversized_plans(
    finds: DataFrame, oversized: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Separate the finds of ordinary plans from those of the `oversized` ones, which are None if there are none."""
    if oversized.isEmpty():
        return finds, None
    plan_ids = staged(oversized.select("plan_id"))
    ordinary = lookup_join(finds, plan_ids, ["plan_id"], "left_anti")
    return ordinary, lookup_join(finds, plan_ids, ["plan_id"], "left_semi")


def task_yield(responses: DataFrame, hits: DataFrame) -> DataFrame:
    """Each task's cost in attempts and pages, beside its hits, on-topic videos and videos new to its plan."""
    effort = aggregate(
        responses.filter("endpoint = 'search'"),
        TASK_KEY,
        attempt_count="count(DISTINCT run_at)",
        page_count="count(*)",
        hit_count="sum(item_count)",
    )
    found = checkpointed(hits.selectExpr(*TASK_KEY, "video_id", *HIT_KEY))
    kept = aggregate(found, TASK_KEY, kept="count(DISTINCT video_id)")
    new = aggregate(
        first_per_key(found, PLAN_VIDEO_KEY, HIT_ORDER), TASK_KEY, new="count(*)"
    )
    return (
        effort.join(kept, list(TASK_KEY), "left")
        .join(new, list(TASK_KEY), "left")
        .selectExpr(
            *effort.columns,
            "coalesce(kept, 0) AS kept_videos",
            "coalesce(new, 0) AS new_videos",
        )
    )


def quota_usage(responses: DataFrame) -> DataFrame:
    """The quota units that each plan's runs spent per day, and those lost on attempts that broke off."""
    attempts = aggregate(
        responses,
        ATTEMPT_KEY,
        units=f"sum(if(endpoint = 'search', {_SEARCH_UNITS}, {_LOOKUP_UNITS}))",
        broken="bool_or(NOT readable)",
    )
    return aggregate(
        attempts,
        ["plan_id", "to_date(run_at) AS run_on"],
        attempt_count="count(*)",
        spent_units="sum(units)",
        wasted_units="sum(if(broken, units, 0))",
    )
