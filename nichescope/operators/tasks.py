"""Collection planning: generate search tasks, find pending ones and estimate the total duration.

Tasks are derived from the keyword lists in each plan's row, so the task count doesn't grow with the collected data.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from nichescope.config import MAINSTREAM, OWN_STRATEGY
from nichescope.functions.sql import literal
from nichescope.functions.text import keyword_list, task_key
from nichescope.operators.frames import aggregate
from nichescope.operators.responses import TASK_KEY

KEYWORD_LISTS = (
    "own_attributes",
    "mainstream_attributes",
    "skill_keywords",
    "title_keywords",
)


def plan_keywords(plans_df: DataFrame) -> DataFrame:
    """Explode each plan's keyword lists to one row per keyword, parsed the same way as in the collector."""
    map_entries_sql = ", ".join(
        f"'{name}', {keyword_list(name)}" for name in KEYWORD_LISTS
    )
    return (
        plans_df.selectExpr(
            "plan_id", f"explode(map({map_entries_sql})) AS (list_name, words)"
        )
        .selectExpr("plan_id", "list_name", "posexplode(words) AS (position, keyword)")
        .selectExpr("plan_id", "list_name", "position + 1 AS word_no", "keyword")
    )


def search_task_grid(plans_df: DataFrame, periods_df: DataFrame) -> DataFrame:
    """Generate each plan's tasks, numbered in execution order: by segment, attribute, skill and publish period.

    Duplicate queries keep their first position. Sequence numbers come from array positions, which avoids a shuffle.
    """
    sorted_periods = sorted(
        periods_df.collect(), key=lambda period: (period.first_day, period.period_name)
    )
    searches_df = (
        plans_df.filter("topic IS NOT NULL")
        .selectExpr("*", f"{keyword_list('skill_keywords')} AS skills")
        .selectExpr(
            "plan_id",
            f"{_search_queries_expr('own_attributes')} AS own",
            f"{_search_queries_expr('mainstream_attributes')} AS main",
        )
        .selectExpr("plan_id", "size(own) AS own_count", "concat(own, main) AS queries")
        .selectExpr(
            "plan_id", "own_count", "posexplode(queries) AS (query_no, search_query)"
        )
        .selectExpr(
            "*",
            f"if(query_no < own_count, '{OWN_STRATEGY}', '{MAINSTREAM}') AS strategy_segment",
        )
    )
    return searches_df.selectExpr(
        "*", f"posexplode({_period_array(sorted_periods)}) AS (period_no, period)"
    ).selectExpr(
        "plan_id",
        f"{task_key('strategy_segment', 'search_query', 'period.period_name')} AS task_key",
        f"CAST(query_no AS BIGINT) * {len(sorted_periods)} + period_no + 1 AS task_seq",
        "strategy_segment",
        "search_query",
        "period.*",
    )


def _search_queries_expr(attributes_col: str) -> str:
    queries_lambda = "attribute -> transform(skills, skill -> concat_ws(' ', topic, attribute, skill))"
    return f"array_distinct(flatten(transform({keyword_list(attributes_col)}, {queries_lambda})))"


def _period_array(periods: list) -> str:
    structs_sql = ", ".join(
        f"struct({literal(period.period_name)}, DATE'{period.first_day}', DATE'{period.last_day}')"
        for period in periods
    )
    return f"CAST(array({structs_sql}) AS ARRAY<STRUCT<period_name STRING, first_day DATE, last_day DATE>>)"


def mark_done(tasks_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Add a `done` flag for tasks recorded in the ledger. Duplicate and unmatched ledger rows have no effect."""
    completed_df = aggregate(ledger_df, TASK_KEY, entries="count(*)")
    return tasks_df.join(completed_df, list(TASK_KEY), "left").selectExpr(
        *tasks_df.columns, "entries IS NOT NULL AS done"
    )


def pending_tasks(tasks_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the fetcher's work list: pending tasks, numbered in execution order within each plan."""
    queue_no_expr = "CAST(row_number() OVER (PARTITION BY plan_id ORDER BY task_seq) AS BIGINT) AS queue_no"
    pending_df = mark_done(tasks_df, ledger_df).filter("NOT done")
    return pending_df.selectExpr(
        *TASK_KEY, queue_no_expr, "search_query", "first_day", "last_day"
    )


def task_statuses(tasks_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
    """Assign each task from `mark_done` a status for a resumed run, given the complete attempts that have landed.

    A task is `skipped` if already done, `collected` if it has an attempt (`run_at` is the earliest), or else `open`.
    """
    earliest_df = aggregate(attempts_df, TASK_KEY, run_at="min(run_at)")
    status_expr = "CASE WHEN done THEN 'skipped' WHEN run_at IS NULL THEN 'open' ELSE 'collected' END AS status"
    joined_df = tasks_df.join(earliest_df, list(TASK_KEY), "left")
    return joined_df.selectExpr(
        *tasks_df.columns, status_expr, "if(done, NULL, run_at) AS run_at"
    )


def collection_progress(
    plans_df: DataFrame, tasks_df: DataFrame, ledger_df: DataFrame, as_of: date
) -> DataFrame:
    """Return each plan's progress as of a date and its estimated total days at the current rate."""
    counts_df = aggregate(
        mark_done(tasks_df, ledger_df),
        ["plan_id"],
        total="count(*)",
        done="count_if(done)",
    )
    progress_df = plans_df.join(counts_df, "plan_id", "left").selectExpr(
        "plan_id",
        "coalesce(total, 0) AS total_tasks",
        "coalesce(done, 0) AS done_tasks",
        f"CAST(coalesce(datediff(DATE'{as_of}', start_date), 0) + 1 AS BIGINT) AS days_elapsed",
    )
    ceil_days_expr = "(total_tasks * days_elapsed + done_tasks - 1) DIV done_tasks"
    return progress_df.selectExpr(
        "*",
        f"CASE WHEN done_tasks > 0 AND days_elapsed > 0 THEN {ceil_days_expr} END AS estimated_total_days",
        "done_tasks = total_tasks AS complete",
    )
