"""Multi-day data collection: publish pending tasks, resume from the previous run, and start new cycles.

An external fetcher reads its tasks from `work_list` and lands the responses that `resume` ingests.
A *cycle* is one pass over all of a plan's tasks. A plan stays complete until `close_cycles` opens its next cycle.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from nichescope.config import Bounds, KeywordRules
from nichescope.jobs.merges import ANY_ROW_AGG
from nichescope.jobs.warehouse import RawLayer, Warehouse, publish_raw, rebuild
from nichescope.operators import responses as api
from nichescope.operators import tasks
from nichescope.operators.dedup import FEED_KEYS, first_per_key
from nichescope.operators.frames import aggregate, union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.operators.responses import ATTEMPT_KEY, HIT_KEY, HIT_ORDER, TASK_KEY
from nichescope.schemas import FEED_FIELDS, INPUT_TABLES
from nichescope.session import run_concurrently, staged
from nichescope.sources.feed import csv_table
from nichescope.sources.tables import StoredTable

CYCLE_KEY = ("plan_id", "cycle_no")
_TASK_CYCLE_KEY = (*TASK_KEY, "cycle_no")
_LEDGER_SCHEMA = f"{INPUT_TABLES['task_ledger']}, cycle_no INT, run_at TIMESTAMP_NTZ, rows_appended BIGINT"
_CYCLES_SCHEMA = """plan_id BIGINT, cycle_no INT, started_at TIMESTAMP_NTZ, finished_at TIMESTAMP_NTZ, tasks_done BIGINT,
    rows_appended BIGINT, feed_rows BIGINT"""


class Collection:
    """Persisted collection state: per-plan `feeds` of hits, the `ledger` of completed tasks, and reports.

    `external_ledger` is a ledger maintained by another system, such as the fetcher. Its tasks count as completed in the
    first cycle. A completed plan's feed is deduplicated on `feed_key`, which must be one of `FEED_KEYS`.
    """

    def __init__(
        self,
        root: str,
        plans: DataFrame,
        periods: DataFrame,
        external_ledger: DataFrame | None = None,
        feed_key: str = "video",
    ) -> None:
        self.spark = spark = plans.sparkSession
        self.plans = plans
        self._recorded_elsewhere = external_ledger
        self._feed_key = FEED_KEYS[feed_key]
        self.tasks = tasks.search_task_grid(plans, periods)
        self.feeds = plan_feeds(spark, root)
        self.ledger = StoredTable(spark, f"{root}/ledger")
        self.progress = StoredTable(spark, f"{root}/progress")
        self.deduplications = StoredTable(spark, f"{root}/deduplications", CYCLE_KEY)
        self.closed_cycles = StoredTable(spark, f"{root}/closed_cycles")
        self.quarantine = StoredTable(
            spark, f"{root}/unreadable_responses", api.RESPONSE_KEY
        )
        self.work_list = csv_table(spark, f"{root}/work_list")

    def finished_tasks(self) -> DataFrame:
        """Return the stored and external ledger entries for each plan's current cycle."""
        entries = self.ledger.read(if_absent=_LEDGER_SCHEMA)
        if self._recorded_elsewhere is not None:
            entries = union_by_name(
                [entries, self._recorded_elsewhere.selectExpr("*", "1 AS cycle_no")]
            )
        return entries.join(
            self.closed_cycles.read(if_absent=_CYCLES_SCHEMA),
            list(CYCLE_KEY),
            "left_anti",
        )

    def publish_work_list(self) -> DataFrame:
        """Write the pending tasks to CSV in execution order."""
        pending = tasks.pending_tasks(self.tasks, self.finished_tasks())
        return self.work_list.replace(
            pending.sortWithinPartitions("plan_id", "queue_no")
        )

    def resume(self, pages: Mapping[str, DataFrame], as_of: date) -> DataFrame:
        """Save the hits of fully landed attempts, record their tasks in the ledger, and return every task's status.

        A task's hits overwrite its existing feed rows for this cycle, so a run interrupted between writes can be
        retried without losing or duplicating data. Pages of completed tasks are not parsed.
        """
        task_grid = staged(
            tasks.mark_done(self.tasks.select(*TASK_KEY), self.finished_tasks()).join(
                self._cycles(), "plan_id"
            )
        )
        pending = task_grid.filter("NOT done").select(*TASK_KEY, "since")
        pending_pages = {
            endpoint: landed_pages.join(pending, list(TASK_KEY)).filter(
                "since IS NULL OR run_at > since"
            )
            for endpoint, landed_pages in pages.items()
        }
        responses = staged(
            api.deduplicate_responses(api.parse_responses(pending_pages))
        )
        statuses, _ = run_concurrently(
            self.spark,
            lambda: staged(
                tasks.task_statuses(
                    task_grid, api.attempt_health(responses).filter("verdict = 'whole'")
                )
            ),
            lambda: self.quarantine.merge(
                api.unreadable_responses(responses), ANY_ROW_AGG
            ),
        )

        collected = statuses.filter("status = 'collected'")
        task_keys = collected.select(*_TASK_CYCLE_KEY)
        hits = staged(
            lookup_join(
                api.enriched_hits(
                    responses, self.plans, collected.select(*ATTEMPT_KEY)
                ),
                task_keys,
                TASK_KEY,
            )
        )
        self.feeds.replace_groups(task_keys, hits)
        task_results = statuses.join(
            aggregate(hits, TASK_KEY, appended="count(*)"), list(TASK_KEY), "left"
        ).selectExpr(
            *_TASK_CYCLE_KEY,
            "status",
            "run_at",
            "coalesce(appended, 0) AS rows_appended",
        )
        entries = task_results.filter("status = 'collected'").drop("status")
        self.ledger.append(entries.selectExpr("*", "localtimestamp() AS saved_at"))

        progress = staged(self._progress(as_of))
        self._deduplicate(self._newly_complete(progress))
        self.progress.replace(progress)
        return task_results.drop("cycle_no")

    def close_cycles(self, as_of: date) -> bool:
        """Clear each completed plan's ledger to reset its tasks to pending. Return whether any cycle was closed.

        The progress report marks a plan as complete only after its deduplicated feed has been saved.
        """
        completed_plans = self.progress.read().filter("complete")
        cycles_to_close = staged(
            self._open_cycles().join(completed_plans, list(CYCLE_KEY), "left_semi")
        )
        if cycles_to_close.isEmpty():
            return False
        self.closed_cycles.append(cycles_to_close)
        self.ledger.replace_groups(
            cycles_to_close.select(*CYCLE_KEY), self.ledger.read().limit(0)
        )
        self.progress.replace(self._progress(as_of))
        return True

    def collect_cycles(self, pages: Mapping[str, DataFrame], as_of: date) -> DataFrame:
        """Resume and advance through cycles until the landed runs complete no more of them, then return `cycles`."""
        self.resume(pages, as_of)
        while self.close_cycles(as_of):
            self.resume(pages, as_of)
        return self.cycles()

    def cycles(self) -> DataFrame:
        """Return the start and finish times, task and hit counts, and feed size of each cycle with a completed task."""
        return union_by_name(
            [
                self.closed_cycles.read(if_absent=_CYCLES_SCHEMA),
                self._open_cycles().drop("finished_at"),
            ]
        )

    def _cycles(self) -> DataFrame:
        """Return each plan's current `cycle_no`, with the previous cycle's finish time as `since`."""
        closed_cycles = self.closed_cycles.read(if_absent=_CYCLES_SCHEMA)
        latest_closed = aggregate(
            closed_cycles, ["plan_id"], closed="max(cycle_no)", since="max(finished_at)"
        )
        plans = self.plans.join(latest_closed, "plan_id", "left")
        return plans.selectExpr(
            "plan_id", "coalesce(closed, 0) + 1 AS cycle_no", "since"
        )

    def _open_cycles(self) -> DataFrame:
        cycles = aggregate(
            self.finished_tasks(),
            CYCLE_KEY,
            started_at="min(coalesce(run_at, saved_at))",
            finished_at="max(coalesce(run_at, saved_at))",
            tasks_done="count(DISTINCT task_key)",
            rows_appended="coalesce(sum(rows_appended), 0)",
        )
        feed_counts = aggregate(
            self.feeds.read(if_absent="plan_id BIGINT"), ["plan_id"], size="count(*)"
        )
        return cycles.join(feed_counts, "plan_id", "left").selectExpr(
            *cycles.columns, "coalesce(size, 0) AS feed_rows"
        )

    def _progress(self, as_of: date) -> DataFrame:
        progress = tasks.collection_progress(
            self.plans, self.tasks, self.finished_tasks(), as_of
        )
        return progress.join(self._cycles().drop("since"), "plan_id")

    def _newly_complete(self, progress: DataFrame) -> DataFrame:
        completed_plans = progress.filter("complete AND total_tasks > 0")
        if self.progress.exists():
            completed_plans = completed_plans.join(
                self.progress.read().filter("complete"),
                [*CYCLE_KEY, "total_tasks"],
                "left_anti",
            )
        return completed_plans.select(*CYCLE_KEY)

    def _deduplicate(self, cycles: DataFrame) -> None:
        """Deduplicate the given plans' feeds, keeping the first row per key, and record row counts before and after."""
        if cycles.isEmpty():
            return
        feed_rows = lookup_join(
            self.feeds.read(), cycles.select("plan_id"), ["plan_id"], "left_semi"
        )
        deduplicated = staged(
            first_per_key(
                feed_rows, ["plan_id", *self._feed_key], f"cycle_no, {HIT_ORDER}"
            )
        )
        counts_by_task = staged(
            aggregate(feed_rows, _TASK_CYCLE_KEY, before="count(*)")
        )
        counts_by_plan = aggregate(
            union_by_name(
                [
                    counts_by_task.select("plan_id", "before"),
                    deduplicated.selectExpr("plan_id", "true AS kept"),
                ]
            ),
            ["plan_id"],
            rows_before="sum(before)",
            rows_after="count(kept)",
        )
        self.deduplications.merge(
            cycles.join(counts_by_plan, "plan_id"), "max(struct(*))"
        )
        self.feeds.replace_groups(counts_by_task.drop("before"), deduplicated)


def plan_feeds(spark: SparkSession, root: str) -> StoredTable:
    """Return the table of per-plan feeds for the collection under `root`."""
    return StoredTable(spark, f"{root}/plan_feeds", HIT_KEY)


def raw_feed(feeds: StoredTable) -> DataFrame:
    """Convert all plans' feeds, including incomplete ones, to the warehouse's raw competitor schema."""
    field_exprs = (
        f"nullif(CAST({name} AS STRING), '') AS {name}" for name in FEED_FIELDS
    )
    return feeds.read().selectExpr(f"struct({HIT_ORDER}) AS row_no", *field_exprs)


def load_warehouse(
    collection: Collection,
    warehouse: Warehouse,
    exports: RawLayer,
    rules: KeywordRules,
    bounds: Bounds = Bounds(),
) -> None:
    """Overwrite all nine tables from a collection's stored feeds and the subjects' raw exports, with genre columns."""
    raw = publish_raw(warehouse, {**exports, "competitor": raw_feed(collection.feeds)})
    rebuild(warehouse, raw, rules, bounds, genre_columns=True)
