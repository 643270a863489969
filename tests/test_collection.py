"""Resuming a collection and building the feed from landed JSON. All API responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from nichescope import cli
from nichescope.jobs.collection import Collection
from nichescope.jobs.feed import feed_table
from nichescope.jobs.warehouse import Warehouse
from nichescope.operators import responses as api
from nichescope.plans.collection import collection_to_warehouse
from nichescope.schemas import ENDPOINTS
from nichescope.sources.feed import csv_table
from nichescope.sources.tables import StoredTable
from tests.support import (
    assert_rows,
    make_df,
    count_parquet_rows,
    collect_sorted_rows,
    stopped_before_publishing,
    write_tables,
)

AS_OF = date(2026, 3, 4)
PLAN = (1, "Game", "a,b,c", None, "s", "Game", date(2026, 3, 1))
PERIOD = ("all", date(2019, 1, 1), date(2026, 1, 1))


def make_search_page(response_id: int, attribute: str, video_ids: str | None) -> dict:
    """Build a search response for `attribute` on day `response_id`, or a quota error if `video_ids` is None."""
    items = [
        {"id": {"videoId": video_id}, "snippet": {"title": "Game", "channelId": "c"}}
        for video_id in video_ids or ""
    ]
    return {
        "response_id": response_id,
        "plan_id": 1,
        "task_key": f"own_strategy|Game {attribute} s|all",
        "strategy_segment": "own_strategy",
        "run_at": datetime(2026, 3, response_id),
        "page_no": 1,
        "fetched_at": datetime(2026, 3, response_id),
        "response": json.dumps(
            {"error": "quota"} if video_ids is None else {"items": items}
        ),
    }


INITIAL_SEARCH_PAGES = [
    make_search_page(1, "a", "xy"),
    make_search_page(2, "b", "yz"),
    make_search_page(3, "c", None),
    make_search_page(4, "a", "w"),
]


def lookup_page(search: dict, page_no: int = 1) -> dict:
    """Build a search's lookup response, containing only video y with the run's day of month as its view count."""
    item = {
        "id": "y",
        "statistics": {"viewCount": str(search["run_at"].day)},
        "contentDetails": {"duration": "PT5S"},
    }
    page_metadata = {
        "response_id": 10 * search["response_id"] + page_no,
        "page_no": page_no,
    }
    return search | page_metadata | {"response": json.dumps({"items": [item]})}


def pages(search_pages: list[dict], lookups: list[dict] | None = None) -> dict:
    lookups = list(map(lookup_page, search_pages)) if lookups is None else lookups
    return {
        name: make_df(f"{name}_pages", search_pages if name == "search" else lookups)
        for name in ENDPOINTS
    }


@pytest.fixture
def collection(spark, tmp_path) -> Collection:
    return Collection(
        str(tmp_path),
        make_df("collection_plans", [PLAN]),
        make_df("publish_periods", [PERIOD]),
    )


def resume(
    collection: Collection, search_pages: list[dict], lookups: list[dict] | None = None
) -> list[tuple]:
    task_status_df = collection.resume(pages(search_pages, lookups), AS_OF)
    return [
        (row.status, row.rows_appended)
        for row in task_status_df.orderBy("task_key").collect()
    ]


def read_feed_video_ids(collection: Collection) -> str:
    return "".join(
        row.video_id for row in collection.feeds.read().orderBy(*api.HIT_KEY).collect()
    )


def test_resume_appends_until_complete_then_deduplicates(collection):
    assert resume(collection, INITIAL_SEARCH_PAGES) == [
        ("collected", 2),
        ("collected", 2),
        ("open", 0),
    ]
    assert collect_sorted_rows(collection.progress.read()) == [
        (1, 3, 2, 4, 6, False, 1)
    ]
    assert collect_sorted_rows(
        collection.publish_work_list(), "queue_no", "search_query"
    ) == [(1, "Game c s")]

    assert resume(collection, INITIAL_SEARCH_PAGES) == [
        ("skipped", 0),
        ("skipped", 0),
        ("open", 0),
    ]
    assert read_feed_video_ids(collection) == "xyyz"

    assert resume(collection, [make_search_page(5, "c", "")]) == [
        ("skipped", 0),
        ("skipped", 0),
        ("collected", 0),
    ]
    assert read_feed_video_ids(collection) == "xyz"
    assert collection.publish_work_list().isEmpty()


@pytest.mark.parametrize("unpublished", ["plan_feeds", "ledger"])
def test_resume_after_crash_does_not_lose_or_duplicate_rows(collection, unpublished):
    with stopped_before_publishing(unpublished):
        resume(collection, INITIAL_SEARCH_PAGES)
    assert not collection.ledger.exists()
    assert resume(collection, INITIAL_SEARCH_PAGES) == [
        ("collected", 2),
        ("collected", 2),
        ("open", 0),
    ]
    assert read_feed_video_ids(collection) == "xyyz"


def test_task_stays_open_until_lookups_arrive_and_ledger_is_append_only(collection):
    assert resume(
        collection, INITIAL_SEARCH_PAGES[:2], [lookup_page(INITIAL_SEARCH_PAGES[0])]
    )[:2] == [("collected", 2), ("open", 0)]
    assert resume(collection, INITIAL_SEARCH_PAGES[:2])[:2] == [
        ("skipped", 0),
        ("collected", 2),
    ]
    assert count_parquet_rows(collection.ledger.path) == 2


def test_completed_plans_start_new_cycle_on_existing_feed(collection):
    later_pages = [
        make_search_page(5, "c", "zv"),
        make_search_page(6, "b", "yu"),
        make_search_page(7, "a", ""),
        make_search_page(8, "c", "u"),
    ]
    page_dfs = pages(
        [*INITIAL_SEARCH_PAGES, *later_pages, make_search_page(9, "a", "xt")]
    )
    with stopped_before_publishing("closed_cycles"):
        collection.collect_cycles(page_dfs, AS_OF)
    columns = [
        "cycle_no",
        "day(started_at)",
        "day(finished_at)",
        "tasks_done",
        "rows_appended",
        "feed_rows",
    ]
    for _ in range(2):
        cycles = collect_sorted_rows(
            collection.collect_cycles(page_dfs, AS_OF), *columns
        )
        assert cycles == [(1, 1, 5, 3, 6, 4), (2, 6, 8, 3, 3, 5), (3, 9, None, 1, 2, 7)]
    assert read_feed_video_ids(collection) == "xyzvuxt"
    assert collect_sorted_rows(collection.deduplications.read()) == [
        (1, 1, 6, 4),
        (1, 2, 7, 5),
    ]
    assert collect_sorted_rows(collection.ledger.read(), "cycle_no") == [(3,)]
    assert collect_sorted_rows(collection.publish_work_list(), "search_query") == [
        ("Game b s",),
        ("Game c s",),
    ]


def test_collection_to_warehouse_counts_shared_video_in_both_segments(spark, tmp_path):
    mainstream = {
        "task_key": "mainstream|Game m s|all",
        "strategy_segment": "mainstream",
    }
    searches = [
        make_search_page(1, "a", "y"),
        make_search_page(2, "b", "y"),
        make_search_page(3, "m", "y") | mainstream,
    ]
    own_video = {"subject_id": 7, "duration_seconds": "5"}
    tables = {
        "collection_plans": [(1, "Game", "a,b", "m", "s", "Game", None)],
        "publish_periods": [PERIOD],
        "search_pages": searches,
        **dict.fromkeys(
            ["video_pages", "channel_pages"], list(map(lookup_page, searches))
        ),
        "keyword_rules": [
            (name, "game")
            for name in ("own_attribute", "mainstream_attribute", "skill", "genre")
        ],
        "self_daily_raw": [
            {
                "row_no": 1,
                "subject_id": 7,
                "date_raw": "2026-01-01",
                "channel_subscribers": "9",
            }
        ],
        "self_content_raw": [
            own_video
            | {"row_no": 1, "video_id": "p", "title": "My GAME", "view_count": "10"},
            own_video | {"row_no": 2, "video_id": "q", "view_count": "30"},
        ],
    }
    comparison_df = collection_to_warehouse(
        spark, write_tables(tmp_path, tables), f"{tmp_path}/out"
    )
    metrics = [
        "video_count",
        "avg_view_count",
        "genre_video_count",
        "genre_avg_view_count",
    ]
    expected_market = [("mainstream", 1, 3, 1, 3), ("own_strategy", 1, 1, 1, 1)]
    assert collect_sorted_rows(comparison_df, "segment", *metrics) == [
        *expected_market,
        ("self", 2, 20, 1, 10),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/out")
    assert (
        collect_sorted_rows(
            warehouse.read("mart.competitor_segment"), "strategy_segment", *metrics
        )
        == expected_market
    )
    assert warehouse.read("raw.competitor").count() == 2


def test_attempt_health_distinguishes_complete_and_incomplete_attempts(spark):
    def with_next_page_token(page: dict, token: str) -> dict:
        return page | {"response": json.dumps({"items": [], "nextPageToken": token})}

    partial_lookup_search = make_search_page(7, "a", "x" * 100)
    full_lookup_search = make_search_page(8, "a", "x" * 100)
    attempts = {
        "whole": [
            make_search_page(1, "a", ""),
            with_next_page_token(make_search_page(5, "a", ""), ""),
            full_lookup_search,
        ],
        "lookups_missing": [make_search_page(2, "a", "x"), partial_lookup_search],
        "broken": [make_search_page(3, "a", None)],
        "search_incomplete": [
            with_next_page_token(make_search_page(4, "a", ""), "next"),
            with_next_page_token(make_search_page(6, "a", ""), "next"),
        ],
    }
    page_after_gap = make_search_page(6, "a", "") | {"response_id": 60, "page_no": 3}
    lookups = [
        lookup_page(partial_lookup_search),
        lookup_page(full_lookup_search),
        lookup_page(full_lookup_search, 2),
    ]
    page_dfs = pages(
        [
            page_after_gap,
            *(page for searches in attempts.values() for page in searches),
        ],
        lookups,
    )
    expected = [
        (page["run_at"], verdict)
        for verdict, searches in attempts.items()
        for page in searches
    ]
    assert_rows(
        api.attempt_health(api.parse_responses(page_dfs)).select("run_at", "verdict"),
        expected,
    )


def test_subscriber_count_can_be_null_when_channel_lookup_is_missing(spark):
    responses = api.parse_responses(pages([make_search_page(1, "a", "x")]))
    hits_df = api.search_hits(responses)
    channels_df = api.channel_stats(responses)
    assert collect_sorted_rows(
        api.enrich_channel_size(hits_df, channels_df), "channel_subscriber_count"
    ) == [(0,)]
    assert collect_sorted_rows(
        api.enrich_channel_size(hits_df, channels_df, unanswered=None),
        "channel_subscriber_count",
    ) == [(None,)]


def test_cli_collects_from_json_lines(spark, tmp_path):
    for endpoint in ENDPOINTS:
        (tmp_path / "landing" / endpoint).mkdir(parents=True)
        landing_input = (
            INITIAL_SEARCH_PAGES
            if endpoint == "search"
            else map(lookup_page, INITIAL_SEARCH_PAGES)
        )
        lines = (json.dumps(page, default=datetime.isoformat) for page in landing_input)
        (tmp_path / "landing" / endpoint / "pages.json").write_text("\n".join(lines))
    (tmp_path / "plans.csv").write_text(
        'id,topic,own,main,skills,titles,start\n1,Game,"a,b,c",,s,Game,2026-03-01\n'
    )
    (tmp_path / "periods.csv").write_text(
        "period_name,first_day,last_day\nall,2019-01-01,2026-01-01\n"
    )
    common_args = ["--plans", f"{tmp_path}/plans.csv", "--target", f"{tmp_path}/out"]
    landing_input = ["--landing", f"{tmp_path}/landing", "--format", "json"]
    period_args = ["--periods", f"{tmp_path}/periods.csv"]

    for _ in range(2):
        cli.main(["feed", *common_args, *landing_input])
        feed_df = feed_table(spark, f"{tmp_path}/out").read()
        assert collect_sorted_rows(
            feed_df, "video_id", "substr(collected_at, 10, 1)"
        ) == list(zip("wxyz", "4112"))
    quarantine_df = StoredTable(spark, f"{tmp_path}/out/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "response_id", "response") == [
        (3, '{"error": "quota"}')
    ]

    cli.main(["resume", *common_args, *landing_input, *period_args])
    cli.main(["plan", *common_args, *period_args])
    assert collect_sorted_rows(
        csv_table(spark, f"{tmp_path}/out/work_list").read(), "search_query"
    ) == [("Game c s",)]
