"""Test every built-in query against sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from nichescope.plans.catalog import all_queries
from nichescope.plans.definitions import has_sql_definition
from nichescope.session import checkpointed, staged
from nichescope.sources.tables import StoredTable
from tests.support import (
    assert_matches_definition,
    assert_plan_scales,
    sample_folder,
    stored_plans_checked,
)

QUERIES = all_queries()

# Expected row counts for queries that return rows on empty input. All other queries return zero rows.
EMPTY_INPUT_ROW_COUNTS = {
    "warehouse_rebuild": 9,
    "quality_report": 11,
    "cast_violations": 29,
    "table_row_counts": 9,
    "warehouse_catalog": 137,
    "null_row_count": 1,
    "keyword_coverage": 1,
    "channel_size_profile": 1,
    "eligibility_funnel": 2,
}


def check_result(spark, name: str, folder: str) -> None:
    result = QUERIES[name](spark, folder)
    assert_plan_scales(result)
    if has_sql_definition(name):
        assert_matches_definition(result, name, folder)
    else:
        result.collect()


def check_without_input(spark, name: str, folder: str) -> None:
    assert len(QUERIES[name](spark, folder).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )


@pytest.fixture(scope="module")
def checks(request, spark, odd_folder, empty_folder):
    """Yield futures for the selected checks, run concurrently because planning dominates small queries' runtime."""
    checks_by_dataset = {
        "sample": (check_result, sample_folder("sf0.001")),
        "odd": (check_result, odd_folder),
        "empty": (check_without_input, empty_folder),
    }
    selected = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    parallel_pool = ThreadPoolExecutor(max_workers=6)
    serial_pool = ThreadPoolExecutor(max_workers=1)
    futures = {}
    with stored_plans_checked():
        for params in selected:
            check, folder = checks_by_dataset[params["tables"]]
            # Run catalog checks serially: the session catalog can register only one warehouse at a time.
            pool = (
                serial_pool if params["name"] == "warehouse_catalog" else parallel_pool
            )
            futures[params["name"], params["tables"]] = pool.submit(
                check, spark, params["name"], folder
            )
        yield futures
        for pool in (parallel_pool, serial_pool):
            pool.shutdown(cancel_futures=True)


def test_plan_check_detects_cross_join_on_every_write_path(spark, tmp_path):
    pairs = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    for materialize in (
        checkpointed,
        staged,
        StoredTable(spark, f"{tmp_path}/pairs").replace,
    ):
        with stored_plans_checked(), pytest.raises(
            AssertionError, match="NestedLoop|Cartesian"
        ):
            materialize(pairs)
