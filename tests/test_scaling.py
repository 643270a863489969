"""Test operators that handle data skew and large groups, and the physical plans that the jobs rely on."""

from __future__ import annotations

import re
import statistics
from random import Random
from unittest.mock import Mock

import pytest

from nichescope.operators import marts
from nichescope.operators.components import connected_components
from nichescope.operators.dedup import find_duplicates, first_per_key
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.operators.ranks import (
    median,
    cumulative_histogram,
    lookup_running_totals,
)
from nichescope.plans import quality, warehouse
from nichescope.plans.inputs import Inputs
from nichescope.session import get_shared_folder
from tests.support import (
    assert_rows,
    get_broadcast_plans,
    make_df,
    get_physical_plan,
    session_settings,
    stored_plans_checked,
)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame where a third of the rows share key 0 and all other keys are unique."""
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def test_first_per_key_applies_partial_limit_before_shuffle(hot_rows):
    deduplicated = first_per_key(hot_rows, ["key"], "id")
    assert re.search(
        r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial",
        get_physical_plan(deduplicated),
    )
    assert tuple(deduplicated.selectExpr("count(*)", "count_if(id = key)").first()) == (
        40_001,
        40_001,
    )


def test_find_duplicates_spreads_hot_key_across_partitions(hot_rows):
    with session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    ):
        duplicates = find_duplicates(hot_rows, ["key"], "id", "first").selectExpr(
            "first", "spark_partition_id() AS task"
        )
        partition_counts = aggregate(
            duplicates, ["first", "task"], rows="count(*)"
        ).collect()
    assert {row.first for row in partition_counts} == {0}
    assert sum(row.rows for row in partition_counts) == 19_999
    assert max(row.rows for row in partition_counts) < 20_000 / 6


def test_find_duplicates_does_not_broadcast(hot_rows):
    duplicates = find_duplicates(hot_rows, ["key"], "id", "first")
    assert get_broadcast_plans(duplicates) == []
    assert_rows(duplicates, [(0, row_id, 0) for row_id in range(3, 60_000, 3)])


@pytest.mark.parametrize(
    "query",
    [
        warehouse.clean_self_daily,
        quality.quality_report,
        quality.rejected_rows,
        quality.table_row_counts,
        warehouse.warehouse_rebuild,
    ],
)
def test_quarantining_does_not_broadcast_raw_row_keys(spark, odd_folder, query):
    broadcast_plans = []
    with stored_plans_checked(
        lambda df: broadcast_plans.extend(get_broadcast_plans(df))
    ):
        query(spark, odd_folder)
    assert [plan for plan in broadcast_plans if "_salt" in plan] == []


def test_lookup_join_allows_aqe_skew_join_optimization(hot_rows):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with session_settings(skew_join_conf):
        wide_df = hot_rows.selectExpr("*", "sha2(string(id), 256) AS payload")
        joined = lookup_join(
            wide_df, aggregate(hot_rows, ["key"], copies="count(*)"), ["key"]
        )
        assert sum(row.copies == 20_000 for row in joined.collect()) == 20_000
        assert "skew=true" in get_physical_plan(joined)


def test_ranks_and_medians_are_exact_across_buckets(spark):
    rng = Random(0)
    groups = {
        "wide": [rng.randrange(-(10**18), 10**18) for _ in range(200)],
        "dense": [10**9 + rng.randrange(10**7) for _ in range(300)],
        "tied": [rng.choice([-1, 0, 0, 0, 1]) for _ in range(101)],
        "pair": [1, 2],
    }
    df = make_df(
        "g STRING, v LONG",
        [(name, value) for name in groups for value in [*groups[name], None]],
    )
    histogram = cumulative_histogram(df.repartition(5), ["g"], "v")
    expected = {
        (g, v, vs.count(v), sum(other <= v for other in vs), len(vs))
        for g, vs in groups.items()
        for v in vs
    }
    assert_rows(histogram, expected)
    doubled_medians = [
        (name, statistics.median_low(vs) + statistics.median_high(vs))
        for name, vs in groups.items()
    ]
    assert_rows(
        aggregate(histogram, ["g"], doubled=f"2 * {median('v')}"), doubled_medians
    )


def test_lookup_running_totals_returns_totals_at_each_probe_value(spark):
    population = make_df(
        "g STRING, v LONG, n LONG", [("a", 5, 1), ("a", 5, 2), ("a", 9, 4)]
    )
    probes = make_df(
        "g STRING, v LONG", [("a", 4), ("a", 5), ("a", 5), ("a", 7), ("b", 5)]
    )
    totals = lookup_running_totals(probes, population, ["g"], "v", ["n"])
    assert_rows(
        totals,
        [
            ("a", 4, 0, 0, 7),
            *[("a", 5, 3, 3, 7)] * 2,
            ("a", 7, 0, 3, 7),
            ("b", 5, 0, 0, 0),
        ],
    )


def test_connected_components_handles_long_chains(spark):
    shuffled = Random(0).sample(range(100, 160), 60)
    edges = [*zip(range(40), range(1, 41)), *zip(shuffled, shuffled[1:]), (500, 500)]
    expected = [
        *((node, 0) for node in range(1, 41)),
        *((node, 100) for node in range(101, 160)),
    ]
    assert_rows(connected_components(make_df("a LONG, b LONG", edges)), expected)


def test_market_summary_uses_single_pruned_scan_and_does_not_shuffle_titles(
    spark, odd_folder
):
    with session_settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(
            marts.market_summary(Inputs(spark, odd_folder).eligible())
        )
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("lower(")) == (
        1,
        2,
        1,
    )
    assert re.search(r"PushedFilters: .*In\(strategy_segment", plan)
    assert "channel_title" not in plan
    assert "title" not in plan.rpartition("Exchange")[0]


def test_shared_folder_has_no_local_fallback_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    for mock_spark.sparkContext.master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")
