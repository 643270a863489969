"""Listing and running queries and streams from the command line."""

from __future__ import annotations

import pytest

from nichescope import cli
from nichescope.plans.catalog import all_queries
from nichescope.schemas import ENDPOINTS
from nichescope.sources.tables import StoredTable
from tests.support import assert_matches_definition


def test_list_prints_every_query_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries())


def test_query_writes_output_without_overwriting(spark, odd_folder, tmp_path):
    command = [
        "query",
        "daily_gaps",
        "--data",
        odd_folder,
        "--output",
        f"{tmp_path}/gaps",
    ]
    cli.main(command)
    assert_matches_definition(
        spark.read.parquet(f"{tmp_path}/gaps"), "daily_gaps", odd_folder
    )
    with pytest.raises(Exception, match="already exists"):
        cli.main(command)
    with pytest.raises(SystemExit, match="takes no --target"):
        cli.main([*command, "--target", str(tmp_path)])


@pytest.mark.parametrize(
    ("kind", "table", "name"),
    [
        ("competitor", "competitor", "competitor_upsert"),
        ("daily", "self_daily", "daily_restatement_merge"),
    ],
)
def test_merge_upserts_delivery_into_target_table(
    spark, odd_folder, tmp_path, kind, table, name
):
    cli.main(
        [
            "merge",
            kind,
            "--delivery",
            f"{odd_folder}/{table}_raw.parquet",
            "--target",
            str(tmp_path),
        ]
    )
    assert_matches_definition(
        StoredTable(spark, f"{tmp_path}/{table}").read().drop("first_row_no"),
        name,
        odd_folder,
    )


@pytest.mark.parametrize(
    "stream", ["ingest", "dedup", "weekly", "market", "hits", "monitor"]
)
def test_stream_starts_with_empty_landing_zone(
    spark, odd_folder, tmp_path, capsys, stream
):
    for endpoint in ENDPOINTS:
        (tmp_path / "landing" / endpoint).mkdir(parents=True)
    args_by_stream = {
        "market": ["--rules", f"{odd_folder}/keyword_rules.parquet"],
        "hits": ["--plans", f"{odd_folder}/collection_plans.parquet"],
    }
    path_args = ["--landing", f"{tmp_path}/landing", "--target", f"{tmp_path}/out"]
    cli.main([f"stream-{stream}", *path_args, *args_by_stream.get(stream, [])])
    assert (
        sum(line.startswith("|") for line in capsys.readouterr().out.splitlines()) == 1
    )
