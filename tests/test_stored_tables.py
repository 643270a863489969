"""Tests for atomic writes to stored tables."""

from __future__ import annotations

import shutil

import pytest

from nichescope.operators.quality import KeyViolation
from nichescope.sources.folders import Folder
from nichescope.sources.tables import StoredTable
from tests.support import (
    assert_rows,
    make_df,
    count_parquet_rows,
    stopped_before_publishing,
)


def pairs(*rows: tuple):
    return make_df("key LONG, value LONG", rows)


def test_reading_missing_table_raises_unless_schema_is_given(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t")
    with pytest.raises(FileNotFoundError):
        table.read()
    assert table.read(if_absent="key LONG").collect() == []


def test_reader_keeps_its_snapshot_after_replace(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", ["key"])
    snapshot_df = table.replace(pairs((1, 1)))
    old_folders = table.folders()
    table.replace(snapshot_df.selectExpr("key + 1 AS key", "value"))
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(table.read(), [(2, 1)])
    assert table.unused_folders() == old_folders


@pytest.mark.parametrize("faulty", [[(2, 1), (2, 2)], [(None, 1)]])
def test_replace_rejects_null_or_duplicate_keys(spark, tmp_path, faulty):
    table = StoredTable(spark, f"{tmp_path}/t", ["key"])
    table.replace(pairs((1, 1)))
    with pytest.raises(KeyViolation):
        table.replace(pairs(*faulty))
    assert_rows(table.read(), [(1, 1)])


def test_append_is_idempotent_across_retries(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t")
    table.append(pairs((1, 1)), "first")
    with stopped_before_publishing("t"):
        table.append(pairs((2, 2)), "second")
    assert_rows(table.read(), [(1, 1)])
    for label in ("second", "second", "first"):
        table.append(pairs((2, 2)), label)
    assert_rows(table.read(), [(1, 1), (2, 2)])
    assert_rows(table.read_part("second"), [(2, 2)])


def test_compaction_preserves_all_rows_and_latest_label(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", max_parts=3)
    for batch_id in [0, 1, 2, 3, 3, 4, 5, 6, 6]:
        table.append(pairs((batch_id, 0)), f"batch-{batch_id}")
        assert_rows(table.read_part(f"batch-{batch_id}"), [(batch_id, 0)])
        assert len(table.folders()) <= 3
    assert_rows(table.read(), [(batch_id, 0) for batch_id in range(7)])


def test_merge_writes_deltas_without_rewriting_large_base_folder(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", ["key"], max_parts=3)
    table.replace(spark.range(50_000).selectExpr("id AS key", "1L AS value"))
    [base_folder] = table.folders()
    for value in (5, 9, 7, 0):
        table.merge(pairs((4, value), (4, 0), (-1, value)), "max(struct(*))")
    assert (
        table.folders()[0] == base_folder
        and count_parquet_rows(tmp_path) <= 50_000 + 12
    )
    for df in (
        StoredTable(spark, f"{tmp_path}/t").read(),
        spark.sql(table.definition()),
    ):
        assert_rows(df.filter("key IN (-1, 3, 4)"), [(-1, 9), (3, 1), (4, 9)])


def test_compaction_preserves_group_replacements(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t", max_parts=3)
    table.replace(spark.range(50_000).selectExpr("id div 2 AS key", "id % 2 AS value"))
    for keys, rows in [
        ([0, 1], [(1, 9)]),
        ([2], [(2, 5)]),
        ([2, 2], [(2, 6), (2, 7)]),
        ([], []),
    ]:
        table.replace_groups(
            make_df("key LONG", [(key,) for key in keys]), pairs(*rows)
        )
    assert count_parquet_rows(tmp_path) < 50_000 + 30
    for df in (table.read(), spark.sql(table.definition())):
        assert_rows(df.filter("key < 4"), [(1, 9), (2, 6), (2, 7), (3, 0), (3, 1)])
    with pytest.raises(ValueError, match="outside the groups"):
        table.replace_groups(make_df("key LONG", [(0,)]), pairs((7, 7)))


def test_commit_log_tolerates_unrelated_files_and_expired_commits(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t")
    for value in (1, 2, 3):
        table.replace(pairs((1, value)))
    shutil.copytree(
        tmp_path / "t",
        tmp_path / "expired",
        ignore=shutil.ignore_patterns("*0000000001.json*"),
    )
    for unrelated_file in ("notes.txt", "9999999999.json.bak"):
        (tmp_path / "t/_commits" / unrelated_file).write_text("")
    for name in ("t", "expired"):
        table = StoredTable(spark, f"{tmp_path}/{name}")
        table.append(pairs((2, 4)))
        assert_rows(table.read(), [(1, 3), (2, 4)])


def test_commit_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("commits/1", "壁")
    with pytest.raises(FileExistsError):
        folder.create_text("commits/1", "other")
    assert folder.read_text("commits/1") == "壁"
