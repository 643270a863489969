"""End-to-end warehouse tests, from CSV files to reports, checked against hand-calculated results."""

from __future__ import annotations

import csv
import logging
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from nichescope import cli
from nichescope.config import KeywordRules
from nichescope.jobs import warehouse as jobs
from nichescope.jobs.deliveries import load_delivery
from nichescope.operators.cleaning import SELF_DAILY
from nichescope.operators.csv_records import LAYOUTS
from nichescope.plans.collection import competitor_feed
from nichescope.plans.quality import quality_report
from nichescope.plans.subjects import genre_filtered_comparison
from nichescope.plans.warehouse import (
    warehouse_catalog,
    warehouse_incremental_load,
    warehouse_refresh,
)
from nichescope.schemas import CONTENT_FIELDS, DAILY_FIELDS, FEED_FIELDS
from nichescope.sources.landing import MANIFEST
from tests.odd_tables import to_csv_text
from tests.support import (
    assert_rows,
    make_df,
    collect_sorted_rows,
    stopped_before_publishing,
)

RULES = KeywordRules(
    ["red", "blue"], ["old", "new"], skill=["ring", "bolt"], exclude=["promo"]
)

DAILY_CSV = """\
date_raw,channel_subscribers,views,watch_time_hours,subscribers_gained,subscribers_lost,engaged_views,likes,shares
合計,,60,3.98425,7,2,48,6,1
2024-12-28,199,10,0.5,2,0,8,1,0
2024-12-29,200,20,1.23425,1,0,15,2,1
2024-12-30,201,30,2,3,2,20,3,0
2025-01-01,,,0.25,1,,5,0,0
"""

CONTENT_CSV = """\
video_id,title,published_at,duration_seconds,view_count,like_count,comment_count
合計,,,,1350,16,11
s1,one,"Sep 4, 2024",60,100,5,1
s2,two,"Oct 14, 2024",30,201,,0
s3,three,"Nov 1, 2024",600,50,2,1
s4,four,"Nov 2, 2024",601,999,9,9
,no id,"Nov 3, 2024",10,1,1,1
"""

FEED_CSV = """\
video_id,title,channel_subscriber_count,view_count,like_count,comment_count,duration,strategy_segment,note
a,Red ring,400,1000,10,1,PT1M,own_strategy,on the bounds of length and size
b,blue BOLT,401,3000,,3,PT1M1S,own_strategy,just past both bounds
c,red bolt,100,1001,20,0,PT10M,own_strategy,on the duration cap
c,red bolt,100,9999,99,9,PT10M,own_strategy,a later repeat
d,red ring,50,500,5,0,PT10M1S,own_strategy,too long
e,red ring PROMO,50,500,5,0,PT30S,own_strategy,a blocked word
f,old ring,50,500,5,0,PT30S,own_strategy,meets only the rule of the other segment
g,old ring,5000,8000,80,8,P0D,mainstream,no length and no cohort
h,new bolt,0,700,7,0,PT8M38S,mainstream,no subscribers to divide by
a,Red ring,400,1000,10,1,PT1M,footage_search,stays in the clean layer only
i,,10,1,1,1,PT5S,mainstream,no title
j,old bolt,10,,,,,mainstream,no statistics
"""

EXPECTED_REPORT = """\
1,1,mainstream,regular,700.00,7.00,0.00,518.00,1,0.00,,700.00,1
1,2,mainstream,shorts,8000.00,80.00,8.00,0.00,1,5000.00,,,
1,3,own_strategy,regular,2000.50,20.00,1.50,330.50,2,250.50,1605.19,1001.00,1
1,4,own_strategy,shorts,1000.00,10.00,1.00,60.00,1,400.00,,1000.00,1
1,5,self,regular,50.00,2.00,1.00,600.00,1,201.00,,50.00,1
1,6,self,shorts,150.50,5.00,0.50,45.00,2,201.00,,150.50,2
"""


@pytest.fixture(scope="module")
def landing(tmp_path_factory) -> str:
    """Write the sample data as CSV files with all columns. Subject 2 has videos but no subscriber count."""
    folder = tmp_path_factory.mktemp("landing")
    for name, fields, text in [
        ("kind=daily/1_1.csv", DAILY_FIELDS, DAILY_CSV),
        ("kind=content/2_1.csv", CONTENT_FIELDS, CONTENT_CSV),
        ("kind=content/3_2.csv", CONTENT_FIELDS, CONTENT_CSV),
        ("kind=competitor/4.csv", FEED_FIELDS, FEED_CSV),
    ]:
        rows = [
            {column: value or None for column, value in row.items()}
            for row in csv.DictReader(text.splitlines())
        ]
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_text(to_csv_text(fields, rows), encoding="utf-8")
    return str(folder)


@pytest.fixture(scope="module")
def warehouse(spark, landing, tmp_path_factory) -> jobs.Warehouse:
    """Return a warehouse whose first refresh was interrupted midway and then rerun."""
    target_warehouse = jobs.Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    with stopped_before_publishing("clean/competitor"):
        jobs.refresh(target_warehouse, landing, RULES)
    assert (
        target_warehouse.table("clean.self_daily").exists()
        and not target_warehouse.table("mart.self_weekly").exists()
    )
    jobs.refresh(target_warehouse, landing, RULES)
    return target_warehouse


def test_comparison_report_matches_expected_csv(warehouse):
    [folder] = warehouse.table("report.comparison").folders()
    files = [
        path.read_text().partition("\n") for path in sorted(Path(folder).glob("*.csv"))
    ]
    assert all(
        header.startswith("subject_id,line_no,segment,video_type,avg_view_count")
        for header, _, _ in files
    )
    assert "".join(lines for _, _, lines in files) == EXPECTED_REPORT


def test_weekly_aggregation_spans_year_boundary(warehouse):
    assert_rows(
        warehouse.read("mart.self_weekly"),
        [
            (1, date(2024, 12, 23), 30, Decimal("104.06"), 3, 23, 3, 1, None),
            (1, date(2024, 12, 30), 30, Decimal("135.00"), 1, 25, 3, 0, None),
        ],
    )


def test_refresh_retry_does_not_duplicate_rows(warehouse):
    expected_row_counts = {
        **{"raw.self_daily": 5, "raw.self_content": 12, "raw.competitor": 12},
        **{"clean.self_daily": 4, "clean.self_content": 8, "clean.competitor": 10},
        **{
            "mart.self_weekly": 2,
            "mart.competitor_segment": 4,
            "mart.strategy_comparison": 6,
        },
    }
    expected_checks = [
        ("null_rows", "clean.self_daily", 1),
        ("duplicate_keys", "clean.competitor", 0),
    ]
    assert_rows(
        warehouse.read("report.quality"),
        [
            *expected_checks,
            *(("row_count", *entry) for entry in expected_row_counts.items()),
        ],
    )


def test_invalid_rows_are_quarantined_with_source_position(warehouse):
    assert collect_sorted_rows(
        warehouse.read("quarantine.competitor"), "row_no.*", "video_id", "reason"
    ) == [(4, 11, "i", "filtered")]
    assert collect_sorted_rows(
        warehouse.read("quarantine.self_daily"), "date_raw", "reason"
    ) == [("合計", "filtered")]


def test_checks_only_rebuild_leaves_tables_unchanged(warehouse):
    folders_before = {name: warehouse.table(name).folders() for name in jobs.TABLE_KEYS}
    jobs.rebuild(warehouse, warehouse.raw_layer(), RULES, stages=["checks"])
    assert {
        name: warehouse.table(name).folders() for name in jobs.TABLE_KEYS
    } == folders_before
    with pytest.raises(ValueError, match="unknown stages"):
        jobs.rebuild(warehouse, warehouse.raw_layer(), RULES, stages=["mart"])


def test_quality_report_counts_stored_raw_rows_without_modifying_tables(
    spark, warehouse, odd_folder, tmp_path
):
    folders_before = {name: warehouse.table(name).folders() for name in jobs.TABLES}
    report_df = quality_report(spark, odd_folder, warehouse.root)
    assert collect_sorted_rows(
        report_df.filter("table_name = 'raw.competitor'"), "result"
    ) == [(12,)]
    assert {
        name: warehouse.table(name).folders() for name in jobs.TABLES
    } == folders_before

    shutil.copytree(f"{warehouse.root}/clean", tmp_path / "clean")
    with pytest.raises(FileNotFoundError, match="mart"):
        quality_report(spark, odd_folder, str(tmp_path))


def test_deliveries_with_same_filename_update_warehouse_and_catalog(
    spark, warehouse, tmp_path
):
    target_warehouse = jobs.Warehouse(
        spark, str(shutil.copytree(warehouse.root, tmp_path / "warehouse"))
    )
    target_warehouse.register()

    def load_daily_delivery(file_id: int, views: str) -> None:
        (folder := tmp_path / f"delivery-{file_id}").mkdir(exist_ok=True)
        daily_rows = [
            {"date_raw": "2024-12-28", "views": views},
            {"date_raw": "2024-12-29", "views": "many"},
        ]
        (folder / "totals.csv").write_text(to_csv_text(DAILY_FIELDS, daily_rows))
        load_delivery(
            target_warehouse,
            str(folder),
            RULES,
            manifest=make_df(MANIFEST, [("totals.csv", file_id, "daily", 1)]),
        )

    load_daily_delivery(5, "100")
    with stopped_before_publishing("mart/self_weekly"):
        load_daily_delivery(6, "200")
    load_daily_delivery(6, "200")
    load_daily_delivery(7, "100")
    assert collect_sorted_rows(
        spark.sql("SELECT total_views FROM mart.self_weekly")
    ) == [(220,), (30,)]
    assert collect_sorted_rows(
        spark.sql("SELECT count(*), max(views) FROM clean.self_daily")
    ) == [(4, 200)]
    assert spark.table("raw.self_daily").count() == 9
    assert collect_sorted_rows(
        target_warehouse.read("quarantine.self_daily"), "row_no.file_id"
    ) == [(1,), (5,), (6,)]


def test_cli_refreshes_then_rebuilds_with_custom_thresholds(
    spark, landing, tmp_path, caplog
):
    (tmp_path / "rules.csv").write_text(
        "list_name,keyword\nown_attribute,RED\nskill,ring\n"
    )
    options = ["--rules", f"{tmp_path}/rules.csv", "--target", f"{tmp_path}/warehouse"]
    target_warehouse = jobs.Warehouse(spark, f"{tmp_path}/warehouse")
    with caplog.at_level(logging.WARNING):
        cli.main(["refresh", "--landing", landing, *options])
    assert "1 subjects, such as 2, have no subscriber count" in caplog.text
    assert collect_sorted_rows(
        target_warehouse.read("mart.competitor_segment"), "video_type", "video_count"
    ) == [("shorts", 2)]

    clean_folders = target_warehouse.table("clean.competitor").folders()
    cli.main(
        [
            "rebuild",
            *options,
            "--shorts-seconds",
            "30",
            "--max-seconds",
            "700",
            "--stages",
            "marts",
        ]
    )
    segment_df = target_warehouse.read("mart.competitor_segment")
    assert collect_sorted_rows(segment_df, "video_type", "video_count") == [
        ("regular", 2),
        ("shorts", 1),
    ]
    assert target_warehouse.table("clean.competitor").folders() == clean_folders


def test_refresh_accepts_collected_feed_instead_of_competitor_files(
    spark, landing, odd_folder, tmp_path, capsys
):
    feed_df = competitor_feed(spark, odd_folder, f"{tmp_path}/collected")
    rules_args = ["--rules", f"{odd_folder}/keyword_rules.parquet"]
    target_args = ["--target", f"{tmp_path}/warehouse"]
    cli.main(
        [
            "refresh",
            "--landing",
            landing,
            "--feed",
            f"{tmp_path}/collected",
            *rules_args,
            *target_args,
        ]
    )
    cli.main(
        ["sql", "SELECT count(*) || ' videos' FROM clean_competitor", *target_args]
    )
    assert f" {feed_df.count()} videos" in capsys.readouterr().out


def test_strict_load_replaces_subject_rows_only_for_valid_exports(spark, tmp_path):
    target_warehouse = jobs.Warehouse(spark, str(tmp_path))

    def load_exports(*rows: tuple) -> list[tuple]:
        columns = ("row_no", "subject_id", "date_raw", "views")
        raw_df = make_df(
            "self_daily_raw",
            [dict(zip(columns, (row_no, *row))) for row_no, row in enumerate(rows)],
        )
        return collect_sorted_rows(
            jobs.load_exports_strictly(target_warehouse, raw_df, SELF_DAILY),
            "subject_id",
            "accepted",
        )

    load_exports(*((subject_id, "2025-01-01", "1") for subject_id in range(1, 6)))
    day, next_day = "2025-01-02", "2025-01-03"
    load_results = load_exports(
        (1, day, "2"),
        (2, day, "2"),
        (2, next_day, "x"),
        (3, day, "2"),
        (3, day, "2"),
        (4, "合計", "x"),
    )
    assert load_results == [(1, True), (2, False), (3, False), (4, True)]
    assert collect_sorted_rows(
        target_warehouse.read("clean.self_daily"), "subject_id", "views"
    ) == [(1, 2), (2, 1), (3, 1), (5, 1)]
