"""CSV ingestion from the landing zone and the CSV feed. The malformed files and edge-case titles are synthetic."""

from __future__ import annotations

import csv
from pathlib import Path
from random import Random

import pytest

from nichescope.jobs import feed as feed_jobs
from nichescope.plans.collection import feed_csv_append
from nichescope.plans.inputs import Inputs
from nichescope.schemas import FEED_FIELDS
from nichescope.sources.feed import read_feed
from nichescope.sources.landing import (
    MANIFEST,
    MAX_WHOLE_FILE_BYTES,
    read_landing,
    restore_landing,
)
from tests.odd_tables import to_csv_text, generate_edge_case_tables
from tests.support import (
    assert_rows,
    run_sql_definition,
    make_df,
    session_settings,
    stopped_before_publishing,
    write_tables,
)

EDGE_CASE_TITLES = [
    *(
        "a,b",
        'say "hi"',
        '"',
        '""',
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "end\r",
        "\n\n",
        " padded ",
        "\t",
    ),
    *(
        "壁😀",
        "back\\slash\\",
        '\\"',
        "#tag",
        "\ufeffmark",
        "nul\x00",
        "null",
        "",
        None,
    ),
]

parametrize_read_modes = pytest.mark.parametrize(
    "max_whole_bytes", [MAX_WHOLE_FILE_BYTES, 3], ids=["whole", "split"]
)


def write_landing_file(folder: Path, name: str, content: bytes) -> None:
    (folder / "kind=competitor").mkdir(exist_ok=True)
    (folder / "kind=competitor" / name).write_bytes(content)


@parametrize_read_modes
def test_records_and_rejections_match_sql_definitions_in_both_read_modes(
    spark, odd_folder, tmp_path, max_whole_bytes
):
    folder = str(tmp_path / "landing zone")
    restore_landing(Inputs(spark, odd_folder).table("landed_files"), folder)
    with session_settings({"spark.sql.files.maxPartitionBytes": "700"}):
        landing = read_landing(spark, folder, max_whole_bytes)
        expected_records = run_sql_definition("raw_csv_load", odd_folder)
        assert_rows(
            landing.records.select(*expected_records.columns),
            expected_records.fetchall(),
        )
        expected_rejections = (
            run_sql_definition("csv_load_audit", odd_folder)
            .filter("verdict <> 'loaded'")
            .select("file_id, verdict")
        )
        assert len({reason for _, reason in expected_rejections.fetchall()}) == 5
        assert_rows(
            landing.refused.select("file_id", "reason"), expected_rejections.fetchall()
        )


@parametrize_read_modes
def test_randomly_corrupted_files_match_sql_definitions(
    spark, tmp_path, max_whole_bytes
):
    rng, files = Random(0), []
    for file_id in range(300):
        rows = [
            {
                name: rng.choice(["a", "", None, '"', "\r\n", ","])
                for name in FEED_FIELDS[::5]
            }
            for _ in range(2)
        ]
        body = to_csv_text(FEED_FIELDS, rows, rng.choice(["\n", "\r\n"]))
        for _ in range(rng.randrange(3)):
            pos = len(body) - rng.choice([0, 1, 2, rng.randrange(60)])
            body = (
                body[:pos]
                + rng.choice(["", "a", '"', '""', ",", "\r", "\n"])
                + body[pos + rng.randrange(2) :]
            )
        files.append({"file_id": file_id, "kind": "competitor", "body": body})
    folder = write_tables(tmp_path, {"landed_files": files})
    restore_landing(make_df("landed_files", files), f"{folder}/landing")
    landing = read_landing(spark, f"{folder}/landing", max_whole_bytes)
    expected_records = run_sql_definition("raw_csv_load", folder)
    expected_rejections = (
        run_sql_definition("csv_load_audit", folder)
        .filter("verdict <> 'loaded'")
        .select("file_id, verdict")
    )
    assert_rows(
        landing.refused.select("file_id", "reason"), expected_rejections.fetchall()
    )
    assert_rows(
        landing.records.select(*expected_records.columns), expected_records.fetchall()
    )


@parametrize_read_modes
def test_multiline_quoted_fields_can_span_block_boundaries(
    spark, tmp_path, max_whole_bytes
):
    titles = [*EDGE_CASE_TITLES, 'long ""\n' * 20_000, *EDGE_CASE_TITLES]
    write_landing_file(
        tmp_path,
        "1.csv",
        to_csv_text(
            FEED_FIELDS, [{"title": title} for title in titles], "\r\n"
        ).encode(),
    )
    with session_settings({"spark.sql.files.maxPartitionBytes": "30k"}):
        loaded_df = read_landing(spark, str(tmp_path), max_whole_bytes).raw_table(
            "competitor"
        )
        assert [row.title for row in loaded_df.orderBy("row_no").collect()] == titles


@parametrize_read_modes
def test_rejects_files_with_invalid_name_or_encoding(spark, tmp_path, max_whole_bytes):
    body = to_csv_text(FEED_FIELDS, [{"title": "壁"}])
    write_landing_file(tmp_path, "notes.csv", body.encode())
    write_landing_file(tmp_path, "2.csv", body.encode("shift_jis"))
    landing = read_landing(spark, str(tmp_path), max_whole_bytes)
    assert_rows(
        landing.refused.select("file_id", "reason"),
        [(None, "bad_name"), (2, "bad_encoding")],
    )
    assert landing.records.isEmpty()


@parametrize_read_modes
def test_manifest_allows_arbitrary_file_names(spark, tmp_path, max_whole_bytes):
    (tmp_path / "week 1").mkdir()
    for name in ("totals.csv", "week 1/合計 (a+b) 100%.csv", "unlisted.csv"):
        (tmp_path / name).write_text(
            to_csv_text(FEED_FIELDS, [{"title": name}]), encoding="utf-8"
        )
    (tmp_path / "week 1/totals.csv").write_text("")
    manifest_paths = ["totals.csv", "week 1/合計 (a+b) 100%.csv", "week 1/totals.csv"]
    manifest_df = make_df(
        MANIFEST,
        [
            (name, file_id, "competitor", 7)
            for file_id, name in enumerate(manifest_paths)
        ],
    )
    landing = read_landing(spark, str(tmp_path), max_whole_bytes, manifest_df)
    loaded_df = landing.raw_table("competitor").select(
        "row_no.file_id", "subject_id", "title"
    )
    assert_rows(loaded_df, [(0, 7, manifest_paths[0]), (1, 7, manifest_paths[1])])
    assert_rows(
        landing.refused.select("path", "reason"),
        [(manifest_paths[2], "empty"), ("unlisted.csv", "bad_name")],
    )


def test_restore_landing_does_not_overwrite_existing_files(spark, tmp_path):
    write_landing_file(tmp_path, "1.csv", b"earlier")
    restore_landing(
        make_df(
            "landed_files",
            [(file_id, "competitor", None, "壁\r") for file_id in (1, 2)],
        ),
        str(tmp_path),
    )
    assert [path.read_bytes() for path in sorted(tmp_path.glob("*/*"))] == [
        b"earlier",
        "壁\r".encode(),
    ]


def feed_rows(*videos: tuple[str | None, str | None], first: int = 0):
    rows = [
        {"row_no": n, "video_id": video_id, "title": title}
        for n, (video_id, title) in enumerate(videos, first)
    ]
    return make_df("competitor_raw", rows).repartition(3)


def test_feed_round_trips_edge_case_text_and_preserves_append_order(spark, tmp_path):
    feed = feed_jobs.feed_table(spark, str(tmp_path))
    videos = [(title, title) for title in EDGE_CASE_TITLES]
    for first, rows in [(100, videos), (0, videos[::-1]), (100, videos)]:
        feed_jobs.append_to_feed(feed, feed_rows(*rows, first=first), ["row_no"])
    assert [
        (row.video_id, row.title) for row in read_feed(feed).orderBy("row_no").collect()
    ] == videos + videos[::-1]

    titles = []
    for path in (
        path for folder in feed.folders() for path in sorted(Path(folder).glob("*.csv"))
    ):
        with path.open(newline="", encoding="utf-8") as file:
            header, *records = csv.reader(file, strict=True)
        assert tuple(header) == FEED_FIELDS
        titles += [record[1] for record in records]
    assert titles == [
        title or "" for title in EDGE_CASE_TITLES + EDGE_CASE_TITLES[::-1]
    ]


def test_compaction_keeps_first_occurrence_and_recovers_from_crash(spark, tmp_path):
    feed = feed_jobs.feed_table(spark, str(tmp_path))
    feed_jobs.append_to_feed(
        feed, feed_rows(("b", "1"), ("", "2"), ("b", "3")), ["row_no"]
    )
    feed_jobs.append_to_feed(
        feed, feed_rows((None, "4"), ("B", "5"), ("b", "6"), first=3), ["row_no"]
    )
    with stopped_before_publishing("feed"):
        feed_jobs.compact_feed(feed)
    assert feed.read().count() == 6

    first = feed_jobs.compact_feed(feed)
    second = feed_jobs.compact_feed(feed)
    assert (
        first.rows_before,
        first.rows_after,
        second.rows_before,
        second.rows_after,
    ) == (6, 3, 3, 3)
    assert [row.title for row in read_feed(feed).orderBy("row_no").collect()] == [
        "1",
        "2",
        "5",
    ]


def test_incremental_append_is_idempotent_across_crashes_and_compactions(
    spark, tmp_path
):
    tables = generate_edge_case_tables()
    feed = feed_jobs.feed_table(spark, str(tmp_path))
    first_run_at = min(page["run_at"] for page in tables["search_pages"])
    initial_tables = tables | {
        "search_pages": [
            page for page in tables["search_pages"] if page["run_at"] == first_run_at
        ]
    }
    assert (
        0
        < feed_csv_append(
            spark, write_tables(tmp_path, initial_tables), str(tmp_path)
        ).count()
        == feed.read().count()
    )

    with stopped_before_publishing("feed"):
        feed_csv_append(spark, write_tables(tmp_path, tables), str(tmp_path))
    hits_df = feed_csv_append(spark, str(tmp_path), str(tmp_path))
    assert_rows(
        feed.read(),
        hits_df.selectExpr(*(f"string({name})" for name in FEED_FIELDS)).collect(),
    )

    compacted_count = feed_jobs.compact_feed(feed).rows_after
    feed_jobs.append_to_feed(feed, hits_df)
    assert feed.read().count() == compacted_count < hits_df.count()


def test_part_files_are_read_in_numeric_order(spark, tmp_path):
    feed = feed_jobs.feed_table(spark, str(tmp_path))
    feed_jobs.append_to_feed(feed, feed_rows(("a", "0")), ["row_no"])
    for part in ("100000", "99999", "10001"):
        Path(feed.folders()[0], f"part-{part}-c1de-c000.csv").write_text(
            to_csv_text(FEED_FIELDS, [{"title": part}])
        )
    assert [row.title for row in read_feed(feed).orderBy("row_no").collect()] == [
        "0",
        "10001",
        "99999",
        "100000",
    ]
