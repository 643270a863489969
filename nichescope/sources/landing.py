"""Read and restore the CSV landing directory.

Files may have any name if a *manifest* maps each relative `path` to a `file_id`, which numbers files in arrival
order, a `kind` and a `subject_id`. Without a manifest, paths must follow `kind=<kind>/<file_id>[_<subject_id>].csv`.
The kinds are `daily`, `content` and `competitor`.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from nichescope.operators import csv_records
from nichescope.operators.frames import union_by_name
from nichescope.operators.joins import lookup_join
from nichescope.session import run_concurrently, staged
from nichescope.sources.folders import Folder

MAX_WHOLE_FILE_BYTES = 32 * 1024 * 1024
MANIFEST = "path STRING, file_id BIGINT, kind STRING, subject_id BIGINT"

_FILE_COLUMNS = ("path", "file_id", "kind", "subject_id")
_FILE_NAME_PATTERN = "(?:^|/)(-?[0-9]+)(?:_(-?[0-9]+))?[.]csv$"


@dataclass(frozen=True)
class LandingResult:
    """All `files` with their validation `verdict` and content `digest`, and the `records` of the loaded files."""

    files: DataFrame
    records: DataFrame

    @property
    def refused(self) -> DataFrame:
        """The rejected files, each with its rejection `reason`."""
        return self.files.filter("verdict <> 'loaded'").selectExpr(
            *_FILE_COLUMNS, "verdict AS reason"
        )

    def raw_table(self, kind: str) -> DataFrame:
        """Return the records of one kind with string fields and a `row_no` that sorts by file and then by record."""
        columns = (
            f"get(fields, {index}) AS {name}"
            for index, name in enumerate(csv_records.LAYOUTS[kind][0])
        )
        records_df = self.records.filter(f"kind = '{kind}'")
        return records_df.selectExpr(
            "struct(file_id, record_no) AS row_no", "subject_id", *columns
        )


def read_landing(
    spark: SparkSession,
    landing_path: str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
    manifest: DataFrame | None = None,
) -> LandingResult:
    """Read and validate each file once. Small files are parsed whole without a shuffle; larger files are read in splits."""
    landing_dir = Folder(spark, landing_path)

    def add_file_metadata(df: DataFrame) -> DataFrame:
        return (
            _add_path_metadata(df)
            if manifest is None
            else lookup_join(df, manifest.select(*_FILE_COLUMNS), ["path"])
        )

    def scan_files(size_filter: str, *columns: str, **options) -> DataFrame:
        text_df = spark.read.text(
            landing_path, recursiveFileLookup=True, **options
        ).filter(f"_metadata.file_size {size_filter}")
        relative_path = f"regexp_replace(_metadata.file_path, '^[^/]*(?://[^/]*)?(?:/[^/]+){{{landing_dir.depth()}}}/', '')"
        return add_file_metadata(
            text_df.selectExpr(
                f"url_decode(replace({relative_path}, '+', '%2B')) AS path", *columns
            )
        )

    parsed_df, skipped_df = run_concurrently(
        spark,
        lambda: staged(
            csv_records.parse_files(
                scan_files(f"<= {max_whole_bytes}", "value AS body", wholetext=True),
                _FILE_COLUMNS,
            )
        ),
        lambda: staged(_list_empty_or_large_files(spark, landing_dir, max_whole_bytes)),
    )
    empty_files_df = csv_records.parse_files(
        add_file_metadata(skipped_df.filter("size = 0")).selectExpr("*", "'' AS body"),
        _FILE_COLUMNS,
    )
    file_dfs = [parsed_df.filter("record_no = 0"), empty_files_df]
    record_dfs = [parsed_df.filter("record_no > 0")]
    if not skipped_df.filter("size > 0").isEmpty():
        block_columns = ("_metadata.file_size", "_metadata.file_block_start AS block")
        line_columns = ("monotonically_increasing_id() AS line_no", "value AS line")
        lines_df = csv_records.assign_record_numbers(
            scan_files(
                f"> {max_whole_bytes}", *block_columns, *line_columns, lineSep="\n"
            )
        )
        file_dfs.append(staged(csv_records.validate_lines(lines_df, _FILE_COLUMNS)))
        record_dfs.append(
            csv_records.assemble_records(lines_df, file_dfs[-1], _FILE_COLUMNS)
        )
    return LandingResult(
        union_by_name(file_dfs).selectExpr(
            *_FILE_COLUMNS,
            "if(file_id IS NULL, 'bad_name', verdict) AS verdict",
            "digest",
        ),
        union_by_name(record_dfs)
        .filter("file_id IS NOT NULL")
        .select(*_FILE_COLUMNS, "record_no", "fields"),
    )


def _add_path_metadata(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "*",
        f"try_cast(nullif(regexp_extract(path, '{_FILE_NAME_PATTERN}', 1), '') AS BIGINT) AS file_id",
        "try_url_decode(regexp_extract(path, '(?:^|/)kind=([^/]*)/[^/]*$')) AS kind",
        f"try_cast(nullif(regexp_extract(path, '{_FILE_NAME_PATTERN}', 2), '') AS BIGINT) AS subject_id",
    )


def _list_empty_or_large_files(
    spark: SparkSession, landing_dir: Folder, max_whole_bytes: int
) -> DataFrame:
    """List the `path` and `size` of the files that the `wholetext` scan skips. The listing runs on an executor."""
    uri = _arrow_uri(landing_dir)

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        pending_dirs = [root]
        while pending_dirs:
            file_infos = fs.get_file_info(FileSelector(pending_dirs.pop()))
            entries = [
                entry
                for entry in file_infos
                if not entry.base_name.startswith((".", "_"))
            ]
            pending_dirs += [entry.path for entry in entries if not entry.is_file]
            sizes = {
                entry.path[len(root) + 1 :]: entry.size
                for entry in entries
                if entry.is_file
            }
            if skipped_files := [
                {"path": path, "size": size}
                for path, size in sizes.items()
                if not 0 < size <= max_whole_bytes
            ]:
                yield pa.RecordBatch.from_pylist(skipped_files)

    return spark.range(1, numPartitions=1).mapInArrow(
        list_files, "path STRING, size BIGINT"
    )


def _arrow_uri(folder: Folder) -> str:
    return folder.uri().replace("s3a://", "s3://", 1)


def restore_landing(archive_df: DataFrame, landing_path: str) -> None:
    """Restore an archive of `file_id`, `kind`, `subject_id` and `body` to a landing directory that needs no manifest."""
    path_expr = "concat('kind=', url_encode(kind), '/', concat_ws('_', file_id, subject_id), '.csv') AS path"
    restore_files(archive_df.selectExpr(path_expr, "body"), landing_path)


def restore_files(archive_df: DataFrame, landing_path: str) -> None:
    """Write each archived `body` to its `path` under `landing_path`, byte for byte.

    Executors write to a hidden temporary file and then rename it, so failed or retried tasks are safe. Existing
    files are skipped.
    """
    landing_dir = Folder(archive_df.sparkSession, landing_path)
    landing_dir.make()
    uri = _arrow_uri(landing_dir)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            paths = [f"{root}/{path}" for path in batch["path"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                fs.create_dir(parent)
            for path, body in zip(paths, batch["body"]):
                if not fs.get_file_info(path).is_file:
                    with fs.open_output_stream(
                        temp_path := f"{root}/_{uuid.uuid4().hex}"
                    ) as stream:
                        stream.write(body.as_buffer())
                    fs.move(temp_path, path)
            yield batch.select(["path"])

    archive_df.select("path", "body").mapInArrow(write_files, "path STRING").write.save(
        format="noop", mode="append"
    )
