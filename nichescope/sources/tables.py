"""Tables with atomic commits and incremental writes.

Spark's `overwrite` mode deletes the old files before the new ones exist. This module uses write-audit-publish: each
change is written to a new directory under `data/`, validated, and then published by a numbered commit file under
`_commits/` that lists the table's directories. A job that fails at any point leaves the last snapshot intact.

Appends, merges and group replacements write only their own rows and are merged on read. Once there are many parts,
the newest are compacted into one directory; a large older part is included only when their total size reaches its own.
Nothing is ever deleted; `unused_folders` lists what a retention job may remove. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nichescope.operators.frames import aggregate, empty_dataframe
from nichescope.operators.joins import lookup_join
from nichescope.operators.quality import enforce_primary_key
from nichescope.session import run_concurrently
from nichescope.sources.folders import Folder

_COMMIT_FILE_GLOB = "[0-9]" * 10 + ".json"
_GROUPS_SUFFIX = "-groups"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its read and write options."""

    name: str
    read_options: Mapping[str, str] = field(default_factory=dict)
    write_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")


@dataclass(frozen=True)
class _Part:
    """A data directory. If `has_groups` is set, a sidecar directory lists the groups whose earlier rows are superseded."""

    folder: str
    label: str | None = None
    has_groups: bool = False


@dataclass(frozen=True)
class _Commit:
    """The metadata of one committed table snapshot."""

    number: int = 0
    label: str | None = None
    schema: dict | None = None
    parts: Sequence[_Part] = ()
    group_columns: Sequence[str] = ()
    merge_key: Sequence[str] = ()
    merged_by: Sequence[str] = ()


class StoredTable:
    """A table stored in a directory. Writes that contain a null or duplicate `key` are rejected.

    A Parquet table is compacted to at most `max_parts` parts. Other formats keep one per append to preserve order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
        max_parts: int = 24,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = tuple(key)
        self._format = file_format
        self._max_parts = max_parts
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._folder.greatest_name("_commits", _COMMIT_FILE_GLOB) is not None

    def last_label(self) -> str | None:
        """Return the latest commit's label, which lets a restarted job detect that its write already succeeded."""
        return self._latest().label

    def folders(self) -> list[str]:
        """List the data directories in commit order. After a merge or group replacement, they may hold superseded rows."""
        return self._paths([part.folder for part in self._latest().parts])

    def unused_folders(self) -> list[str]:
        """List the unreferenced directories left by overwritten, compacted, rejected and incomplete writes."""
        referenced = {part.folder for part in self._latest().parts}
        return self._paths(
            [
                name
                for name in self._folder.names("data")
                if name.removesuffix(_GROUPS_SUFFIX) not in referenced
            ]
        )

    def read(self, if_absent: str | None = None) -> DataFrame:
        """Read the latest snapshot, isolated from later commits. With an `if_absent` schema, a missing table reads as empty."""
        if if_absent and not self.exists():
            return empty_dataframe(self.spark, StructType.fromDDL(if_absent))
        return self._read(self._published())

    def read_part(self, label: str) -> DataFrame:
        """Read the rows appended under a label. They are available until compacted; the latest append is never compacted."""
        commit = self._published()
        return self._scan(
            [{part.label: part.folder for part in commit.parts}[label]], commit.schema
        )

    def definition(self) -> str:
        """Return SQL that reads the latest snapshot of a Parquet table from any Spark session, without this library."""
        data_path = f"{self._folder.address()}/data"
        return _build_snapshot_query(
            self._published(),
            lambda folders: f"parquet.`{data_path}/{{{','.join(folders)}}}`",
        )

    def replace(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Atomically overwrite the table and return the new snapshot."""
        return self._read(self._add(_Commit(self._latest().number), df, label))

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, unless an uncompacted part has the same label. The key is validated only within the new rows."""
        commit = self._latest()
        if label is None or all(part.label != label for part in commit.parts):
            self._add(commit, df, label)

    def merge(self, changes_df: DataFrame, *agg_exprs: str) -> DataFrame:
        """Upsert changes and return the table, where each key's row is `reduce_by_key` over all rows written for it.

        The aggregates must be insensitive to row order and duplicates, and safe to reapply to their own results.
        """
        commit = replace(self._latest(), merge_key=self.key, merged_by=agg_exprs)
        return self._read(
            self._add(commit, reduce_by_key(changes_df, self.key, agg_exprs))
        )

    def replace_groups(self, groups: DataFrame, df: DataFrame) -> DataFrame:
        """Overwrite the stored rows that match `groups` with `df`. A group with no new rows is deleted."""
        commit = self._latest()
        if commit.group_columns and set(commit.group_columns) != set(groups.columns):
            raise ValueError(
                f"{self.path} is replaced in groups of {commit.group_columns}"
            )
        return self._read(
            self._add(replace(commit, group_columns=groups.columns), df, groups=groups)
        )

    def _add(
        self,
        commit: _Commit,
        df: DataFrame,
        label: str | None = None,
        groups: DataFrame | None = None,
    ) -> _Commit:
        if commit.schema:
            df = self._scan([], commit.schema).unionByName(df)
        commit = replace(
            commit, number=commit.number + 1, label=label, schema=df.schema.jsonValue()
        )
        part = self._write(commit, df, label, groups)
        self._audit(commit, part)
        commit = replace(commit, parts=[*self._with_room(commit), part])
        self._folder.create_text(
            f"_commits/{commit.number:010d}.json", json.dumps(asdict(commit))
        )
        return commit

    def _write(
        self,
        commit: _Commit,
        df: DataFrame,
        label: str | None,
        groups: DataFrame | None,
    ) -> _Part:
        part = _Part(
            f"{commit.number:010d}-{uuid.uuid4().hex[:12]}", label, groups is not None
        )
        [path] = self._paths([part.folder])
        df.write.save(path, self._format.name, **self._format.write_options)
        if part.has_groups:
            groups.to(
                df.select(*commit.group_columns).schema.toNullable()
            ).write.parquet(path + _GROUPS_SUFFIX)
        return part

    def _audit(self, commit: _Commit, part: _Part) -> None:
        def check_key() -> None:
            enforce_primary_key(
                self._scan([part.folder], commit.schema), self.key, self.path
            )

        def check_groups() -> None:
            df, groups = (
                self._scan([folder], commit.schema)
                for folder in (part.folder, part.folder + _GROUPS_SUFFIX)
            )
            if not lookup_join(df, groups, commit.group_columns, "left_anti").isEmpty():
                raise ValueError(
                    f"new rows of {self.path} lie outside the groups that they replace"
                )

        run_concurrently(
            self.spark, *[check_key] * bool(self.key), *[check_groups] * part.has_groups
        )

    def _with_room(self, commit: _Commit) -> Sequence[_Part]:
        """Return the commit's parts, compacting the newest if a Parquet table has reached `max_parts`."""
        if len(commit.parts) < self._max_parts or self._format is not PARQUET:
            return commit.parts
        sizes = [self._folder.size(f"data/{part.folder}") for part in commit.parts]
        split_index = (len(sizes) - 1) // 2
        while split_index and sizes[split_index - 1] <= sum(sizes[split_index:]):
            split_index -= 1
        older_parts = commit.parts[:split_index]
        parts_to_compact = commit.parts[split_index:]
        group_dirs = [
            part.folder + _GROUPS_SUFFIX
            for part in parts_to_compact
            if part.has_groups and older_parts
        ]
        groups = (
            self._scan(group_dirs, commit.schema)
            .select(*commit.group_columns)
            .distinct()
            if group_dirs
            else None
        )
        return [
            *older_parts,
            self._write(
                commit,
                self._read(replace(commit, parts=parts_to_compact)),
                None,
                groups,
            ),
        ]

    def _read(self, commit: _Commit) -> DataFrame:
        if len(commit.parts) == 1 or not (commit.group_columns or commit.merged_by):
            return self._scan([part.folder for part in commit.parts], commit.schema)
        scans = {}

        def register_scan(folders: Sequence[str]) -> str:
            scans[name := f"scan{len(scans)}"] = self._scan(folders, commit.schema)
            return f"{{{name}}}"

        return self.spark.sql(_build_snapshot_query(commit, register_scan), **scans)

    def _scan(self, folders: Sequence[str], schema_json: dict) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.load(
            self._paths(folders), self._format.name, schema, **self._format.read_options
        )

    def _paths(self, folders: Sequence[str]) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in folders]

    def _latest(self) -> _Commit:
        commit_file = self._folder.greatest_name("_commits", _COMMIT_FILE_GLOB)
        metadata = (
            json.loads(self._folder.read_text(f"_commits/{commit_file}"))
            if commit_file
            else {"parts": []}
        )
        return _Commit(
            **metadata | {"parts": [_Part(**part) for part in metadata["parts"]]}
        )

    def _published(self) -> _Commit:
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return commit


def reduce_by_key(
    df: DataFrame, key: Sequence[str], agg_exprs: Sequence[str]
) -> DataFrame:
    """Aggregate to one row per key and flatten the structs returned by `agg_exprs` into columns."""
    struct_exprs = {f"_merged{index}": expr for index, expr in enumerate(agg_exprs)}
    return aggregate(df, key, **struct_exprs).selectExpr(
        *(f"{name}.*" for name in struct_exprs)
    )


def _build_snapshot_query(
    commit: _Commit, to_relation: Callable[[Sequence[str]], str]
) -> str:
    """Build the merge-on-read query over a commit's parts. `to_relation` maps directory names to a SQL relation."""
    layers = list(enumerate(commit.parts))
    replaced_groups_sql = " UNION ALL ".join(
        f"SELECT {', '.join(commit.group_columns)}, {layer} AS _layer FROM {to_relation([part.folder + _GROUPS_SUFFIX])}"
        for layer, part in layers[1:]
        if part.has_groups
    )
    if replaced_groups_sql:
        rows_sql = " UNION ALL ".join(
            f"SELECT *, {layer} AS _layer FROM {to_relation([part.folder])}"
            for layer, part in layers
        )
        join_condition = " AND ".join(
            f"stored.{name} = replaced.{name}" for name in commit.group_columns
        )
        query = f"""SELECT * EXCEPT (_layer) FROM ({rows_sql}) AS stored
                    LEFT ANTI JOIN ({replaced_groups_sql}) AS replaced ON {join_condition} AND replaced._layer > stored._layer"""
    else:
        query = f"SELECT * FROM {to_relation([part.folder for part in commit.parts])}"
    if len(layers) == 1 or not commit.merged_by:
        return query
    fields_sql = ", ".join(
        f"_merged{index}.*" for index in range(len(commit.merged_by))
    )
    structs_sql = ", ".join(
        f"{expr} AS _merged{index}" for index, expr in enumerate(commit.merged_by)
    )
    return f"SELECT {fields_sql} FROM (SELECT {structs_sql} FROM ({query}) GROUP BY {', '.join(commit.merge_key)})"
