"""Helpers for running Arrow batch UDFs and materializing intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)

from nichescope.session import staged

Kernel = Callable[[pa.Array], pa.Array]
RowReader = Callable[[], Iterator[dict]]

BATCH_BYTES = 8 << 20

_READ_BATCH_ROWS = 16
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to `BATCH_BYTES`, unless a size is already configured."""
    conf = rows.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        conf.set(_ARROW_BATCH_BYTES_CONF, str(BATCH_BYTES))
    return rows


def materialize_to_storage(rows: DataFrame) -> DataFrame:
    """Write rows to shared storage and read them back. Spark cleans up the upstream shuffle files immediately."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def row_reader(materialized_df: DataFrame) -> RowReader:
    """Return a function that lets any task iterate over a bounded-size table from `materialize_to_storage`.

    Tasks read the files directly, so no rows are collected to the driver. Falls back to broadcasting the rows only if
    PyArrow can't access shared storage.
    """
    files = materialized_df.inputFiles()
    try:
        for uri in files[:1]:
            _open(uri).close()
    except (OSError, pa.ArrowException):
        rows_bc = materialized_df.sparkSession.sparkContext.broadcast(
            [row.asDict() for row in materialized_df.toLocalIterator()]
        )
        return lambda: iter(rows_bc.value)

    def read_rows() -> Iterator[dict]:
        for uri in files:
            with _open(uri) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    _READ_BATCH_ROWS, use_threads=False
                ):
                    yield from batch.to_pylist()

    return read_rows


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def sanitize_text(column: str) -> Column:
    """Prepare text for the kernels: nulls become empty strings and invalid UTF-8 becomes replacement characters."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def make_batch_udf(
    make_kernel: Callable[[], Kernel], return_type: str
) -> Callable[[Column], Column]:
    """Create a UDF that maps Arrow arrays to arrays of the same length. The kernel is initialized once per task."""
    kernel = None

    def apply(batch: pa.Array) -> pa.Array:
        nonlocal kernel
        kernel = kernel or make_kernel()
        return kernel(batch)

    return arrow_udf(apply, return_type)


def prevent_recomputation(result: Column) -> Column:
    """Wrap a UDF result, for use as a new column, so Catalyst doesn't rerun it for each downstream filter or UDF."""
    return explode(array(result))


def with_struct_fields(rows: DataFrame, result: Column, *field_names: str) -> DataFrame:
    """Add fields of a kernel's struct result as columns, replacing existing columns with the same names."""
    return limit_arrow_batch_size(rows).withColumns(
        {name: result[name] for name in field_names}
    )


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all columns in a `row` struct so their names can't collide with the added `temp_columns`."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in temp_columns.items()),
    )


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns nested by `pack_columns` and add `results`, replacing columns with the same names."""
    names = rows.schema["row"].dataType.names
    columns = {name.lower(): col("row").getField(name).alias(name) for name in names}
    return rows.select(
        *(
            columns | {name: column.alias(name) for name, column in results.items()}
        ).values()
    )
