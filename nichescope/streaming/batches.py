"""Shared helpers for incremental jobs: running a stream to completion, and writes that are idempotent on batch replay."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from nichescope.operators.frames import aggregate, empty_dataframe, union_by_name
from nichescope.session import staged
from nichescope.sources.appends import append_unseen
from nichescope.sources.folders import Folder
from nichescope.sources.tables import StoredTable

_ADOPTED_TABLE_MARKER = "adopted_table"


def read_landing_stream(
    spark: SparkSession,
    landing_path: str,
    schema: str,
    file_format: str = "parquet",
    batch_bytes: str | None = None,
) -> DataFrame:
    """Read the files in a landing directory as a stream.

    Each run processes all new files, either as one batch or in arrival order in batches of `batch_bytes`, such as `10g`.
    """
    rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    return spark.readStream.load(
        landing_path, file_format, schema, mode="FAILFAST", **rate_limit_options
    )


def run_batches(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    table: StoredTable,
    mode: str = "append",
) -> DataFrame:
    """Apply each new micro-batch to a table with `write_batch`, and return the table.

    A batch replayed after a restart gets the same label. The label includes the checkpoint's query ID, because a
    new checkpoint restarts batch IDs at 0. If no data has arrived yet, an empty batch creates the table.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            batch_df,
            f"{table.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start(
        checkpointLocation=_checkpoint_path(table)
    ).awaitTermination()
    if not table.exists():
        write_batch(empty_dataframe(table.spark, stream.schema), "start")
    return table.read()


def append_stream_to_parquet(stream: DataFrame, output_path: str) -> None:
    """Append the new rows of a stream to a Parquet directory, exactly once."""
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        output_path, "parquet", checkpointLocation=f"{output_path}_checkpoint"
    ).awaitTermination()


def deduplicate_stream(
    stream: DataFrame,
    key: Sequence[str],
    table: StoredTable,
    on_append: Callable[[DataFrame, str], object] = lambda df, label: None,
) -> DataFrame:
    """Append the row with the lowest `row_no` for each key not seen in an earlier batch, and return the table.

    Spark's `dropDuplicates` would keep an arbitrary row of the batch and send all rows of a hot key to one task. Instead
    the state store counts rows per key, and a key is new if its batch count equals its total, so no table scan is needed.
    Only a table that predates its checkpoint, and so has keys missing from the state store, is checked as well.
    `on_append` is called with each batch's appended rows and label, including when the batch is replayed.
    """
    checkpoint = Folder(table.spark, _checkpoint_path(table))
    if table.exists() and not checkpoint.names(""):
        checkpoint.create_text(_ADOPTED_TABLE_MARKER, "")
    predates_checkpoint = checkpoint.has(_ADOPTED_TABLE_MARKER)
    key_columns = [f"key_{index}" for index in range(len(key))]
    keyed_df = stream.selectExpr(
        *(f"{expr} AS {name}" for expr, name in zip(key, key_columns)),
        "struct(*) AS row",
    )

    def append_batch(batch_df: DataFrame, label: str) -> None:
        per_key_df = aggregate(
            batch_df,
            key_columns,
            first="min_by(row, row.row_no)",
            is_new="count(row) = max(ever_seen)",
        )
        # Materialize the batch exactly once, even if it was already written, because that commits the counts to the state store.
        first_rows_df = staged(per_key_df.filter("is_new").select("first.*"))
        if predates_checkpoint:
            append_unseen(table, first_rows_df, key, label)
        else:
            table.append(first_rows_df, label)
        on_append(table.read_part(label), label)

    return run_batches(
        union_by_name(
            [keyed_df, aggregate(keyed_df, key_columns, ever_seen="count(*)")]
        ),
        append_batch,
        table,
        "update",
    )


def _checkpoint_path(table: StoredTable) -> str:
    return f"{table.path}_checkpoint"


def merge_totals(table: StoredTable, totals_df: DataFrame, label: str) -> DataFrame:
    """Add a batch's sums to the stored totals per key, unless the batch is already committed, and return the table."""
    if table.last_label() == label:
        return table.read()
    combined_df = (
        union_by_name([table.read(), totals_df]) if table.exists() else totals_df
    )
    sum_exprs = {
        name: f"sum({name})" for name in totals_df.columns if name not in table.key
    }
    return table.replace(aggregate(combined_df, table.key, **sum_exprs), label)
