"""Exact substring deduplication using a suffix array built one block of buckets at a time.

Suffixes are bucketed by their *anchor*: a substring covering half of their first `min_length` bytes, at a
content-defined position (a minimiser). Suffixes with the same `min_length`-byte prefix therefore share a bucket. So does
a *run* of consecutive suffixes with the same anchor, which can be shuffled as one short *chunk* of text (`pieces` in
function signatures). The steps are:

1. Extract the runs of all documents, without their text. Drop runs in singleton buckets, as they have nothing to match.
2. Extract one chunk per set of identical runs, so that a passage with a million copies is sorted only once.
3. Split oversized buckets using longer anchors until each fits in a block.
4. Sort each block's suffixes (`suffix_sort`). Those with equal `min_length`-byte prefixes start a duplicate substring.

Runs in the same bucket are treated as identical if their 64-bit digests match. All other comparisons use the raw bytes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from nichescope.llm import arrays
from nichescope.llm.execution import (
    make_batch_udf,
    prevent_recomputation,
    limit_arrow_batch_size,
    pack_columns,
    materialize_to_storage,
    unpack_columns,
)
from nichescope.llm.suffix_sort import MIN_DEPTH, sort_suffixes
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join

BLOCK_BYTES = 1 << 19

_DOCUMENT_KEY = ["doc", "version"]
_CHUNK_KEY = ["bucket", "digest"]
_RUNS_SCHEMA = "doc long, version int, start int, suffixes int, anchor int, bucket long, digest long, sighting tinyint"
_ONLY, _FIRST, _LATER = range(3)
_SCAN_STEP = 1 << 15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    documents: DataFrame,
    min_length: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
    bucket_pieces: int = 1024,
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that occurs more than once in the input.

    All occurrences are removed, including those within one document. Matches never cross document boundaries.
    Every input row is returned, with these columns added:

    - `n_bytes`, `n_removed` and `removed_spans`, the maximal removed byte ranges (end-exclusive);
    - `kept_bytes`, the remaining bytes, and `kept_text`, their decoded text without partially removed characters.

    Input columns with the same names are replaced. Null text is treated as empty. Each row is a separate document,
    even if its id is null or duplicated, so two identical rows are duplicates of each other. `bucket_pieces` limits
    memory use and does not affect the result. The input is read three times and should be a materialized table, so
    that a retried task sees the same batches.
    """
    if min_length < MIN_DEPTH:
        raise ValueError(f"min_length must be at least {MIN_DEPTH}")
    content = coalesce(col(f"row.{text_column}").cast("binary"), lit(b""))
    doc_id = coalesce(col(f"row.{id_column}").try_cast("long"), xxhash64(content))
    packed = pack_columns(limit_arrow_batch_size(documents)).withColumns(
        {"doc": doc_id, "version": F.hash(content)}
    )
    spans = _find_duplicate_spans(
        packed.select(*_DOCUMENT_KEY, content.alias("text")), min_length, bucket_pieces
    )

    has_duplicates = col("repeats").isNotNull()
    deduped = col("cut")
    dedup_expr = make_batch_udf(
        lambda: _remove_spans, f"spans {_SPANS_TYPE}, kept binary, text string"
    )(struct(when(has_duplicates, content).alias("text"), "repeats"))
    kept_bytes = when(has_duplicates, deduped["kept"]).otherwise(content)
    return unpack_columns(
        packed.join(spans, _DOCUMENT_KEY, "left").withColumn(
            "cut", prevent_recomputation(dedup_expr)
        ),
        n_bytes=F.length(content).cast("long"),
        n_removed=(F.length(content) - F.length(kept_bytes)).cast("long"),
        removed_spans=deduped["spans"],
        kept_bytes=kept_bytes,
        kept_text=when(has_duplicates, deduped["text"]).otherwise(
            content.cast("string")
        ),
    )


def _find_duplicate_spans(
    texts: DataFrame, length: int, bucket_pieces: int
) -> DataFrame:
    """Return the duplicate byte ranges of each document that has any. Ranges may overlap."""
    runs = texts.mapInArrow(
        lambda batches: (_extract_anchor_runs(batch, length) for batch in batches),
        _RUNS_SCHEMA,
    )
    # Only one run per batch and bucket needs counting. The rest are known to share a bucket; salt them to avoid skew.
    shared_expr = f"count(*) OVER (PARTITION BY bucket, scatter) > 1 OR sighting <> {_ONLY} AS shared"
    runs = materialize_to_storage(
        runs.selectExpr(
            "*", f"IF(sighting = {_LATER}, xxhash64(doc, start), 0) AS scatter"
        )
        .selectExpr("* EXCEPT (sighting, scatter)", shared_expr)
        .filter("shared")
        .drop("shared")
    )

    deduped = aggregate(
        runs,
        _CHUNK_KEY,
        copies="count(*)",
        run="min(struct(doc, version, start, suffixes, anchor))",
    )
    runs_by_document = aggregate(
        deduped.select(*_CHUNK_KEY, "copies", "run.*"),
        _DOCUMENT_KEY,
        wanted="sort_array(collect_list(struct(start, suffixes, anchor, bucket, digest, copies)))",
    )
    chunks = (
        texts.join(runs_by_document, _DOCUMENT_KEY)
        .selectExpr("text", "inline(wanted)")
        .selectExpr(
            *_CHUNK_KEY,
            "copies",
            "anchor",
            f"substr(text, start + 1, suffixes + {length - 1}) AS text",
        )
    )
    matches = _find_duplicate_suffixes(
        materialize_to_storage(chunks),
        length,
        _anchor_window_size(length),
        bucket_pieces,
    )
    spans_expr = (
        f"collect_list(struct(start + first AS start, start + last + {length} AS end))"
    )
    return materialize_to_storage(
        aggregate(
            lookup_join(runs, matches, _CHUNK_KEY, "inner"),
            _DOCUMENT_KEY,
            repeats=spans_expr,
        )
    )


def _find_duplicate_suffixes(
    pieces: DataFrame, length: int, band_size: int, bucket_pieces: int
) -> DataFrame:
    """Return the inclusive ranges (`first`, `last`) of each chunk's suffixes that start a duplicate substring.

    `band_size` is the maximum number of distinct suffix-to-anchor offsets within a bucket.
    """

    def sort_buckets(chunks: DataFrame) -> DataFrame:
        by_bucket = (
            chunks.drop("anchor").repartition("bucket").sortWithinPartitions("bucket")
        )
        return by_bucket.mapInArrow(
            lambda batches: map(partial(_sort_block, length=length), _blocks(batches)),
            "bucket long, digest long, first int, last int",
        )

    if band_size == 1:
        return sort_buckets(pieces)
    oversized = materialize_to_storage(
        pieces.groupBy("bucket")
        .count()
        .filter(f"count > {bucket_pieces}")
        .select("bucket")
    )
    if oversized.isEmpty():
        return sort_buckets(pieces)

    band_size = math.isqrt(band_size) if band_size == _anchor_window_size(length) else 1
    subchunks = materialize_to_storage(
        _split_chunks_by_band(
            pieces.join(oversized, "bucket", "left_semi"), length, band_size
        )
    )
    deduped = materialize_to_storage(
        aggregate(subchunks, [*_CHUNK_KEY, "anchor", "text"], copies="sum(copies)")
    )
    matches = _find_duplicate_suffixes(deduped, length, band_size, bucket_pieces)
    parent_matches = lookup_join(subchunks, matches, _CHUNK_KEY, "inner").selectExpr(
        "whole.*", "shift + first AS first", "shift + last AS last"
    )
    return sort_buckets(pieces.join(oversized, "bucket", "left_anti")).unionByName(
        parent_matches
    )


def _split_chunks_by_band(pieces: DataFrame, length: int, band_size: int) -> DataFrame:
    """Split chunks by grouping their suffixes into bands of `band_size` consecutive anchor offsets.

    All suffixes in a band share `length - band_size + 1` bytes around the anchor, which determine the new bucket key.
    """
    last_suffix = f"length(text) - {length}"
    bands = f"sequence(int((anchor - ({last_suffix})) div {band_size}), int(anchor div {band_size}))"
    return (
        pieces.selectExpr(
            "struct(bucket, digest) AS whole",
            "copies",
            "anchor",
            "text",
            f"explode({bands}) AS band",
        )
        .selectExpr(
            "*",
            f"anchor - band * {band_size} AS nearest",
            f"greatest(nearest - {band_size - 1}, 0) AS shift",
        )
        .selectExpr(
            "whole",
            "shift",
            "copies",
            "anchor - shift AS anchor",
            f"xxhash64(band, substr(text, nearest + 1, {length - band_size + 1})) AS bucket",
            f"substr(text, shift + 1, nearest - shift + {length}) AS text",
        )
        .selectExpr("*", "xxhash64(text) AS digest")
    )


def _anchor_window_size(length: int) -> int:
    return length - length // 2 + 1


def _extract_anchor_runs(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = arrays.flat_bytes(batch["text"])
    change_points, anchors = _find_anchor_changes(data, length)
    last_starts = offsets[1:] - length
    bounds = np.sort(
        np.concatenate(
            [change_points, offsets, np.maximum(last_starts + 1, offsets[:-1])]
        )
    )
    bounds = bounds[arrays.run_start_mask(bounds)]
    doc_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] <= last_starts[doc_indices]
    starts = bounds[:-1][is_valid]
    suffix_counts = np.diff(bounds)[is_valid]
    doc_indices = doc_indices[is_valid]
    anchors = anchors[np.searchsorted(change_points, starts, "right") - 1]

    content = data.tobytes()
    buckets = _hash_spans(content, anchors, anchors + length // 2)
    bucket_order = np.argsort(buckets)
    is_bucket_start = np.append(arrays.run_start_mask(buckets[bucket_order]), True)
    occurrence_types = np.empty(len(buckets), np.int8)
    occurrence_types[bucket_order] = np.where(
        is_bucket_start[:-1], np.where(is_bucket_start[1:], _ONLY, _FIRST), _LATER
    )
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_indices),
            "version": batch["version"].take(doc_indices),
            "start": (starts - offsets[doc_indices]).astype(np.int32),
            "suffixes": suffix_counts.astype(np.int32),
            "anchor": (anchors - starts).astype(np.int32),
            "bucket": buckets,
            "digest": _hash_spans(content, starts, starts + suffix_counts + length - 1),
            "sighting": occurrence_types,
        }
    )


def _find_anchor_changes(
    data: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix positions where the anchor changes, and the start position of each new anchor.

    An anchor starts at the leftmost position in the window whose next eight bytes have the minimum hash.
    """
    view = arrays.sliding_uint64_view(data)
    window_size = _anchor_window_size(length)
    positions = np.arange(_SCAN_STEP + window_size, dtype=np.uint64)
    change_points = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.int64)]
    previous_anchor = -1
    for start in range(0, len(data) - length + 1, _SCAN_STEP):
        size = min(_SCAN_STEP, len(data) - length + 1 - start) + window_size - 1
        min_hashes = (
            view[start : start + size] * arrays.GOLDEN_GAMMA
        ) & ~_POSITION_MASK | positions[:size]
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width += step
        run_starts = np.flatnonzero(arrays.run_start_mask(min_hashes))
        run_anchors = (min_hashes[run_starts] & _POSITION_MASK).view(np.int64) + start
        is_new = run_anchors != previous_anchor
        change_points.append(run_starts[is_new] + start)
        anchors.append(run_anchors[is_new])
        previous_anchor = run_anchors[-1]
    return np.concatenate(change_points), np.concatenate(anchors)


def _hash_spans(content: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    segments = (
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, segments), np.uint64, len(starts)
    ).view(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks already sorted by bucket into blocks of about `BLOCK_BYTES`, without splitting a bucket."""
    remainder = None
    for batch in batches:
        chunks = batch if remainder is None else pa.concat_batches([remainder, batch])
        bucket_starts = np.flatnonzero(
            arrays.run_start_mask(chunks["bucket"].to_numpy())
        )
        bounds = bucket_starts[
            arrays.run_start_mask(
                arrays.flat_bytes(chunks["text"])[1][bucket_starts] // BLOCK_BYTES
            )
        ]
        yield from (
            chunks.slice(start, end - start) for start, end in zip(bounds, bounds[1:])
        )
        remainder = chunks.slice(bounds[-1])
    if remainder is not None:
        yield remainder


def _sort_block(pieces: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = arrays.flat_bytes(pieces["text"])
    sizes = np.diff(offsets)
    suffixes, is_group_start = sort_suffixes(
        data, arrays.concat_ranges(offsets[:-1], sizes - length + 1), length
    )
    copies = np.repeat(
        np.minimum(pieces["copies"].to_numpy(), 2).astype(np.int8), sizes
    )
    group_ids = np.cumsum(is_group_start)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = np.bincount(group_ids, copies[suffixes])[group_ids] > 1
    starts, ends = arrays.true_runs(is_duplicate)
    chunk_indices = np.searchsorted(offsets, starts, "right") - 1
    return pa.record_batch(
        {
            "bucket": pieces["bucket"].take(chunk_indices),
            "digest": pieces["digest"].take(chunk_indices),
            "first": (starts - offsets[chunk_indices]).astype(np.int32),
            "last": (ends - 1 - offsets[chunk_indices]).astype(np.int32),
        }
    )


def _remove_spans(documents: pa.StructArray) -> pa.Array:
    spans, kept_bytes, texts = [], [], []
    for text, duplicates in zip(
        documents.field("text").fill_null(b"").to_pylist(), documents.field("repeats")
    ):
        bounds = (
            _merge_span_boundaries(duplicates.values) if duplicates.is_valid else []
        )
        segments = [
            text[start:end]
            for start, end in zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        ]
        spans.append(list(zip(bounds[::2], bounds[1::2])))
        kept_bytes.append(b"".join(segments))
        texts.append("".join(segment.decode(errors="ignore") for segment in segments))
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return arrays.struct_array(
        spans=pa.array(spans, pa.list_(span_type)),
        kept=pa.array(kept_bytes, pa.binary()),
        text=pa.array(texts, pa.string()),
    )


def _merge_span_boundaries(spans: pa.StructArray) -> list[int]:
    """Merge overlapping or adjacent spans and return their boundaries as `[start, end, start, end, ...]`."""
    starts, ends = (np.sort(spans.field(name).to_numpy()) for name in ("start", "end"))
    has_gap = starts[1:] > ends[:-1]
    return (
        np.column_stack(
            [starts[np.append(True, has_gap)], ends[np.append(has_gap, True)]]
        )
        .ravel()
        .tolist()
    )
