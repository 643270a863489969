"""128-bit SimHash (Charikar, 2002) and near-duplicate search with permuted block tables (Manku et al., 2007)."""

from __future__ import annotations

from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, concat, expr, lower, lpad

from nichescope.llm import arrays
from nichescope.llm.execution import (
    make_batch_udf,
    limit_arrow_batch_size,
    materialize_to_storage,
    sanitize_text,
)
from nichescope.llm.links import (
    CELL_KEY,
    LINK_SUMMARY_SCHEMA,
    count_links,
    select_cell_pairs,
    assign_cells,
    pair_table,
    summarize_links,
)
from nichescope.llm.words import word_ngrams
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join

BITS = 128

_DOC_INDEX_BITS = 10
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1


def add_fingerprints(
    documents: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprint",
    n: int = 2,
) -> DataFrame:
    """Add or replace a column with each text's fingerprint, a struct of the 64-bit halves `high` and `low`.

    Terms are case-insensitive word n-grams, weighted by log-scaled term frequency. Each bit is the weighted majority
    of that bit across the term hashes, with ties resolved to 0. Null, empty and blank texts get all-zero fingerprints.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        halves = np.vstack(
            [
                _compute_simhashes(chunk, n)
                for chunk in arrays.iter_chunks(texts, max_rows=1 << _DOC_INDEX_BITS)
            ]
        )
        return arrays.struct_array(high=halves[:, 0], low=halves[:, 1])

    fingerprint = make_batch_udf(lambda: fingerprint_batch, "high long, low long")(
        sanitize_text(text_column)
    )
    return limit_arrow_batch_size(documents).withColumn(output_column, fingerprint)


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return bit_count(left["high"].bitwiseXOR(right["high"])) + bit_count(
        left["low"].bitwiseXOR(right["low"])
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts and about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def fingerprint_to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 32 hexadecimal digits."""
    return lower(
        concat(*(lpad(F.hex(fingerprint[half]), 16, "0") for half in ("high", "low")))
    )


class HammingNeighbours:
    """Exact search for all fingerprint pairs within a Hamming distance of `radius`.

    Fingerprints are split into `radius + key_blocks` blocks, so a matching pair agrees on at least `key_blocks` of
    them. Each combination of that many blocks is the prefix of one permuted table, and only fingerprints that share a
    prefix are compared. Rows with a null id or fingerprint are dropped. Duplicate ids keep their minimum fingerprint.
    """

    def __init__(
        self,
        fingerprints: DataFrame,
        radius: int = 6,
        key_blocks: int = 2,
        id_column: str = "doc_id",
        fingerprint_column: str = "fingerprint",
        block_rows: int = 512,
    ) -> None:
        if radius < 0 or not 0 < key_blocks <= BITS - radius:
            raise ValueError(
                f"radius must not be negative, and radius + key_blocks must be within {BITS} bits"
            )
        self._rows = fingerprints.select(
            col(id_column).cast("long").alias("id"),
            col(fingerprint_column).alias("bits"),
        ).dropna()
        self._radius = radius
        self._fronts = _prefix_masks(radius + key_blocks, key_blocks)
        self._id_column = id_column
        self._block_rows = block_rows

    def counts(self) -> DataFrame:
        """Return the neighbour count and representative for each id.

        `n_near` counts the other rows within the radius. `representative_id` is the minimum id with that fingerprint.
        """
        radius = self._radius
        summaries = self._cells.groupBy(CELL_KEY).applyInArrow(
            lambda cell: summarize_links(
                cell, [_find_pairs_within_radius(cell, radius)[:2]]
            ),
            LINK_SUMMARY_SCHEMA,
        )
        return count_links(self._members, summaries).select(
            col("id").alias(self._id_column),
            expr("n_links AS n_near"),
            expr("node AS representative_id"),
        )

    def pairs(self) -> DataFrame:
        """Return pairs of representatives within the radius as `left_id` (the smaller), `right_id` and `distance`."""
        radius = self._radius

        def list_pairs(cell: pa.Table) -> pa.Table:
            left, right, distance = _find_pairs_within_radius(cell, radius)
            return pair_table(cell, left, right, distance=distance.astype(np.int32))

        return self._cells.groupBy(CELL_KEY).applyInArrow(
            list_pairs, "left_id long, right_id long, distance int"
        )

    @cached_property
    def _members(self) -> DataFrame:
        deduped = aggregate(self._rows, ["id"], bits="min(bits)").select(
            "id", "bits.high", "bits.low"
        )
        nodes = aggregate(deduped, ["high", "low"], node="min(id)", copies="count(*)")
        return materialize_to_storage(
            lookup_join(deduped.hint("merge"), nodes, ["high", "low"], "inner")
        )

    @cached_property
    def _cells(self) -> DataFrame:
        nodes = self._members.filter("id = node")
        keys = (
            f"xxhash64({table}, high & {high}L, low & {low}L)"
            for table, (high, low) in enumerate(self._fronts)
        )
        buckets = nodes.selectExpr(
            "node",
            f"1 / {self._block_rows} AS load",
            f"explode(array({', '.join(keys)})) AS bucket",
        )
        nodes_with_cells = nodes.hint("merge").join(assign_cells(buckets), "node")
        return nodes_with_cells.selectExpr(
            "node", "copies", "high", "low", "inline(cells)"
        )


def _prefix_masks(n_blocks: int, key_blocks: int) -> list[list[int]]:
    """Return the `[high, low]` bitmask that selects the prefix of each permuted table."""
    block_of_bit = np.arange(BITS) * n_blocks // BITS
    prefixes = combinations(range(n_blocks), key_blocks)
    return [
        np.packbits(np.isin(block_of_bit, prefix)).view(">i8").tolist()
        for prefix in prefixes
    ]


def _compute_simhashes(texts: pa.Array, n: int) -> np.ndarray:
    ngrams, offsets = word_ngrams(texts, n)
    doc_terms = np.sort(
        arrays.offsets_to_row_indices(offsets).view(np.uint64) << 64 - _DOC_INDEX_BITS
        | ngrams >> _DOC_INDEX_BITS
    )
    run_starts = np.flatnonzero(arrays.run_start_mask(doc_terms))
    weights = np.frexp(np.diff(run_starts, append=len(doc_terms)))[1].astype(float)
    bin_offsets = (doc_terms[run_starts] >> 64 - _DOC_INDEX_BITS).view(np.int64) * 256
    terms = doc_terms[run_starts] << _DOC_INDEX_BITS
    # For each hash byte, sum the term weights by byte value, then expand that histogram into eight signed bit sums.
    bit_sums = [
        np.bincount(bin_offsets + byte, weights, len(texts) * 256).reshape(-1, 256)
        @ _SIGNS
        for half in (1, 2)
        for byte in arrays.mix64(terms | np.uint64(half))
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    ]
    return np.packbits(np.hstack(bit_sums) > 0, axis=1).view(">i8").astype(np.int64)


def _find_pairs_within_radius(
    cell: pa.Table, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    halves = (cell[half].to_numpy().view(np.uint64) for half in ("high", "low"))
    distances = sum(np.bitwise_count(half[:, None] ^ half) for half in halves)
    left, right = select_cell_pairs(cell, distances <= radius)
    return left, right, distances[left, right]
