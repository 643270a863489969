"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

Exact duplicates (documents with the same words) are collapsed first. The rest become candidate pairs when a band of
their MinHash signatures matches. Candidates are verified on their full sets of hashed n-grams, so there are no false
positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from nichescope.llm import arrays
from nichescope.llm.execution import (
    make_batch_udf,
    pack_columns,
    materialize_to_storage,
    unpack_columns,
    sanitize_text,
    with_struct_fields,
)
from nichescope.llm.links import (
    CELL_KEY,
    LINK_SUMMARY_SCHEMA,
    select_cell_pairs,
    assign_hub_blocks,
    hub_connected_nodes,
    link_classes,
    assign_cells,
    pair_table,
    assign_remaining_cells,
    filter_shared_buckets,
    summarize_links,
)
from nichescope.llm.words import word_ngrams
from nichescope.operators.dedup import first_per_key
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: a Jaccard similarity of at least `threshold` between sets of word `n`-grams.

    A pair at the threshold becomes a candidate with probability at least `recall`, which rises with similarity.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192

    def __post_init__(self) -> None:
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, threshold in (0, 1] and recall in (0, 1)"
            )

    def banding(self) -> tuple[int, int]:
        """Return `(bands, rows)` for the longest (most selective) bands that reach `recall` within `max_hashes`."""
        for rows in range(self.max_hashes, 0, -1):
            band_match_prob = self.threshold**rows
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - band_match_prob) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes can't reach a recall of {self.recall}"
        )


class JaccardJoin:
    """An n-gram similarity self-join over documents with integer ids.

    Words are split on ASCII whitespace and lowercased. A text shorter than `n` words matches only its exact
    duplicates, and a null or blank text matches nothing. Rows with a null id are excluded from matching. Rows that
    share an id are treated as one document, represented by the text with the smallest hash. A block holds about
    `block_documents` documents or `block_ngrams` n-grams, and each task processes two blocks at a time.
    """

    def __init__(
        self,
        documents: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        id_column: str = "doc_id",
        text_column: str = "text",
        block_documents: int = 256,
        block_ngrams: int = 400_000,
    ) -> None:
        self._documents = documents
        self._similarity = similarity
        self._id_column = id_column
        self._text = sanitize_text(text_column)
        self._identity = {
            "id": col(id_column).cast("long"),
            "version": xxhash64(self._text),
        }
        self._load = f"greatest(1 / {block_documents}, size / {block_ngrams})"

    def classes(self) -> DataFrame:
        """Return the duplicate cluster of each id.

        `class_id` is the smallest id in the connected component, `n_links` is the number of directly matching
        documents, and `kept` marks the document that deduplication retains.
        """
        return self._classes.select(
            col("id").alias(self._id_column),
            "class_id",
            "n_links",
            expr("id = class_id AS kept"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one input row for the smallest id in each duplicate cluster, plus all rows with a null id.

        Link counts aren't needed here, so candidates that are already connected can be skipped: a large group of
        near-duplicates is verified against its most typical member (the hub) in linear time. Documents that don't
        connect to a hub are still compared with all their candidates.
        """
        packed = pack_columns(self._documents, **self._identity)
        retained = packed.join(self._firsts, ["id", "version"], "left_semi")
        return unpack_columns(
            first_per_key(retained, ["id", "version"], "version").unionByName(
                packed.filter("id IS NULL")
            )
        )

    def membership(self) -> DataFrame:
        """Map each id to `representative_id`, the smallest id among its exact duplicates."""
        return self._members.select(
            col("id").alias(self._id_column), col("node").alias("representative_id")
        )

    def pairs(self) -> DataFrame:
        """Return matching pairs of representatives as `left_id` (the smaller id), `right_id` and `jaccard`."""
        similarity = self._similarity

        def list_pairs(cell: pa.Table) -> pa.Table:
            left, right, jaccard = _verify_candidates(cell, similarity)
            return pair_table(cell, left, right, jaccard=jaccard)

        return self._cells.groupBy(CELL_KEY).applyInArrow(
            list_pairs, "left_id long, right_id long, jaccard double"
        )

    @cached_property
    def _signatures(self) -> DataFrame:
        n, (bands, rows) = self._similarity.n, self._similarity.banding()

        def minhash_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_signatures(chunk, n, bands, rows)
                    for chunk in arrays.iter_chunks(texts)
                ]
            )

        signature = make_batch_udf(
            lambda: minhash_batch, "size long, digest binary, bands array<long>"
        )(col("text"))
        return materialize_to_storage(
            with_struct_fields(
                self._texts(), signature, "size", "digest", "bands"
            ).drop("text")
        )

    @cached_property
    def _members(self) -> DataFrame:
        documents = first_per_key(self._signatures.drop("bands"), ["id"], "version")
        nodes = aggregate(
            documents.filter("size > 0"), ["digest"], node="min(id)", copies="count(*)"
        )
        members = lookup_join(documents, nodes, ["digest"])
        return materialize_to_storage(
            members.selectExpr(
                "id", "version", "nvl(node, id) AS node", "nvl(copies, 1) AS copies"
            )
        )

    @cached_property
    def _cells(self) -> DataFrame:
        return self._seated(assign_cells(self._buckets()))

    @cached_property
    def _classes(self) -> DataFrame:
        return link_classes(self._members, self._summaries(self._cells))

    @cached_property
    def _firsts(self) -> DataFrame:
        similarity = self._similarity

        def find_hub_members(block: pa.Table) -> pa.Table:
            return hub_connected_nodes(
                block,
                _pairwise_jaccard(block["text"], similarity.n) >= similarity.threshold,
            )

        shared_buckets = filter_shared_buckets(self._buckets())
        blocks = assign_hub_blocks(shared_buckets)
        blocks = lookup_join(
            blocks, self._with_text(blocks.select("node").distinct()), ["node"], "inner"
        )
        hub_members = materialize_to_storage(
            blocks.groupBy("hub", "block").applyInArrow(
                find_hub_members, "node long, hub long"
            )
        )
        hub_links = hub_members.selectExpr(
            "explode(array(node, hub)) AS node", "0L AS n_links", "hub"
        )
        hub_links = lookup_join(
            hub_links, aggregate(hub_links, ["hub"], root="min(node)"), ["hub"], "inner"
        ).drop("hub")
        remaining_links = self._summaries(
            self._seated(assign_remaining_cells(shared_buckets, hub_members))
        )
        return (
            link_classes(self._members, remaining_links.unionByName(hub_links))
            .filter("id = class_id")
            .select("id", "version")
        )

    def _buckets(self) -> DataFrame:
        signatures = _one_row_per_version(
            self._signatures.filter("size > 0"), self._members.filter("id = node")
        )
        return signatures.selectExpr(
            "node", f"{self._load} AS load", "explode(bands) AS bucket"
        )

    def _seated(self, cell_assignments: DataFrame) -> DataFrame:
        return self._with_text(cell_assignments).selectExpr(
            "node", "copies", "text", "inline(cells)"
        )

    def _summaries(self, cells: DataFrame) -> DataFrame:
        similarity = self._similarity

        def summarize_cell(cell: pa.Table) -> pa.Table:
            return summarize_links(cell, [_verify_candidates(cell, similarity)[:2]])

        return materialize_to_storage(
            cells.groupBy(CELL_KEY).applyInArrow(summarize_cell, LINK_SUMMARY_SCHEMA)
        )

    def _with_text(self, nodes: DataFrame) -> DataFrame:
        return _one_row_per_version(
            self._texts(), self._members.filter("id = node").join(nodes, "node")
        )

    def _texts(self) -> DataFrame:
        key_columns = (column.alias(name) for name, column in self._identity.items())
        return self._documents.select(*key_columns, self._text.alias("text")).filter(
            "id IS NOT NULL"
        )


def _one_row_per_version(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Join `df` to the selected document versions and deduplicate on `(id, version)`."""
    return first_per_key(
        df.join(versions, ["id", "version"]), ["id", "version"], "version"
    )


def _compute_signatures(texts: pa.Array, n: int, bands: int, rows: int) -> pa.Array:
    """Compute each text's n-gram count, a digest of its n-grams, and one hash per band of its MinHash signature."""
    ngrams, offsets = word_ngrams(texts, n)
    sizes = np.diff(offsets)
    start_offsets = offsets[:-1][sizes > 0]
    values = ngrams.astype(np.uint32)
    permuted = np.empty_like(values)
    seeds = (
        arrays.mix64(np.arange(1, bands * rows + 1, dtype=np.uint64))
        .view(np.uint32)
        .reshape(-1, 2)
    )
    minhashes = np.empty((bands * rows, len(start_offsets)), np.uint32)
    for minhash_row, (factor, shift) in zip(minhashes, seeds):
        np.multiply(values, factor | 1, out=permuted)
        permuted += shift
        np.minimum.reduceat(permuted, start_offsets, out=minhash_row)

    band_hashes = (
        np.arange(1, bands + 1, dtype=np.uint64)[:, None] * arrays.GOLDEN_GAMMA
    )
    for row in minhashes.reshape(rows, bands, len(start_offsets)):
        band_hashes = arrays.mix64(band_hashes ^ row)
    digests = [
        xxhash.xxh3_128_digest(ngrams[start:end].tobytes())
        for start, end in zip(offsets, offsets[1:])
    ]
    return arrays.struct_array(
        size=sizes,
        digest=pa.array(digests, pa.binary()),
        bands=arrays.list_array(
            band_hashes.T.ravel().view(np.int64),
            arrays.lengths_to_offsets((sizes > 0) * bands),
        ),
    )


def _verify_candidates(
    cell: pa.Table, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and Jaccard similarity of the pairs in a cell that meet the threshold."""
    jaccard = _pairwise_jaccard(cell["text"], similarity.n)
    left, right = select_cell_pairs(cell, jaccard >= similarity.threshold)
    return left, right, jaccard[left, right]


def _pairwise_jaccard(texts: pa.ChunkedArray, n: int) -> np.ndarray:
    """Compute the pairwise Jaccard similarity matrix. Every text must contain at least one word."""
    ngrams, offsets = word_ngrams(texts.combine_chunks(), n)
    n_docs = len(texts)
    entries = np.sort(
        np.unique(ngrams, return_inverse=True)[1] * n_docs
        + arrays.offsets_to_row_indices(offsets)
    )
    ngrams, doc_indices = np.divmod(entries[arrays.run_start_mask(entries)], n_docs)
    sizes = np.bincount(doc_indices, minlength=n_docs)
    intersections = np.zeros((n_docs, n_docs))
    for incidence in _incidence_matrices(ngrams, doc_indices, n_docs):
        intersections += incidence @ incidence.T
    return intersections / (sizes[:, None] + sizes - intersections)


def _incidence_matrices(
    ngrams: np.ndarray, doc_indices: np.ndarray, n_docs: int
) -> Iterator[np.ndarray]:
    """Yield the incidence matrix of documents and shared n-grams in column chunks. `ngrams` must be sorted."""
    is_shared = np.bincount(ngrams)[ngrams] > 1
    columns = np.cumsum(arrays.run_start_mask(ngrams[is_shared])) - 1
    doc_indices = doc_indices[is_shared]
    n_columns = columns[-1] + 1 if len(columns) else 0
    for first_column in range(0, n_columns, _MATRIX_COLUMNS):
        start, end = np.searchsorted(
            columns, [first_column, first_column + _MATRIX_COLUMNS]
        )
        incidence = np.zeros(
            (n_docs, min(_MATRIX_COLUMNS, n_columns - first_column)), np.float32
        )
        incidence[doc_indices[start:end], columns[start:end] - first_column] = 1
        yield incidence
