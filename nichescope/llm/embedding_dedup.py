"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, then hash-partitioned into shards of bounded size. Each shard is indexed once, and
every vector is queried against every shard, with one task per shard pair (a *cell*). Cost scales as vectors * shards.

Beam search returns a limited number of neighbours, but a vector can have any number of matches. Each shard therefore
stores its local connected components (the `pocket` column), formed by graph edges above the threshold. When a query
from one component finds a match in another, all their members are compared pairwise in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, expr

from nichescope.llm import arrays
from nichescope.llm.execution import limit_arrow_batch_size, materialize_to_storage
from nichescope.llm.hnsw import NO_NODE, HnswGraph
from nichescope.llm.links import (
    LINK_SUMMARY_SCHEMA,
    link_classes,
    summarize_links,
    union_sets,
)
from nichescope.operators.dedup import first_per_key
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join

# The graphs use single precision, so candidates up to this far below the threshold are also accepted.
_COSINE_TOLERANCE = 1e-4
_COMPARISON_BATCH_SIZE = 1 << 20
_INDEX_SCHEMA = "dimension int, n_shards int, shard int, node long, copies long, vector array<double>"


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for indexing and searching shards.

    The beam width starts at `beam` and doubles until an audit against brute-force search meets the target `recall`.
    Each audit uses up to `audit_queries` real queries, plus that many synthetic probes placed right at the threshold
    from an indexed vector, because borderline matches are the hardest to find and real ones may be rare.
    """

    shard_rows: int = 32_768
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    beam: int = 24
    recall: float = 0.95
    audit_queries: int = 256


class EmbeddingLinks:
    """Links embeddings, keyed by integer id, whose cosine similarity is at least `threshold`.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Neither are vectors
    of different dimensions. Rows with a null id are ignored. Rows that share an id are deduplicated, keeping the one
    with the smallest digest.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        threshold: float = 0.9,
        search: GraphSearchConfig = GraphSearchConfig(),
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be in (0, 1]")
        self._threshold = threshold
        self._search = search
        self._id_column = id_column
        vector = col(vector_column).cast("array<double>")
        is_valid = "forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x <> 0)"
        self._vectors = (
            limit_arrow_batch_size(embeddings)
            .select(col(id_column).cast("long").alias("id"), vector.alias("vector"))
            .filter("id IS NOT NULL")
            .selectExpr(
                "*",
                f"IF({is_valid}, struct(xxhash64(vector) AS a, xxhash64(1, vector) AS b), NULL) AS digest",
            )
        )

    def components(self) -> DataFrame:
        """Return each id's `n_links` (direct matches), `component_id` (smallest id in its component) and `kept`."""
        threshold, search = self._threshold, self._search

        def summarize(shard_pair: pa.Table) -> pa.Table:
            shard_pair, shards = _load_cell_shards(shard_pair)
            return summarize_links(
                shard_pair, _iter_verified_pairs(shards, threshold, search)
            )

        summaries = materialize_to_storage(
            self._cells().applyInArrow(summarize, LINK_SUMMARY_SCHEMA)
        )
        return link_classes(self._members, summaries).select(
            col("id").alias(self._id_column),
            "n_links",
            col("class_id").alias("component_id"),
            expr("id = class_id AS kept"),
        )

    def audits(self) -> DataFrame:
        """Return the `beam` that passes the audit and its measured `recall` for each query shard and graph shard."""
        threshold, search = self._threshold, self._search

        def audit(shard_pair: pa.Table) -> pa.Table:
            shards = _load_cell_shards(shard_pair)[1]
            results = [
                (
                    source.number,
                    target.number,
                    *target.audited_beam(source.vectors, threshold, search),
                )
                for source, target in zip(shards, reversed(shards))
            ]
            fields = dict.fromkeys(
                ("query_shard", "graph_shard", "beam"), pa.int64()
            ) | {"recall": pa.float64()}
            return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))

        return self._cells().applyInArrow(
            audit, "query_shard long, graph_shard long, beam long, recall double"
        )

    @cached_property
    def _members(self) -> DataFrame:
        vectors = self._vectors.selectExpr("id", "digest", "size(vector) AS dimension")
        vectors = first_per_key(vectors, ["id"], "digest NULLS LAST")
        nodes = aggregate(
            vectors.filter("digest IS NOT NULL"),
            ["digest"],
            node="min(id)",
            copies="count(*)",
        )
        members = lookup_join(vectors, nodes, ["digest"])
        return materialize_to_storage(
            members.selectExpr(
                *vectors.columns, "nvl(node, id) AS node", "nvl(copies, 1) AS copies"
            )
        )

    @cached_property
    def _index(self) -> DataFrame:
        threshold, search = self._threshold, self._search
        nodes = self._members.filter("id = node AND digest IS NOT NULL")
        n_shards = (
            f"int(greatest(ceil(count(*) / {search.shard_rows}), {search.min_shards}))"
        )
        nodes = lookup_join(
            nodes,
            aggregate(nodes, ["dimension"], n_shards=n_shards),
            ["dimension"],
            "inner",
        )
        sharded = first_per_key(
            self._vectors.join(nodes, ["id", "digest"]), ["id", "digest"], "id"
        ).selectExpr(
            "dimension",
            "n_shards",
            "int(pmod(xxhash64(node), n_shards)) AS shard",
            "node",
            "copies",
            "vector",
        )
        return materialize_to_storage(
            _group_round_robin(sharded, "shard").applyInArrow(
                lambda shard: _build_shard(shard, threshold, search),
                f"{_INDEX_SCHEMA}, position int, pocket int, neighbours array<array<int>>",
            )
        )

    def _cells(self) -> GroupedData:
        high = "bigint(greatest(shard, other))"
        low = "least(shard, other)"
        replicated = self._index.selectExpr(
            "*", "explode(sequence(0, n_shards - 1)) AS other"
        )
        return _group_round_robin(replicated, f"{high} * ({high} + 1) div 2 + {low}")


def _group_round_robin(rows: DataFrame, group_id_expr: str) -> GroupedData:
    """Group by a sequential id. Groups are small but slow, so they are partitioned round-robin and never coalesced."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbered = rows.selectExpr(
        "*", f"{group_id_expr} AS number", f"int(pmod(number, {n_partitions})) AS task"
    )
    return numbered.repartitionById(n_partitions, "task").groupBy(
        "task", "dimension", "number"
    )


def _unit_vectors(rows: pa.Table) -> np.ndarray:
    vectors = arrays.flat_values(rows["vector"].combine_chunks())[0].reshape(
        len(rows), -1
    )
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_shard(
    rows: pa.Table, threshold: float, search: GraphSearchConfig
) -> pa.Table:
    permutation = np.argsort(arrays.mix64(rows["node"].to_numpy().view(np.uint64)))
    rows = rows.drop_columns(["task", "number"]).take(permutation)
    graph = HnswGraph.build(_unit_vectors(rows), search.degree, search.build_beam)
    components = np.arange(len(rows))
    for targets in graph.layers[0].T:
        cosines = np.einsum("ij,ij->i", graph.vectors, graph.vectors[targets])
        matched = np.flatnonzero(
            (targets != NO_NODE) & (cosines >= threshold - _COSINE_TOLERANCE)
        )
        union_sets(components, matched, targets[matched])

    node_idx = np.concatenate([np.arange(len(layer)) for layer in graph.layers])
    adjacency = np.vstack(graph.layers)[np.argsort(node_idx, kind="stable")]
    per_layer = arrays.list_array(
        adjacency.ravel(), np.arange(len(adjacency) + 1) * adjacency.shape[1]
    )
    return (
        rows.append_column("position", pa.array(np.arange(len(rows), dtype=np.int32)))
        .append_column("pocket", pa.array(components.astype(np.int32)))
        .append_column(
            "neighbours",
            arrays.list_array(
                per_layer, arrays.lengths_to_offsets(np.bincount(node_idx))
            ),
        )
    )


class _Shard:
    """An indexed shard whose rows start at offset `first` in the shard pair's table."""

    def __init__(self, rows: pa.Table, first: int) -> None:
        self.number = rows["shard"][0].as_py()
        self.first = first
        self.vectors = _unit_vectors(rows)
        self.pockets = rows["pocket"].to_numpy().astype(np.int64)
        self._by_pocket = np.argsort(self.pockets, kind="stable")
        self._pocket_offsets = arrays.lengths_to_offsets(np.bincount(self.pockets))
        layer_counts = pc.list_value_length(rows["neighbours"]).to_numpy()
        levels = arrays.concat_ranges(np.zeros(len(rows), np.int64), layer_counts)
        adjacency = (
            pc.list_flatten(rows["neighbours"], recursive=True)
            .to_numpy()
            .reshape(len(levels), -1)
        )
        self._graph = HnswGraph(
            self.vectors,
            [adjacency[levels == level] for level in range(layer_counts[0])],
        )

    def members(self, component: int) -> np.ndarray:
        """Return the positions of the vectors in a local component."""
        return self._by_pocket[
            self._pocket_offsets[component] : self._pocket_offsets[component + 1]
        ]

    def reach(
        self, queries: np.ndarray, beam_width: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and component of each match. Uses a full scan if the beam covers the shard."""
        if beam_width >= len(self.vectors):
            query_idx, nodes = np.nonzero(
                queries @ self.vectors.T >= threshold - _COSINE_TOLERANCE
            )
            return query_idx, self.pockets[nodes]
        nodes, cosines = self._graph.search(queries, beam_width)
        query_idx, ranks = np.nonzero(cosines >= threshold - _COSINE_TOLERANCE)
        return query_idx, self.pockets[nodes[query_idx, ranks]]

    def audited_beam(
        self, queries: np.ndarray, threshold: float, search: GraphSearchConfig
    ) -> tuple[int, float]:
        """Return the first beam width to pass the audit on both leading queries and probes, and the lower recall."""
        samples = queries[: search.audit_queries], self._probes(
            search.audit_queries, threshold
        )
        beam_width = search.beam
        while True:
            recall = min(
                self._recall(sample, beam_width, threshold) for sample in samples
            )
            if recall >= search.recall or beam_width >= len(self.vectors):
                return beam_width, recall
            beam_width *= 2

    def _probes(self, count: int, threshold: float) -> np.ndarray:
        rng = np.random.default_rng(self.number)
        anchors = self.vectors[rng.integers(len(self.vectors), size=count)]
        orthogonal = rng.standard_normal(anchors.shape)
        orthogonal -= anchors * (orthogonal * anchors).sum(axis=1, keepdims=True)
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        cosine = min(threshold + _COSINE_TOLERANCE, 1.0)
        return cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal

    def _recall(self, queries: np.ndarray, beam_width: int, threshold: float) -> float:
        """Return recall averaged per query, so that one large cluster can't mask misses elsewhere."""
        ground_truth = queries.astype(np.float32) @ self._graph.vectors.T >= threshold
        retrieved = np.zeros(ground_truth.shape, bool)
        retrieved[self.reach(queries, beam_width, threshold)] = True
        found = (ground_truth & retrieved[:, self.pockets]).sum(axis=1)
        expected = ground_truth.sum(axis=1)
        return (
            float(np.mean(found[expected > 0] / expected[expected > 0]))
            if expected.any()
            else 1.0
        )


def _load_cell_shards(table: pa.Table) -> tuple[pa.Table, list[_Shard]]:
    """Return a shard pair's sorted rows and its one or two shards. No shards are returned if either side is empty."""
    table = table.sort_by([("shard", "ascending"), ("position", "ascending")])
    starts = np.flatnonzero(arrays.run_start_mask(table["shard"].to_numpy())).tolist()
    if table["other"][0] != table["shard"][-1]:
        return table, []
    return table, [
        _Shard(table[start:end], start)
        for start, end in zip(starts, [*starts[1:], len(table)])
    ]


def _iter_verified_pairs(
    shards: list[_Shard], threshold: float, search: GraphSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a shard pair's verified matches as distinct pairs of row indices, in batches of bounded size."""
    for low_component, high_component in _adjacent_component_pairs(
        shards, threshold, search
    ):
        low, high = shards[0], shards[-1]
        left_idx = low.members(low_component)
        right_idx = high.members(high_component)
        step = max(_COMPARISON_BATCH_SIZE // len(right_idx), 1)
        for start in range(0, len(left_idx), step):
            rows, columns = np.nonzero(
                low.vectors[left_idx[start : start + step]] @ high.vectors[right_idx].T
                >= threshold
            )
            left = left_idx[start + rows] + low.first
            right = right_idx[columns] + high.first
            dedup_filter = (
                left < right
                if low is high and low_component == high_component
                else slice(None)
            )
            yield left[dedup_filter], right[dedup_filter]


def _adjacent_component_pairs(
    shards: list[_Shard], threshold: float, search: GraphSearchConfig
) -> set[tuple[int, int]]:
    """Return (first shard component, last shard component) pairs that have a match in either search direction."""
    candidate_pairs = set()
    if len(shards) == 1:
        candidate_pairs.update(
            (component, component)
            for component in np.flatnonzero(np.bincount(shards[0].pockets) > 1).tolist()
        )
    for source, target in zip(shards, reversed(shards)):
        beam_width, _ = target.audited_beam(source.vectors, threshold, search)
        step = max(_COMPARISON_BATCH_SIZE // beam_width, 1)
        for start in range(0, len(source.vectors), step):
            query_idx, components = target.reach(
                source.vectors[start : start + step], beam_width, threshold
            )
            pairs = np.column_stack([source.pockets[start + query_idx], components])
            if source is target:
                pairs.sort(axis=1)
            elif source is shards[-1]:
                pairs = pairs[:, ::-1]
            candidate_pairs.update(map(tuple, np.unique(pairs, axis=0).tolist()))
    return candidate_pairs
