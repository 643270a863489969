"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard (Malkov and Yashunin, 2018).

Inserts and searches traverse the graph in batches, so every step is a vectorized array operation.
"""

from __future__ import annotations

import numpy as np

from nichescope.llm.arrays import run_start_mask

NO_NODE = -1

_BATCH_SIZE = 256
_UPPER_LAYER_BEAM_WIDTH = 4
# Each beam entry is packed into a uint64. From high to low bits: distance, node id, expanded flag.
_EMPTY_ENTRY = np.uint64(0xFFFFFFFFFFFFFFFF)


class HnswGraph:
    """HNSW index. `layers[0]` holds the adjacency lists of all vectors; each higher layer covers a prefix of them."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> HnswGraph:
        """Build the index. Levels are assigned by position, so `vectors` must be in random order."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 2 * degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            vectors,
            [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes],
        )
        weights = [np.full(layer.shape, -np.inf, np.float32) for layer in graph.layers]
        n_inserted = 1
        while n_inserted < len(vectors):
            level = max(
                level for level, size in enumerate(layer_sizes) if size > n_inserted
            )
            end = min(n_inserted + min(n_inserted, _BATCH_SIZE), layer_sizes[level])
            graph._insert(
                np.arange(n_inserted, end), level, degree, beam_width, weights
            )
            n_inserted = end
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's `beam_width` approximate nearest neighbours, closest first, and their cosines."""
        results = np.empty((len(queries), beam_width), np.uint64)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE].astype(np.float32)
            entries = self._entry(batch)
            for level in reversed(range(len(self.layers))):
                entries = self._walk(
                    batch,
                    entries,
                    level,
                    _UPPER_LAYER_BEAM_WIDTH if level else beam_width,
                )
            results[start : start + _BATCH_SIZE] = entries
        return _unpack(results)

    def _entry(self, queries: np.ndarray) -> np.ndarray:
        return _pack(
            np.zeros((len(queries), 1), np.int32), queries @ self.vectors[:1].T
        )

    def _walk(
        self, queries: np.ndarray, entries: np.ndarray, level: int, beam_width: int
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each query's closest unexpanded node until none remain."""
        neighbours = self.layers[level]
        result = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        entries = entries[:, :beam_width]
        result[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_ENTRY, _EMPTY_ENTRY, entries & ~np.uint64(1)
        )
        beams = result.copy()
        active = np.arange(len(queries))
        visited = np.zeros(len(queries) * (len(neighbours) + 1), bool)
        offsets = (active * (len(neighbours) + 1) + 1)[:, None]
        visited[offsets + NO_NODE] = visited[offsets + _unpack(beams)[0]] = True
        while True:
            best = (beams & 1).argmin(axis=1)
            current = beams[np.arange(len(active)), best]
            pending = current & 1 == 0
            if not pending.all():
                result[active[~pending]] = beams[~pending]
                beams = beams[pending]
                active = active[pending]
                best = best[pending]
                current = current[pending]
                queries = queries[pending]
                offsets = offsets[pending]
            if not len(active):
                return result
            beams[np.arange(len(active)), best] = current | 1
            adjacent = neighbours[current.astype(np.uint32) >> 1]
            candidates = _pack(
                adjacent,
                (self.vectors.take(adjacent, axis=0) @ queries[:, :, None])[:, :, 0],
            )
            visited_idx = offsets + adjacent
            candidates[visited[visited_idx]] = _EMPTY_ENTRY
            visited[visited_idx] = True
            beams = np.sort(np.hstack([beams, candidates]), axis=1)[:, :beam_width]

    def _insert(
        self,
        nodes: np.ndarray,
        top_level: int,
        degree: int,
        beam_width: int,
        weights: list[np.ndarray],
    ) -> None:
        queries = self.vectors[nodes]
        batch_entries = np.where(
            nodes < nodes[:, None],
            _pack(nodes[None, :], queries @ queries.T),
            _EMPTY_ENTRY,
        )
        entries = self._entry(queries)
        for level in reversed(range(len(self.layers))):
            entries = self._walk(
                queries,
                entries,
                level,
                beam_width if level <= top_level else _UPPER_LAYER_BEAM_WIDTH,
            )
            if level <= top_level:
                candidates, cosines = _unpack(
                    np.sort(np.hstack([entries, batch_entries]), axis=1)[:, :beam_width]
                )
                rows, ranks = np.nonzero(self._diverse(candidates, cosines, degree))
                new_nodes = nodes[rows]
                neighbours = candidates[rows, ranks]
                cosines = cosines[rows, ranks]
                # Forward edges are never evicted, so early nodes keep the long-range edges out of a dense cluster.
                _add_edges(
                    self.layers[level],
                    weights[level],
                    new_nodes,
                    neighbours,
                    np.full(len(new_nodes), np.inf),
                )
                _add_edges(
                    self.layers[level], weights[level], neighbours, new_nodes, cosines
                )

    def _diverse(
        self, candidates: np.ndarray, cosines: np.ndarray, degree: int
    ) -> np.ndarray:
        """Select candidates, closest first, that are closer to the new node than to any already selected."""
        vectors = self.vectors.take(candidates, axis=0)
        pairwise_cosines = vectors @ vectors.transpose(0, 2, 1)
        eligible = candidates != NO_NODE
        selected = np.zeros(candidates.shape, bool)
        free_slots = np.full(len(candidates), degree)
        for rank in range(candidates.shape[1]):
            selected[:, rank] = accepted = eligible[:, rank] & (free_slots > 0)
            free_slots -= accepted
            eligible &= ~accepted[:, None] | (pairwise_cosines[:, rank] < cosines)
        return selected


def _add_edges(
    neighbours: np.ndarray,
    weights: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    cosines: np.ndarray,
) -> None:
    """Add edges in place. Each replaces its source's lowest-weight edge if it has a higher similarity."""
    pending = np.lexsort((-cosines, sources))
    while len(pending):
        is_first = run_start_mask(sources[pending])
        edges = pending[is_first]
        pending = pending[~is_first]
        slots = weights[sources[edges]].argmin(axis=1)
        is_closer = cosines[edges] > weights[sources[edges], slots]
        edges, slots = edges[is_closer], slots[is_closer]
        neighbours[sources[edges], slots] = targets[edges]
        weights[sources[edges], slots] = cosines[edges]


def _pack(nodes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    distances = (2 - cosines).view(np.uint32).astype(np.uint64)
    return distances << 32 | nodes.astype(np.uint32) << 1


def _unpack(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_valid = entries != _EMPTY_ENTRY
    nodes = np.where(
        is_valid, (entries.astype(np.uint32) >> 1).astype(np.int64), NO_NODE
    )
    return nodes, 2 - np.where(
        is_valid, (entries >> 32).astype(np.uint32).view(np.float32), np.inf
    )
