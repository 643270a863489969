"""Tests for embedding deduplication against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np

from nichescope.llm.embedding_dedup import EmbeddingLinks, GraphSearchConfig
from nichescope.llm.hnsw import HnswGraph
from tests.llm.corpora import compute_connected_components
from tests.support import assert_rows, make_df

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_near_duplicate_vectors() -> np.ndarray:
    """Generate random vectors mixed with near and exact duplicates.

    Includes pairs on both sides of the similarity threshold and a cluster much larger than the beam width.
    """
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((2400, 32))
    borderline_vectors = base_vectors[:400] + 0.45 * rng.standard_normal((400, 32))
    cluster = base_vectors[500] + 0.05 * rng.standard_normal((900, 32))
    return rng.permutation(
        np.vstack([base_vectors, borderline_vectors, cluster, base_vectors[[7] * 300]])
    )


def test_hnsw_finds_nearest_neighbours():
    vectors = l2_normalize(np.random.default_rng(1).standard_normal((3000, 24)))
    neighbours, cosines = HnswGraph.build(vectors, 16, 48).search(vectors[::20], 48)
    ground_truth = np.argsort(-vectors[::20] @ vectors.T)[:, :10]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(ground_truth, neighbours)
            ]
        )
        > 0.95
    )
    assert (np.diff(cosines) <= 0).all() and all(
        len(set(row)) == 48 for row in neighbours
    )


def test_links_meet_recall_target_without_false_positives(spark):
    vectors = make_near_duplicate_vectors()
    pairs = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    ).tolist()
    expected = compute_connected_components(range(len(vectors)), pairs)
    actual = (
        EmbeddingLinks(make_df(SCHEMA, enumerate(vectors.tolist())))
        .components()
        .collect()
    )

    assert sorted(row.vec_id for row in actual) == list(expected)
    for row in actual:
        assert (
            row.n_links <= expected[row.vec_id][1]
            and expected[row.component_id][0] == expected[row.vec_id][0]
        )
        assert row.kept == (row.vec_id == row.component_id)
    for min_links, max_links in ((1, 1), (2, len(vectors))):
        linked_rows = [
            row for row in actual if min_links <= expected[row.vec_id][1] <= max_links
        ]
        assert (
            np.mean(
                [
                    (row.component_id, row.n_links) == expected[row.vec_id]
                    for row in linked_rows
                ]
            )
            > 0.97
        )


def test_beam_width_grows_until_recall_audit_passes(spark):
    config = GraphSearchConfig(min_shards=2, degree=4, build_beam=8, beam=1)
    audits = (
        EmbeddingLinks(
            make_df(SCHEMA, enumerate(make_near_duplicate_vectors().tolist())),
            search=config,
        )
        .audits()
        .collect()
    )
    assert sorted(audit[:2] for audit in audits) == [(0, 0), (0, 1), (1, 0), (1, 1)]
    assert all(audit.beam > 1 and audit.recall >= config.recall for audit in audits)


def test_handles_invalid_and_edge_case_vectors(spark):
    def make_unit_vector(cosine: float) -> list[float]:
        return [cosine, math.copysign(math.sqrt(1 - cosine**2), cosine - 0.9)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors, 100),
        *(
            (1, [1e200, 0.0]),
            (1, [1e200, 0.0]),
            (None, [1.0, 0.0]),
            (2, make_unit_vector(0.9 + 1e-9)),
            (3, make_unit_vector(0.9 - 1e-9)),
        ),
        *((4, [1.0, 0.0, 0.0]), (5, [1e-200, 0.0, 0.0]), (6, [2.0]), (7, [-2.0])),
    ]
    vectors_df = make_df(SCHEMA, rows).selectExpr("*", "'x' AS node", "'y' AS n_links")
    expected = [
        (1, 1, 1),
        (2, 1, 1),
        (3, 0, 3),
        (4, 1, 4),
        (5, 1, 4),
        (6, 0, 6),
        (7, 0, 7),
    ]
    assert_rows(
        EmbeddingLinks(vectors_df).components().drop("kept"),
        expected + [(n, 0, n) for n in range(100, 112)],
    )


def test_handles_empty_input(spark):
    assert EmbeddingLinks(make_df(SCHEMA, [])).components().collect() == []
