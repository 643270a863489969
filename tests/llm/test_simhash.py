"""Tests for SimHash fingerprints, and for Hamming neighbour search against a brute-force reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
from pyspark.sql.functions import col

from nichescope.llm.simhash import (
    BITS,
    HammingNeighbours,
    add_fingerprints,
    fingerprint_to_hex,
    hamming_similarity,
)
from tests.llm.corpora import (
    compute_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import (
    assert_rows,
    get_broadcast_plans,
    make_df,
    stored_plans_checked,
)

SCHEMA = "doc_id long, fingerprint struct<high: long, low: long>"


def halves(bits: int) -> tuple[int, ...]:
    return tuple(np.frombuffer(bits.to_bytes(16, "big"), ">i8").tolist())


def test_hamming_distance_grows_with_fraction_of_changed_text(spark):
    text = generate_text(0, 400)
    long_text = generate_text(1, 100_000)
    texts = [
        text,
        text.upper(),
        replace_random_words(text, 0, 2),
        replace_random_words(text, 0, 100),
        generate_text(2, 400),
        None,
        "",
        " ",
    ]
    texts += [
        long_text,
        long_text[: len(long_text) // 2] + generate_text(3, 50_000),
        "a b " * 99 + "c",
        "a b " * 999 + "d",
    ]
    fingerprints_df = add_fingerprints(
        make_documents_df(texts).selectExpr("*", "'replaced' AS fingerprint")
    )
    fingerprints = [
        int(hex_value, 16)
        for _, hex_value in sorted(
            fingerprints_df.select(
                "doc_id", fingerprint_to_hex(col("fingerprint"))
            ).collect()
        )
    ]
    uppercase_dist, minor_edit_dist, major_edit_dist, unrelated_dist = (
        (fingerprints[0] ^ other).bit_count() for other in fingerprints[1:5]
    )
    assert (
        uppercase_dist == 0
        and minor_edit_dist < 12 < major_edit_dist < 48 < unrelated_dist < 80
    )
    assert fingerprints[5:8] == [0, 0, 0]
    assert 24 < (fingerprints[8] ^ fingerprints[9]).bit_count() < 60
    assert (fingerprints[10] ^ fingerprints[11]).bit_count() < 48


def test_hamming_similarity_is_fraction_of_matching_bits(spark):
    pair_df = make_df(
        "a struct<high: long, low: long>, b struct<high: long, low: long>",
        [((-1, 0), (0, 7))],
    )
    assert pair_df.select(
        hamming_similarity(pair_df.a, pair_df.b),
        hamming_similarity(pair_df.a, pair_df.a),
    ).first() == (1 - 67 / 128, 1.0)


def test_finds_all_pairs_within_hamming_radius(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(BITS) for _ in range(40)]
    fingerprints = centres + [
        centre ^ sum(1 << bit for bit in rng.sample(range(BITS), rng.randrange(9)))
        for centre in centres * 6 + centres[:1] * 200
    ]
    distances = {
        (a, b): (fingerprints[a] ^ fingerprints[b]).bit_count()
        for a, b in combinations(range(len(fingerprints)), 2)
    }
    expected_pairs = {
        pair: distance for pair, distance in distances.items() if distance <= 6
    }
    representative_ids = {
        fingerprints.index(fingerprint) for fingerprint in fingerprints
    }

    rows = [
        *enumerate(map(halves, fingerprints)),
        (0, halves(fingerprints[0])),
        (None, halves(fingerprints[0])),
        (-1, None),
    ]
    neighbours = HammingNeighbours(
        make_df(SCHEMA, rows).selectExpr("*", "'x' AS node"), block_rows=20
    )
    assert_rows(
        neighbours.pairs(),
        [
            (*pair, distance)
            for pair, distance in expected_pairs.items()
            if representative_ids.issuperset(pair)
        ],
    )
    components = compute_connected_components(range(len(fingerprints)), expected_pairs)
    assert_rows(
        neighbours.counts(),
        [
            (doc_id, n_links, fingerprints.index(fingerprints[doc_id]))
            for doc_id, (_, n_links) in components.items()
        ],
    )


def test_block_tables_are_never_broadcast(spark):
    fingerprints_df = make_df(SCHEMA, [(0, (0, 0)), (1, (0, 1)), (2, (-1, -1))])
    broadcast_plans = []
    with stored_plans_checked(
        lambda df: broadcast_plans.extend(get_broadcast_plans(df))
    ):
        assert_rows(
            HammingNeighbours(fingerprints_df).counts(),
            [(0, 1, 0), (1, 1, 1), (2, 0, 2)],
        )
    assert [
        plan
        for plan in broadcast_plans
        if "Generate" in plan or "Aggregate" not in plan
    ] == []


def test_handles_empty_input(spark):
    assert (
        HammingNeighbours(add_fingerprints(make_documents_df([]))).counts().collect()
        == []
    )
