"""Tests for the n-gram Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from itertools import combinations, pairwise
from random import Random

import pyarrow as pa
import pytest

from nichescope.llm.jaccard_join import JaccardJoin, SimilarityConfig
from nichescope.llm.links import (
    assign_hub_blocks,
    link_classes,
    assign_cells,
    assign_remaining_cells,
    filter_shared_buckets,
)
from nichescope.llm.words import split_words
from tests.llm.corpora import (
    compute_connected_components,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, make_df, session_settings


def find_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    tokenized_texts = [(text or "").lower().encode().split() for text in texts]
    ngram_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_texts
    ]
    pairs = combinations(
        [doc_id for doc_id, ngrams in enumerate(ngram_sets) if ngrams], 2
    )
    similarities = {
        (a, b): len(ngram_sets[a] & ngram_sets[b]) / len(ngram_sets[a] | ngram_sets[b])
        for a, b in pairs
        if ngram_sets[a] & ngram_sets[b]
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def test_word_hashes_match_iff_words_match():
    words = [
        "a",
        "a\0",
        "abcdefgh",
        "abcdefghi",
        "abcdefghj",
        "x" * 64,
        "x" * 65,
        "x" * 99 + "y",
        "x" * 100,
        "é",
        "É",
    ]
    result = split_words(
        pa.array([" ".join(words), "", "\t\n\x0b\x0c\r ", "ABCDEFGHI", "a"])
    )
    assert result.offsets.tolist() == [0, 11, 11, 11, 12, 13]
    assert len(set(result.hashes[:11])) == 11
    assert result.hashes[11:].tolist() == result.hashes[[3, 0]].tolist()


def test_chooses_most_selective_banding_that_meets_recall_target():
    assert SimilarityConfig().banding() == (31, 6)
    assert SimilarityConfig(threshold=0.5, recall=0.9, max_hashes=20).banding() == (
        9,
        2,
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=0.1, max_hashes=8).banding()


def test_pairs_and_components_match_brute_force_when_cluster_spans_many_blocks(spark):
    base_text = generate_text(0, 200)
    chain = [generate_text(1, 200)]
    words = generate_text(2, 14).split()
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(base_text, seed, seed % 5) for seed in range(90)),
        *reversed(chain),
        *(" ".join(words[:count]) for count in (14, 12, 11)),
        *(
            None,
            "",
            " \n",
            "Two words",
            "two  WORDS",
            "two",
            generate_text(3, 30_000),
            replace_random_words(generate_text(3, 30_000), 0, 50),
        ),
        *(row["text"] for row in read_sample_rows("documents")),
    ]
    expected = find_similar_pairs(texts)
    assert expected[103, 104] == 0.8 and (103, 105) not in expected

    join = JaccardJoin(make_documents_df(texts), block_documents=16)
    components = compute_connected_components(range(len(texts)), expected)
    assert_rows(
        join.classes(),
        [
            (doc_id, min_id, n_links, doc_id == min_id)
            for doc_id, (min_id, n_links) in components.items()
        ],
    )
    representative_ids = {row.representative_id for row in join.membership().collect()}
    assert_rows(
        join.pairs(),
        [
            (*pair, similarity)
            for pair, similarity in expected.items()
            if representative_ids.issuperset(pair)
        ],
    )


def test_skewed_bucket_is_split_into_small_cells(spark):
    buckets_df = spark.range(2000).selectExpr(
        "id AS node", "0.01D AS load", "explode(array(7L, 8L, id + 10)) AS bucket"
    )
    cell_counts = (
        assign_cells(buckets_df)
        .selectExpr("inline(cells)")
        .groupBy("low_block", "high_block")
        .count()
        .collect()
    )
    assert len(cell_counts) == 20 * 21 // 2
    assert max(row["count"] for row in cell_counts) < 300


def test_deduplication_matches_brute_force_around_hubs(spark):
    base_text = generate_text(0, 200)
    other_text = generate_text(1, 200)
    chain = [base_text]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], 500 + step, 3))
    # Variants with three edits match the base text but not each other. Those with six edits share its LSH buckets
    # but match nothing.
    texts = [
        replace_random_words(base_text, seed, 3 if seed % 9 else 6)
        for seed in range(90)
    ] + chain[::-1]
    texts += [
        replace_random_words(other_text, seed, 1 + seed % 3) for seed in range(60)
    ]
    components = compute_connected_components(
        range(len(texts)), find_similar_pairs(texts)
    )
    expected = [
        (doc_id, texts[doc_id])
        for doc_id, (min_id, _) in components.items()
        if doc_id == min_id
    ]
    assert 5 < len(expected) < 30
    assert_rows(
        JaccardJoin(make_documents_df(texts), block_documents=8).deduplicated(),
        expected,
    )


def test_nodes_matched_to_hub_are_compared_only_with_unmatched_nodes(spark):
    buckets_df = spark.range(2000).selectExpr(
        "id AS node", "0.01D AS load", "explode(array(7L, 8L)) AS bucket"
    )
    memberships_df = filter_shared_buckets(
        buckets_df.filter("node = 500 OR node % 2 = bucket % 2")
    )
    blocks = assign_hub_blocks(memberships_df).groupBy("hub", "block").count().collect()
    assert {block.hub for block in blocks} == {500} and sum(
        block["count"] for block in blocks
    ) == 1999 + 20

    hub_matches_df = spark.range(3, 2000).selectExpr("id AS node", "500L AS hub")
    cells_per_node = dict(
        assign_remaining_cells(memberships_df, hub_matches_df)
        .selectExpr("node", "size(cells)")
        .collect()
    )
    # Each bucket has one block of unmatched nodes, which is compared with itself and with 20 blocks of nodes
    # matched to the hub. Node 500 is in both buckets.
    assert cells_per_node == dict.fromkeys(range(2000), 1) | {
        0: 21,
        1: 21,
        2: 21,
        500: 2,
    }


def test_components_merge_transitively_across_small_arrow_batches(spark):
    shuffled_nodes = Random(0).sample(range(100, 200), 100)
    pairs = [*pairwise(range(60)), *pairwise(shuffled_nodes)]
    summaries_df = make_df(
        "node long, n_links long, root long",
        [(node, 1, min(pair)) for pair in pairs for node in pair],
    )
    with session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        components_df = link_classes(
            spark.range(200).selectExpr("id AS node", "1 AS copies"), summaries_df
        )
    expected = [
        (node, *summary)
        for node, summary in compute_connected_components(range(200), pairs).items()
    ]
    assert_rows(components_df.select("node", "class_id", "n_links"), expected)


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (2, text),
        (2, text),
        (3, replace_random_words(text, 0, 1)),
        (None, text),
        (None, text),
        (4, None),
        (5, None),
        (6, other_text),
    ]
    documents_df = make_df("doc_id long, text string", rows).selectExpr(
        "*", "'a' AS id", "'b' AS version", "'c' AS row"
    )
    join = JaccardJoin(documents_df)
    assert_rows(
        join.classes().drop("kept"),
        [(2, 2, 1), (3, 2, 1), (4, 4, 0), (5, 5, 0), (6, 6, 0)],
    )
    assert_rows(
        join.deduplicated(), [(*row, "a", "b", "c") for row in [rows[0], *rows[3:]]]
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(make_documents_df([])).classes().collect() == []
