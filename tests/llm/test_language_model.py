"""Tests for the language model: exact counts, normalized probabilities and improved held-out likelihood."""

from __future__ import annotations

import math
import os
import pickle
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest

from nichescope.llm import language_model
from nichescope.llm.language_model import score_texts, train_language_model
from nichescope.llm.maxent import (
    FAN_OUT,
    N_UNITS,
    CommonTokenTable,
    TokenTrees,
    VocabularyLayout,
    UnitSoftmax,
    Tokens,
)
from nichescope.llm.queries import language_model_scores
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_rows, sample_folder


def tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


def test_unit_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    softmax = UnitSoftmax(
        rng.random(N_UNITS), rng.standard_normal((256, FAN_OUT), np.float32)
    )
    sequences = np.column_stack(
        [np.full(N_UNITS, 5), np.full(N_UNITS, 700), np.arange(N_UNITS)]
    )
    log_probs = softmax.log10_chances(
        Tokens(sequences.ravel(), sequences.ravel(), np.arange(N_UNITS + 1) * 3),
        sequences.ravel(),
    )
    assert (10 ** log_probs[2::3]).sum() == pytest.approx(1, abs=1e-4)


def test_tree_probabilities_start_from_smoothed_counts_and_sum_to_one():
    layout = VocabularyLayout(
        np.array([0]), np.zeros(3, int), np.array([1, 40, 7]), np.array([3000, 2, 90])
    )
    leaf_ids = np.arange(layout.unknown[0] + 1)
    sequences = np.column_stack([np.full_like(leaf_ids, 5), leaf_ids]).ravel()
    inputs = (
        Tokens(sequences, sequences, np.arange(len(leaf_ids) + 1) * 2),
        np.zeros_like(sequences),
        sequences,
    )
    weights = np.random.default_rng(0).standard_normal((256, FAN_OUT), np.float32)
    untrained_probs, trained_probs = (
        10 ** TokenTrees(layout, w).log10_chances(*inputs)[1::2]
        for w in (weights * 0, weights)
    )
    smoothed_counts = np.repeat([40.1, 7.1, 1.1, 0.1], [2, 90, 3000, 1])
    assert untrained_probs == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-4
    )
    assert trained_probs.sum() == pytest.approx(1, abs=1e-4)


def test_tree_node_is_computed_once_regardless_of_token_count():
    layout = VocabularyLayout(
        np.array([0]), np.zeros(3, int), np.array([1, 40, 7]), np.array([3000, 2, 90])
    )
    trees = TokenTrees(
        layout, np.random.default_rng(0).standard_normal((256, FAN_OUT), np.float32)
    )

    def score_and_count_lookups(n_copies: int) -> tuple[np.ndarray, int]:
        leaf_ids = np.tile([2900, 0, 57], n_copies)
        tokens = Tokens(leaf_ids, leaf_ids, np.arange(n_copies + 1) * 3)
        with patch.object(layout, "_mass_below", wraps=layout._mass_below) as mass_spy:
            log_probs = trees.log10_chances(tokens, np.zeros_like(leaf_ids), leaf_ids)
        return log_probs, sum(len(call.args[0]) for call in mass_spy.call_args_list)

    (single_log_probs, single_lookups), (batch_log_probs, batch_lookups) = (
        score_and_count_lookups(1),
        score_and_count_lookups(3000),
    )
    assert batch_lookups == single_lookups
    assert batch_log_probs == pytest.approx(np.tile(single_log_probs, 3000))


def test_extreme_weights_are_clipped():
    weights = np.zeros((16, FAN_OUT), np.float32)
    weights[:, 0], weights[:, 1] = 50, -50
    units = np.array([0, 1, FAN_OUT + 1, 2])
    log_probs = UnitSoftmax(np.ones(N_UNITS), weights).log10_chances(
        Tokens(units, units, np.array([0, 4])), units
    )
    assert log_probs * math.log(10) == pytest.approx(
        [0, -80, -160, -20 - math.log(FAN_OUT)], abs=1e-4
    )


def test_computes_one_logarithm_per_tree_path():
    layout = VocabularyLayout(
        np.array([0]), np.zeros(1, int), np.array([1]), np.array([3000])
    )
    leaf_ids = np.arange(2000, 3000)
    trees = TokenTrees(layout, np.zeros((256, FAN_OUT), np.float32))
    with patch("numpy.log1p", wraps=np.log1p) as log1p_spy, patch(
        "numpy.log10", wraps=np.log10
    ) as log10_spy:
        log_probs = trees.log10_chances(
            Tokens(leaf_ids, leaf_ids, np.array([0, 1000])),
            np.zeros_like(leaf_ids),
            leaf_ids,
        )
    assert sum(
        len(call.args[0])
        for call in log1p_spy.call_args_list + log10_spy.call_args_list
    ) == len(leaf_ids)
    assert 10**log_probs == pytest.approx(1.1 / 3300.1, rel=1e-4)


def test_low_probability_path_does_not_underflow():
    layout = VocabularyLayout(
        np.array([0]), np.zeros(1, int), np.array([1]), np.array([10**7])
    )
    last_leaf = layout.unknown[:1]
    unit = np.zeros(1, int)
    trees = TokenTrees(layout, np.full((16, FAN_OUT), -50, np.float32))
    (log_prob,) = trees.log10_chances(
        Tokens(last_leaf, last_leaf, np.array([0, 1])), unit, last_leaf
    )
    assert log_prob < -400
    assert log_prob * math.log(10) == pytest.approx(
        -60 * len(list(layout.forks(unit, last_leaf)))
    )


@pytest.mark.parametrize("size", [0, 1, 2, 40, 3000])
def test_common_token_lookup_handles_clustered_hashes(size):
    rng = np.random.default_rng(0)
    hashes = np.append(np.arange(-30, 30), rng.integers(-(2**63), 2**63 - 1, 3032))
    layout = VocabularyLayout(
        np.array([0]), np.zeros(3, int), np.array([1, 40, 7]), np.array([3000, 2, 90])
    )
    leaf_ids = rng.permutation(len(hashes))[:size]
    token_table = pickle.loads(
        pickle.dumps(CommonTokenTable(hashes[:size], leaf_ids, layout))
    )
    actual_ids, runs, missing_indices = token_table.find(hashes)
    assert (
        missing_indices.tolist()
        == token_table.missing(hashes).tolist()
        == list(range(size, len(hashes)))
    )
    assert actual_ids[:size].tolist() == leaf_ids.tolist()
    assert (
        layout.run_counts[runs[:size]].tolist()
        == np.repeat([40, 7, 1], [2, 90, 3000])[leaf_ids].tolist()
    )


def test_weights_are_loaded_once_per_worker(spark, tmp_path):
    model = train_language_model(make_documents_df(["a b"]), phases=1, row_bits=4)
    n_tasks = 4 * spark.sparkContext.defaultParallelism
    log_path = tmp_path / "loads"

    def record_load() -> list:
        with log_path.open("a") as file:
            file.write(f"{os.getpid()} ")
        return []

    documents_df = spark.range(n_tasks, numPartitions=n_tasks).selectExpr(
        "id AS doc_id", "concat('a ', id) AS text"
    )
    with patch.object(language_model, "row_reader", return_value=record_load):
        assert len(score_texts(documents_df, model).collect()) == n_tasks
    assert set(Counter(log_path.read_text().split()).values()) == {1}


def test_training_texts_skip_rare_token_lookup_without_changing_scores(spark):
    documents_df = make_documents_df(
        [generate_text(seed, 200) for seed in (0, 1, 1, 1, 2, 0)] + [None],
        [0, 1, 2, 3, 4, None, 5],
    )
    model = train_language_model(
        documents_df.filter("doc_id < 3"), phases=1, row_bits=10, max_common=5
    )
    with patch.object(
        language_model, "_rare_tokens", wraps=language_model._rare_tokens
    ) as lookup_spy:
        scores_df = score_texts(documents_df, model, trained="doc_id < 3")
    assert [call.args[0].count() for call in lookup_spy.call_args_list] == [4]
    assert_rows(scores_df, score_texts(documents_df, model).collect())


@pytest.mark.parametrize("max_common", [0, 50])
def test_counts_and_base_scores_are_exact_regardless_of_broadcast_limit(
    spark, max_common
):
    training_texts = [
        generate_text(0, 30_000),
        "The cat\tTHE\x0bÉté été a b " * 40,
        "same",
        "same",
        "",
        None,
    ]
    eval_texts = [*training_texts, "the ÉTÉ unseen", generate_text(1, 300)]
    doc_ids = [1, 2, 3, 3, None, None, 4, 5]
    model = train_language_model(
        make_documents_df(training_texts), phases=1, row_bits=10, max_common=max_common
    )
    assert len(model.common) <= max_common

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(frequencies),
            sum(map(bool, frequencies)),
            counts.total(),
            sum(math.log10((c + 0.1) / smoothed_total) for c in frequencies),
        )
        for doc_id, frequencies in zip(
            doc_ids,
            ([counts[token] for token in tokenize(text)] for text in eval_texts),
        )
    ]
    result = score_texts(
        make_documents_df(eval_texts, doc_ids).selectExpr(
            "*", "'x' AS rare", "'y' AS score"
        ),
        model,
    ).collect()
    assert_rows([row[:-1] for row in result], expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_learns_word_order_and_skip_grams(spark):
    rng = np.random.default_rng(0)
    training_texts = [
        " ".join(f"open{a} any{b} close{a}" for a, b in rng.integers(20, size=(30, 2)))
        for _ in range(900)
    ]
    model = train_language_model(make_documents_df(training_texts))
    eval_texts = ["open3 any7 close3", "open3 any7 close4", "close3 any7 open3"]
    matched_row, mismatched_row, reversed_row = sorted(
        score_texts(make_documents_df(eval_texts), model).collect()
    )
    assert (
        matched_row.score > mismatched_row.score + 1
        and mismatched_row.score > reversed_row.score + 1
    )
    assert matched_row.base_score == pytest.approx(reversed_row.base_score)


@pytest.mark.parametrize("max_common", [0, 1 << 20])
def test_learns_collocations_of_rare_words_with_shared_prefix(spark, max_common):
    frequent_word_texts = [" ".join(f"often{i}" for i in range(N_UNITS))] * 130
    swaps = {
        "wordA wordB": "wordA wordD",
        "wordC wordD": "wordC wordB",
        "wordE often1 often2 wordF": "wordE often1 often2 wordH",
        "wordG often1 often2 wordH": "wordG often1 often2 wordF",
        # Neither context word predicts the third word on its own.
        "wordI wordK wordM": "wordI wordK wordN",
        "wordI wordL wordN": "wordI wordL wordM",
        "wordJ wordK wordN": "wordJ wordK wordM",
        "wordJ wordL wordM": "wordJ wordL wordN",
    }
    model = train_language_model(
        make_documents_df(frequent_word_texts + list(swaps) * 60),
        phases=1,
        max_common=max_common,
    )
    scores_df = score_texts(
        make_documents_df([*swaps, *swaps.values()]), model, keep=["text"]
    )
    scores = dict(scores_df.select("text", "score").collect())
    assert (
        min(scores[original] - scores[swapped] for original, swapped in swaps.items())
        > 0.3
    )


def test_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = (
        language_model_scores(spark, sample_folder("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert (
        sum(row.score - row.base_score for row in held_out)
        / sum(row.n_tokens for row in held_out)
        > 0.15
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.95


def test_weights_are_broadcast_only_when_tasks_cannot_read_storage(spark):
    documents_df = make_documents_df([generate_text(seed, 200) for seed in range(12)])
    with patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        model = train_language_model(documents_df, phases=2, row_bits=14)
        scores = score_texts(documents_df, model).collect()
    assert (
        max(len(pickle.dumps(call.args[0])) for call in broadcast_spy.call_args_list)
        < 1 << 19
    )
    assert all(row.score > row.base_score for row in scores)
    with patch("nichescope.llm.execution._open", side_effect=OSError):
        assert_rows(score_texts(documents_df, model), scores)


def test_handles_empty_input(spark):
    model = train_language_model(make_documents_df([]), phases=1, row_bits=4)
    assert score_texts(make_documents_df([]), model).collect() == []
    assert_rows(
        score_texts(make_documents_df(["a b"]), model), [(0, 3, 0, 0, 0.0, 0.0)], 1e-3
    )
