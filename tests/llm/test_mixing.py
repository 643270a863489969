"""Tests for temperature-based source mixing."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from nichescope.llm.mixing import MixTarget, SourceMix
from tests.support import assert_rows, make_df, get_physical_plan, collect_sorted_rows

SCHEMA = "doc_id long, source string, text string"
DOCS_PER_SOURCE = {"large": 1600, "small": 100, None: 400}


def corpus():
    """Build documents of nine words plus an end token, giving sources of 16,000, 1,000 and 4,000 tokens."""
    sources = [
        source for source, n_docs in DOCS_PER_SOURCE.items() for _ in range(n_docs)
    ]
    return make_df(
        SCHEMA, [(doc_id, source, "w " * 9) for doc_id, source in enumerate(sources)]
    )


def test_exponent_meets_target_entropy_and_sample_fills_token_budgets(spark):
    sqrt_weights = [4 / 7, 1 / 7, 2 / 7]
    entropy = -sum(weight * math.log(weight) for weight in sqrt_weights) / math.log(3)
    mix = SourceMix(corpus(), MixTarget(entropy, budget=17_500), block_documents=50)
    expected = [
        ("large", 16_000, 0.5, 4 / 7, 10_000, 0.625),
        ("small", 1000, 0.5, 1 / 7, 2500, 2.5),
    ]
    assert_rows(mix.weights(), [*expected, (None, 4000, 0.5, 2 / 7, 5000, 1.25)], 1e-6)

    sample_df = mix.sample()
    sampled_rows = sample_df.collect()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(sample_df)
    )
    assert len({(row.doc_id, row.epoch) for row in sampled_rows}) == len(sampled_rows)
    epoch_counts = {
        ("large", 0): 1000,
        ("small", 0): 100,
        ("small", 1): 100,
        ("small", 2): 50,
    }
    assert Counter((row.source, row.epoch) for row in sampled_rows) == epoch_counts | {
        (None, 0): 400,
        (None, 1): 100,
    }

    sampled_rows.sort(key=lambda row: row.mix_position)
    assert Counter(row.source for row in sampled_rows[:70]) == {
        "large": 40,
        "small": 10,
        None: 20,
    }
    small_source_doc_ids = [row.doc_id for row in sampled_rows if row.source == "small"]
    assert small_source_doc_ids[:100] != small_source_doc_ids[100:200]


def test_max_epochs_limits_upsampling(spark):
    weights_df = (
        SourceMix(corpus(), MixTarget(entropy=1.0, max_epochs=3.0))
        .weights()
        .where("source = 'small'")
    )
    assert_rows(weights_df.select("exponent", "epochs"), [(0.5, 3.0)], 1e-6)
    with pytest.raises(ValueError, match="can't fill"):
        SourceMix(corpus(), MixTarget(max_epochs=1.0, budget=21_001)).weights()


def test_sample_depends_on_seed_but_not_partitioning(spark):
    def collect_sample(df, seed):
        return collect_sorted_rows(
            SourceMix(df, seed=seed, tokens=col("doc_id") % 7).sample(),
            "doc_id",
            "epoch",
        )

    assert (
        collect_sample(corpus(), 1)
        == collect_sample(corpus().repartition(5), 1)
        != collect_sample(corpus(), 2)
    )


def test_proportional_mix_preserves_edge_case_rows(spark):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, "", None),
        (2, None, ""),
        (3, "a", "w " * 100_000),
    ]
    documents_df = make_df(SCHEMA, rows).selectExpr(
        "*", "'own' AS tokens", "'own' AS block", "'replaced' AS epoch"
    )
    sample_df = (
        SourceMix(documents_df, MixTarget(entropy=0.0))
        .sample()
        .drop("source_weight", "mix_position")
    )
    assert_rows(
        sample_df,
        [
            (*row, "own", "own", 0, n_tokens)
            for row, n_tokens in zip(rows, [3, 3, 1, 1, 100_001])
        ],
    )


def test_handles_empty_input(spark):
    assert SourceMix(make_df(SCHEMA, [])).sample().collect() == []
