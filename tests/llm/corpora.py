"""Synthetic texts and brute-force reference implementations for the corpus operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import make_df, sample_folder


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words from a synthetic vocabulary large enough that unrelated texts share no word n-grams."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka lé mo nü pa ri so tu va zi 語".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    texts: Iterable[str | None], ids: Sequence[int | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with three partitions. IDs default to each text's index."""
    return make_df(
        "doc_id long, text string", enumerate(texts) if ids is None else zip(ids, texts)
    ).repartition(3)


def read_sample_rows(table: str, scale_factor: str = "sf0.001") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{sample_folder(scale_factor)}/{table}.parquet").to_pylist()


def compute_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to the minimum ID in its connected component and the node's degree."""
    neighbors = {node: set() for node in ids}
    for left, right in edges:
        neighbors[left].add(right)
        neighbors[right].add(left)
    component_ids = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return {node: (component_ids[node], len(neighbors[node])) for node in neighbors}
