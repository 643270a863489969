"""Tests for substring deduplication against a brute-force count of all sliding windows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nichescope.llm.arrays import true_runs
from nichescope.llm.queries import repeated_passages
from nichescope.llm.suffix_dedup import remove_duplicate_substrings
from nichescope.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, sample_folder


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows_per_doc = [
        [content[start : start + length] for start in range(len(content) - length + 1)]
        for content in encoded_texts
    ]
    window_counts = Counter(window for windows in windows_per_doc for window in windows)
    results = []
    for content, windows in zip(encoded_texts, windows_per_doc):
        duplicate_mask = np.zeros(len(content), bool)
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                duplicate_mask[start : start + length] = True
        spans = list(map(tuple, np.column_stack(true_runs(duplicate_mask)).tolist()))
        results.append(
            (spans, np.frombuffer(content, np.uint8)[~duplicate_mask].tobytes())
        )
    return results


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [b"a" * 37, b"ab" * 40, b"\0", b"\xff", b"\0" * 50, bytes(range(61))]
        ),
        max_size=25,
    ),
    st.integers(32, 210),
)
def test_suffixes_are_sorted_by_fixed_length_prefix(chunks, prefix_length):
    content = b"".join(chunks)
    starts = np.arange(max(len(content) - prefix_length + 1, 0))
    suffix_array, is_group_start = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, prefix_length
    )
    prefixes = [content[start : start + prefix_length] for start in suffix_array]
    assert sorted(suffix_array) == starts.tolist() and prefixes == sorted(prefixes)
    assert is_group_start.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@pytest.mark.parametrize(("length", "bucket_pieces"), [(200, 1024), (200, 2), (41, 3)])
def test_removed_bytes_match_brute_force(spark, length, bucket_pieces):
    passage = generate_text(0, 60)
    line = generate_text(1, 18)
    long_text = generate_text(2, 30_000)
    min_length_text = "".join(map(str, range(1000, 1100)))[:length]
    texts = [
        *(
            f"{generate_text(seed, seed % 40)} {passage} {generate_text(-seed - 1000, seed % 31)}"
            for seed in range(100, 160)
        ),
        *(
            f"{generate_text(seed, 30)} {line} {generate_text(seed + 500, 30)}"
            for seed in range(200, 260)
        ),
        *[generate_text(3, 80)] * 40,
        *(
            long_text,
            replace_random_words(long_text[:20_000], 0, 60),
            f"{generate_text(4, 50)} - {generate_text(4, 50)}",
        ),
        *(
            f"<{min_length_text}>",
            f"[{min_length_text}]",
            f"({min_length_text[::-1][1:]})",
            min_length_text[::-1][1:],
            "z" * length,
            "y" * (length + 1),
        ),
        *(
            "ab" * 5000,
            generate_text(5, 12),
            generate_text(6, 12),
            generate_text(5, 12) + generate_text(6, 12),
            None,
            "",
        ),
    ]
    result = remove_duplicate_substrings(
        make_documents_df(texts), length, bucket_pieces=bucket_pieces
    ).collect()
    for row, (spans, kept_bytes) in zip(
        sorted(result), remove_repeated_spans(texts, length), strict=True
    ):
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == (
            spans,
            kept_bytes,
        ), row.doc_id
        assert (row.n_bytes, row.n_bytes - row.n_removed) == (
            len((row.text or "").encode()),
            len(kept_bytes),
        )


def test_handles_edge_case_ids_conflicting_columns_and_split_utf8_characters(spark):
    passage = generate_text(0, 60)
    duplicate_text = generate_text(1, 60)
    unique_text = generate_text(2, 60)
    documents_df = make_documents_df(
        [
            f"aé{passage}éb",
            f"cũ{passage}èd",
            duplicate_text,
            duplicate_text,
            unique_text,
            None,
        ],
        [None, None, 1, 1, 1, 2],
    )
    result_df = remove_duplicate_substrings(
        documents_df.selectExpr(
            "*", "'own' AS doc", "'own' AS repeats", "'replaced' AS n_bytes"
        )
    )
    expected = [(None, "ab"), (None, "cd"), (1, ""), (1, ""), (1, unique_text), (2, "")]
    assert_rows(
        result_df.select("doc_id", "kept_text", "doc", "repeats"),
        [(*row, "own", "own") for row in expected],
    )


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df([])).collect() == []


def test_sample_documents_match_brute_force(spark):
    rows = read_sample_rows("documents")
    expected = [
        (
            row["doc_id"],
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (spans, kept_bytes) in zip(
            rows, remove_repeated_spans([row["text"] for row in rows], 200)
        )
        for n_bytes in [len(row["text"].encode())]
    ]
    assert_rows(repeated_passages(spark, sample_folder("sf0.001")), expected)
