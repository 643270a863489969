"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from nichescope.llm.arrays import (
    GOLDEN_GAMMA,
    sliding_uint64_view,
    flat_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words(NamedTuple):
    """A tokenized batch: word hashes, each word's first eight bytes (`openings`), and per-text word offsets."""

    hashes: np.ndarray
    openings: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, lowercase A-Z, and hash each word."""
    data, offsets = flat_bytes(texts)
    is_word_byte = (data != 32) & (data - 9 > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts

    data = data | (data - 65 < 26).view(np.uint8) * 32
    view = sliding_uint64_view(data)
    prefixes = view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    hashes = mix64(prefixes ^ lengths.view(np.uint64) * GOLDEN_GAMMA)
    pending = np.flatnonzero(lengths > 8)
    for byte_offset in range(8, _LONG_WORD_BYTES, 8):
        if not len(pending):
            break
        remaining = lengths[pending] - byte_offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                view[starts[pending] + byte_offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return Words(hashes, prefixes, np.searchsorted(starts, offsets))


def word_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive word n-gram hashes, in order, and the per-text offsets into them.

    A text with fewer than `n` words yields a single n-gram of all its words. A text with no words yields none.
    """
    words = split_words(pc.utf8_lower(texts))
    word_counts = np.diff(words.offsets)
    padded_hashes = np.zeros(len(words.hashes) + (len(texts) + 1) * (n - 1), np.uint64)
    padded_hashes[
        np.arange(len(words.hashes)) + offsets_to_row_indices(words.offsets) * (n - 1)
    ] = words.hashes
    rolling_hashes = np.zeros(len(padded_hashes) - (n - 1), np.uint64)
    for position in range(n):
        rolling_hashes = (
            rolling_hashes * GOLDEN_GAMMA
            + padded_hashes[position : position + len(rolling_hashes)]
        )
    ngram_counts = np.maximum(word_counts - (n - 1), np.minimum(word_counts, 1))
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * (n - 1)
    return mix64(
        rolling_hashes[concat_ranges(text_starts, ngram_counts)]
    ), lengths_to_offsets(ngram_counts)
