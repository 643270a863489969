"""Blockwise suffix sorting with a difference-cover sample (Kärkkäinen, 2007).

For any two positions, there is a common shift of less than `PERIOD` bytes that puts both in the sample. Once the
sample is ranked, two suffixes with the same first `PERIOD` bytes can be ordered by a single rank comparison,
regardless of the length of their common prefix. Suffixes are never copied out of the block.
"""

from __future__ import annotations

import numpy as np

from nichescope.llm.arrays import run_start_mask, sliding_uint64_view

PERIOD = 16
# Difference cover: every residue modulo PERIOD is the difference of two of these values.
COVER = (0, 1, 2, 5, 8)
MIN_DEPTH = 2 * PERIOD

_SAMPLED_AFTER = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_COMMON_STEP = (_SAMPLED_AFTER[:, None, :] & _SAMPLED_AFTER[None, :, :]).argmax(axis=2)


class _SuffixOrder:
    """Suffixes sorted by the keys compared so far. `opens` marks the start of each group of equal suffixes."""

    def __init__(self, suffixes: np.ndarray, view: np.ndarray) -> None:
        prefixes = view[suffixes].astype(np.uint64)
        prefix_order = np.argsort(prefixes)
        self.suffixes = suffixes[prefix_order]
        self.opens = np.append(run_start_mask(prefixes[prefix_order]), True)
        self.tied = np.flatnonzero(~(self.opens[:-1] & self.opens[1:]))
        for offset in range(8, PERIOD, 8):
            self.refine(view[self.suffixes[self.tied] + offset].astype(np.uint64))

    def refine(self, keys: np.ndarray, final: np.ndarray | None = None) -> None:
        """Break ties using `keys`, one per tied suffix. Suffixes marked `final` are excluded from later passes."""
        indices = self.tied
        key_order = np.lexsort((keys, np.cumsum(self.opens[indices])))
        self.suffixes[indices] = self.suffixes[indices[key_order]]
        self.opens[indices] |= run_start_mask(keys[key_order])
        resolved = self.opens[indices] & self.opens[indices + 1]
        self.tied = indices[
            ~(resolved if final is None else resolved | final[key_order])
        ]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied suffix: the middle suffix of its group."""
        group_starts = np.flatnonzero(self.opens[self.tied])
        group_sizes = np.diff(group_starts, append=len(self.tied))
        return np.repeat(
            self.suffixes[self.tied[group_starts + group_sizes // 2]], group_sizes
        )


def sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of `data` that start at the given positions by their first `depth` bytes.

    Each suffix must be at least `depth` bytes long. Returns the sorted positions and a mask marking the start of
    each group of equal prefixes.
    """
    view = sliding_uint64_view(data, ">", padding=depth)
    sample_depth = (depth - PERIOD + 1) // PERIOD * PERIOD
    ranks = _rank_sampled_suffixes(view, len(data), sample_depth)
    order = _SuffixOrder(suffixes, view)
    while len(order.tied):
        tied_suffixes = order.suffixes[order.tied]
        pivots = order.pivots()
        step = _COMMON_STEP[tied_suffixes % PERIOD, pivots % PERIOD]
        comparisons = np.sign(
            ranks[tied_suffixes + step] - ranks[pivots + step]
        ).astype(np.int8)
        for offset in (*range(sample_depth, depth - 8, 8), depth - 8):
            unresolved = np.flatnonzero(comparisons == 0)
            left = view[tied_suffixes[unresolved] + offset]
            right = view[pivots[unresolved] + offset]
            comparisons[unresolved] = (left > right).view(np.int8) - (
                left < right
            ).view(np.int8)
        order.refine(comparisons, final=comparisons == 0)
    return order.suffixes, order.opens[:-1]


def _rank_sampled_suffixes(view: np.ndarray, size: int, depth: int) -> np.ndarray:
    """Rank the sampled suffixes by their first `depth` bytes using prefix doubling."""
    sample = np.add.outer(np.arange(0, size, PERIOD), COVER).ravel()
    order = _SuffixOrder(sample[sample < size], view)
    ranks = np.zeros(len(view), np.int32)
    prefix_length = PERIOD
    while True:
        ranks[order.suffixes] = np.cumsum(order.opens[:-1])
        if prefix_length == depth or not len(order.tied):
            return ranks
        step = min(prefix_length, depth - prefix_length)
        order.refine(ranks[order.suffixes[order.tied] + step])
        prefix_length += step
