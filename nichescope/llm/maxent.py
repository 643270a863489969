"""Numerical routines for a hashed maximum-entropy language model with a class-factored softmax.

A token's probability is factored into its class, its *unit* within the class, and the binary *splits* on the path from
that unit to the token's leaf. Each frequent token has its own unit, and the rest are pooled by prefix. Units are sorted
by spelling and partitioned into classes, so a class tends to cover one language and word family. The first two factors
are softmaxes over `FAN_OUT` outputs, and each split is a two-way softmax. All logits are sums of weights indexed by
hashes of the preceding tokens, so every token has its own features, both as context and as output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from nichescope.llm import arrays
from nichescope.llm.words import split_words

FAN_OUT = 32
N_UNITS = FAN_OUT * FAN_OUT
SMOOTHING = 0.1
# Context lags for each feature: the bigram, the trigram and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# A weight's step size is the gain divided by its update count (observed plus prior), which approximates a Newton step.
GAIN, PRIOR_UPDATES = 2.0, 12.0
# Most token features occur once and share weights through hash collisions, so a full step would add noise to others.
TOKEN_GAIN = 1.0

_END, _START = np.uint64(0), np.uint64(2**64 - 1)
_ODDS_RANGE = np.exp(np.float32([-60, 20]))
_LOGIT_RANGE = (np.float32(-60), np.float32(60))
_TOTAL = np.ones(FAN_OUT, np.float32)
_RUNNING_SUMS = np.triu(np.ones((FAN_OUT, FAN_OUT), np.float32))
_MAX_PRODUCT = 1e280
_UNIT_SPACING = np.uint64([FAN_OUT + 1]) * arrays.GOLDEN_GAMMA
_BRANCH_SIGNS = np.float32([[-1], [1]])
# Hash table entry for an in-vocabulary token, located by its offset within a `VocabularyLayout` run.
_TOKEN = [("hash", "u8"), ("run", "i4"), ("place", "i4")]
_NO_TOKEN = (2**64 - 1, -1, 0)
# Values shared by all tokens on one side of a split.
_BRANCH_DTYPE = [("salt", "u8"), ("prior", "f4"), ("side", "f4")]
_BATCH_TOKENS = 2048
# Chunk sizes for softmaxes, splits and hashes, chosen so that their arrays fit in the CPU cache.
_CACHED_SOFTMAXES = 1024
_CACHED_FORKS = 4096
_CACHED_HASHES = 8192


class Tokens:
    """A batch of tokenized texts, each followed by an end token. A stem is a word's first three bytes as an integer."""

    def __init__(
        self, hashes: np.ndarray, stems: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.hashes = hashes
        self.stems = stems
        self.offsets = offsets
        self._contexts = None

    @property
    def contexts(self) -> np.ndarray:
        """Context hashes with one row per token and one column per feature, cached for reuse by all factors."""
        if self._contexts is None:
            self._contexts = _token_contexts(self.hashes, self.offsets)
        return self._contexts


def read_tokens(texts: pa.Array) -> Tokens:
    """Split texts into tokens."""
    words = split_words(texts)
    stems = (words.openings.byteswap() >> 40).astype(np.int32)
    ends = words.offsets[1:]
    hashes = np.insert(words.hashes, ends, _END).view(np.int64)
    return Tokens(
        hashes, np.insert(stems, ends, 0), words.offsets + np.arange(len(words.offsets))
    )


class UnitAssigner:
    """Assigns every possible token to a unit."""

    def __init__(
        self, hashes: np.ndarray, stems: np.ndarray, counts: np.ndarray
    ) -> None:
        """Build the units from the most frequent part of the vocabulary. Common stems get dedicated pools."""
        ranked = np.lexsort((hashes, -counts))
        frequent = ranked[: N_UNITS // 2]
        rare = ranked[N_UNITS // 2 :]
        rare_stems, word_to_stem = np.unique(stems[rare], return_inverse=True)
        mass = np.sqrt(np.bincount(word_to_stem, counts[rare], len(rare_stems)))
        stem_to_pool = (
            (np.cumsum(mass) - mass) * (N_UNITS - len(frequent)) / max(mass.sum(), 1)
        ).astype(int)
        self._pool_starts = np.append(
            0, rare_stems[arrays.run_start_mask(stem_to_pool)][1:]
        ).astype(np.int32)
        self._frequent = pd.Index(hashes[frequent])
        by_spelling = np.argsort(
            np.append(stems[frequent], self._pool_starts), kind="stable"
        )
        self._numbers = np.argsort(by_spelling)
        self.pools = self._numbers[len(frequent) :]

    def of(self, hashes: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Return the unit id of each token."""
        indices = self._frequent.get_indexer(hashes)
        rare = np.flatnonzero(indices < 0)
        indices[rare] = (
            len(self._frequent)
            + np.searchsorted(self._pool_starts, stems[rare], "right")
            - 1
        )
        return self._numbers[indices]


class VocabularyLayout:
    """Token ids for the full vocabulary, ordered by unit and descending count, with one id reserved after each unit.

    A pool's reserved id represents its out-of-vocabulary (`unknown`) tokens. Counts are run-length encoded, so
    individual tokens are not stored.
    """

    def __init__(
        self,
        pools: np.ndarray,
        units: np.ndarray,
        counts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Build the layout from runs of `sizes` tokens that share a unit and a count."""
        runs = np.hstack(
            [
                [units, counts, sizes],
                [np.arange(N_UNITS), np.zeros(N_UNITS, int), np.ones(N_UNITS, int)],
            ]
        )
        self.run_units, self.run_counts, sizes = runs.take(
            np.lexsort((-runs[1], runs[0])), axis=1
        )
        self.run_offsets = arrays.lengths_to_offsets(sizes)
        self._edges = self.run_offsets.astype(float)
        self._masses_below = np.append(
            0, np.cumsum(sizes * (self.run_counts + SMOOTHING))
        )
        self.unknown = self.run_offsets[:-1][self.run_counts == 0]
        self._firsts = np.append(0.0, self.unknown[:-1] + 1)
        self._ends = self.unknown + np.isin(np.arange(N_UNITS), pools).astype(float)
        self.masses = self._mass_below(self._ends) - self._mass_below(self._firsts)

    def runs(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's run index, which determines its unit and training count."""
        order = np.argsort(token_ids)
        runs = np.empty(len(token_ids), np.int64)
        runs[order] = np.searchsorted(self.run_offsets, token_ids[order], "right") - 1
        return runs

    def pooled(self, units: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the tokens in multi-token units, sorted by token id."""
        indices = np.flatnonzero((self._ends - self._firsts > 1)[units])
        return indices[np.argsort(token_ids[indices])]

    def forks(self, units: np.ndarray, token_ids: np.ndarray) -> Iterator[tuple]:
        """Yield the split points, prior log-odds, token indices and branches of `pooled` tokens at each tree depth.

        All left branches are numbered first, then all right branches. Each split is computed once, regardless of how
        many tokens reach it. A range is split at the geometric mean of its ranks, which gives more frequent tokens
        shorter paths.
        """
        root_units, node_ids = _encode_runs(units)
        low = self._firsts[root_units]
        high = self._ends[root_units]
        cum_low = self._mass_below(low)
        cum_high = self._mass_below(high)
        origin, token_ids, indices = (
            low - 1,
            token_ids.astype(float),
            np.arange(len(token_ids)),
        )
        while n_nodes := len(origin):
            mid = np.maximum(
                origin + np.floor(np.sqrt((low - origin) * (high - origin))), low + 1
            )
            bounds = np.concatenate([low, mid, high])
            cum_masses = np.concatenate([cum_low, self._mass_below(mid), cum_high])
            masses = cum_masses[n_nodes:] - cum_masses[:-n_nodes]
            branches = (token_ids >= _at(mid, node_ids)) * n_nodes
            branches += node_ids
            yield mid.astype(np.int64), np.log(
                masses[n_nodes:] / masses[:n_nodes], dtype=np.float32
            ), indices, branches
            active = np.flatnonzero(
                _at(bounds[n_nodes:] - bounds[:-n_nodes] > 1, branches)
            )
            if len(active) < len(indices):
                indices = _at(indices, active)
                token_ids = _at(token_ids, active)
                branches = _at(branches, active)
            children, node_ids = _encode_runs(branches)
            low = _at(bounds, children)
            high = _at(bounds[n_nodes:], children)
            cum_low = _at(cum_masses, children)
            cum_high = _at(cum_masses[n_nodes:], children)
            origin = _at(np.concatenate([origin, origin]), children)

    def _mass_below(self, token_ids: np.ndarray) -> np.ndarray:
        return np.interp(token_ids, self._edges, self._masses_below)


class CommonTokenTable:
    """A hash table of frequent tokens with vectorized lookups, most of which need a single probe.

    Uses ordered linear probing: the high bits of a hash select its initial slot, and smaller hashes take precedence.
    """

    def __init__(
        self, hashes: np.ndarray, token_ids: np.ndarray, layout: VocabularyLayout
    ) -> None:
        tokens = np.empty(len(hashes), _TOKEN)
        runs = layout.runs(token_ids)
        tokens["hash"], tokens["run"], tokens["place"] = (
            hashes,
            runs,
            token_ids - layout.run_offsets[runs],
        )
        self._tokens = _at(tokens, np.argsort(tokens["hash"]))
        self._run_offsets = layout.run_offsets
        self._bits = (2 * len(hashes) - 1).bit_length()

    def __len__(self) -> int:
        return len(self._tokens)

    def missing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that are not in the table."""
        return self._search(hashes)[1]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids, runs and `missing` indices. Ids and runs are undefined at the missing indices."""
        entries, missing = self._search(hashes)
        runs = entries["run"].astype(np.int64)
        return _at(self._run_offsets, runs) + entries["place"], runs, missing

    @cached_property
    def _slots(self) -> np.ndarray:
        """The slot array, built lazily to avoid serializing empty slots. Empty slots, including the last, end a probe."""
        ranks = np.arange(len(self))
        occupied = (
            np.maximum.accumulate(self._homes(self._tokens["hash"]) - ranks) + ranks
        )
        slots = np.array([_NO_TOKEN], _TOKEN).repeat(
            occupied.max(initial=1 << self._bits) + 2
        )
        slots.put(occupied, self._tokens)
        return slots

    def _homes(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        slots = self._homes(hashes)
        entries = _at(self._slots, slots)
        active = collisions = np.flatnonzero(entries["hash"] < hashes)
        while len(active):
            slots[active] = next_slots = _at(slots, active) + 1
            active = active.compress(
                _at(self._slots, next_slots)["hash"] < _at(hashes, active)
            )
        entries.put(collisions, _at(self._slots, _at(slots, collisions)))
        return entries, np.flatnonzero(
            (entries["hash"] != hashes) | (entries["run"] < 0)
        )


class UnitSoftmax:
    """Predicts units. Each softmax uses the unit `masses` as its prior, so zero weights give the unigram model.

    Features cover the preceding tokens and their units (classes for a pair), which generalize to unseen words.
    """

    def __init__(self, masses: np.ndarray, weights: np.ndarray) -> None:
        unit_masses = masses.reshape(FAN_OUT, FAN_OUT) + 1e-9
        prior_masses = np.vstack([unit_masses.sum(axis=1), unit_masses])
        self._priors = np.log(
            prior_masses / prior_masses.sum(axis=1, keepdims=True)
        ).astype(np.float32)
        self._weights = weights
        self._terms = arrays.aligned_zeros((_CACHED_SOFTMAXES, FAN_OUT), np.float32)
        self._shift = np.uint64(64 - (len(weights).bit_length() - 1))

    def log10_chances(self, tokens: Tokens, units: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's unit, given the preceding context.

        Tokens with the same class and preceding unit share many weight rows, so they are processed together.
        """
        units_u16 = units.astype(np.uint16)
        order = np.argsort(
            units_u16 // FAN_OUT * N_UNITS + np.roll(units_u16, 1), kind="stable"
        )
        probs = np.empty(len(units))
        for indices, _, odds, targets in self._softmaxes(tokens, units, order):
            target_odds = _gather_outputs(odds, targets)
            totals = _weighted_sum(odds, _TOTAL)
            if _clip_if_needed(odds, target_odds, totals):
                target_odds = _gather_outputs(odds, targets)
                totals = _weighted_sum(odds, _TOTAL)
            class_probs, unit_probs = (
                (target_odds / totals).astype(float).reshape(2, -1)
            )
            probs[indices] = class_probs * unit_probs
        return np.log10(probs, out=probs)

    def learn(
        self,
        tokens: Tokens,
        units: np.ndarray,
        update_counts: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Run stochastic gradient steps on a batch of texts, counting them per weight in `update_counts`.

        The gradient's expectation over outputs is estimated with one output sampled from the model, so each step
        increases one weight per feature and decreases one.
        """
        # An unpickled array has its own copy of its dtype, which makes `add.at` ten times slower.
        weights, update_counts = (
            values.reshape(-1).view(np.float32)
            for values in (self._weights, update_counts)
        )
        for _, rows, odds, targets in self._softmaxes(
            tokens, units, rng.permutation(len(units))
        ):
            _update_weights(
                weights,
                update_counts,
                np.multiply(rows, FAN_OUT, out=rows),
                np.array([targets, _sample_outputs(odds, rng)]),
            )

    def _softmaxes(
        self, tokens: Tokens, units: np.ndarray, order: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each batch's token indices, weight rows, unnormalized odds and targets.

        Class softmaxes come first, then within-class softmaxes. The next batch overwrites the row and odds buffers.
        """
        unit_contexts = _at(_unit_contexts(units, tokens.offsets), order).T.copy()
        units, capacity = _at(units.astype(np.uint16), order), 2 * min(
            len(units), _BATCH_TOKENS
        )
        keys = np.empty(2 * len(FEATURES) * capacity, np.uint64)
        odds = arrays.aligned_zeros((capacity, FAN_OUT), np.float32)
        for batch in _batch_slices(len(units), _BATCH_TOKENS):
            indices = order[batch]
            classes = units[batch] // FAN_OUT
            softmax_ids = np.zeros((2, len(indices)), np.int64)
            softmax_ids[1] = classes + 1
            rows = keys[: 2 * len(FEATURES) * softmax_ids.size].reshape(
                2, len(FEATURES), *softmax_ids.shape
            )
            rows[0, :, 0] = _at(tokens.contexts, indices).T
            for class_keys, contexts in zip(rows[1, :, 0], unit_contexts[:, batch]):
                np.multiply(contexts, _UNIT_SPACING, out=class_keys)
            salts = softmax_ids[1].view(np.uint64) * arrays.GOLDEN_GAMMA
            for class_keys, unit_keys in rows.reshape(-1, *softmax_ids.shape):
                np.add(class_keys, salts, out=unit_keys)
            rows >>= self._shift
            rows = rows.view(np.int64).reshape(-1, softmax_ids.size)
            targets = np.concatenate(
                [classes, units[batch] - classes * FAN_OUT], dtype=np.int64
            )
            yield indices, rows, self._odds(
                rows, softmax_ids.reshape(-1), odds[: softmax_ids.size]
            ), targets

    def _odds(
        self, rows: np.ndarray, softmax_ids: np.ndarray, out: np.ndarray
    ) -> np.ndarray:
        """Sum the feature weights and log priors, and write the exponentiated logits to `out`."""
        with np.errstate(over="ignore"):
            for chunk in _batch_slices(len(out), _CACHED_SOFTMAXES):
                logits = _at(self._weights, rows[0, chunk], out[chunk])
                scratch = self._terms[: len(logits)]
                for feature_rows in rows[1:, chunk]:
                    logits += _at(self._weights, feature_rows, scratch)
                logits += _at(self._priors, softmax_ids[chunk], scratch)
                np.exp(logits, out=logits)
        return out


class TokenTrees:
    """Predicts tokens within their units. Zero weights give probabilities proportional to the smoothed counts.

    For training, `weights` needs a third axis that pairs each weight with its update count in the same cache line.
    """

    def __init__(self, layout: VocabularyLayout, weights: np.ndarray) -> None:
        self._leaves = layout
        self._weights = weights.reshape(-1).view(np.float32)
        self._paired = weights.ndim == 3
        self._shift = np.uint64(64 - (weights.size.bit_length() - 1))

    def log10_chances(
        self, tokens: Tokens, units: np.ndarray, token_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log10 probability of each token, given its unit and the preceding tokens.

        Inverse probabilities are multiplied along each path, so one logarithm suffices unless they would overflow.
        """
        pooled = self._leaves.pooled(units, token_ids)
        log_probs = np.zeros(len(units))
        inverse_probs = np.ones(len(pooled))
        for indices, _, _, odds_against in self._choices(
            tokens, units, token_ids, pooled, _sequential_batches
        ):
            inverse_probs[indices] = products = _at(inverse_probs, indices) * (
                odds_against.astype(float) + 1
            )
            if products.max() > _MAX_PRODUCT:
                log_probs[pooled[indices]] -= np.log10(products)
                inverse_probs[indices] = 1
        log_probs[pooled] -= np.log10(inverse_probs)
        return log_probs

    def learn(self, tokens: Tokens, units: np.ndarray, token_ids: np.ndarray) -> None:
        """Run gradient steps on a batch of texts. Each adds the wrong branch's probability to the update count."""
        if not self._paired:
            raise ValueError(
                "only weights that are paired with their updates can learn"
            )
        weights = self._weights
        update_counts = self._weights[1:]
        pooled = self._leaves.pooled(units, token_ids)
        for _, slots, signs, odds_against in self._choices(
            tokens, units, token_ids, pooled, _round_robin_batches
        ):
            errors = odds_against / (1 + odds_against)
            grads = np.float32(TOKEN_GAIN) * signs * errors
            for indices in slots:
                np.add.at(update_counts, indices, errors)
                np.add.at(
                    weights,
                    indices,
                    grads / (_at(update_counts, indices) + np.float32(PRIOR_UPDATES)),
                )

    def _choices(
        self,
        tokens: Tokens,
        units: np.ndarray,
        token_ids: np.ndarray,
        pooled: np.ndarray,
        batch_fn: Callable,
    ) -> Iterator[tuple]:
        """For each batch of splits, yield indices into `pooled`, weight slots, target signs and odds against them."""
        keys = _at(tokens.contexts, pooled)
        for splits, priors, active, branch_ids in self._leaves.forks(
            _at(units, pooled), _at(token_ids, pooled)
        ):
            branches = np.empty((2, len(splits)), _BRANCH_DTYPE)
            branches["salt"] = (splits + FAN_OUT).view(np.uint64) * arrays.GOLDEN_GAMMA
            branches["prior"], branches["side"] = priors, _BRANCH_SIGNS
            branches = branches.reshape(-1)
            for indices, batch_branch_ids in batch_fn(active, branch_ids):
                targets = _at(branches, batch_branch_ids)
                slots = np.empty((len(FEATURES), len(indices)), np.uint64)
                for feature_slots, hashes in zip(slots, _at(keys, indices).T):
                    np.add(hashes, targets["salt"], out=feature_slots)
                slots >>= self._shift
                slots = slots.view(np.int64)
                if self._paired:
                    slots &= -2
                logits = np.add.reduce(_at(self._weights, slots))
                signs = targets["side"].copy()
                logits += targets["prior"]
                logits *= -signs
                yield indices, slots, signs, np.exp(
                    logits.clip(*_LOGIT_RANGE, out=logits), out=logits
                )


def _at(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return `values[places]`. Setting `mode` lets `take` skip bounds checks and write directly to `out`."""
    return values.take(places, 0, out, "wrap")


def _encode_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of consecutive equal elements, and each element's run index."""
    is_run_start = arrays.run_start_mask(values)
    run_ids = is_run_start.astype(np.int64)
    run_ids[:1] = 0
    return _at(values, np.flatnonzero(is_run_start)), run_ids.cumsum()


def _weighted_sum(odds: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore", invalid="ignore"):
        return odds @ coefficients


def _gather_outputs(odds: np.ndarray, outputs: np.ndarray) -> np.ndarray:
    return _at(odds.reshape(-1), np.arange(0, odds.size, FAN_OUT) + outputs)


def _clip_if_needed(
    odds: np.ndarray, required_odds: np.ndarray, totals: np.ndarray
) -> bool:
    """Clip to `_ODDS_RANGE` (slow) only if a total is too large or `required_odds` too small. Return True if so."""
    min_odds, max_odds = _ODDS_RANGE
    if totals.max() < max_odds and required_odds.min() > np.sqrt(min_odds):
        return False
    odds.clip(min_odds, max_odds, out=odds)
    return True


def _sample_outputs(odds: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Draw one output per softmax by inverse transform sampling, using binary search over the running sums."""
    running_sums = _weighted_sum(odds, _RUNNING_SUMS)
    totals = running_sums[:, -1].copy()
    if _clip_if_needed(odds, totals, totals):
        running_sums = _weighted_sum(odds, _RUNNING_SUMS)
        totals = running_sums[:, -1]
    thresholds = totals * rng.random(len(odds), np.float32)
    indices = np.arange(0, odds.size, FAN_OUT)
    step = FAN_OUT // 2
    while step:
        indices += (
            _at(running_sums.reshape(-1)[step - 1 :], indices) < thresholds
        ) * step
        step //= 2
    return indices & (FAN_OUT - 1)


def _update_weights(
    weights: np.ndarray,
    update_counts: np.ndarray,
    row_starts: np.ndarray,
    outputs: np.ndarray,
) -> None:
    """In each row, increase the weight of `outputs[0]` and decrease the weight of `outputs[1]`."""
    indices = (row_starts + outputs[:, None]).reshape(-1)
    np.add.at(update_counts, indices, np.float32(1))
    steps = _at(update_counts, indices)
    steps += np.float32(PRIOR_UPDATES)
    for gain, group_steps in zip(
        [TOKEN_GAIN, GAIN, -TOKEN_GAIN, -GAIN], steps.reshape(4, -1)
    ):
        np.divide(gain, group_steps, out=group_steps)
    np.add.at(weights, indices, steps)


def _batch_slices(count: int, batch_size: int) -> Iterator[slice]:
    """Yield contiguous slices of `batch_size` that cover `count` elements."""
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))


def _sequential_batches(
    places: np.ndarray, branches: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield contiguous batches of token indices and their branches."""
    return (
        (places[chunk], branches[chunk])
        for chunk in _batch_slices(len(places), _CACHED_FORKS)
    )


def _round_robin_batches(
    places: np.ndarray, branches: np.ndarray
) -> Iterator[np.ndarray]:
    """Assign tokens to batches round-robin, so that each split's updates are spread across all batches."""
    count = len(places)
    n_batches = -(-count // _BATCH_TOKENS)
    padded = np.empty((2, count + -count % n_batches), np.int64)
    padded[0, :count], padded[1, :count] = places, branches
    batches = padded.reshape(2, -1, n_batches).transpose(2, 0, 1).copy()
    return (
        batch[:, : len(range(batch_id, count, n_batches))]
        for batch_id, batch in enumerate(batches)
    )


def _lagged_values(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> dict[int, np.ndarray]:
    """Map each feature lag to `values` shifted by that lag within each text, padded with `fill_value`."""
    lagged = {}
    for lag in range(1, max(map(max, FEATURES)) + 1):
        lagged[lag] = values = np.roll(values, 1)
        values[offsets[:-1]] = fill_value
    return lagged


def _token_contexts(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one context hash per token and feature, padding each text with a dedicated start token."""
    lagged = _lagged_values(hashes.view(np.uint64), offsets, _START)
    contexts = np.empty((len(hashes), len(FEATURES)), np.uint64)
    for chunk in _batch_slices(len(hashes), _CACHED_HASHES):
        for feature_id, lags in enumerate(FEATURES):
            context = np.uint64([feature_id + 1])
            for lag in lags:
                context = arrays.mix64(
                    context * arrays.GOLDEN_GAMMA + lagged[lag][chunk]
                )
            contexts[chunk, feature_id] = context
    return contexts


def _unit_contexts(units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute context features over units (classes for a pair). There are few enough to enumerate without hashing."""
    lagged = _lagged_values(units.astype(np.uint16), offsets, N_UNITS)
    contexts = np.empty((len(units), len(FEATURES)), np.uint16)
    for feature_id, lags in enumerate(FEATURES):
        context = 0
        for lag in lags:
            context = (
                lagged[lag]
                if len(lags) == 1
                else context * (FAN_OUT + 1) + lagged[lag] // FAN_OUT
            )
        contexts[:, feature_id] = context * len(FEATURES) + feature_id
    return contexts
