"""Toxicity scoring with fuzzy lexicon matching and context features.

Each match has a probability of being abusive. Its log-odds start from the term's weight, which is lower for
misspellings. They decrease if the word is quoted or reported, increase if someone is addressed, and decrease for an
ambiguous term with no other match nearby. A text is toxic if any match is abusive (noisy-OR), so longer texts do not
dilute the score. `toxicity_training` learns all of these parameters from labels.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from nichescope.llm import arrays
from nichescope.llm.execution import (
    Kernel,
    make_batch_udf,
    limit_arrow_batch_size,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from nichescope.llm.levenshtein import LexiconAutomaton, Term

THRESHOLD = 0.3
# Number of words on each side of a match to search for context cues and for other matches, respectively.
WINDOW_WORDS, COMPANY_WORDS = 8, 200
# Default log-odds adjustment for each context feature. Training can override these.
CONTEXT_WEIGHTS = {"quoted": -4.5, "reported": -2.0, "addressed": 1.0}

# Cue words for reported speech and direct address, in English, German, French and Spanish.
_REPORTING_WORDS = set(
    """called calling insult quote quoted said says slur term word wrote
    beleidigung nannte sagte schrieb wort zitat
    cité insulte terme traité
    dijo escribió insulto llamó palabra""".split()
)
_SECOND_PERSON_WORDS = set(
    "you your yourself bist dein deine dich toi vous eres tú usted".split()
)
# Symbols that replace a letter inside an obfuscated word.
_MASK_CHARS = "!$*@"

_UNQUOTED = r"""(?:[^"'“”„‘’«»]|(?<=\w)['’](?=\w))*"""
_QUOTE_OPENS = re.compile(rf"""(?:(?<!\w)["'“„‘](?!\s)|«){_UNQUOTED}\Z""")
_QUOTE_CLOSES = re.compile(rf"""{_UNQUOTED}(?:(?<!\s)["'”“’](?!\w)|»)""")
_WORD = re.compile(r"\w+")
_LETTER, _MASK = 1, 2


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with per-term log-odds of abuse for `exact` and `misspelled` matches.

    `doubt` is the per-term penalty for isolated matches. `lookalikes` is an allowlist of harmless words within a
    term's edit distance. `background` is the baseline log-odds of a text with no matches.
    """

    terms: Sequence[Term]
    exact: Sequence[float]
    misspelled: Sequence[float]
    doubt: Sequence[float]
    lookalikes: frozenset[str] = frozenset()
    context: dict[str, float] = field(default_factory=CONTEXT_WEIGHTS.copy)
    background: float = -4.0

    @classmethod
    def from_words(
        cls, words: Sequence[str], lookalikes: Sequence[str] = ()
    ) -> ToxicityModel:
        """Build a model from a word list with default weights, for use when no labels are available."""
        terms = [
            Term(word.lower(), False, max_edit_distance(word, False))
            for word in words
            if word
        ]
        exact, misspelled, isolation_penalties = (
            [value] * len(terms) for value in (2.0, 0.5, 0.0)
        )
        return cls(
            terms,
            exact,
            misspelled,
            isolation_penalties,
            frozenset(map(str.lower, lookalikes)),
        )


def max_edit_distance(text: str, is_stem: bool) -> int:
    """Return the edit distance allowed for a term. Short terms allow fewer edits to avoid false positives."""
    return (len(text) >= 4 + is_stem) + (len(text) >= 9)


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted`, 1 if `score >= threshold` and 0 otherwise.

    Existing columns with these names are replaced. The score depends only on the text, and null or empty texts get
    the model's baseline score. Requires no shuffle.
    """
    score = make_batch_udf(lambda: _make_scorer(model), "double")(
        sanitize_text(text_column)
    )
    scored = limit_arrow_batch_size(documents).withColumn("score", score)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter out rows that `score_toxicity` predicts to be toxic, leaving all columns unchanged."""
    packed = pack_columns(documents, text=col(text_column))
    return unpack_columns(
        score_toxicity(packed, model, "text", threshold).filter("predicted = 0")
    )


class TokenizedBatch(NamedTuple):
    """Lowercased texts joined by newlines, with their word spans and the index of each text's first word."""

    text: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class WordTokenizer:
    """Splits texts into words: runs of letters, digits and combining marks, allowing single mask characters inside."""

    def __init__(self) -> None:
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        for run in regex.finditer(r"[\p{L}\p{N}\p{M}]+", all_chars):
            self._kinds[run.start() : run.end()] = _LETTER
        self._kinds[list(map(ord, _MASK_CHARS))] = _MASK

    def read(self, texts: pa.Array) -> TokenizedBatch:
        """Lowercase and tokenize a batch of texts."""
        lowercased = [text.lower() for text in texts.to_pylist()]
        joined = "\n".join(lowercased)
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._kinds.take(code_points)
        is_word_char = char_classes == _LETTER
        is_word_char[1:-1] |= (
            (char_classes[1:-1] == _MASK) & is_word_char[:-2] & is_word_char[2:]
        )
        starts, ends = arrays.true_runs(is_word_char)
        offsets = np.searchsorted(
            starts, arrays.lengths_to_offsets([len(text) + 1 for text in lowercased])
        )
        return TokenizedBatch(joined, code_points, starts, ends, offsets)


class LexiconMatch(NamedTuple):
    """A lexicon match in the text at index `owner`. `context` has one flag per entry of `CONTEXT_WEIGHTS`."""

    owner: int
    word: str
    term: int
    edits: int
    alone: bool
    context: tuple[bool, ...]


class LexiconMatcher:
    """Finds lexicon matches in batches of texts."""

    def __init__(
        self, terms: Sequence[Term], lookalikes: frozenset[str] = frozenset()
    ) -> None:
        self._reader = WordTokenizer()
        self._automaton = LexiconAutomaton(terms)
        self._lookalikes = lookalikes

    def hits(self, texts: pa.Array) -> Iterator[LexiconMatch]:
        """Yield all matches in order of occurrence."""
        row_offset = 0
        for chunk in arrays.iter_chunks(texts):
            text, code_points, starts, ends, offsets = self._reader.read(chunk)
            word_indices, term_indices, edits = self._automaton.match(
                code_points, starts, ends
            )
            doc_indices = (
                np.searchsorted(offsets, word_indices, "right") - 1 + row_offset
            )
            window_starts = np.append(0, ends)[
                np.maximum(word_indices - WINDOW_WORDS, 0)
            ]
            window_ends = np.append(starts, len(text))[
                np.minimum(word_indices + WINDOW_WORDS + 1, len(starts))
            ]
            windows = np.column_stack(
                [window_starts, starts[word_indices], ends[word_indices], window_ends]
            ).tolist()
            words = np.array([text[start:end] for _, start, end, _ in windows], object)
            is_obfuscated = np.array(
                [
                    word not in self._lookalikes and _is_obfuscated(word)
                    for word in words
                ],
                bool,
            )
            is_isolated = _flag_isolated_matches(
                word_indices,
                doc_indices,
                words,
                np.flatnonzero((edits == 0) | is_obfuscated),
            )
            candidates = zip(
                doc_indices.tolist(),
                words,
                term_indices.tolist(),
                edits.tolist(),
                is_isolated.tolist(),
            )
            for fields, (window_start, start, end, window_end) in zip(
                candidates, windows
            ):
                match = LexiconMatch(*fields, ())
                if not match.edits or match.word not in self._lookalikes:
                    yield match._replace(
                        context=_context_flags(
                            text[window_start:start], text[end:window_end]
                        )
                    )
            row_offset += len(chunk)


def _is_obfuscated(word: str) -> bool:
    """Check for digits or mask characters. These indicate obfuscation, not a typo, and score as an exact match."""
    return not word.isalpha() and any(
        char.isdigit() or char in _MASK_CHARS for char in word
    )


def _flag_isolated_matches(
    word_indices: np.ndarray,
    doc_indices: np.ndarray,
    words: np.ndarray,
    exact: np.ndarray,
) -> np.ndarray:
    """Flag matches as isolated, except consecutive exact matches of different words close together in the same text."""
    left, right = exact[:-1], exact[1:]
    is_nearby = (doc_indices[left] == doc_indices[right]) & (
        word_indices[right] - word_indices[left] <= COMPANY_WORDS
    )
    co_occurs = is_nearby & (words[left] != words[right])
    is_isolated = np.ones(len(word_indices), bool)
    is_isolated[left[co_occurs]] = is_isolated[right[co_occurs]] = False
    return is_isolated


def _context_flags(before: str, after: str) -> tuple[bool, ...]:
    before = before.rpartition("\n")[2]
    after = after.partition("\n")[0]
    words = _WORD.findall(f"{before} {after}")
    quoted = bool(_QUOTE_CLOSES.match(after) and _QUOTE_OPENS.search(before))
    return (
        quoted,
        not _REPORTING_WORDS.isdisjoint(words),
        not quoted and not _SECOND_PERSON_WORDS.isdisjoint(words),
    )


def _make_scorer(model: ToxicityModel) -> Kernel:
    matcher = LexiconMatcher(model.terms, model.lookalikes)
    weights = [model.context[name] for name in CONTEXT_WEIGHTS]

    def compute_log_odds(match: LexiconMatch) -> float:
        is_misspelled = match.edits and not _is_obfuscated(match.word)
        term_log_odds = model.misspelled if is_misspelled else model.exact
        context_adjustment = sum(
            weight for weight, present in zip(weights, match.context) if present
        )
        return (
            term_log_odds[match.term]
            - match.alone * model.doubt[match.term]
            + context_adjustment
        )

    def score_batch(texts: pa.Array) -> pa.Array:
        matches = np.fromiter(
            ((match.owner, compute_log_odds(match)) for match in matcher.hits(texts)),
            "i8, f8",
        )
        hazard = np.bincount(
            matches["f0"], np.logaddexp(0, matches["f1"]), len(texts)
        ) + np.logaddexp(0, model.background)
        return pa.array(-np.expm1(-hazard))

    return score_batch
