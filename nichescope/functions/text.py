"""SQL expression builders for keyword matching and tokenization."""

from __future__ import annotations

import re
from collections.abc import Sequence

from nichescope.functions.sql import any_of, literal, text_array

_WHITE_SPACE = r"\p{IsWhite_Space}"
_MAX_INLINED_WORDS = 64


def contains_any(text: str, words: Sequence[str]) -> str:
    """Build a predicate that checks whether the text contains any of the words as a case-sensitive literal substring.

    Short lists are inlined for code generation; long lists use an array scan to keep the query plan small.
    """
    if len(words) > _MAX_INLINED_WORDS:
        return contains_any_element(text, text_array(words))
    return any_of(f"contains({text}, {literal(word)})" for word in words)


def fits_any(text: str, patterns: Sequence[str]) -> str:
    """Build a predicate that checks whether the text matches any LIKE-style pattern, with `%` added at both ends.

    `%` matches any text and `_` matches one code point, including line breaks. A backslash escapes the next character.
    """
    wildcard_patterns = [
        pattern for pattern in patterns if re.search(r"[%_\\]", pattern)
    ]
    contains_expr = contains_any(text, sorted(set(patterns) - set(wildcard_patterns)))
    combined_regex = literal(
        rf"(?s)\A(?:{'|'.join(map(_wildcard_regex, wildcard_patterns))})"
    )
    return (
        any_of([contains_expr, f"{text} RLIKE {combined_regex}"])
        if wildcard_patterns
        else contains_expr
    )


def _wildcard_regex(pattern: str) -> str:
    """Convert a wildcard pattern to a regex, using atomic groups between `%`s to avoid catastrophic backtracking."""
    segments = [""]
    for token in re.findall(r"\\.|.", f"%{pattern}%", re.DOTALL):
        if token == "%":
            segments.append("")
        else:
            segments[-1] += "." if token == "_" else rf"\x{{{ord(token[-1]):x}}}"
    *inner_segments, suffix = segments[1:]
    return "".join(f"(?>.*?{segment})" for segment in inner_segments) + (
        rf".*{suffix}\z" if suffix else ""
    )


def contains_any_element(text: str, words: str) -> str:
    """Build the `contains_any` predicate for words stored in an array column."""
    return f"exists({words}, word -> contains({text}, word))"


def matched_words(text: str, words: Sequence[str]) -> str:
    """Build an array expression of the words that occur in the text."""
    return f"filter({text_array(words)}, word -> contains({text}, word))"


def keyword_list(text: str) -> str:
    """Parse a comma-separated list into keywords, preserving order and trimming Unicode whitespace.

    Empty keywords are dropped, because the one after a trailing comma would match every title.
    """
    trim_regex = literal(rf"\A{_WHITE_SPACE}+|{_WHITE_SPACE}+\z")
    words = f"transform(split(coalesce({text}, ''), ','), word -> regexp_replace(word, {trim_regex}, ''))"
    return f"array_remove({words}, '')"


def split_on_whitespace(text: str) -> str:
    """Split text on Unicode whitespace, preserving punctuation."""
    return _split_non_empty(text, f"{_WHITE_SPACE}+")


def tokenize_words(text: str) -> str:
    """Tokenize text in any script into runs of letters, combining marks, digits, `%` and `_`."""
    return _split_non_empty(text, r"[^\p{L}\p{M}\p{N}%_]+")


def _split_non_empty(text: str, separator: str) -> str:
    return f"array_remove(split({text}, {literal(separator)}), '')"


def task_key(segment: str, search_query: str, period_name: str) -> str:
    """Build the key that identifies a search task when it is fetched and recorded."""
    return f"concat_ws('|', {segment}, {search_query}, {period_name})"
