"""Builders for escaped SQL literals and boolean predicates."""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote text as a SQL string literal. `$` is escaped because Spark substitutes `${...}` even inside quotes."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def text_array(texts: Iterable[str]) -> str:
    """Build an array of string literals that keeps its type when empty."""
    return f"CAST(array({', '.join(map(literal, texts))}) AS ARRAY<STRING>)"


def is_one_of(value: str, texts: Iterable[str]) -> str:
    """Build an IN predicate over the given strings; false if there are none."""
    in_list = ", ".join(map(literal, texts))
    return f"({value} IN ({in_list}))" if in_list else "false"


def any_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with OR; false if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "false")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine the conditions with AND; true if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "true")
        + ")"
    )


def full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches the regex. Unlike `$`, the end anchor rejects a trailing newline."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored)})"


def double(value: float) -> str:
    """Build a double literal without loss of precision."""
    return f"{float(value)!r}D"


def double_array(values: Iterable[float]) -> str:
    """Build an array of double literals that keeps its type when empty."""
    return f"CAST(array({', '.join(map(double, values))}) AS ARRAY<DOUBLE>)"
