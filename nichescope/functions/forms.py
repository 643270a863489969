"""Validation and parsing of numbers, dates and durations in raw text.

Null or empty text is *missing*. Other text is *well formed* if it matches its format, ignoring surrounding spaces, and
otherwise *malformed*. Spark's casts are too lenient for validation: they accept `2024-07` as a date and `1e3` as a
decimal. Nothing here depends on the session's ANSI mode or time zone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from nichescope.functions.sql import literal, full_match

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Seconds in each unit of an ISO 8601 duration. Years and months have no fixed length and are treated as malformed.
_UNIT_SECONDS = {"W": 604800, "D": 86400, "H": 3600, "M": 60, "S": 1}


@dataclass(frozen=True)
class TextFormat:
    """A text format, defined by a validation regex and a conversion to a typed value.

    `convert` casts text that is already known not to be malformed, without matching the pattern again.
    `on_calendar` marks formats whose pattern also matches invalid dates, which only the conversion detects.
    """

    name: str
    pattern: str
    convert: Callable[[str], str]
    on_calendar: bool = False

    def well_formed(self, text: str) -> str:
        """Check whether the text is valid in this format; null for null input."""
        matches_pattern = full_match(text, f" *(?:{self.pattern}) *")
        return (
            f"({matches_pattern} AND {self.convert(text)} IS NOT NULL)"
            if self.on_calendar
            else matches_pattern
        )

    def malformed(self, text: str) -> str:
        """Check whether the text is neither missing nor well formed; never null."""
        return f"(NOT ({missing(text)} OR {self.well_formed(text)}))"

    def empty_or_malformed(self, text: str) -> str:
        """Check whether the text is neither null nor well formed; never null."""
        return f"({text} IS NOT NULL AND NOT {self.well_formed(text)})"

    def parse(self, text: str) -> str:
        """Parse the text into a typed value, returning null if it is missing or malformed."""
        return f"CASE WHEN {self.well_formed(text)} THEN {self.convert(text)} END"


def missing(text: str) -> str:
    """Check whether the text is null or empty."""
    return f"({text} IS NULL OR {text} = '')"


def blank_safe_cast(text: str, text_format: TextFormat) -> str:
    """Cast the text, returning null if it is missing and failing the query if it is malformed."""
    return _convert_or_raise(text_format.malformed(text), text, text_format)


def strict_cast(text: str, text_format: TextFormat) -> str:
    """Cast the text, preserving nulls and failing the query if it is empty or malformed."""
    return _convert_or_raise(text_format.empty_or_malformed(text), text, text_format)


def _convert_or_raise(is_invalid: str, text: str, text_format: TextFormat) -> str:
    message = f"concat({literal(f'malformed {text_format.name}: ')}, {text})"
    return f"CASE WHEN {is_invalid} THEN raise_error({message}) ELSE {text_format.convert(text)} END"


def _cast_to(data_type: str) -> Callable[[str], str]:
    return (
        lambda text: f"CASE WHEN {text} <> '' THEN try_cast({text} AS {data_type}) END"
    )


def _parse_export_date(text: str) -> str:
    return f"try_to_date(trim({text}), 'MMM d, yyyy')"


def _parse_duration_seconds(text: str) -> str:
    component_seconds = [
        f"if(contains({text}, '{unit}'), "
        f"try_cast(regexp_extract({text}, '([0-9]{{1,9}})(?:[.][0-9]+)?{unit}') AS BIGINT) * {seconds}, 0)"
        for unit, seconds in _UNIT_SECONDS.items()
    ]
    half_up = f"if(contains({text}, '.') AND {text} RLIKE '[.][5-9]', 1, 0)"
    return (
        f"CASE WHEN {text} <> '' THEN {' + '.join(component_seconds)} + {half_up} END"
    )


INTEGER = TextFormat("integer", "[+-]?[0-9]{1,18}", _cast_to("BIGINT"))
DECIMAL = TextFormat(
    "decimal", "[+-]?[0-9]{1,12}(?:[.][0-9]{1,10})?", _cast_to("DECIMAL(28, 10)")
)
DATE = TextFormat("date", f"(?!0000){DATE_PATTERN}", _cast_to("DATE"), on_calendar=True)
TIMESTAMP = TextFormat(
    "timestamp",
    f"{DATE.pattern}[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    _cast_to("TIMESTAMP_NTZ"),
    on_calendar=True,
)
EXPORT_DATE = TextFormat(
    "export date",
    "[A-Za-z]{3} [0-9]{1,2}, (?!0000)[0-9]{4}",
    _parse_export_date,
    on_calendar=True,
)
DURATION = TextFormat(
    "duration",
    "P(?=[0-9T])(?:[0-9]{1,9}W)?(?:[0-9]{1,9}D)?"
    "(?:T(?=[0-9])(?:[0-9]{1,9}H)?(?:[0-9]{1,9}M)?(?:[0-9]{1,9}(?:[.][0-9]+)?S)?)?",
    _parse_duration_seconds,
)
