"""Exact decimal metrics, rounded once to two decimal places (half away from zero)."""

from __future__ import annotations

METRIC_DECIMAL_TYPE = "DECIMAL(20, 2)"


def rounded_ratio(dividend: str, divisor: str) -> str:
    """Divide two integers or decimals and round the result; null if either is null or the divisor is 0.

    Spark's decimal division already rounds, and double rounding would turn 0.0049999996 into 0.01. Subtracting the
    remainder first truncates the quotient to three decimal places, so the division is exact and only the cast rounds.
    """
    remainder = f"({dividend}) % (({divisor}) * 0.001)"
    return f"CASE WHEN ({divisor}) <> 0 THEN try_cast((({dividend}) - {remainder}) / ({divisor}) AS {METRIC_DECIMAL_TYPE}) END"


def exact_sum(value: str) -> str:
    """Sum an integer column as a decimal to avoid overflow."""
    return f"sum(CAST({value} AS DECIMAL(20, 0)))"


def rounded_mean(value: str, where: str | None = None) -> str:
    """Compute the rounded mean of an integer column's non-null values, optionally filtered by `where`."""
    filtered_value = f"if({where}, {value}, NULL)" if where else value
    return rounded_ratio(exact_sum(filtered_value), f"count({filtered_value})")


def hours_to_minutes(hours: str) -> str:
    """Convert decimal hours to minutes."""
    return f"try_cast(({hours}) * 60 AS {METRIC_DECIMAL_TYPE})"


def size_normalized_views(
    mean_views: str, mean_subscribers: str, subscribers: str, video_type: str
) -> str:
    """Scale a group's mean views to the given subscriber count, assuming views are proportional to channel size.

    The result is null for shorts, whose views are driven by recommendations rather than subscribers.
    """
    scaled_views = rounded_ratio(f"{mean_views} * {subscribers}", mean_subscribers)
    return f"CASE WHEN {video_type} = 'regular' THEN {scaled_views} END"
