"""Separate per-channel effects on views from market-wide effects by publish month.

Log views are fitted as a channel effect plus a month effect, with a ridge penalty. Given the month effects, each
channel effect has a closed form, so eliminating the channels leaves one equation per month. The conjugate gradient
method solves that system in about a dozen passes over the channels. Only vectors with one value per calendar month
are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame

from nichescope.functions.sql import double, double_array
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed

_TOLERANCE = 1e-11
_MAX_PASSES = 1000


def channel_month_effects(eligible: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Estimate the multiplicative effect of each channel and each month on the views of regular videos."""
    videos = eligible.filter("video_type = 'regular' AND view_count >= 0").dropna(
        subset=["channel_id", "published_at"]
    )
    channel_months = aggregate(
        videos,
        ["channel_id", "12 * year(published_at) + month(published_at) - 1 AS month"],
        n="count(*)",
        y="sum(log1p(view_count))",
    )
    channels = checkpointed(
        aggregate(
            channel_months,
            ["channel_id"],
            videos="sum(n)",
            cells="sort_array(collect_list(struct(month, n, y)))",
        )
    )
    months = aggregate(
        channels.selectExpr("inline(cells)"), ["month"], videos="sum(n)", y="sum(y)"
    )
    totals = months.collect()
    first_month = min((row.month for row in totals), default=0)
    videos_per_month = np.zeros(
        max((row.month - first_month + 1 for row in totals), default=0)
    )
    for row in totals:
        videos_per_month[row.month - first_month] = row.videos
    centred_expr = f"cell.y - cell.n * {double(sum(row.y for row in totals) / max(videos_per_month.sum(), 1))}"

    def month_contribution_expr(month_effects: np.ndarray) -> str:
        return f"cell.n * {double_array(month_effects)}[cell.month - {first_month}]"

    def channel_effect_expr(cell_expr: str) -> str:
        """Build the SQL for a channel's ridge estimate, fitted to `cell_expr` over its channel-month cells."""
        return f"aggregate(cells, 0D, (total, cell) -> total + {cell_expr}) / (videos + {double(penalty)})"

    def sum_residuals_by_month(cell_expr: str) -> np.ndarray:
        """Sum `cell_expr` by month after subtracting the fitted channel effects."""
        with_effects = channels.selectExpr(
            "cells", f"explode(array({channel_effect_expr(cell_expr)})) AS share"
        )
        residuals = aggregate(
            with_effects.selectExpr("share", "explode(cells) AS cell"),
            ["cell.month"],
            rest=f"sum({cell_expr} - cell.n * share)",
        )
        vector = np.zeros_like(videos_per_month)
        for month, residual in residuals.collect():
            vector[month - first_month] = residual
        return vector

    month_effects = _solve_conjugate_gradient(
        lambda vector: sum_residuals_by_month(month_contribution_expr(vector))
        + penalty * vector,
        target=sum_residuals_by_month(centred_expr),
        diagonal=videos_per_month + penalty,
    )
    channel_effects = channels.selectExpr(
        "'channel' AS effect_kind",
        "channel_id AS effect_key",
        "videos AS video_count",
        f"exp({channel_effect_expr(f'{centred_expr} - {month_contribution_expr(month_effects)}')}) AS view_factor",
    )
    month_label_expr = "format_string('%04d-%02d', month DIV 12, month % 12 + 1)"
    return channel_effects.union(
        months.selectExpr(
            "'month'",
            month_label_expr,
            "videos",
            f"exp({double_array(month_effects)}[month - {first_month}])",
        )
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], target: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve a positive definite system from its matrix-vector product, preconditioned by an approximate diagonal."""
    solution, residual = np.zeros_like(target), target
    direction = residual / diagonal
    for _ in range(_MAX_PASSES):
        if np.all(np.abs(residual / diagonal) < _TOLERANCE):
            return solution
        product = matvec(direction)
        weighted_norm_sq = residual @ (residual / diagonal)
        step = weighted_norm_sq / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / weighted_norm_sq * direction
        )
    raise ArithmeticError(f"the month effects did not converge in {_MAX_PASSES} passes")
