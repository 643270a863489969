"""Forecast each subject's weekly views and backtest on its most recent weeks.

The forecast is an exponentially weighted mean of log views. One decay factor is selected for all subjects, using a
validation period just before the test period. The test weeks are held out from that selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.functions.dates import week_start
from nichescope.operators.frames import aggregate
from nichescope.session import checkpointed

# Candidate decay factors: the weight of a week relative to the following week.
_DECAYS = (0.3, 0.5, 0.6, 0.7, 0.8, 0.9)


def smooth_weekly_views(daily_views: DataFrame, horizon: int = 4) -> DataFrame:
    """Return one row of forecasts per subject with a full week, as input to `backtest` and `forecast_future_weeks`.

    Only subjects with at least `3 * horizon` full weeks are `testable` and used to select the decay factor. Each
    subject's window partition holds one row per calendar week.
    """
    weeks = aggregate(
        daily_views.filter("views >= 0"),
        ["subject_id", f"{week_start('date')} AS week_start"],
        days="count(*)",
        actual_views="sum(views)",
    )
    full_weeks = weeks.filter("days = 7").selectExpr(
        "*",
        "log1p(actual_views) AS y",
        "row_number() OVER (PARTITION BY subject_id ORDER BY week_start DESC) AS age",
    )

    def smoothed_levels_expr(holdout_weeks: int) -> str:
        weights = (
            f"if(age > {holdout_weeks}, pow({decay}, age), NULL)" for decay in _DECAYS
        )
        return f"array({', '.join(f'sum({weight} * y) / sum({weight})' for weight in weights)})"

    subjects = checkpointed(
        aggregate(
            full_weeks,
            ["subject_id"],
            testable=f"count(*) >= {3 * horizon}",
            tested=f"collect_list(if(age <= {horizon}, struct(week_start, actual_views), NULL))",
            last_week_views=f"max(if(age = {horizon + 1}, actual_views, NULL))",
            coming=f"sequence(max(week_start) + 7, max(week_start) + {7 * horizon}, INTERVAL 7 DAY)",
            coming_levels=smoothed_levels_expr(0),
            tested_levels=smoothed_levels_expr(horizon),
            trial_weeks=f"collect_list(if(age > {horizon} AND age <= {2 * horizon}, y, NULL))",
            trial_levels=smoothed_levels_expr(2 * horizon),
        )
    )
    validation_df = subjects.filter("testable").selectExpr(
        "trial_levels", "explode(trial_weeks) AS y"
    )
    mae_exprs = (
        f"round(coalesce(avg(abs(y - trial_levels[{index}])), 0), 8)"
        for index in range(len(_DECAYS))
    )
    errors = list(validation_df.selectExpr(*mae_exprs).first())
    best_index = errors.index(min(errors))
    return subjects.selectExpr(
        "subject_id",
        "testable",
        "tested",
        "last_week_views",
        "coming",
        f"expm1(tested_levels[{best_index}]) AS tested_forecast",
        f"expm1(coming_levels[{best_index}]) AS coming_forecast",
    )


def backtest(smoothed: DataFrame) -> DataFrame:
    """Return each testable subject's held-out weeks with their forecast and the naive `last_week_views` baseline."""
    testable = smoothed.filter("testable")
    return testable.selectExpr(
        "subject_id",
        "inline(tested)",
        "tested_forecast AS forecast_views",
        "last_week_views",
    )


def forecast_future_weeks(smoothed: DataFrame) -> DataFrame:
    """Forecast the weeks after each subject's last full week, using all of its full weeks."""
    return smoothed.selectExpr(
        "subject_id",
        "explode(coming) AS week_start",
        "coming_forecast AS forecast_views",
    )


def forecast_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute log error of the `backtest` forecast and of the last-week baseline."""
    return backtest_df.selectExpr(
        "count(*) AS week_count",
        "avg(abs(log1p(forecast_views) - log1p(actual_views))) AS forecast_error",
        "avg(abs(log1p(last_week_views) - log1p(actual_views))) AS last_week_error",
    )
