"""Checks of whether data collection has run long enough. Inputs are the feed's valid rows, before deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nichescope.config import (
    MARKET_GROUP,
    STRATEGIES,
    VIDEO_TYPES,
    Bounds,
    KeywordRules,
)
from nichescope.functions.sql import text_array
from nichescope.operators import marts
from nichescope.operators.cleaning import COMPETITOR
from nichescope.operators.dedup import first_per_key
from nichescope.operators.eligibility import (
    IN_STRATEGY_SEGMENT,
    eligible_competitors,
    flag_titles,
    is_eligible,
    video_type,
)
from nichescope.operators.frames import aggregate, union_by_name


def market_history(
    snapshots: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Compute the market summary as of each collection day, using each video's latest snapshot up to that day.

    To avoid joining videos to days, each snapshot adds its measures on its own day and subtracts them on the day of
    the next snapshot. The mart is the running total of these deltas, so its windows only process daily aggregates.
    """
    dated = snapshots.filter("collected_at IS NOT NULL").selectExpr(
        "*", "to_date(collected_at) AS as_of"
    )
    flagged = flag_titles(
        dated.filter(IN_STRATEGY_SEGMENT), eligible=is_eligible(rules, bounds)
    )
    until_expr = f"lead(as_of) OVER (PARTITION BY {', '.join(COMPETITOR.key)} ORDER BY as_of) AS until"
    deltas_expr = "inline(array(struct(as_of AS day, 1 AS sign), struct(until AS day, -1 AS sign)))"
    deltas = (
        first_per_key(
            flagged, [*COMPETITOR.key, "as_of"], "collected_at DESC, row_no DESC"
        )
        .selectExpr("*", until_expr)
        .filter("eligible")
        .selectExpr("*", video_type(bounds), deltas_expr)
        .filter("day IS NOT NULL")
    )
    measures = marts.additive_measures(bounds)
    date_spine = dated.selectExpr("as_of AS day").distinct()
    for column, values in zip(MARKET_GROUP, (STRATEGIES, VIDEO_TYPES)):
        date_spine = date_spine.selectExpr(
            "*", f"explode({text_array(values)}) AS {column}"
        )
    window = f"OVER (PARTITION BY {', '.join(MARKET_GROUP)} ORDER BY day)"
    daily = aggregate(deltas, ["day", "sign", *MARKET_GROUP], **measures)
    dtypes = dict(daily.dtypes)
    running_sums = (
        f"CAST(sum(if(sign > 0, {name}, -{name})) {window} AS {dtypes[name]}) AS {name}"
        for name in measures
    )
    totals = union_by_name([daily, date_spine]).selectExpr(
        "day AS as_of", "sign", *MARKET_GROUP, *running_sums
    )
    summary = marts.summarize_totals(
        totals.filter("sign IS NULL AND video_count > 0"), "as_of"
    )
    return summary.selectExpr("as_of", "* EXCEPT (as_of)")


def market_size_estimate(
    snapshots: DataFrame, rules: KeywordRules, bounds: Bounds = Bounds()
) -> DataFrame:
    """Estimate a lower bound on each strategy's total videos and channels with the bias-corrected Chao estimator.

    Each collection day is one sample. Many ids observed on only one day, relative to two, imply many unobserved ids.
    """
    eligible = eligible_competitors(
        snapshots.filter("collected_at IS NOT NULL"), rules, bounds
    )
    ids_expr = "stack(2, 'video', video_id, 'channel', channel_id) AS (unit, id)"
    observations = eligible.selectExpr(
        "strategy_segment", "to_date(collected_at) AS day", ids_expr
    ).filter("id <> ''")
    counts = aggregate(
        aggregate(
            observations, ["strategy_segment", "unit", "id"], days="count(DISTINCT day)"
        ),
        ["strategy_segment", "unit"],
        observed="count(*)",
        seen_once="count_if(days = 1)",
        seen_twice="count_if(days = 2)",
    )
    total_expr = "observed + double(seen_once) * (seen_once - 1) / (2 * (seen_twice + 1)) AS estimated_total"
    return counts.selectExpr("*", total_expr).selectExpr(
        "*", "observed / estimated_total AS found_share"
    )
