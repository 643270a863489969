"""Temperature-based source mixing using only DataFrame operations.

A source's weight is its share of all tokens raised to an exponent, then normalized. An exponent of 1 keeps the natural
distribution and 0 makes it uniform. The weights allocate a token budget, and each source is sampled epoch by epoch: its
documents are hashed into blocks, the block order is reshuffled every epoch, and the last epoch is truncated to fit.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from nichescope.llm.execution import (
    pack_columns,
    materialize_to_storage,
    unpack_columns,
)
from nichescope.operators.frames import aggregate
from nichescope.operators.joins import lookup_join
from nichescope.operators.ranks import running_totals

_BISECTION_PASSES = 4
_BISECTION_STEPS_PER_PASS = 7


@dataclass(frozen=True)
class MixTarget:
    """Target entropy, repetition limit and token budget for a mix.

    The distribution is flattened until its entropy is `entropy` times that of uniform weights, provided no source
    exceeds `max_epochs` repetitions; a mix that already meets the target keeps its natural weights. Set `entropy` to 1
    to apply only the repetition limit. `budget` is the number of tokens to sample and defaults to the input's total.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.entropy <= 1 or self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise ValueError(
                "entropy must be in [0, 1], max_epochs positive and budget not negative"
            )


def word_count(text_column: str) -> Column:
    """Approximate a document's token count as its words plus an end marker. Null or empty text counts as one."""
    return coalesce(regexp_count(text_column, lit(r"\S+")), lit(0)) + 1


class SourceMix:
    """Samples a mix of documents weighted by source.

    `tokens` gives a document's size and defaults to `word_count`; nulls and values below one count as one. A null
    source is treated as a separate source. Every row is a document, even if its id is null or duplicated. The result
    is deterministic given the rows and `seed`. Blocks hold at most roughly `block_documents` rows, so a large source
    is spread across many tasks.
    """

    def __init__(
        self,
        documents: DataFrame,
        target: MixTarget = MixTarget(),
        source_column: str = "source",
        id_column: str = "doc_id",
        text_column: str = "text",
        tokens: Column | None = None,
        block_documents: int = 256,
        seed: int = 0,
    ) -> None:
        self._target = target
        self._seed = seed
        row_hash = xxhash64(lit(seed), id_column, text_column)
        self._rows = pack_columns(
            documents,
            source=array_compact(array(col(source_column).cast("string"))),
            block=pmod(row_hash, lit(documents.count() // block_documents + 1)),
            draw=row_hash,
            tokens=greatest(
                word_count(text_column) if tokens is None else tokens, lit(1)
            ).cast("long"),
        )

    def weights(self) -> DataFrame:
        """Return one row per `source` with `tokens`, the shared `exponent`, `weight`, token `budget` and `epochs`."""
        return self._plan.selectExpr(
            "get(source, 0) AS source", "* EXCEPT (source)", "budget / tokens AS epochs"
        )

    def sample(self) -> DataFrame:
        """Return one row per sampled occurrence of a document, up to the last that fits its source's budget.

        Adds `n_tokens`, `epoch` (zero-based), `source_weight` and `mix_position`, replacing columns with those names.
        The position runs from 0 to 1 within each source, so sorting by it interleaves the sources proportionally.
        """
        order_expr = f"shiftleft(shiftrightunsigned(xxhash64({self._seed}, source, epoch, block), 37), 36) + block AS place"
        epoch_blocks = (
            lookup_join(
                self._blocks,
                self._plan.withColumnRenamed("tokens", "per_epoch"),
                ["source"],
                "inner",
            )
            .filter("budget > 0")
            .selectExpr(
                "*", "explode(sequence(0, int((budget - 1) div per_epoch))) AS epoch"
            )
            .selectExpr(
                "source", "block", "tokens", "weight", "budget", "epoch", order_expr
            )
        )
        epoch_blocks = running_totals(
            epoch_blocks, ["source", "epoch"], "place", ["tokens"]
        ).selectExpr(
            "*", "epoch * tokens_in_group + tokens_so_far - tokens AS block_start"
        )
        schedule = aggregate(
            epoch_blocks.filter("block_start < budget"),
            ["source", "block"],
            visits="collect_list(struct(epoch, block_start, weight, budget))",
        )
        cumsum_expr = "sum(tokens) OVER (PARTITION BY source, block ORDER BY draw ROWS UNBOUNDED PRECEDING) AS so_far"
        sampled = (
            self._rows.join(materialize_to_storage(schedule), ["source", "block"])
            .selectExpr("*", cumsum_expr)
            .selectExpr("row", "tokens", "so_far", "inline(visits)")
            .filter("block_start + so_far <= budget")
        )
        return unpack_columns(
            sampled,
            n_tokens=col("tokens"),
            epoch=col("epoch"),
            source_weight=col("weight"),
            mix_position=expr("(block_start + so_far - tokens / 2) / budget"),
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        return materialize_to_storage(
            aggregate(self._rows, ["source", "block"], tokens="sum(tokens)")
        )

    @cached_property
    def _plan(self) -> DataFrame:
        sources = materialize_to_storage(
            aggregate(self._blocks, ["source"], tokens="sum(tokens)")
        )
        total = sources.selectExpr("coalesce(sum(tokens), 0)").first()[0]
        budget = total if self._target.budget is None else self._target.budget
        if total and budget > self._target.max_epochs * total:
            raise ValueError(
                f"{total} tokens can't fill a budget of {budget} in {self._target.max_epochs} epochs"
            )
        exponent, normalizer = (
            _bisect_exponent(sources, self._target, budget) if total else (1.0, 1.0)
        )
        weight = F.pow("tokens", lit(exponent)) / normalizer
        source_budget = least(
            floor(weight * budget + 0.5), floor(col("tokens") * self._target.max_epochs)
        )
        return sources.withColumns(
            {"exponent": lit(exponent), "weight": weight, "budget": source_budget}
        )


def _bisect_exponent(
    sources: DataFrame, target: MixTarget, budget: int
) -> tuple[float, float]:
    """Return the smallest exponent within the entropy and repetition limits, and its normalizing constant.

    Entropy and repetition both decrease as the exponent increases. Each pass over the sources evaluates every midpoint
    the next few bisection steps could need, so the driver collects only those statistics, regardless of source count.
    """

    def is_feasible(mix: Row) -> bool:
        entropy = math.log(mix.scale) - mix.exponent * mix.mean_log
        exceeds_entropy = entropy > target.entropy * math.log(mix.sources) + 1e-12
        return not exceeds_entropy and budget * mix.top_rate <= target.max_epochs

    low = 0.0
    high = 1.0
    steps = 2**_BISECTION_STEPS_PER_PASS
    for _ in range(_BISECTION_PASSES):
        exponent = lit(low) + col("step") * ((high - low) / steps)
        grid = sources.select(
            "tokens", explode(sequence(lit(0), lit(steps))).alias("step")
        )
        mixes = aggregate(
            grid.withColumn("exponent", exponent).selectExpr(
                "*", "pow(tokens, exponent) AS raised"
            ),
            ["exponent"],
            sources="count(*)",
            scale="sum(raised)",
            mean_log="sum(raised * ln(tokens)) / sum(raised)",
            top_rate="max(raised / tokens) / sum(raised)",
        )
        mixes = sorted(mixes.collect())
        if is_feasible(mixes[0]):
            return mixes[0].exponent, mixes[0].scale
        left, right = 0, steps
        while right - left > 1:
            mid = (left + right) // 2
            left, right = (left, mid) if is_feasible(mixes[mid]) else (mid, right)
        low = mixes[left].exponent
        high = mixes[right].exponent
    return high, mixes[right].scale
