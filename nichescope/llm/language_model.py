"""Train the maximum-entropy language model defined in `maxent` on a corpus, and score texts with it.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended per text. Tokens are identified
by 64-bit hashes. The vocabulary remains a DataFrame and can be any size: only the most frequent tokens and a histogram
of the counts are broadcast. Rare tokens are looked up with a join and modelled the same way. The fixed-size weights
are stored as a table of shards in shared storage, from which tasks load them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from nichescope.llm import arrays
from nichescope.llm.execution import (
    Kernel,
    RowReader,
    make_batch_udf,
    prevent_recomputation,
    limit_arrow_batch_size,
    row_reader,
    materialize_to_storage,
    unpack_columns,
    sanitize_text,
)
from nichescope.llm.maxent import (
    FAN_OUT,
    PRIOR_UPDATES,
    SMOOTHING,
    CommonTokenTable,
    TokenTrees,
    VocabularyLayout,
    UnitSoftmax,
    Tokens,
    UnitAssigner,
    read_tokens,
)
from nichescope.operators.frames import aggregate, empty_dataframe, union_by_name

# Each task emits a delta for all weights, so give it about as many tokens as there are weights.
_TOKENS_PER_TASK = 1 << 22
# Chunking doesn't affect scores, and tokens in a larger chunk share more tree nodes.
_SCORING_CHUNK_LIMITS = {"max_bytes": 1 << 21, "max_rows": 4096}
_SHARD_ROWS = 512
_SHARD_SCHEMA = "first long, state binary"
_DELTA_SCHEMA = "first long, moves binary, updates binary"
_SCORES_SCHEMA = "n_tokens long, n_known long, log_counts double, score double"
# Number of low bits that `monotonically_increasing_id` uses for a row's position within its partition.
_POSITION_BITS = 33


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: the `vocabulary` table, the `common` token id lookup, the vocabulary layout and the weights.

    The weight matrix has `n_rows` rows and is stored in `shards`. `rare` holds each training text's rare tokens.
    """

    vocabulary: DataFrame
    common: CommonTokenTable
    n_tokens: int
    n_distinct: int
    units: UnitAssigner
    leaves: VocabularyLayout
    shards: DataFrame
    n_rows: int
    rare: DataFrame


def train_language_model(
    documents: DataFrame,
    text_column: str = "text",
    phases: int = 3,
    row_bits: int = 17,
    max_common: int = 1 << 20,
) -> LanguageModel:
    """Count all tokens, then train the weights for one epoch, with texts assigned to phases by hash.

    In each phase, every task starts from the same weights and takes gradient steps on its own texts. The deltas are
    merged per shard on the executors, weighted by their update counts. The weights (`2^row_bits` rows, plus a quarter
    as many for the token trees) therefore depend slightly on input partitioning; the token counts don't. At most
    `max_common` tokens are broadcast. Null texts are treated as empty, duplicate rows are each counted, and an empty
    input produces a model with an empty vocabulary.
    """
    texts = limit_arrow_batch_size(documents).select(
        sanitize_text(text_column).alias("text")
    )
    counts = texts.mapInArrow(
        lambda batches: map(_count_tokens, batches), "token long, stem int, count long"
    )
    vocabulary = materialize_to_storage(
        aggregate(counts, ["token"], stem="min(stem)", count="sum(count)")
    )

    buckets = aggregate(
        vocabulary,
        ["ceil(4 * log2(count))"],
        least="min(count)",
        size="count(*)",
        tokens="sum(count)",
    )
    buckets = sorted(buckets.select("least", "size", "tokens").collect(), reverse=True)
    cutoffs = [
        bucket.least
        for bucket, size in zip(buckets, np.cumsum([bucket.size for bucket in buckets]))
        if size <= max_common
    ]
    is_common = f"count >= {cutoffs[-1]}" if cutoffs else "false"
    units = UnitAssigner(
        *_collect_as_numpy(vocabulary.where(is_common), "token", "stem", "count")
    )
    vocabulary = _assign_token_ids(vocabulary, units)
    runs = aggregate(vocabulary, ["unit", "count"], size="count(*)")
    vocab_layout = VocabularyLayout(
        units.pools, *_collect_as_numpy(runs, "unit", "count", "size")
    )
    common_tokens = CommonTokenTable(
        *_collect_as_numpy(vocabulary.where(is_common), "token", "number"), vocab_layout
    )

    n_tokens = sum(bucket.tokens for bucket in buckets)
    n_distinct = sum(bucket.size for bucket in buckets)
    n_tasks = max(math.ceil(n_tokens / (phases * _TOKENS_PER_TASK)), 2)
    n_rows = (1 << row_bits) + (1 << max(row_bits - 2, 0))
    shards = empty_dataframe(documents.sparkSession, StructType.fromDDL(_SHARD_SCHEMA))
    layout = documents.sparkSession.sparkContext.broadcast(
        (common_tokens, units, vocab_layout)
    )
    rare = _rare_tokens(texts, vocabulary, layout)
    for phase in range(phases):
        phase_texts = _with_rare_tokens(texts, rare).where(
            f"pmod(text_hash, {phases}) = {phase}"
        )
        shards = _train_phase(
            phase_texts.select("entry"), n_tasks, layout, shards, n_rows, phase
        )
    layout.destroy()
    return LanguageModel(
        vocabulary,
        common_tokens,
        n_tokens,
        n_distinct,
        units,
        vocab_layout,
        shards,
        n_rows,
        rare,
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
    trained: str | None = None,
) -> DataFrame:
    """Score each input row, returning the `keep` columns plus the following, which replace any of the same name.

    - `n_tokens`: the number of tokens in the text.
    - `n_known`: the number of those tokens that are in the vocabulary.
    - `train_tokens`: the total number of tokens in the training corpus.
    - `score`: the model's log10 probability of the whole text.
    - `base_score`: the same under a unigram model that adds `SMOOTHING` to each count and to one unknown token.

    A null or empty text consists of only the end token. The `keep` columns may contain nulls or duplicates.

    `trained` is a SQL predicate that must be true only for rows whose texts were in the training corpus. These rows
    reuse the rare-token lookup from training, which gives the same scores without another lookup.
    """
    layout = documents.sparkSession.sparkContext.broadcast(
        (model.common, model.units, model.leaves)
    )
    cache = documents.sparkSession.sparkContext.broadcast(SimpleNamespace(scorer=None))
    read_shards = row_reader(model.shards)
    n_rows = model.n_rows
    texts = limit_arrow_batch_size(documents).select(
        struct(*keep).alias("row"), sanitize_text(text_column).alias("text")
    )
    if trained is None:
        rare = _rare_tokens(texts, model.vocabulary, layout)
    else:
        unseen_texts = documents.where(f"({trained}) IS NOT TRUE").select(
            sanitize_text(text_column).alias("text")
        )
        combined_rare = union_by_name(
            [model.rare, _rare_tokens(unseen_texts, model.vocabulary, layout)]
        )
        rare = materialize_to_storage(
            aggregate(combined_rare, ["text_hash"], rare="flatten(collect_list(rare))")
        )
    entries = _with_rare_tokens(texts, rare)
    scores = make_batch_udf(
        lambda: _get_cached_scorer(cache, layout, read_shards, n_rows), _SCORES_SCHEMA
    )(col("entry"))
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    return unpack_columns(
        entries.select("row", prevent_recomputation(scores).alias("scores")).select(
            "row", "scores.*"
        ),
        n_tokens=col("n_tokens"),
        n_known=col("n_known"),
        train_tokens=lit(model.n_tokens).cast("long"),
        base_score=col("log_counts") - col("n_tokens") * log_total,
        score=col("score"),
    )


def _count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
    chunks = [read_tokens(chunk) for chunk in arrays.iter_chunks(batch["text"])]
    hashes = np.concatenate([chunk.hashes for chunk in chunks])
    codes, tokens = pd.factorize(hashes, size_hint=len(hashes) // 4)
    stems = np.empty(len(tokens), np.int32)
    stems[codes] = np.concatenate([chunk.stems for chunk in chunks])
    return pa.record_batch(
        {"token": tokens, "stem": stems, "count": np.bincount(codes)}
    )


def _collect_as_numpy(rows: DataFrame, *column_names: str) -> list[np.ndarray]:
    return [
        column.to_numpy() for column in rows.select(*column_names).toArrow().columns
    ]


def _assign_token_ids(vocabulary: DataFrame, units: UnitAssigner) -> DataFrame:
    """Assign each token a `unit` and a token id (`number`) in `VocabularyLayout` order."""

    def assign_units(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_ids = units.of(batch["token"].to_numpy(), batch["stem"].to_numpy())
        return batch.select(["token", "count"]).append_column(
            "unit", pa.array(unit_ids)
        )

    with_units = vocabulary.mapInArrow(
        lambda batches: map(assign_units, batches), "token long, count long, unit long"
    )
    ordered = with_units.orderBy("unit", desc("count"), "token").withColumn(
        "id", monotonically_increasing_id()
    )
    ordered = materialize_to_storage(ordered).selectExpr(
        "*",
        f"int(shiftright(id, {_POSITION_BITS})) AS part",
        f"id % {1 << _POSITION_BITS} AS place",
    )
    sizes = dict(aggregate(ordered, ["part"], size="count(*)").collect())
    offsets = arrays.lengths_to_offsets(
        [sizes.get(partition, 0) for partition in range(max(sizes, default=0))]
    )
    token_id_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[part] + place + unit"
    )
    return ordered.selectExpr("token", "count", "unit", f"{token_id_expr} AS number")


def _rare_tokens(
    texts: DataFrame, vocabulary: DataFrame, layout: Broadcast
) -> DataFrame:
    """Collect the non-broadcast vocabulary tokens and their ids per `text_hash`. Text hash collisions are harmless."""

    def find_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_tokens = layout.value[0]
        for batch in batches:
            text_hashes = batch["text_hash"].to_numpy()
            row_offset = 0
            for tokens in map(read_tokens, arrays.iter_chunks(batch["text"])):
                rare_indices = common_tokens.missing(tokens.hashes)
                row_indices = (
                    np.searchsorted(tokens.offsets, rare_indices, "right")
                    - 1
                    + row_offset
                )
                yield pa.record_batch(
                    {
                        "text_hash": text_hashes[row_indices],
                        "token": tokens.hashes[rare_indices],
                    }
                )
                row_offset += len(tokens.offsets) - 1

    occurrences = texts.selectExpr("xxhash64(text) AS text_hash", "text").mapInArrow(
        find_rare, "text_hash long, token long"
    )
    known_tokens = occurrences.join(vocabulary.select("token", "number"), "token")
    return materialize_to_storage(
        aggregate(
            known_tokens, ["text_hash"], rare="collect_set(struct(token, number))"
        )
    )


def _with_rare_tokens(texts: DataFrame, rare: DataFrame) -> DataFrame:
    """Add an `entry` struct column containing each text and its rare tokens."""
    hashed = texts.withColumn("text_hash", xxhash64("text"))
    return hashed.join(rare, "text_hash", "left").withColumn(
        "entry", struct("text", "rare")
    )


def _read_entries(
    entries: pa.Array,
    common_tokens: CommonTokenTable,
    units: UnitAssigner,
    vocab_layout: VocabularyLayout,
    **chunk_limits: int,
) -> Iterator[tuple[Tokens, np.ndarray, np.ndarray, np.ndarray]]:
    """Tokenize entries in chunks, yielding each chunk's tokens, unit ids, token ids and run ids."""
    row_offset = 0
    for texts in arrays.iter_chunks(entries.field("text"), **chunk_limits):
        tokens = read_tokens(texts)
        token_ids, run_ids, missing = common_tokens.find(tokens.hashes)
        rare = entries.field("rare").slice(row_offset, len(texts)).flatten()
        known_ids = rare.field("number").take(
            pc.index_in(tokens.hashes[missing], rare.field("token"))
        )
        unknown_ids = vocab_layout.unknown[
            units.of(tokens.hashes[missing], tokens.stems[missing])
        ]
        token_ids[missing] = pc.coalesce(known_ids, unknown_ids).to_numpy()
        run_ids[missing] = vocab_layout.runs(token_ids[missing])
        yield tokens, vocab_layout.run_units[run_ids], token_ids, run_ids
        row_offset += len(texts)


def _tree_row_slice(weights: np.ndarray) -> slice:
    """Return the slice of token tree rows, kept past the last power of two to isolate them from large softmax weights."""
    return slice(1 << (len(weights) - 1).bit_length() - 1, None)


def _working_copies(state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Copy the softmax and tree parts of the state into cache-friendly memory layouts.

    A softmax reads whole rows of weights. A tree node reads single weights, so each is stored next to its update count.
    """
    tree_rows = _tree_row_slice(state[0])
    softmax_state = arrays.aligned_zeros((2, tree_rows.start, FAN_OUT), np.float32)
    softmax_state[:] = state[:, : tree_rows.start]
    return softmax_state, np.stack(state[:, tree_rows], axis=-1)


def _train_phase(
    texts: DataFrame,
    n_tasks: int,
    layout: Broadcast,
    shards: DataFrame,
    n_rows: int,
    seed: int,
) -> DataFrame:
    """Train on `texts` and return the updated shards, which hold the weights and their update counts.

    Merging uses as many tasks as training, so each merge task reads about one full model's worth of deltas.
    """
    read_shards = row_reader(shards)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        state = _load_state(read_shards, n_rows)
        softmax_state, tree_state = _working_copies(state)
        common_tokens, units, vocab_layout = layout.value
        softmax = UnitSoftmax(vocab_layout.masses, softmax_state[0])
        trees = TokenTrees(vocab_layout, tree_state)
        for batch in batches:
            for tokens, unit_ids, token_ids, _ in _read_entries(
                batch["entry"], common_tokens, units, vocab_layout
            ):
                softmax.learn(tokens, unit_ids, softmax_state[1], rng)
                trees.learn(tokens, unit_ids, token_ids)
        delta = np.negative(state, out=state)
        tree_rows = _tree_row_slice(state[0])
        delta[:, : tree_rows.start] += softmax_state
        delta[:, tree_rows] += np.moveaxis(tree_state, -1, 0)
        for first_row in range(0, n_rows, _SHARD_ROWS):
            weight_deltas, update_counts = delta[:, first_row : first_row + _SHARD_ROWS]
            if update_counts.any():
                yield _pack_delta(first_row, weight_deltas, update_counts)

    deltas = texts.coalesce(n_tasks).mapInArrow(train_partition, _DELTA_SCHEMA)
    return materialize_to_storage(
        union_by_name([deltas, shards])
        .repartition(n_tasks, "first")
        .groupBy("first")
        .applyInArrow(_merge, _SHARD_SCHEMA)
    )


def _merge(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' deltas into a shard.

    Each delta was damped by the shard's prior update counts, but that damping must apply only once to their sum.
    """
    state = np.zeros((2, 1, FAN_OUT), np.float32)
    delta_sum = weighted_sum = new_counts = 0
    for batch in batches:
        for row in batch.to_pylist():
            if row["state"] is None:
                delta, counts = _unpack_delta(row).astype(float)
                delta_sum = delta_sum + delta
                weighted_sum = weighted_sum + delta * counts
                new_counts = new_counts + counts
            else:
                state = _unpack_state(row)
    prior_counts = state[1].astype(float) + PRIOR_UPDATES
    delta = (
        (delta_sum * prior_counts + weighted_sum) / (prior_counts + new_counts)
    ).astype(np.float16)
    yield pa.record_batch(
        {
            "first": [key[0].as_py()],
            "state": [(state + np.float32([delta, new_counts])).tobytes()],
        }
    )


def _load_state(read_shards: RowReader, n_rows: int, n_layers: int = 2) -> np.ndarray:
    """Load the weights (layer 0) and update counts (layer 1). Never-updated shards aren't stored and default to 0."""
    state = arrays.aligned_zeros((n_layers, n_rows, FAN_OUT), np.float32)
    for shard in read_shards():
        state[:, shard["first"] : shard["first"] + _SHARD_ROWS] = _unpack_state(shard)[
            :n_layers
        ]
    return state


def _unpack_state(shard: dict) -> np.ndarray:
    return np.frombuffer(shard["state"], np.float32).reshape(2, -1, FAN_OUT)


def _pack_delta(first: int, moves: np.ndarray, updates: np.ndarray) -> pa.RecordBatch:
    moves = moves.astype(np.float16).tobytes()
    updates = updates.astype(np.float32).tobytes()
    return pa.record_batch({"first": [first], "moves": [moves], "updates": [updates]})


def _unpack_delta(delta: dict) -> np.ndarray:
    layers = np.frombuffer(delta["moves"], np.float16), np.frombuffer(
        delta["updates"], np.float32
    )
    return np.reshape(layers, (2, -1, FAN_OUT))


def _get_cached_scorer(
    cache: Broadcast, layout: Broadcast, read_shards: RowReader, n_rows: int
) -> Kernel:
    """Return the scorer from this worker's copy of `cache`, loading the weights on first use."""
    if cache.value.scorer is None:
        cache.value.scorer = _make_scorer(
            *layout.value, _load_state(read_shards, n_rows, 1)[0]
        )
    return cache.value.scorer


def _make_scorer(
    common_tokens: CommonTokenTable,
    units: UnitAssigner,
    vocab_layout: VocabularyLayout,
    weights: np.ndarray,
) -> Kernel:
    tree_rows = _tree_row_slice(weights)
    softmax = UnitSoftmax(vocab_layout.masses, weights[: tree_rows.start])
    trees = TokenTrees(vocab_layout, weights[tree_rows])
    is_known = vocab_layout.run_counts > 0
    log_counts = np.log10(vocab_layout.run_counts + SMOOTHING)

    def score_chunk(
        tokens: Tokens, unit_ids: np.ndarray, token_ids: np.ndarray, run_ids: np.ndarray
    ) -> pa.Array:
        start_offsets = tokens.offsets[:-1]
        log_probs = softmax.log10_chances(tokens, unit_ids) + trees.log10_chances(
            tokens, unit_ids, token_ids
        )
        return arrays.struct_array(
            n_tokens=np.diff(tokens.offsets),
            n_known=np.add.reduceat(is_known[run_ids], start_offsets, dtype=np.int64),
            log_counts=np.add.reduceat(log_counts[run_ids], start_offsets),
            score=np.add.reduceat(log_probs, start_offsets),
        )

    return lambda entries: pa.concat_arrays(
        [
            score_chunk(*chunk)
            for chunk in _read_entries(
                entries, common_tokens, units, vocab_layout, **_SCORING_CHUNK_LIMITS
            )
        ]
    )
