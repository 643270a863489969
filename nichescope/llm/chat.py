"""Format conversations for fine-tuning, with a loss mask aligned by character offsets.

Each turn is rendered as `<|im_start|>role<|im_sep|>text<|im_end|>` plus a newline. The three markers are special
tokens, so no token can cross a text boundary. In roles and texts, backslashes are doubled and `<|` is escaped as
`<\\|`, which appears in no marker. This prevents text from injecting a turn, and `unescape` restores it exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from nichescope.llm import arrays
from nichescope.llm.execution import (
    Kernel,
    make_batch_udf,
    limit_arrow_batch_size,
    sanitize_text,
)

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

_TURN = re.compile(
    f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}\n", re.DOTALL
)
_ESCAPED = re.compile(r"\\([\\|])")
_EXAMPLE_SCHEMA = "text string, input_ids array<int>, loss_mask array<boolean>, loss_spans array<struct<start: int, end: int>>"


def escape(text: str) -> str:
    """Escape text so it can be placed safely between markers."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Restore text escaped by `escape`."""
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into (role, text) pairs."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer from JSON and add the chat markers as special tokens."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def format_conversations(
    turns: DataFrame,
    tokenizer_json: str,
    trained_roles: Sequence[str] = ("assistant",),
    train_on_end: bool = False,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into training examples. Other columns are ignored.

    Returns `conv_id`, `part`, the formatted `text`, its `input_ids` from `tokenizer_json`, `loss_mask`, and
    `loss_spans` (the character ranges of the tokens included in the loss). The mask covers the text of turns in
    `trained_roles`, plus their end markers if `train_on_end` is set.

    Turns are numbered from 0, and a new `part` starts every `turns_per_part` turn numbers, so very long conversations
    are split across rows and tasks. Concatenating the parts in order gives exactly the unsplit result. A null role or
    text is treated as empty. Turns with a null number go in a separate final part, and ties are broken by role and
    text. Duplicate rows are kept, and rows with a null `conv_id` form a single conversation.
    """
    tokenizer_bc = turns.sparkSession.sparkContext.broadcast(tokenizer_json)
    roles = frozenset(trained_roles)
    format_udf = make_batch_udf(
        lambda: _make_format_kernel(tokenizer_bc.value, roles, train_on_end),
        _EXAMPLE_SCHEMA,
    )
    turn = struct(
        "turn", sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    part = coalesce(expr(f"turn div {turns_per_part}"), lit(2**63 - 1))
    return (
        limit_arrow_batch_size(turns)
        .select("conv_id", part.alias("part"), turn.alias("turn"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .select("conv_id", "part", format_udf(col("turns")).alias("example"))
        .select("conv_id", "part", "example.*")
    )


def _make_format_kernel(
    tokenizer_json: str, trained_roles: frozenset[str], train_on_end: bool
) -> Kernel:
    tokenizer = chat_tokenizer(tokenizer_json)

    def format_batch(conversations: pa.Array) -> pa.Array:
        texts = []
        ids = []
        masks = []
        span_starts = []
        span_ends = []
        for turns in conversations.to_pylist():
            text, spans = _render(turns, trained_roles, train_on_end)
            encoded = tokenizer.encode(text, add_special_tokens=False)
            token_starts, token_ends = np.array(encoded.offsets, np.int32).T
            mask = _token_overlap_mask(spans, token_starts, token_ends)
            run_starts, run_ends = arrays.true_runs(mask)
            texts.append(text)
            ids.append(np.array(encoded.ids, np.int32))
            masks.append(mask)
            span_starts.append(token_starts[run_starts])
            span_ends.append(token_ends[run_ends - 1])
        token_offsets = arrays.lengths_to_offsets(list(map(len, ids)))
        spans = arrays.struct_array(
            start=np.concatenate(span_starts), end=np.concatenate(span_ends)
        )
        return arrays.struct_array(
            text=pa.array(texts, pa.string()),
            input_ids=arrays.list_array(np.concatenate(ids), token_offsets),
            loss_mask=arrays.list_array(np.concatenate(masks), token_offsets),
            loss_spans=arrays.list_array(
                spans, arrays.lengths_to_offsets(list(map(len, span_starts)))
            ),
        )

    return format_batch


def _render(
    turns: list[dict], trained_roles: frozenset[str], train_on_end: bool
) -> tuple[str, np.ndarray]:
    """Return the formatted text and the sorted character ranges to train on."""
    rendered, spans, offset = [], [], 0
    for turn in turns:
        header = f"{START}{escape(turn['role'])}{SEPARATOR}"
        text = escape(turn["text"])
        if turn["role"] in trained_roles:
            spans.append(
                (
                    offset + len(header),
                    offset + len(header) + len(text) + train_on_end * len(END),
                )
            )
        rendered.append(f"{header}{text}{END}\n")
        offset += len(rendered[-1])
    return "".join(rendered), np.array(spans, np.int64).reshape(-1, 2)


def _token_overlap_mask(
    spans: np.ndarray, token_starts: np.ndarray, token_ends: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens that overlap any span. Both are sorted, so each span takes two binary searches."""
    mask = np.zeros(len(token_starts), bool)
    starts = np.searchsorted(token_ends, spans[:, 0], "right")
    ends = np.searchsorted(token_starts, spans[:, 1])
    for start, end in zip(starts, ends):
        mask[start:end] = True
    return mask
