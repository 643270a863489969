"""Byte-level BPE encoding and decoding by forced-boundary splitting, matching the `tokenizers` library's output.

Two adjacent bytes that are never adjacent in any vocabulary token cannot be merged, so the position between them is a
safe split point, as is the end of a word. The resulting fragments are short and highly repetitive. Each batch
deduplicates its fragments, encodes them with vectorized merges, and concatenates the results. The library is only used
for its Unicode rules: texts are split into segments (*stretches*) at guaranteed word boundaries, and its normaliser and
pre-tokenizer run on each distinct segment that isn't a plain Latin word.
"""

from __future__ import annotations

import heapq
import json
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from nichescope.llm import arrays
from nichescope.llm.execution import (
    Kernel,
    make_batch_udf,
    prevent_recomputation,
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)

_NO_MERGE = np.iinfo(np.int32).max
_MAX_VECTORIZED_SYMBOLS = 64
_VECTORIZED_BATCH_BYTES = 1 << 17
_DECODE_BATCH_SIZE = 256
# ASCII whitespace, plus the UTF-8 lead bytes of all other whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]
)
# A single Latin word with an optional leading space. No supported pre-tokenizer splits it.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ÿ]+\z"
# Supported split patterns and replacement. With these, a space before a word never affects the preceding text.
_WORD_PATTERNS = [
    {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    {
        "Regex": r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    },
]
_COLLAPSE_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}


def encode(
    documents: DataFrame,
    tokenizer_json: str,
    text_column: str = "text",
    output_column: str = "ids",
) -> DataFrame:
    """Add or replace a column with the token ids of each text, using the given tokenizer JSON.

    Special tokens are not added, but any that appear in the text are encoded. There is no truncation or padding, and
    null or empty text yields no ids. Raises `ValueError` if exact output can't be guaranteed for the tokenizer.
    """
    tokenizer_bc = _broadcast_tokenizer(documents, tokenizer_json)
    ids = make_batch_udf(lambda: Encoder(tokenizer_bc.value).encode, "array<int>")(
        sanitize_text(text_column)
    )
    return limit_arrow_batch_size(documents).withColumn(
        output_column, prevent_recomputation(ids)
    )


def decode(
    df: DataFrame,
    tokenizer_json: str,
    ids_column: str = "ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add or replace a column with the decoded text of each id list, including special tokens.

    Null lists are treated as empty, and null or unknown ids are skipped.
    """
    tokenizer_bc = _broadcast_tokenizer(df, tokenizer_json)
    text = make_batch_udf(lambda: Decoder(tokenizer_bc.value).decode, "string")(
        col(ids_column)
    )
    return limit_arrow_batch_size(df).withColumn(output_column, text)


def round_trip(
    documents: DataFrame, tokenizer_json: str, text_column: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one Python worker instead of two, halving memory use.

    Adds or replaces `ids`, `decoded`, and `id_bytes` (the ids in token file format: little-endian 32-bit integers).
    """
    tokenizer_bc = _broadcast_tokenizer(documents, tokenizer_json)

    def make_kernel() -> Kernel:
        encoder = Encoder(tokenizer_bc.value)
        decoder = Decoder(tokenizer_bc.value)

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            values, offsets = arrays.flat_values(ids)
            id_bytes = arrays.binary_array(
                values.astype("<i4", copy=False).view(np.uint8), 4 * offsets
            )
            return arrays.struct_array(
                ids=ids, id_bytes=id_bytes, decoded=decoder.decode(ids)
            )

        return encode_and_decode

    result = make_batch_udf(
        make_kernel, "ids array<int>, id_bytes binary, decoded string"
    )(sanitize_text(text_column))
    return with_struct_fields(documents, result, "ids", "id_bytes", "decoded")


def _broadcast_tokenizer(df: DataFrame, tokenizer_json: str) -> Broadcast:
    _require_supported(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


class Encoder:
    """Batch BPE encoder. A *symbol* is a byte value (plus 256 at the end of a word) or a special token (512 and up)."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        tokenizer = Tokenizer.from_str(
            json.dumps(config | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if config["normalizer"] else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._drops_spaces = self._pre_tokenize(" a")[0][0] == "a"
        self._lowers_case = self._normalize("A") == "a"
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._special_letters = {
            content: chr(512 + i) for i, content in enumerate(special_tokens)
        }
        self._inside_special = np.zeros((256, 256), bool)
        for content in map(str.encode, special_tokens):
            self._inside_special[list(content[:-1]), list(content[1:])] = True

        alphabet = _bytes_to_unicode()
        self._symbol_of_letter = np.arange(512 + len(special_tokens), dtype=np.uint16)
        self._symbol_of_letter[list(map(ord, alphabet))] = np.arange(256)
        self._word_end = 256 if suffix else 0
        base_tokens = [*alphabet, *(char + suffix for char in alphabet)]
        self._ids = np.array(
            [*(vocabulary[token] for token in base_tokens), *special_tokens.values()],
            np.int32,
        )

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._pairs = pd.Index(
            np.array(
                [vocabulary[left] << 32 | vocabulary[right] for left, right in merges]
            )
        )
        self._results = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        # Every adjacent symbol pair in a token lies at the boundary of one of the merges that produced it.
        token_to_symbol = {
            token: symbol for symbol, token in reversed(list(enumerate(base_tokens)))
        }
        self._joinable = np.zeros((len(self._ids), len(self._ids)), bool)
        for left, right in merges:
            self._joinable[
                token_to_symbol[left[-1]],
                token_to_symbol.get(right, token_to_symbol[right[0]]),
            ] = True

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must not be null."""
        data, offsets = arrays.flat_bytes(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 32)
        split_mask[spaces[~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]]] = True
        is_letter = (data | 32) - ord("a") < 26
        is_boundary = (
            is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128) & (data[1:] != 32)
        )
        if self._drops_spaces:
            is_boundary |= (data[:-1] == ord("\n")) & is_letter[1:]
        last_idx = np.flatnonzero(is_boundary)
        split_mask[
            last_idx[~self._inside_special[data[last_idx], data[last_idx + 1]]] + 1
        ] = True
        return _encode_distinct_parts(data, offsets, split_mask, self._encode_stretches)

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        segments = segments.view(pa.string())
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        words = (
            pc.utf8_lower(segments.filter(is_plain))
            if self._lowers_case
            else segments.filter(is_plain)
        )
        data, offsets = arrays.flat_bytes(
            pc.ascii_ltrim(words, " ") if self._drops_spaces else words
        )
        ids = [
            self._encode_words(data.astype(np.uint16), offsets, offsets),
            self._encode_words(
                *self._split_words(segments.filter(~is_plain).to_pylist())
            ),
        ]
        return pa.concat_arrays(ids).take(
            np.where(is_plain, np.cumsum(is_plain), len(words) + np.cumsum(~is_plain))
            - 1
        )

    def _split_words(
        self, segments: list[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pre-tokenize segments and return their symbols, word offsets and segment offsets."""
        words, segment_ends = [], []
        for segment in segments:
            for i, part in enumerate(self._special.split(segment)):
                if i % 2:
                    words.append(self._special_letters[part])
                else:
                    words += [
                        word for word, _ in self._pre_tokenize(self._normalize(part))
                    ]
            segment_ends.append(len(words))
        word_offsets = arrays.lengths_to_offsets(list(map(len, words)))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        return (
            self._symbol_of_letter[code_points],
            word_offsets,
            word_offsets[[0, *segment_ends]],
        )

    def _encode_words(
        self, symbols: np.ndarray, word_offsets: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        last_idx = word_offsets[1:] - 1
        symbols[last_idx[symbols[last_idx] < 256]] += self._word_end
        split_mask = np.ones(len(symbols) + 1, bool)
        split_mask[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        split_mask[word_offsets] = True
        return _encode_distinct_parts(
            symbols, offsets, split_mask, self._encode_fragments
        )

    def _encode_fragments(self, fragments: pa.Array) -> pa.Array:
        encoded = []
        for chunk in arrays.iter_chunks(
            fragments, _VECTORIZED_BATCH_BYTES, len(fragments)
        ):
            data, offsets = arrays.flat_bytes(chunk)
            encoded.append(self._merge(self._ids[data.view(np.uint16)], offsets // 2))
        return pa.concat_arrays(encoded)

    def _merge(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Repeatedly merge the leftmost lowest-rank pair in each fragment until no mergeable pairs remain."""
        result = np.full(len(ids), -1, np.int32)
        lengths = np.diff(offsets)
        is_short = lengths <= _MAX_VECTORIZED_SYMBOLS
        for start, end in zip(offsets[:-1][~is_short], offsets[1:][~is_short]):
            result[start:end] = self._merge_long(ids[start:end].tolist())

        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[offsets[1:] - 1] = _NO_MERGE
        positions = np.flatnonzero(np.repeat(is_short, lengths))
        ids = ids[positions]
        ranks = ranks[positions]
        lengths = lengths[is_short]
        while len(lengths):
            ends = np.cumsum(lengths)
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), ends - lengths
            )
            has_merge = best >> 32 != _NO_MERGE
            active = np.repeat(has_merge, lengths)
            finished = np.flatnonzero(~active)
            result[positions[finished]] = ids[finished]

            best = best[has_merge]
            ends = ends[has_merge]
            lengths = lengths[has_merge]
            merge_idx = best & 0xFFFFFFFF
            ids[merge_idx], ranks[merge_idx], active[merge_idx + 1] = (
                self._results[best >> 32],
                _NO_MERGE,
                False,
            )
            left_pairs = merge_idx[merge_idx > ends - lengths] - 1
            right_pairs = merge_idx[merge_idx + 2 < ends]
            ranks[left_pairs] = self._ranks(ids[left_pairs], ids[left_pairs + 1])
            ranks[right_pairs] = self._ranks(ids[right_pairs], ids[right_pairs + 2])
            active = np.flatnonzero(active)
            ids = ids[active]
            ranks = ranks[active]
            positions = positions[active]
            lengths = lengths - 1
        return arrays.list_array(
            result[result >= 0], arrays.lengths_to_offsets(result >= 0)[offsets]
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return (
            self._pairs.get_indexer(left_ids.astype(np.int64) << 32 | right_ids)
            & _NO_MERGE
        )

    def _merge_long(self, ids: list[int]) -> list[int]:
        """Merge one fragment using a heap, which scales to long inputs. Positions removed by a merge are set to -1."""
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = []

        def get_rank(pos: int) -> int | None:
            if pos < 0 or ids[pos] < 0 or next_pos[pos] == len(ids):
                return None
            pair = ids[pos] << 32 | ids[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else None

        def push_candidate(pos: int) -> None:
            if (rank := get_rank(pos)) is not None:
                heapq.heappush(heap, (rank, pos))

        for pos in range(len(ids)):
            push_candidate(pos)
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                right_pos = next_pos[pos]
                ids[pos], ids[right_pos] = int(self._results[rank]), -1
                next_pos[pos] = next_pos[right_pos]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return ids


class Decoder:
    """Batch BPE decoder. Joins token bytes if the tokenizer has a decoder, otherwise joins tokens with spaces."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        vocabulary = config["model"]["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        char_to_byte = (
            {char: byte for byte, char in enumerate(_bytes_to_unicode())}
            if config["decoder"]
            else {}
        )
        tokens = [None] * (max(vocabulary.values()) + 2)
        for token, token_id in vocabulary.items():
            is_byte_level = char_to_byte and all(char in char_to_byte for char in token)
            tokens[token_id] = (
                bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
            )
        self._tokens = pa.array(tokens, pa.binary())
        self._known = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        self._separator = b"" if config["decoder"] else b" "

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        starts = range(0, max(len(id_lists), 1), _DECODE_BATCH_SIZE)
        return pa.concat_arrays(
            [
                self._decode(id_lists.slice(start, _DECODE_BATCH_SIZE))
                for start in starts
            ]
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = (
            pc.list_flatten(id_lists)
            .fill_null(-1)
            .to_numpy()
            .clip(-1, len(self._known) - 1)
        )
        offsets = arrays.lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        unknown = np.flatnonzero(~self._known[ids])
        tokens = arrays.list_array(
            self._tokens.take(np.delete(ids, unknown)),
            offsets - unknown.searchsorted(offsets),
        )
        joined = pc.binary_join(tokens, pa.scalar(self._separator))
        return pa.array(
            (text.as_py().decode(errors="replace") for text in joined), pa.string()
        )


def _encode_distinct_parts(
    values: np.ndarray,
    offsets: np.ndarray,
    split_mask: np.ndarray,
    encode_parts: Kernel,
) -> pa.Array:
    """Split rows at `split_mask`, encode each distinct part once, and concatenate the ids for each row."""
    if not len(values):
        return arrays.list_array(np.zeros(0, np.int32), offsets)
    split_mask[offsets] = True
    boundaries = np.flatnonzero(split_mask)
    parts = arrays.binary_array(
        values.view(np.uint8), boundaries * values.itemsize
    ).dictionary_encode()
    ids = encode_parts(parts.dictionary).take(parts.indices)
    return arrays.list_array(
        ids.values, ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
    )


def _bytes_to_unicode() -> list[str]:
    """Return the byte-level alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    ]


def _require_supported(config: dict) -> None:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    model = config["model"]
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    checks = {
        "a model other than plain BPE": model["type"] != "BPE"
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ),
        "this normaliser": any(
            step["type"] not in ("NFC", "Lowercase") and step != _COLLAPSE_SPACES
            for step in get_steps("normalizer", "normalizers")
        ),
        "this pre-tokenizer": [step["type"] for step in pre_tokenizers]
        not in (["ByteLevel"], ["Split", "ByteLevel"])
        or pre_tokenizers[-1]["add_prefix_space"]
        or not (
            pre_tokenizers[0].get("use_regex")
            or pre_tokenizers[0].get("pattern") in _WORD_PATTERNS
        ),
        "this decoder": any(
            step["type"] != "ByteLevel" for step in get_steps("decoder", "decoders")
        ),
        "added tokens that hold spaces or aren't matched literally": any(
            " " in token["content"]
            or any(map(token.get, ("single_word", "lstrip", "rstrip", "normalized")))
            for token in config["added_tokens"]
        ),
    }
    if unsupported := [feature for feature, present in checks.items() if present]:
        raise ValueError(f"can't encode with {' or '.join(unsupported)}")
