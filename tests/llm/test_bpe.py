"""Test BPE encoding and decoding against the `tokenizers` library."""

from __future__ import annotations

import hashlib
import json
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nichescope.llm import bpe
from nichescope.llm.queries import WORD_TOKENIZER, token_round_trips
from nichescope.llm.vocabularies import read_tokenizer
from tests.llm.corpora import make_documents_df, generate_text, read_sample_rows
from tests.support import assert_rows, make_df, sample_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
TEXT_FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0 　́\0İΣßǅﬁ½٣😀語'.!1",
    *(
        "  ",
        " the",
        "The",
        "'S",
        "'ll",
        "aaaa",
        "é",
        "é",
        "ΟΔΟΣ",
        "</w>",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ),
    "<|startoftext|>",
]


@cache
def codec(name: str) -> tuple[bpe.Encoder, bpe.Decoder, Tokenizer]:
    tokenizer_json = read_tokenizer(name)
    return (
        bpe.Encoder(tokenizer_json),
        bpe.Decoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
    )


def assert_same_as_library(name: str, texts: list[str]) -> None:
    encoder, decoder, reference = codec(name)
    ids = encoder.encode(pa.array(texts, pa.string()))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert decoder.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=30
        ).map("".join),
        max_size=5,
    )
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_same_as_library(name, texts)


@parametrize_tokenizers
def test_long_words_and_full_vocabulary_match_reference(name):
    byte_tokens = codec(BYTE_TOKENIZER)[2].decode_batch(
        [[token_id] for token_id in range(50_256)]
    )
    word_tokens = [
        token.removesuffix("</w>")
        for token in sorted(codec(WORD_TOKENIZER)[2].get_vocab())
    ]
    long_words = [
        "a" * 20_001,
        "the" * 3000,
        "=" * 777,
        " " * 500,
        generate_text(0, 2000).replace(" ", ""),
    ]
    assert_same_as_library(
        name, [" ".join(byte_tokens), " ".join(word_tokens), *long_words]
    )


def test_edge_case_rows_round_trip(spark):
    tokenizer_json = read_tokenizer(BYTE_TOKENIZER)
    texts = [None, "", "same", "same", generate_text(0, 100_000)]
    df = make_documents_df(texts, [1, None, 2, 2, 3]).selectExpr(
        "*", "'replaced' AS ids"
    )
    assert_rows(
        bpe.decode(bpe.encode(df, tokenizer_json), tokenizer_json).select("decoded"),
        [(t or "",) for t in texts],
    )
    assert bpe.encode(make_documents_df([]), tokenizer_json).collect() == []


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(
        "ids array<int>", [(None,), ([64, None, -5, 10**6, 65],), ([127],)]
    )
    assert_rows(
        bpe.decode(ids_df, read_tokenizer(BYTE_TOKENIZER)).select("decoded"),
        [("",), ("ab",), ("�",)],
    )


def test_rejects_unsupported_normalizer(spark):
    unsupported_config = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {
        "normalizer": {"type": "Strip"}
    }
    with pytest.raises(ValueError, match="normaliser"):
        bpe.encode(make_documents_df([]), json.dumps(unsupported_config))


def test_sample_documents_match_reference(spark):
    reference, expected = codec(WORD_TOKENIZER)[2], []
    for row in read_sample_rows("documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        payloads = (
            np.array(ids, "<u4").tobytes(),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows(token_round_trips(spark, sample_folder("sf0.001")), expected)
