"""End-to-end tests for the corpus pipeline on known cases. The documents and the toxic term are synthetic."""

from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from nichescope.llm.execution import materialize_to_storage
from nichescope.llm.queries import WORD_TOKENIZER, read_table
from nichescope.llm.vocabularies import read_tokenizer
from tests.llm.corpora import replace_random_words, generate_text
from tests.support import make_arrow_table

CONFLICTING_COLUMNS = ["score", "version", "kept_text", "epoch", "row", "ids"]
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    + " int, ".join(CONFLICTING_COLUMNS)
    + " int"
)


def write_corpus(
    output_dir, texts_by_id: dict[int | None, str | None], toxic_ids: set[int]
) -> str:
    rows = [
        (
            doc_id,
            text,
            "en",
            "large" if (doc_id or 0) % 8 else None,
            text and len(text) or 0,
            *[7] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in texts_by_id.items()
    ]
    labels = [
        (doc_id, int(doc_id in toxic_ids))
        for doc_id in texts_by_id
        if doc_id is not None and doc_id < 1000
    ]
    pq.write_table(
        make_arrow_table(SCHEMA, rows + rows[:1]), output_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table("doc_id long, toxic int", labels),
        output_dir / "labels.parquet",
    )
    return str(output_dir)


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    passage = generate_text(5000, 55)
    clean_docs = {doc_id: generate_text(doc_id, 120) for doc_id in range(160)} | {
        1001: None,
        1002: "",
        None: generate_text(1003, 9),
    }
    clean_docs[1004] = generate_text(1004, 3000)
    toxic_docs = {
        doc_id: f"{generate_text(doc_id, 120)} grumple"
        for doc_id in [*range(200, 220), 1010]
    }
    duplicate_docs = {
        1020: clean_docs[1],
        1021: replace_random_words(clean_docs[2], 0, 1),
    }
    overlapping_docs = {
        1030: f"{generate_text(1030, 90)}<{passage}>",
        1031: f"[{passage}]{generate_text(1031, 90)}",
        1032: passage,
    }
    corpus_dir = write_corpus(
        tmp_path,
        clean_docs | toxic_docs | duplicate_docs | overlapping_docs,
        set(toxic_docs),
    )

    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_to_storage(stage(spark, stage_dfs[-1], corpus_dir))
        )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    non_toxic, doc_deduped, substring_deduped, mixed, tokenized = (
        df.collect() for df in stage_dfs[1:]
    )

    assert {
        row.doc_id: row.text for row in non_toxic
    } == clean_docs | duplicate_docs | overlapping_docs
    assert Counter(row[:2] for row in doc_deduped) == Counter(
        (clean_docs | overlapping_docs).items()
    )
    expected_docs = clean_docs | {
        doc_id: overlapping_docs[doc_id].replace(passage, "") for doc_id in (1030, 1031)
    }
    assert Counter(row[:2] for row in substring_deduped) == Counter(
        expected_docs.items()
    )
    assert all(
        row.n_chars == len(row.text or "")
        and row[5:] == (7,) * len(CONFLICTING_COLUMNS)
        for row in substring_deduped
    )

    assert set(mixed) < set(substring_deduped)
    chars_before, chars_after = (
        sum(row.n_chars for row in rows if row.source is None)
        for rows in (substring_deduped, mixed)
    )
    assert 2 * chars_before < chars_after <= 4 * chars_before

    tokenizer = Tokenizer.from_str(read_tokenizer(WORD_TOKENIZER))
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    for row in tokenized:
        assert row.ids == tokenizer.encode(
            expected_docs[row.doc_id] or ""
        ).ids and row.decoded == tokenizer.decode(row.ids)


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {}, set())).collect() == []
