"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last preserve the `documents` schema. Null and empty texts pass through every stage, and empty input gives empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from nichescope.llm import bpe
from nichescope.llm.execution import (
    pack_columns,
    materialize_to_storage,
    unpack_columns,
)
from nichescope.llm.jaccard_join import JaccardJoin
from nichescope.llm.mixing import SourceMix
from nichescope.llm.queries import WORD_TOKENIZER, read_table, toxicity_model
from nichescope.llm.suffix_dedup import remove_duplicate_substrings
from nichescope.llm.toxicity import drop_toxic
from nichescope.llm.vocabularies import read_tokenizer


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each cluster of exact and near duplicates. Identical rows are deduplicated too."""
    return JaccardJoin(docs).deduplicated()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes. Drop a document only if the removal leaves it blank."""
    deduped = remove_duplicate_substrings(
        pack_columns(docs), id_column="row.doc_id", text_column="row.text"
    )
    is_modified = col("n_removed") > 0
    updated_columns = {
        "text": when(is_modified, col("kept_text")).otherwise(col("row.text")),
        "n_chars": when(is_modified, length("kept_text")).otherwise(col("row.n_chars")),
    }
    return unpack_columns(
        deduped.filter(~is_modified | col("kept_text").rlike(r"\S")), **updated_columns
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance sources within the same word budget by downsampling large ones and upsampling small ones."""
    mix = SourceMix(
        pack_columns(docs),
        source_column="row.source",
        id_column="row.doc_id",
        text_column="row.text",
    )
    return unpack_columns(mix.sample())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each sampled document's token `ids`, token count, and the `decoded` text that a model will see."""
    encoded = bpe.round_trip(docs, read_tokenizer(WORD_TOKENIZER))
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        "decoded",
    )


STAGES = [
    ("toxicity", filter_toxic),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_storage(stage(spark, docs, sf_dir))
    return docs
