"""Predefined queries that run the corpus operators on a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from nichescope.llm import bpe
from nichescope.llm.embedding_dedup import EmbeddingLinks
from nichescope.llm.html_text import extract_main_text
from nichescope.llm.jaccard_join import JaccardJoin
from nichescope.llm.language_model import score_texts, train_language_model
from nichescope.llm.mixing import SourceMix
from nichescope.llm.suffix_dedup import remove_duplicate_substrings
from nichescope.llm.toxicity import ToxicityModel, score_toxicity
from nichescope.llm.toxicity_training import fit_toxicity
from nichescope.llm.vocabularies import read_tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Return a predicate for documents in `fold`, assigning folds by the CRC32 of `doc_id` modulo `n_folds`."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.8, five-word shingles)."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).classes()


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and connected component at a cosine similarity threshold of 0.9."""
    return EmbeddingLinks(read_table(spark, data_dir, "embeddings")).components()


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the `labels` table, holding out a quarter of the labels for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~in_fold(4, 2))
    return fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those in the held-out fold."""
    scored = score_toxicity(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes and return per-document counts and a hash of the remaining bytes."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents to fill a corpus-sized budget, targeting 95% of the entropy of a uniform source mix."""
    sampled = SourceMix(read_table(spark, data_dir, "documents")).sample()
    return sampled.select(
        "doc_id", "source", "n_tokens", "epoch", "source_weight", "mix_position"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 90% of the corpus, with a unigram baseline."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", in_fold(10, 0).alias("held_out")
    )
    model = train_language_model(documents.filter("NOT held_out"))
    return score_texts(
        documents, model, keep=["doc_id", "held_out"], trained="NOT held_out"
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and of the decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(read_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
