"""Corpus preprocessing: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory described in
:mod:`textmill.llm.queries`. All stages except the last preserve their input columns.
Edge cases follow the conventions in :mod:`textmill.llm`: null and empty texts are scored normally
and count as near duplicates of one another, and duplicate rows are reduced to a single row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.byte_network import train_byte_network
from textmill.llm.decontamination import drop_contaminated
from textmill.llm.pieces import encode_pieces
from textmill.llm.queries import (
    QUALITY_THRESHOLD,
    PIECE_MODEL,
    table,
    tokenizer_path,
    load_training_labels,
)
from textmill.llm.rows import temp_column_name
from textmill.llm.secret_scan import redact_secrets
from textmill.llm.simhash import drop_near_duplicates
from textmill.sources.scratch import stage, temporary_workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labeled documents in ``sf_dir`` and drop low-scoring rows."""
    labels = load_training_labels(spark, sf_dir, "quality")
    model = train_byte_network(table(spark, sf_dir, "documents"), labels)
    score_col = temp_column_name()
    return (
        model.score(docs, score_col)
        .filter(F.col(score_col) >= QUALITY_THRESHOLD)
        .drop(score_col)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for redacted texts."""
    original_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_col, F.col("text")))
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted.withColumn("n_chars", n_chars).drop(original_col)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs."""
    return encode_pieces(docs, tokenizer_path(PIECE_MODEL)).drop("text")


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing each stage as Parquet for the next to read.

    The result is read from the shared checkpoint directory. Intermediate tables are deleted.
    """
    docs = table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_transform) = PIPELINE_STAGES
    with temporary_workspace(spark) as staging_dir:
        for _, transform in intermediate_stages:
            docs = stage(transform(spark, docs, sf_dir), staging_dir)
        return stage(final_transform(spark, docs, sf_dir))
