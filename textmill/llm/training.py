"""Shared classifier training utilities: bounded sampling and an optimiser."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.rows import text_or_empty


def deduplicate_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return the majority ``label`` for each ``doc_id``. Nulls are ignored and ties resolve to 1."""
    valid_labels = labels.select(
        "doc_id", F.col(label_column).cast("int").alias("label")
    ).dropna()
    return valid_labels.groupBy("doc_id").agg(
        (F.avg("label") >= 0.5).cast("int").alias("label")
    )


def sample_by_doc_id(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` rows uniformly by ``doc_id`` hash, independent of partitioning."""
    return df.orderBy(F.xxhash64("doc_id"), *df.columns).limit(max_rows)


def join_texts(sample_df: DataFrame, docs: DataFrame, max_text_bytes: int) -> DataFrame:
    """Join ``text`` onto a bounded sample, dropping rows whose text exceeds ``max_text_bytes``."""
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    joined_df = texts.join(F.broadcast(sample_df), "doc_id").filter(
        F.octet_length("text") <= max_text_bytes
    )
    return joined_df.groupBy(*sample_df.columns).agg(F.min("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates NumPy arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Apply one gradient descent update to each parameter array."""
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
