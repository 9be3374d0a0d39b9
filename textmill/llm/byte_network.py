"""A small byte-level convolutional network that classifies the quality of whole texts.

Each text is split into overlapping chunks. Each byte embedding is summed with a repetition embedding
that encodes whether the 8-gram starting there occurred earlier in the chunk: nearby, far back or never.
The filters are too narrow to detect this themselves. Each filter is max-pooled over a chunk, and the
max and mean across chunks feed a logistic output unit.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from textmill.llm.batches import (
    HASH_MULTIPLIER,
    sliding_uint64,
    to_byte_buffer,
    map_texts,
    sizes_to_offsets,
    concat_ranges,
)
from textmill.llm.rows import text_or_empty
from textmill.llm.training import Adam, sample_by_doc_id, sigmoid, join_texts

CHUNK, STRIDE = 256, 224
WIDTH, DEPTH, FILTERS = 6, 4, 24
NEAR_BYTES = 24
# An input symbol is a byte value plus one of these offsets.
BYTE_CATEGORY_OFFSETS = NEW, SEEN_NEAR, SEEN_FAR, PADDING = 0, 256, 512, 768
CHUNKS_PER_BATCH = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The driver collects at most ``max_rows`` labelled texts of up to ``max_text_bytes``."""

    max_rows: int = 3000
    max_text_bytes: int = 1 << 15
    steps: int = 300
    batch_rows: int = 24
    rate: float = 0.02
    seed: int = 0


class Chunks(NamedTuple):
    """Overlapping byte chunks for a batch of texts. Each text has at least one chunk."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    first_of_text: np.ndarray
    text: np.ndarray
    share_of_text: np.ndarray

    @classmethod
    def cover(cls, texts: pa.Array) -> "Chunks":
        """Split texts into overlapping chunks that cover every byte."""
        data, offsets = to_byte_buffer(texts)
        counts = 1 + np.maximum(0, -((CHUNK - np.diff(offsets)) // STRIDE))
        text_idx = np.repeat(np.arange(len(counts)), counts)
        starts = offsets[text_idx] + STRIDE * concat_ranges(
            np.zeros_like(counts), counts
        )
        sizes = np.minimum(CHUNK, offsets[text_idx + 1] - starts)
        weights = (sizes + 1) / np.bincount(text_idx, sizes + 1)[text_idx]
        padded = np.concatenate([data, np.zeros(CHUNK, np.uint8)])
        return cls(
            padded,
            starts,
            sizes,
            sizes_to_offsets(counts)[:-1],
            text_idx,
            weights[:, None],
        )

    def symbols(self, start: int) -> np.ndarray:
        """Return input symbols for up to ``CHUNKS_PER_BATCH`` chunks from ``start``, one row per chunk."""
        batch = slice(start, start + CHUNKS_PER_BATCH)
        positions = np.arange(CHUNK, dtype=np.uint32)
        is_padding = positions >= self.sizes[batch, None]
        rows = np.zeros((len(is_padding), CHUNK + 8), np.uint8)
        rows[:, :CHUNK] = (
            sliding_window_view(self.data, CHUNK)[self.starts[batch]] * ~is_padding
        )
        ngrams = sliding_uint64(rows.ravel())[:-1].reshape(rows.shape)[:, :CHUNK]
        keys = np.sort(
            (ngrams * HASH_MULTIPLIER >> np.uint64(40)).astype(np.uint32) << 8
            | positions
        )
        row, rank = np.nonzero(keys[:, 1:] ^ keys[:, :-1] < CHUNK)
        symbols = rows[:, :CHUNK].astype(np.intp)
        is_near = keys[row, rank + 1] - keys[row, rank] <= NEAR_BYTES
        symbols[row, keys[row, rank + 1] % CHUNK] += np.where(
            is_near, SEEN_NEAR, SEEN_FAR
        )
        symbols[is_padding] = PADDING
        return symbols


class ByteNetwork(NamedTuple):
    """Parameters of the byte-level CNN."""

    of_byte: np.ndarray
    of_kind: np.ndarray
    filters: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator, prior_odds: float) -> "ByteNetwork":
        """Initialize a network with random filters that predicts ``prior_odds`` for every text."""
        embeddings = [
            rng.standard_normal((n, DEPTH), np.float32) / 8
            for n in (256, len(BYTE_CATEGORY_OFFSETS))
        ]
        filters = rng.standard_normal((FILTERS, WIDTH * DEPTH), np.float32) / WIDTH
        return cls(
            *embeddings,
            filters,
            np.zeros(FILTERS),
            np.zeros((2, FILTERS)),
            np.log([prior_odds])
        )

    @property
    def embedding(self) -> np.ndarray:
        """The embedding table, with one row per symbol."""
        return (self.of_kind[:, None] + self.of_byte).reshape(-1, DEPTH)

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the probability of label 1. Null or empty text is scored as one padding chunk."""
        text = text_or_empty().cast("binary")
        scores = map_texts(
            text, lambda texts: pa.array(self.probabilities(texts)), "double"
        )
        return docs.withColumn(output_col, scores)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Run the forward pass and return each text's probability of label 1."""
        chunks = Chunks.cover(texts)
        batch_starts = range(0, len(chunks.starts), CHUNKS_PER_BATCH)
        chunk_maxima = [
            self._responses(chunks.symbols(start)).max(axis=2) for start in batch_starts
        ]
        return self._combine(np.concatenate(chunk_maxima), chunks)[2]

    def gradients(self, texts: pa.Array, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean log loss with respect to each parameter."""
        chunks = Chunks.cover(texts)
        batch_starts = range(0, len(chunks.starts), CHUNKS_PER_BATCH)
        # With max pooling, only each filter's argmax window contributes to the gradient.
        max_windows = np.concatenate(
            [self._winners(chunks.symbols(start)) for start in batch_starts]
        )
        inputs = self.embedding[max_windows].reshape(len(max_windows), FILTERS, -1)
        activations, pooled, scores = self._combine(
            np.einsum("cfk,fk->cf", inputs, self.filters), chunks
        )

        grad_logits = (scores - labels) / len(labels)
        max_mask = (activations == pooled[0][chunks.text]).astype(float)
        max_mask /= np.add.reduceat(max_mask, chunks.first_of_text)[chunks.text]
        grad_maxima = (
            max_mask * self.weights[0] + chunks.share_of_text * self.weights[1]
        )
        grad_maxima *= grad_logits[chunks.text, None] * (activations > 0)
        grad_inputs = (grad_maxima[:, :, None] * self.filters).reshape(-1, DEPTH)
        grad_embedding = [
            np.bincount(max_windows.ravel(), grad, 256 * len(BYTE_CATEGORY_OFFSETS))
            for grad in grad_inputs.T
        ]
        grad_embedding = np.stack(grad_embedding, axis=1).reshape(
            len(BYTE_CATEGORY_OFFSETS), 256, DEPTH
        )
        return [
            grad_embedding.sum(axis=0),
            grad_embedding.sum(axis=1),
            np.einsum("cf,cfk->fk", grad_maxima, inputs),
            -grad_maxima.sum(axis=0),
            np.einsum("t,ptf->pf", grad_logits, pooled),
            grad_logits.sum(keepdims=True),
        ]

    def _responses(self, symbols: np.ndarray) -> np.ndarray:
        """Return convolution outputs by (chunk, filter, position). Matmuls this small stay single-threaded."""
        embedded = self.embedding.take(symbols, axis=0).reshape(len(symbols), -1)
        windows = sliding_window_view(embedded, WIDTH * DEPTH, axis=1)[:, ::DEPTH]
        return self.filters @ np.ascontiguousarray(windows).mT

    def _winners(self, symbols: np.ndarray) -> np.ndarray:
        max_positions = self._responses(symbols).argmax(axis=2)
        return sliding_window_view(symbols, WIDTH, axis=1)[
            np.arange(len(symbols))[:, None], max_positions
        ]

    def _combine(
        self, chunk_maxima: np.ndarray, chunks: Chunks
    ) -> tuple[np.ndarray, ...]:
        activations = np.maximum(chunk_maxima - self.thresholds, 0)
        max_pooled = np.maximum.reduceat(activations, chunks.first_of_text)
        pooled = np.stack(
            [
                max_pooled,
                np.add.reduceat(
                    activations * chunks.share_of_text, chunks.first_of_text
                ),
            ]
        )
        return (
            activations,
            pooled,
            sigmoid(np.einsum("ptf,pf->t", pooled, self.weights) + self.bias),
        )


def train_byte_network(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Train the network on ``labels``, which has one row per ``doc_id`` with a ``label`` of 0 or 1.

    If either class is missing, every text scores the smoothed positive rate (0.5 with no labels).
    """
    sampled_labels = sample_by_doc_id(labels.select("doc_id", "label"), config.max_rows)
    sample = (
        join_texts(sampled_labels, docs, config.max_text_bytes)
        .toArrow()
        .sort_by("doc_id")
    )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_numpy()
    rng = np.random.default_rng(config.seed)
    network = ByteNetwork.untrained(
        rng, (targets.sum() + 1) / (len(targets) - targets.sum() + 1)
    )
    if 0 < targets.sum() < len(targets):
        optimizer = Adam(network)
        for step in range(config.steps):
            batch_idx = rng.integers(len(targets), size=config.batch_rows)
            gradients = network.gradients(texts.take(batch_idx), targets[batch_idx])
            optimizer.step(gradients, config.rate * (1 - step / config.steps))
    return network
