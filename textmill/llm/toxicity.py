"""Toxicity classifier trained with positive-unlabelled (PU) learning.

There are no negative labels. The loss on clean texts is estimated as the loss on unlabelled texts
minus the contribution of the toxic texts among them, and is constrained to be non-negative
(non-negative PU learning; Kiryo, Niu, du Plessis and Sugiyama, 2017). The model is linear over
binary word and prefix features, so an insult has the same weight regardless of text length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.batches import (
    SLICE_BYTES,
    sliding_uint64,
    to_byte_buffer,
    map_texts,
    mix64,
    sizes_to_offsets,
    find_run_starts,
    split_batches,
)
from textmill.llm.rows import text_or_empty
from textmill.llm.training import Adam, sample_by_doc_id, sigmoid, join_texts
from textmill.sources.scratch import stage, temporary_workspace

STEM_BYTES = (4, 5, 6)

_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Training:
    """Training sample limits and hyperparameters.

    At most ``max_toxic`` and ``max_unlabelled`` texts of up to ``max_text_bytes`` are sampled. Only
    each text's feature indices (up to ``max_features``) are collected to the driver, not the text.
    """

    max_toxic: int = 4000
    max_unlabelled: int = 12000
    max_text_bytes: int = 1 << 16
    max_features: int = 1000
    steps: int = 400
    rate: float = 0.2
    sparsity: float = 0.03
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model stored as sorted feature hashes, their weights and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1]. Null or empty texts get the model's minimum score."""

        def score_texts(texts: pa.Array) -> pa.Array:
            rows, columns = _match_features(texts, self.features)
            return pa.array(
                sigmoid(
                    np.bincount(rows, self.weights[columns], len(texts)) + self.bias
                )
            )

        return docs.withColumn(
            "score",
            map_texts(F.make_valid_utf8(text_or_empty()), score_texts, "double"),
        )


def train_toxicity(
    docs: DataFrame, toxic_ids: DataFrame, prior: float, config: Training = Training()
) -> ToxicityModel:
    """Train a classifier with ``toxic_ids`` as positives and all of ``docs`` as unlabelled data.

    ``prior`` is the fraction of toxic texts in ``docs``. With no positives, all scores are low.
    """
    positive_ids = sample_by_doc_id(
        toxic_ids.select("doc_id").distinct(), config.max_toxic
    )
    unlabelled_ids = sample_by_doc_id(
        docs.select("doc_id").dropna().distinct(), config.max_unlabelled
    )
    sampled_ids = positive_ids.withColumn("toxic", F.lit(True)).union(
        unlabelled_ids.withColumn("toxic", F.lit(False))
    )
    with temporary_workspace(docs.sparkSession) as staging_dir:
        sample_df = stage(
            join_texts(sampled_ids, docs, config.max_text_bytes), staging_dir
        )
        class_counts = dict(sample_df.groupBy("toxic").count().collect())
        if len(class_counts) < 2:
            return ToxicityModel(np.empty(0, np.int64), np.empty(0), -np.inf)
        features = _select_discriminative_features(
            sample_df, class_counts[True], class_counts[False], config.max_features
        )

        def get_feature_indices(texts: pa.Array) -> pa.Array:
            rows, columns = _match_features(texts, features)
            offsets = sizes_to_offsets(np.bincount(rows, minlength=len(texts)))
            return pa.ListArray.from_arrays(
                offsets.astype(np.int32), columns.astype(np.int32)
            )

        feature_indices = map_texts(
            F.col("text"), get_feature_indices, "array<int>"
        ).alias("has")
        table = sample_df.select("toxic", "doc_id", feature_indices).toArrow()
    table = table.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])
    feature_indices = table["has"].combine_chunks()
    coo_indices = (
        feature_indices.value_parent_indices().to_numpy(),
        feature_indices.flatten().to_numpy(),
    )
    weights, bias = _fit(
        *coo_indices, table["toxic"].to_numpy(), len(features), prior, config
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def risk_gradient(logits: np.ndarray, is_toxic: np.ndarray, prior: float) -> np.ndarray:
    """Compute the non-negative PU learning gradient with respect to each logit.

    Toxic texts use the log loss, which gives a useful gradient even for rare insults. Clean texts
    use the sigmoid loss, which is bounded and so keeps the variance of the risk estimate low.
    """
    scores = sigmoid(logits)
    toxic_weights = prior * is_toxic / is_toxic.sum()
    clean_weights = ~is_toxic / (~is_toxic).sum() - toxic_weights
    clean_grad = clean_weights * scores * (1 - scores)
    # A risk estimate below zero indicates overfitting, so take a gradient ascent step instead.
    return (
        clean_grad - toxic_weights * (1 - scores)
        if (clean_weights * scores).sum() >= 0
        else -clean_grad
    )


def _fit(
    rows: np.ndarray,
    columns: np.ndarray,
    is_toxic: np.ndarray,
    n_features: int,
    prior: float,
    config: Training,
) -> tuple[np.ndarray, float]:
    prior = float(np.clip(prior, 1e-4, 1 - 1e-4))
    weights = np.zeros(n_features)
    bias = np.array([np.log(prior / (1 - prior))])
    optimiser = Adam([weights, bias])
    l1_penalty = config.sparsity * prior / np.sqrt(is_toxic.sum())
    rng = np.random.default_rng(config.seed)
    for step in range(config.steps):
        # Feature dropout prevents co-adaptation, so each insult is predictive on its own.
        keep_mask = rng.random(n_features) >= config.dropout
        logits = np.bincount(rows, (weights * keep_mask)[columns], len(is_toxic)) + bias
        logit_grad = risk_gradient(logits, is_toxic, prior)
        weight_grad = (
            np.bincount(columns, logit_grad[rows], n_features) * keep_mask + l1_penalty
        )
        optimiser.step(
            [weight_grad, logit_grad.sum()], config.rate * (1 - step / config.steps)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(bias[0])


def _select_discriminative_features(
    sample_df: DataFrame, n_toxic: int, n_unlabelled: int, max_features: int
) -> np.ndarray:
    """Select the features most overrepresented in toxic texts relative to unlabelled texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, SLICE_BYTES // 2, "text"):
            rows, hashes = map(np.concatenate, zip(*_extract_features(batch["text"])))
            encoded = pa.array(hashes).dictionary_encode()
            rows, columns = _distinct_pairs(rows, encoded.indices.to_numpy())
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[rows]
            counts = [
                np.bincount(columns[mask], minlength=len(encoded.dictionary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch(
                [encoded.dictionary, *counts], ["feature", "toxic", "unlabelled"]
            )

    counts = sample_df.mapInArrow(
        count_features, "feature long, toxic long, unlabelled long"
    ).groupBy("feature")
    # The square root stabilises the variance across small and large counts.
    gap = F.sqrt(F.sum("toxic") / n_toxic) - F.sqrt(
        (F.sum("unlabelled") + 1) / n_unlabelled
    )
    top_features = (
        counts.agg(gap.alias("gap"))
        .filter("gap > 0")
        .orderBy(F.desc("gap"), "feature")
        .limit(max_features)
    )
    return np.sort(np.array([row.feature for row in top_features.collect()], np.int64))


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, hashes) for whole words, then for each prefix length in ``STEM_BYTES``."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(pc.utf8_lower(texts), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(_IS_LETTER[data], prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    sizes = ends - starts
    rows = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets)))
    windows = sliding_uint64(data)
    word_masks = _PREFIX_MASKS[np.minimum(sizes, 8)]
    head = windows[starts] & word_masks
    tail = windows[np.maximum(starts, ends - 8)] & word_masks
    yield rows, mix64(mix64(head) + tail + sizes.astype(np.uint64)).view(np.int64)
    for size in STEM_BYTES:
        has_stem = sizes >= size
        yield rows[has_stem], mix64(head[has_stem] & _PREFIX_MASKS[size]).view(np.int64)


def _match_features(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for ``features`` found in ``texts``."""
    rows, columns = [], []
    for text_indices, hashes in _extract_features(texts):
        feature_indices = pc.index_in(hashes, value_set=pa.array(features))
        rows.append(
            text_indices[feature_indices.is_valid().to_numpy(zero_copy_only=False)]
        )
        columns.append(feature_indices.drop_null().to_numpy())
    return _distinct_pairs(np.concatenate(rows), np.concatenate(columns))


def _distinct_pairs(
    rows: np.ndarray, columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows << 32 | columns)
    return np.divmod(pairs[find_run_starts(pairs)], 1 << 32)
