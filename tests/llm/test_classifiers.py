"""Tests for the toxicity and quality classifiers: held-out accuracy, label leakage and edge cases."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import to_row_multiset, create_documents_df, generate_text
from textmill.llm import byte_network, queries, toxicity
from textmill.llm.byte_network import CHUNK, ByteNetwork, Chunks, train_byte_network
from textmill.llm.toxicity import risk_gradient, train_toxicity
from textmill.llm.training import deduplicate_labels

SCORING_CASES = {
    "toxic": (queries.toxicity_scores, 0.94),
    "quality": (queries.quality_scores, 0.98),
}


@pytest.mark.parametrize("label", SCORING_CASES)
def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path, label):
    query, min_accuracy = SCORING_CASES[label]
    labels = queries.table(spark, sample_dir, "labels")
    scores = query(spark, sample_dir)
    accuracy = F.avg((F.col("predicted") == F.col(label)).cast("int"))
    assert (
        scores.filter("held_out").join(labels, "doc_id").agg(accuracy).first()[0]
        >= min_accuracy
    )

    flipped_label = F.when(queries.is_held_out(), 1 - F.col(label)).otherwise(
        F.col(label)
    )
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    retrained_scores = query(spark, str(tmp_path))
    assert to_row_multiset(retrained_scores, "doc_id", "score") == to_row_multiset(
        scores, "doc_id", "score"
    )


def test_detects_unlabeled_toxic_texts(spark):
    # "Blorf" is a synthetic insult. It appears in 20% of the texts, half of which are labeled toxic.
    rows = [
        (n, generate_text(n, 60) + (f" Blorf{'xyz'[n % 3]}!" if n % 5 == 0 else ""))
        for n in range(500)
    ]
    labeled_positives = spark.range(0, 500, 10).toDF("doc_id")
    model = train_toxicity(
        create_documents_df(spark, rows), labeled_positives, prior=0.2
    )
    rows += [(505, generate_text(-1, 3000) + " blorfish"), (506, None)]
    flagged = model.score(create_documents_df(spark, rows)).filter("score >= 0.5")
    assert {row.doc_id for row in flagged.collect()} == {
        n for n, _ in rows if n % 5 == 0
    }


def test_gradient_reverses_when_risk_is_negative():
    is_toxic = np.array([True, False, False])
    assert risk_gradient(np.array([0.0, 0.0, 0.0]), is_toxic, 0.5)[0] < 0
    overfit_gradient = risk_gradient(np.array([3.0, -3.0, -3.0]), is_toxic, 0.5)
    assert overfit_gradient[0] > 0 > overfit_gradient[1]


def test_scores_all_edge_case_rows(spark, rows, docs):
    label_rows = (
        [(7, 1), (7, 0), (9, 1), (2, 0), (1, 0), (None, 1), (8, None)] if rows else []
    )
    labels = deduplicate_labels(
        spark.createDataFrame(label_rows, "doc_id long, mark int"), "mark"
    )
    assert dict(labels.collect()) == ({7: 1, 9: 1, 2: 0, 1: 0} if rows else {})
    for model in (
        train_toxicity(
            docs, labels.filter("label = 1"), 0.2, toxicity.Training(steps=20)
        ),
        train_byte_network(docs, labels, byte_network.TrainingConfig(steps=5)),
    ):
        scored = model.score(docs).collect()
        assert len(scored) == len(rows)
        assert all(0 <= row.score <= 1 and row["odd.name"] == "extra" for row in scored)
        assert len({(row.text or "", row.score) for row in scored}) == len(
            {t or "" for _, t in rows}
        )


@pytest.mark.parametrize("size", [0, 1, CHUNK, CHUNK + 1, 5000])
def test_chunks_overlap_and_cover_the_whole_text(size):
    chunks = Chunks.cover(pa.array([b"x" * size]))
    ends = chunks.starts + chunks.sizes
    assert (
        chunks.starts[0] == 0
        and ends[-1] == size
        and (chunks.starts[1:] < ends[:-1]).all()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(param.astype(float) for param in ByteNetwork.untrained(rng, 1.0))
    )
    network.weights[:] = rng.standard_normal(network.weights.shape)
    texts = pa.array([generate_text(1, 150), generate_text(2, 5), ""])
    labels = np.array([1, 0, 1])

    def loss(parameters):
        scores = ByteNetwork(*parameters).probabilities(texts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for param_index, gradient in enumerate(network.gradients(texts, labels)):
        delta = 1e-7 * rng.standard_normal(gradient.shape)
        perturbed = [
            param + delta if i == param_index else param
            for i, param in enumerate(network)
        ]
        assert loss(perturbed) - loss(network) == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )
