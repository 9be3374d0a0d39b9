"""End-to-end pipeline tests on the sample corpus with injected test documents."""

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from textmill.llm.queries import PIECE_MODEL, table, tokenizer_path


def test_applies_all_stages_and_retains_clean_documents(spark, sample_dir, tmp_path):
    docs = table(spark, sample_dir, "documents")
    labels = table(spark, sample_dir, "labels")
    high_quality_docs = docs.join(labels.filter("quality = 1"), "doc_id").filter(
        "n_chars BETWEEN 2000 AND 3000"
    )
    unique_texts = [
        " ".join(row.text.split()[::-1])
        for row in high_quality_docs.orderBy("doc_id").take(3)
    ]
    benchmark_text = table(spark, sample_dir, "benchmark").first().text
    injected_rows = [
        (5001, unique_texts[0]),
        (5001, unique_texts[0]),
        (5002, unique_texts[0].replace(" ", "\n", 1)),
        (5003, "BUY!! NOW!! " * 80),
        (5004, f"{unique_texts[1][:600]} {benchmark_text}"),
        # Fake password for testing only.
        (5005, f"{unique_texts[2]} password=made-up-123"),
        (5006, None),
        (None, ""),
    ]
    injected_docs = spark.createDataFrame(injected_rows, "doc_id long, text string")
    corpus = docs.unionByName(injected_docs, allowMissingColumns=True).withColumn(
        "score", F.lit("mine")
    )
    corpus.write.parquet(f"{tmp_path}/documents.parquet")
    for name in ("labels", "benchmark"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path))
    deduplicated, redacted = (
        result.filter("doc_id BETWEEN 5001 AND 5005").orderBy("doc_id").collect()
    )
    decode = SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL)).decode
    assert (deduplicated.doc_id, decode(deduplicated.ids), deduplicated.score) == (
        5001,
        unique_texts[0],
        "mine",
    )
    assert (
        decode(redacted.ids) == f"{unique_texts[2]} [REDACTED]"
        and redacted.n_chars == len(unique_texts[2]) + 11
    )
    counts_by_quality = dict(
        result.join(labels, "doc_id").groupBy("quality").count().collect()
    )
    assert (
        counts_by_quality.get(0, 0) <= 1
        and counts_by_quality[1] > 0.8 * labels.filter("quality = 1").count()
    )


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.collect() == [] and "ids" in result.columns
