"""Queries that apply the operators to a data directory, each taking ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Tokenizer files are loaded from ``TOKENIZER_DIR``. Queries that can be expressed in DuckDB SQL are
followed by a ``*_SQL`` reference implementation, which the tests compare against.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.llm.byte_network import train_byte_network
from textmill.llm.decontamination import compute_contamination
from textmill.llm.html_text import extract_main_text
from textmill.llm.line_rules import apply_quality_rules
from textmill.llm.pieces import encode_pieces
from textmill.llm.rows import text_or_empty
from textmill.llm.secret_scan import PATTERN_KINDS, scan_secrets
from textmill.llm.simhash import find_near_duplicate_groups
from textmill.llm.substring_dedup import remove_duplicate_substrings
from textmill.llm.token_files import with_checksums, write_token_files
from textmill.llm.toxicity import train_toxicity
from textmill.llm.training import deduplicate_labels
from textmill.sources.scratch import checkpoint_rows, temporary_workspace

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
NUM_FOLDS = 5
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def is_held_out() -> Column:
    """Return whether a row is in the 20% of ids held out from training; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def load_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one column of ``labels``, excluding held-out documents."""
    return deduplicate_labels(
        table(spark, data_dir, "labels").filter(~is_held_out()), name
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels supply only the positive examples and class prior."""
    docs = table(spark, data_dir, "documents")
    labels = load_training_labels(spark, data_dir, "toxic")
    prior = labels.agg(F.avg("label")).first()[0] or 0.0
    model = train_toxicity(
        docs.filter(~is_held_out()), labels.filter("label = 1"), prior
    )
    return _select_predictions(model.score(docs), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = table(spark, data_dir, "documents")
    model = train_byte_network(docs, load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matching items."""
    contamination = compute_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH split AS (
    SELECT *, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(13, len(words)) AS size
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)),
windows AS (
    SELECT item_id, size, unnest([array_to_string(words[place:place + size - 1], ' ')
                                  FOR place IN range(1, len(words) - size + 2)]) AS phrase
    FROM split WHERE is_item AND size > 0),
runs AS (
    SELECT doc_id, size, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id, size ORDER BY place ROWS BETWEEN 0 PRECEDING AND size - 1 FOLLOWING) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM windows)) AS size
          FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                FROM split WHERE NOT is_item))),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows USING (size, phrase))
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scan_secrets(table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is kept after per-source boilerplate removal."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    results = apply_quality_rules(table(spark, data_dir, "documents"), host="source")
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded = encode_pieces(
        table(spark, data_dir, "documents"), tokenizer_path(PIECE_MODEL)
    )
    return encoded.select("doc_id", "ids", "n_tokens", "round_trip")


def stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, and read back each document's location and checksum."""
    docs = table(spark, data_dir, "documents")
    with temporary_workspace(spark) as temp_dir:
        token_files = write_token_files(
            docs, temp_dir, tokenizer_path(BYTE_TOKENIZER), EOS_TOKEN_ID
        )
        return checkpoint_rows(with_checksums(token_files.documents()))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(table(spark, data_dir, "documents")).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = """
WITH texts AS (SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits FROM documents),
windows AS (
    SELECT doc_id, unnest([substr(digits, 2 * place + 1, 100) FOR place IN range(strlen(digits) // 2)])
           AS ahead, unnest(range(strlen(digits) // 2)) AS place
    FROM texts),
starts AS (
    SELECT *, strlen(ahead) = 100 AND doc_id > min(doc_id) OVER (PARTITION BY ahead) AS repeats
    FROM windows),
bytes AS (
    SELECT doc_id, place, left(ahead, 2) AS byte,
           bool_or(repeats) OVER (text ROWS 49 PRECEDING) AS cut,
           bool_or(repeats) OVER (text ROWS BETWEEN 50 PRECEDING AND 1 PRECEDING) AS after_cut
    FROM starts WINDOW text AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (cut) AS n_removed,
       count(*) FILTER (cut AND after_cut IS NOT TRUE) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT cut), ''))) AS kept_sha256
FROM (SELECT doc_id FROM documents) LEFT JOIN bytes USING (doc_id) GROUP BY doc_id
"""


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)
