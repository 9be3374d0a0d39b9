"""Quality rules: per-document text statistics and per-host boilerplate line removal.

Uses only built-in Spark functions. Line counting shuffles hashes rather than text and uses partial
aggregation, so a skewed host or line does not overload a single task.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    row_key,
    temp_column_name,
    text_or_empty,
    left_join_as_struct,
    with_struct_fields,
)
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for base quality checks, boilerplate detection and minimum remaining text.

    A line is removed if it occurs in more than ``line_documents`` of a host's documents and in more
    than ``line_share`` of them. A document with removed lines is flagged as ``depleted`` if fewer
    than ``min_chars`` characters, or less than ``min_kept_share`` of its characters, remain.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    line_documents: int = 5
    line_share: float = 0.001
    min_chars: int = 150
    min_kept_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Run quality checks on each document and remove its host's boilerplate lines.

    Adds the columns of :func:`with_text_statistics`, ``base_failed`` (too short or too repetitive),
    ``n_removed_lines``, ``clean_text``, ``depleted`` and ``kept`` (neither failed nor depleted).
    Null and empty texts fail. Rows without a host are grouped as one host. Exact duplicates count
    as one document, so duplication alone never causes a document to be rejected.
    """
    boilerplate_col = temp_column_name()
    length_col = temp_column_name()
    boilerplate = find_boilerplate_lines(docs, host, thresholds)
    key_col = temp_column_name()
    docs_with_stats = with_text_statistics(
        docs.withColumns(
            {key_col: _row_key_with_host(host), length_col: F.length(text_or_empty())}
        )
    )
    joined = left_join_as_struct(
        docs_with_stats, boilerplate, boilerplate_col, F.col(key_col)
    )

    removed_line_numbers = F.coalesce(F.col(boilerplate_col)["line_numbers"], F.array())
    remaining_chars = F.col(length_col) - F.col(boilerplate_col)["n_chars"]
    required_chars = F.greatest(
        F.lit(thresholds.min_chars), F.col(length_col) * thresholds.min_kept_share
    )
    depleted = F.coalesce(remaining_chars < required_chars, F.lit(False))
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    quality_columns = {
        "base_failed": base_failed,
        "n_removed_lines": F.size(removed_line_numbers).cast("long"),
        "clean_text": _remove_lines(removed_line_numbers),
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
    }
    return joined.withColumns(quality_columns).drop(
        boilerplate_col, length_col, key_col
    )


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add per-document text statistics. All counts are zero for null or empty text.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    word trigram that occurs more than once).
    """
    temp_cols = [temp_column_name() for _ in range(3)]
    words, lines, trigrams = map(F.col, temp_cols)

    def build_trigram(word: Column, position: Column) -> Column:
        joined = F.concat_ws(
            " ", word, F.get(words, position + 1), F.get(words, position + 2)
        )
        return F.struct(joined.alias("words"), position.alias("at"))

    def is_duplicate(trigram: Column, index: Column) -> Column:
        previous, following = (
            F.get(trigrams, index + offset)["words"] for offset in (-1, 1)
        )
        return (trigram["words"] == previous) | (trigram["words"] == following)

    repeated_positions = F.transform(
        F.filter(trigrams, is_duplicate)["at"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(repeated_positions))),
    }
    tokenized = (
        docs.withColumn(
            temp_cols[0], F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
        )
        .withColumn(
            temp_cols[1],
            F.filter(_split_lines(), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn(temp_cols[2], F.sort_array(F.transform(words, build_trigram)))
    )
    fields = F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    # The explode blocks predicate pushdown, which would otherwise re-tokenize the text for every word.
    return with_struct_fields(tokenized, F.explode(F.array(fields))).drop(*temp_cols)


def find_boilerplate_lines(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the ``line_numbers`` and total ``n_chars`` of boilerplate for each affected ``row_key``."""
    doc_lines = docs.select(
        _row_key_with_host(host).alias(ROW_KEY), _split_lines().alias("lines")
    )
    exploded = doc_lines.select(
        ROW_KEY, F.posexplode("lines").alias("line_number", "line")
    )
    hashed = exploded.filter(F.col("line").rlike(WORD_PATTERN)).select(
        f"{ROW_KEY}.*",
        "line_number",
        F.xxhash64(normalize_line(F.col("line"))).alias("line_hash"),
        (F.length("line") + 1).alias("n_chars"),
    )
    with temporary_workspace(docs.sparkSession) as staging_dir:
        lines = stage(hashed, staging_dir)
        doc_count = F.count_distinct("text_hash")
        host_counts = stage(
            lines.groupBy("host").agg(doc_count.alias("of_host")), staging_dir
        )
        line_counts = lines.groupBy("host", "line_hash").agg(
            doc_count.alias("with_line")
        )
        frequent_lines = (
            line_counts.filter(F.col("with_line") > thresholds.line_documents)
            .join(broadcast_if_small(host_counts, 24), "host")
            .filter(F.col("with_line") > thresholds.line_share * F.col("of_host"))
        )
        frequent_lines = broadcast_if_small(
            stage(frequent_lines.select("host", "line_hash"), staging_dir), 24
        )
        # Drop line_hash so no later step relies on the join's partitioning and skewed partitions can be split.
        boilerplate = (
            lines.join(frequent_lines, ["host", "line_hash"], "left_semi")
            .drop("line_hash")
            .distinct()
        )
        boilerplate_by_doc = boilerplate.groupBy(
            F.struct("doc_id", "text_hash", "host").alias(ROW_KEY)
        ).agg(
            F.sort_array(F.collect_list("line_number")).alias("line_numbers"),
            F.sum("n_chars").alias("n_chars"),
        )
        return checkpoint_rows(boilerplate_by_doc)


def normalize_line(line: Column) -> Column:
    """Lowercase a line, remove whitespace and punctuation, and replace each digit run with ``0``."""
    return F.regexp_replace(
        F.regexp_replace(F.lower(line), r"[\s\p{Z}\p{P}]+", ""), r"\d+", "0"
    )


def _row_key_with_host(host: str) -> Column:
    return row_key().withField("host", F.xxhash64(F.col(host).cast("string")))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.transform(F.array(_split_lines()), join_remaining_lines)[0]
