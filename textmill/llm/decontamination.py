"""Detect benchmark contamination in documents using phrase search over a positional index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.llm.positional_index import PositionalIndex, extract_terms, write_index
from textmill.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    row_key,
    temp_column_name,
    text_or_empty,
)
from textmill.sources.scratch import checkpoint_rows, temporary_workspace

WINDOW_WORDS = 13
HIT_PERCENT = 5


def compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Index ``docs`` and run :func:`compute_contamination_from_index`, returning one row per input row."""
    terms = benchmark.select(F.explode(extract_terms(text_or_empty())).alias("term"))
    with temporary_workspace(docs.sparkSession) as staging_dir:
        index = write_index(docs, f"{staging_dir}/postings", terms)
        return checkpoint_rows(
            compute_contamination_from_index(
                index, benchmark, ngram_size, min_hit_percent
            )
        )


def compute_contamination_from_index(
    index: PositionalIndex,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_hit_percent: int = HIT_PERCENT,
) -> DataFrame:
    """Measure each indexed text's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    A word is a hit if it is part of a matching n-gram from :func:`build_benchmark_ngrams`. Returns only
    ``row_key``, ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated``,
    which is true if there are hits and they make up at least ``min_hit_percent`` of the words. Texts
    with no words are never flagged. Items with a null id produce hits but are omitted from ``item_ids``.
    """
    ngrams = checkpoint_rows(build_benchmark_ngrams(benchmark, ngram_size))
    matches = checkpoint_rows(
        index.phrase_matches(ngrams.select("query_id", "terms").distinct())
    )
    hit_positions = F.explode(F.expr("sequence(start, start + length - 1)")).alias(
        "position"
    )
    hits = matches.select(ROW_KEY, hit_positions).groupBy(ROW_KEY)
    hits = hits.agg(F.size(F.collect_set("position")).cast("long").alias("n_hit"))
    item_lookup = broadcast_if_small(
        ngrams.select("query_id", "item_id"), F.length("item_id") + 48
    )
    matched_items = matches.join(item_lookup, "query_id").groupBy(ROW_KEY)
    matched_items = matched_items.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )

    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        index.lengths()
        .join(hits.join(matched_items, ROW_KEY), ROW_KEY, "left")
        .select(
            ROW_KEY,
            f"{ROW_KEY}.doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            ((n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))).alias(
                "contaminated"
            ),
        )
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Explode items into n-grams of ``ngram_size`` words. A shorter item with words yields one n-gram.

    Returns ``item_id``, ``terms`` and a ``query_id`` shared by identical n-grams.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), extract_terms(text_or_empty()).alias("words")
    )
    last_start = F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    ngrams = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.slice("words", start, ngram_size),
    )
    exploded = items.filter(F.size("words") > 0).select(
        "item_id", F.explode(ngrams).alias("terms")
    )
    return exploded.withColumn("query_id", F.unhex(F.md5(F.array_join("terms", " "))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows flagged by :func:`compute_contamination`, leaving the rest unchanged."""
    join_key = temp_column_name()
    flagged = (
        compute_contamination(docs, benchmark)
        .filter("contaminated")
        .select(F.col(ROW_KEY).alias(join_key))
    )
    return docs.join(
        broadcast_if_small(flagged.distinct(), 48),
        row_key() == F.col(join_key),
        "left_anti",
    )
