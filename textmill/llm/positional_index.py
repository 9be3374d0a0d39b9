"""A positional inverted index stored in Parquet, with join-based phrase and proximity search.

Terms are runs of digits, lowercased ASCII letters and non-ASCII characters. Uses only built-in
Spark functions. Postings are never collected by term, so frequent terms do not become hot keys.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textmill.llm.rows import (
    ROW_KEY,
    broadcast_if_small,
    prefilter_by_hash,
    row_key,
    text_or_empty,
)
from textmill.sources.scratch import checkpoint_rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
END = ""
POSTINGS_SCHEMA = "term string, doc_id long, text_hash long, position int"


def extract_terms(text: Column) -> Column:
    """Tokenize text into terms using the same normalization as the index."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), _ascii_lowercase
    )


def write_index(
    docs: DataFrame, path: str, terms: DataFrame | None = None
) -> "PositionalIndex":
    """Write one posting per word, plus an empty-term sentinel marking the end of each document.

    If the queries are known in advance, pass ``terms`` to prefilter postings by its ``term`` column.
    """
    words = F.array_append(
        F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0), END
    )
    keyed_docs = docs.select(row_key().alias(ROW_KEY), "text").select(
        f"{ROW_KEY}.*", "text"
    )
    postings = keyed_docs.select(
        "doc_id", "text_hash", F.posexplode(words).alias("position", "word")
    )
    postings = postings.select(
        _ascii_lowercase(F.col("word")).alias("term"), "doc_id", "text_hash", "position"
    )
    if terms is not None:
        sentinel = docs.sparkSession.range(1).select(F.lit(END))
        postings = prefilter_by_hash(
            postings, "term", terms.select("term").union(sentinel)
        )
    postings.write.parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> "PositionalIndex":
    """Load an index written by :func:`write_index`."""
    postings = spark.read.schema(POSTINGS_SCHEMA).parquet(path)
    key = F.struct("doc_id", "text_hash").alias(ROW_KEY)
    return PositionalIndex(postings.select("term", key, "position"))


@dataclass(frozen=True)
class PositionalIndex:
    """An index of postings with ``term``, ``row_key`` and zero-based word ``position`` columns.

    Search methods take rows with a unique ``query_id`` and its ``terms``. Empty queries match nothing.
    """

    postings: DataFrame

    def lengths(self) -> DataFrame:
        """Return the ``row_key`` and ``n_words`` of each indexed row."""
        sentinels = self.postings.filter(F.col("term") == END)
        return sentinels.select(
            ROW_KEY, F.col("position").cast("long").alias("n_words")
        )

    def phrase_matches(self, queries: DataFrame) -> DataFrame:
        """Find every position where a query's terms occur consecutively and in order.

        Returns ``query_id``, ``row_key``, ``start`` and ``length``. The posting lists of a query's two
        rarest terms are intersected first; longer lists are then read only for candidate documents.
        """
        ranked_terms = self._rarest_first(queries)
        candidates = checkpoint_rows(self._starts_by_rarest_pair(ranked_terms))
        expected_postings = candidates.join(ranked_terms, "query_id").withColumn(
            "position", F.expr("start + offset")
        )
        postings = prefilter_by_hash(self.postings, ROW_KEY, candidates)
        matched_postings = expected_postings.join(
            postings, [ROW_KEY, "position", "term"], "left_semi"
        )
        match_counts = matched_postings.groupBy(
            "query_id", ROW_KEY, "start", "length"
        ).count()
        return match_counts.filter(F.col("count") == F.col("length")).drop("count")

    def proximity_matches(self, queries: DataFrame, width: int) -> DataFrame:
        """Find every window of ``width`` words that starts with a query term and contains all the others.

        Returns ``query_id``, ``row_key`` and ``start``. Term order and duplicate terms are ignored.
        """
        ranked_terms = self._rarest_first(
            queries.withColumn("terms", F.array_distinct("terms"))
        )
        rarest_terms = ranked_terms.filter("rank = 1").select("query_id", "term")
        block = F.floor(F.col("position") / width)
        neighbor_blocks = F.explode(F.sequence(block - 1, block + 1)).alias("block")
        anchors = prefilter_by_hash(self.postings, "term", rarest_terms).join(
            rarest_terms, "term"
        )
        candidate_blocks = checkpoint_rows(
            anchors.select("query_id", ROW_KEY, neighbor_blocks).distinct()
        )
        postings = prefilter_by_hash(
            prefilter_by_hash(self.postings, ROW_KEY, candidate_blocks),
            "term",
            ranked_terms,
        )
        candidate_postings = candidate_blocks.join(ranked_terms, "query_id").join(
            postings.distinct().withColumn("block", block), [ROW_KEY, "block", "term"]
        )
        proximity_window = (
            Window.partitionBy("query_id", ROW_KEY)
            .orderBy("position")
            .rangeBetween(0, width - 1)
        )
        match_counts = candidate_postings.withColumn(
            "found", F.size(F.collect_set("rank").over(proximity_window))
        )
        return match_counts.filter("found = length").selectExpr(
            "query_id", ROW_KEY, "position AS start"
        )

    def _rarest_first(self, queries: DataFrame) -> DataFrame:
        terms = queries.select(
            "query_id",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        frequencies = (
            prefilter_by_hash(self.postings, "term", terms).groupBy("term").count()
        )
        frequency_window = Window.partitionBy("query_id").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        ranked_terms = terms.join(frequencies, "term", "left")
        ranked_terms = ranked_terms.withColumn(
            "rank", F.row_number().over(frequency_window)
        ).drop("count")
        return broadcast_if_small(
            checkpoint_rows(ranked_terms), F.octet_length("term") + 48
        )

    def _starts_by_rarest_pair(self, ranked_terms: DataFrame) -> DataFrame:
        # A single-term query pairs the term with itself. Overlapping queries usually share a pair.
        query_pairs = (
            ranked_terms.filter("rank <= 2")
            .groupBy("query_id")
            .agg(
                F.min_by("term", "rank").alias("term"),
                F.min_by("offset", "rank").alias("offset"),
                F.max_by("term", "rank").alias("partner"),
                (F.max_by("offset", "rank") - F.min_by("offset", "rank")).alias("gap"),
            )
        )
        row_bytes = F.octet_length("term") + F.octet_length("partner") + 48
        query_pairs = checkpoint_rows(query_pairs)
        distinct_pairs = broadcast_if_small(
            query_pairs.select("term", "partner", "gap").distinct(), row_bytes
        )
        first_postings = prefilter_by_hash(self.postings, "term", query_pairs).join(
            distinct_pairs, "term"
        )
        second_postings = prefilter_by_hash(
            self.postings.toDF("partner", ROW_KEY, "expected"), "partner", query_pairs
        )
        pair_matches = first_postings.withColumn(
            "expected", F.expr("position + gap")
        ).join(second_postings, [ROW_KEY, "expected", "partner"], "left_semi")
        candidates = pair_matches.join(
            broadcast_if_small(query_pairs, row_bytes), ["term", "partner", "gap"]
        )
        return candidates.selectExpr(
            "query_id", ROW_KEY, "position - offset AS start"
        ).distinct()


def _ascii_lowercase(word: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = F.octet_length(word) == F.length(word)
    return F.when(is_ascii, F.lower(word)).otherwise(
        F.translate(word, UPPER, UPPER.lower())
    )
