"""Approximate statistics computed from fixed-size mergeable sketches and samples."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import route_of
from textmill.functions.status import content_length, has_status
from textmill.functions.times import utc_date

LENGTH_PERCENTILES = (10, 50, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# 2**14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# This many counters keep the frequency error below 0.03% of the total row count.
MAX_TRACKED_RUNS = 10_000


def estimate_text_length_quantiles(docs: DataFrame) -> DataFrame:
    """Estimate text length quantiles of completed documents for each file type."""
    probabilities = [percentile / 100 for percentile in LENGTH_PERCENTILES]
    lengths = F.percentile_approx(content_length(), probabilities, QUANTILE_ACCURACY)
    quantiles = [
        F.col("lengths")[index].alias(f"p{percentile}")
        for index, percentile in enumerate(LENGTH_PERCENTILES)
    ]
    return (
        docs.filter(has_status(rules.COMPLETED) & F.isnotnull("parsed_content"))
        .groupBy("file_type")
        .agg(F.count("*").alias("texts"), lengths.alias("lengths"))
        .select("file_type", "texts", *quantiles)
    )


def estimate_distinct_requested_documents(requests: DataFrame) -> DataFrame:
    """Estimate the distinct document ids requested per day and per trailing seven-day window.

    Requests are scanned once. Weekly counts come from the union of the daily HyperLogLog sketches.
    """
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("document_id"), HLL_LG_CONFIG_K)
    daily_sketches = (
        requests.filter(F.isnotnull("document_id"))
        .groupBy(utc_date("requested_at").alias("day"))
        .agg(F.count("*").alias("requests"), sketch.alias("sketch"))
    )
    is_last_day = F.col("day") == F.col("request_day")
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .withColumn("request_day", F.date_add("day", F.col("days_later")))
        .groupBy("request_day")
        .agg(
            F.max(F.when(is_last_day, F.col("requests"))).alias("requests"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_documents"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_documents"),
        )
        .filter(F.isnotnull("requests"))
    )


def find_frequent_runs(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find runs that account for at least ``min_share`` of all events, without shuffling run ids.

    The reporting threshold is lowered to 75% of ``min_share`` to avoid false negatives.
    """
    threshold = 0.75 * min_share
    max_runs = int(1 / threshold) + 1
    top_k = F.call_function(
        "approx_top_k", "run_id", F.lit(max_runs), F.lit(MAX_TRACKED_RUNS)
    )
    return (
        events.agg(top_k.alias("top"), F.count("*").alias("total_rows"))
        .select(F.inline("top").alias("run_id", "estimated_rows"), "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
    )


def sample_by_route(files: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample per route, with the route's file count as ``files``.

    The ``sample_size`` files with the lowest path hashes are selected. Hashes too high to be likely
    candidates are filtered out at the scan, so only about twice the sample size is ranked.
    """
    routed = files.withColumn("route", route_of("file_type"))
    route_counts = routed.groupBy("route").agg(F.count("*").alias("files"))
    sample_key = F.xxhash64("volume_path", F.lit(seed)) / 2.0**64 + 0.5
    rank = F.row_number().over(
        Window.partitionBy("route").orderBy(sample_key, "volume_path")
    )
    return (
        routed.join(F.broadcast(route_counts), "route")
        .filter(sample_key * F.col("files") <= 2 * sample_size + 100)
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
        .drop("place")
    )
