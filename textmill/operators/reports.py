"""Exact aggregate reports on the document table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import route_of
from textmill.functions.status import content_length, has_status, is_non_empty
from textmill.functions.times import utc_date
from textmill.operators.keyed import join_skewed_lookup

# Labels for the grouping sets of a cube over type and status, indexed by grouping id.
BREAKDOWNS = ("type_status", "type", "status", "all")


def summarize_by_type_and_status(docs: DataFrame) -> DataFrame:
    """Aggregate row counts, distinct ids and text metrics by file type and status.

    The result includes subtotals and a grand total.
    """
    document_stats = docs.groupBy("file_type", "parse_status", "document_id").agg(
        F.count("*").alias("rows"),
        F.count_if(is_non_empty("parsed_content")).alias("texts"),
        F.sum(F.coalesce(content_length(), F.lit(0))).alias("characters"),
    )
    cube = document_stats.cube("file_type", "parse_status").agg(
        F.get(F.lit(list(BREAKDOWNS)), F.grouping_id().cast("int")).alias("breakdown"),
        F.sum("rows").alias("table_rows"),
        F.count_distinct("document_id").alias("document_ids"),
        F.sum("texts").alias("with_text"),
        F.sum("characters").alias("text_length"),
    )
    return cube.select("breakdown", *cube.drop("breakdown").columns)


def summarize_daily_intake(docs: DataFrame) -> DataFrame:
    """Count rows by status per upload day and route, with a running total of unfinished rows."""
    daily_counts = (
        docs.filter(F.isnotnull("upload_timestamp"))
        .groupBy(
            utc_date("upload_timestamp").alias("upload_day"),
            route_of("file_type").alias("route"),
        )
        .agg(
            F.count("*").alias("registered"),
            F.count_if(has_status(rules.COMPLETED)).alias("completed"),
            F.count_if(has_status(*rules.FAILURE_STATUSES)).alias("failed"),
            F.count_if(has_status(rules.PROCESSING)).alias("processing"),
            F.count_if(~has_status(*rules.KNOWN_STATUSES)).alias("other_status"),
        )
    )
    unfinished = F.sum(F.col("registered") - F.col("completed"))
    cumulative_window = Window.partitionBy("route").orderBy("upload_day")
    return daily_counts.withColumn(
        "unfinished_to_date", unfinished.over(cumulative_window)
    )


def rank_failure_reasons(docs: DataFrame) -> DataFrame:
    """Rank the failure reasons within each file type and compute their share of its failures.

    A reason is the first line of the error message with numbers masked. A file type can have any
    number of reasons, so the window ranks distinct failure counts instead: n rows produce at most
    sqrt(2n) distinct counts.
    """
    masked_message = F.regexp_replace(
        F.substring_index("parse_metadata", "\n", 1), "[0-9]+", "#"
    )
    reason = F.coalesce(F.nullif(masked_message, F.lit("")), F.lit("unknown"))
    reason_counts = (
        docs.filter(has_status(*rules.FAILURE_STATUSES))
        .groupBy("file_type", reason.alias("reason"))
        .agg(F.count("*").alias("failures"))
    )
    join_key = F.to_json(F.struct("file_type", "failures")).alias("level")
    type_window = Window.partitionBy("file_type")
    tie_count = F.col("count")
    rank = (
        F.sum(tie_count).over(type_window.orderBy(F.desc("failures"))) - tie_count + 1
    )
    share = F.col("failures") / F.sum(F.col("failures") * tie_count).over(type_window)
    rank_lookup = reason_counts.groupBy("file_type", "failures").count()
    rank_lookup = rank_lookup.select(
        join_key, share.alias("share"), rank.cast("int").alias("reason_rank")
    )
    return join_skewed_lookup(
        reason_counts.select("*", join_key), rank_lookup, "level"
    ).drop("level")
