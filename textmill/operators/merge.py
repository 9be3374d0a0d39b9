"""Upserting backfill results into the document table by path.

Operators that change the table return only the rows they affect, each with its ``action``; see
:meth:`textmill.sources.table.Table.apply`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ColumnOrName, as_column
from textmill.functions.paths import base_name, name_ending, name_stem, plain_path
from textmill.functions.status import (
    backfill_outcome,
    has_status,
    is_non_empty,
    is_finished,
)
from textmill.operators.keyed import (
    get_latest_per_key,
    join_skewed_lookup,
    require_unique_keys,
)
from textmill.schemas import DOCUMENT_COLUMNS, OUTCOME_COLUMNS


def accepts_result() -> Column:
    """Check whether a backfill may update a row: its status must be neither null nor completed."""
    return F.isnotnull("parse_status") & ~has_status(rules.COMPLETED)


def build_result_records(results: DataFrame, registered_at: ColumnOrName) -> DataFrame:
    """Convert extraction results to document rows, deriving the id and filename from the path.

    A result has ``volume_path``, ``file_type``, ``extracted_text`` and ``error_message``.
    """
    extension_matches = name_ending("volume_path") == F.col("file_type")
    return results.withColumns(
        {
            "document_id": F.when(
                extension_matches, name_stem("volume_path")
            ).otherwise(""),
            "filename": base_name("volume_path"),
            "upload_timestamp": as_column(registered_at),
            **backfill_outcome("extracted_text", "error_message"),
        }
    ).drop("extracted_text", "error_message")


def build_logged_records(batch_results: DataFrame) -> DataFrame:
    """Convert each logged transcription to a document row with its ``result_id`` and ``run_at``."""
    results = batch_results.select(
        "result_id",
        "run_at",
        plain_path("volume_path").alias("volume_path"),
        F.lit(rules.RECORDING_TYPE).alias("file_type"),
        F.col("transcription.result").alias("extracted_text"),
        "transcription.error_message",
    )
    return build_result_records(results, "run_at").select(
        "result_id", "run_at", *DOCUMENT_COLUMNS
    )


def get_latest_records(records: DataFrame) -> DataFrame:
    """Return the latest logged record for each path."""
    return get_latest_per_key(records, ["volume_path"], ["run_at", "result_id"])


def merge_results(
    docs: DataFrame, records: DataFrame, repair: bool = False
) -> DataFrame:
    """Build changes that upsert records by normalised path. Duplicate source paths are an error.

    Unmatched records are ``inserted``. A matched row has its outcome columns ``updated`` if it
    satisfies :func:`accepts_result`, and is ``skipped`` otherwise. With ``repair``, only rows with
    a finished text are skipped.
    """
    source = require_unique_keys(records.select(*DOCUMENT_COLUMNS), "volume_path")
    source = source.withColumn("path", F.col("volume_path"))
    is_updatable = ~is_finished(docs) if repair else accepts_result()
    action = F.when(is_updatable, rules.UPDATED).otherwise(rules.SKIPPED)
    targets = docs.withColumns(
        {"path": plain_path("volume_path"), rules.ACTION_COLUMN: action}
    )
    outcomes = source.select("path", *OUTCOME_COLUMNS)
    matched = join_skewed_lookup(
        targets.drop(*OUTCOME_COLUMNS), outcomes, "path", "inner"
    )
    updated_content = F.when(
        F.col(rules.ACTION_COLUMN) == rules.UPDATED, F.col("parsed_content")
    )
    matched = matched.withColumn("parsed_content", updated_content)
    inserts = source.join(targets.select("path").distinct(), "path", "left_anti")
    inserts = inserts.withColumn(rules.ACTION_COLUMN, F.lit(rules.INSERTED))
    return matched.unionByName(inserts, allowMissingColumns=True).drop("path")


def find_source_conflicts(batch_results: DataFrame, docs: DataFrame) -> DataFrame:
    """Find paths that are duplicated within a run, which :func:`merge_results` would reject."""
    path = plain_path("volume_path").alias("volume_path")
    conflicts = (
        batch_results.groupBy(
            "run_at", path, "transcription.result", "transcription.error_message"
        )
        .count()
        .groupBy("run_at", "volume_path")
        .agg(
            F.sum("count").alias("source_rows"), F.count("*").alias("distinct_outcomes")
        )
        .filter(F.col("source_rows") > 1)
    )
    target_counts = docs.groupBy(path).agg(F.count("*").alias("target_rows"))
    joined = conflicts.join(target_counts, "volume_path", "left").fillna(
        {"target_rows": 0}
    )
    return joined.select(*conflicts.columns, "target_rows")


def find_failing_paths(batch_results: DataFrame, min_failures: int = 3) -> DataFrame:
    """Find paths whose last ``min_failures`` or more transcription attempts produced no text."""
    attempts = batch_results.select(
        plain_path("volume_path").alias("volume_path"),
        F.struct("run_at", "result_id").alias("turn"),
        "transcription.error_message",
        is_non_empty("transcription.result").alias("has_text"),
    )
    is_success = F.isnull("error_message") & F.col("has_text")
    candidate_paths = (
        attempts.groupBy("volume_path")
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.when(is_success, F.col("turn"))).alias("good"),
        )
        .filter(F.col("attempts") >= min_failures)
    )
    return (
        join_skewed_lookup(attempts, candidate_paths, "volume_path", "inner")
        .filter(F.isnull("good") | (F.col("turn") > F.col("good")))
        .groupBy("volume_path", "attempts")
        .agg(
            F.count("*").alias("wasted_attempts"),
            F.min("turn.run_at").alias("failing_since"),
            F.max_by("error_message", "turn").alias("last_error"),
        )
        .filter(F.col("wasted_attempts") >= min_failures)
    )


def get_latest_per_run_and_path(records: DataFrame) -> DataFrame:
    """Return the latest logged record for each run and path."""
    return get_latest_per_key(records, ["volume_path", "run_at"], ["result_id"])


def compact_records(source_records: DataFrame) -> DataFrame:
    """Compact to one record per path, so that a single merge equals merging all runs in order.

    Completed rows are never updated, so each path keeps its first completed result, or its latest
    result if none completed. New paths are registered with the timestamp of their first run.
    """
    is_completed = has_status(rules.COMPLETED)
    precedence = F.unix_micros("run_at") * F.when(is_completed, -1).otherwise(1)
    fields = [
        name
        for name in DOCUMENT_COLUMNS
        if name not in ("volume_path", "upload_timestamp")
    ]
    compacted = source_records.groupBy("volume_path").agg(
        F.min("run_at").alias("upload_timestamp"),
        F.max_by(F.struct(*fields), F.struct(is_completed, precedence)).alias("record"),
    )
    return compacted.select("volume_path", "upload_timestamp", "record.*")


def compute_replay_metrics(docs: DataFrame, source_records: DataFrame) -> DataFrame:
    """Compute each run's affected row counts as if the runs were merged into ``docs`` in order.

    A path's state at any run can be derived from its first run and its first completed run, so
    this takes one pass regardless of the number of runs.
    """
    is_completed = has_status(rules.COMPLETED)
    run_at = F.col("run_at")
    target_counts = docs.groupBy(plain_path("volume_path").alias("volume_path")).agg(
        F.count("*").alias("rows"), F.count_if(accepts_result()).alias("open_rows")
    )
    path_timestamps = source_records.groupBy("volume_path").agg(
        F.min("run_at").alias("first_at"),
        F.min(F.when(is_completed, run_at)).alias("completed_at"),
    )
    path_stats = (
        path_timestamps.join(target_counts, "volume_path", "left")
        .withColumn("inserted_at", F.when(F.isnull("rows"), F.col("first_at")))
        .fillna({"rows": 1, "open_rows": 1})
    )
    is_insert = run_at.eqNullSafe(F.col("inserted_at"))
    matched_count = F.when(is_insert, 0).otherwise(F.col("rows"))
    updated_count = F.when(is_insert | (run_at > F.col("completed_at")), 0).otherwise(
        F.col("open_rows")
    )
    completed_count = F.when(
        run_at == F.col("completed_at"), F.col("open_rows")
    ).otherwise(0)
    run_metrics = (
        join_skewed_lookup(
            source_records.select("volume_path", "run_at"),
            path_stats,
            "volume_path",
            "inner",
        )
        .groupBy("run_at")
        .agg(
            F.count("*").alias("sources"),
            F.count_if(is_insert).alias("inserted"),
            F.sum(updated_count).alias("updated"),
            F.sum(matched_count - updated_count).alias("skipped"),
            F.sum(completed_count).alias("finished"),
        )
    )
    # Seed the running totals with the table's initial counts; this row's null run_at sorts first.
    initial_counts = docs.agg(
        F.count("*").alias("inserted"), F.count_if(is_completed).alias("finished")
    )
    cumulative_window = Window.orderBy("run_at")
    return (
        run_metrics.unionByName(initial_counts, allowMissingColumns=True)
        .withColumn("rows_after", F.sum("inserted").over(cumulative_window))
        .withColumn("completed_after", F.sum("finished").over(cumulative_window))
        .filter(run_at.isNotNull())
        .drop("finished")
    )
