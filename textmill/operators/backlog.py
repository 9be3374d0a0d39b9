"""Find stored files that are pending text extraction. Only paths and sizes are shuffled.

``files`` has one row per file, with a normalised ``volume_path``, ``modified_at`` and ``size_bytes``.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import base_name, is_direct_child, name_ending, plain_path
from textmill.functions.status import is_finished, is_in_flight
from textmill.operators.merge import accepts_result
from textmill.operators.ordered import order_rows


def filter_candidate_files(
    files: DataFrame, folder: str, file_types: Sequence[str] = rules.AUDIO_TYPES
) -> DataFrame:
    """Return files directly in ``folder`` with an extension in ``file_types`` (case-insensitive)."""
    typed_files = files.withColumn("file_type", name_ending("volume_path"))
    return typed_files.filter(
        is_direct_child("volume_path", folder) & F.col("file_type").isin(*file_types)
    )


def filter_visible_files(files: DataFrame) -> DataFrame:
    """Filter out empty files and hidden files (names starting with ``_`` or ``.``)."""
    is_hidden = F.substring(base_name("volume_path"), 1, 1).isin("_", ".")
    return files.filter((F.col("size_bytes") > 0) & ~is_hidden)


def get_registered_paths(docs: DataFrame) -> DataFrame:
    """Return the distinct normalised paths referenced by ``docs``."""
    return (
        docs.select(plain_path("volume_path").alias("volume_path")).dropna().distinct()
    )


def find_pending(
    candidates: DataFrame,
    docs: DataFrame,
    row_types: Sequence[str] | None = rules.AUDIO_TYPES,
    in_flight_since: datetime | None = None,
) -> DataFrame:
    """Return candidates without a finished row: new, failed, stuck or completed without text.

    A finished row counts only if its type is in ``row_types``; pass None to accept any type. Files
    whose upload began after ``in_flight_since`` and is still processing are excluded.
    """
    should_skip = _is_done(docs, row_types)
    if in_flight_since is not None:
        should_skip |= is_in_flight(in_flight_since)
    return candidates.join(
        get_registered_paths(docs.filter(should_skip)), "volume_path", "left_anti"
    )


def explain_pending(
    candidates: DataFrame,
    docs: DataFrame,
    row_types: Sequence[str] | None = rules.AUDIO_TYPES,
) -> DataFrame:
    """Return the pending candidates with a ``matching_rows`` count and a ``reason``.

    ``new`` files have no row, and ``retry`` files have a row that accepts a result. ``never_saved``
    files only have rows that reject results, so every backfill reprocesses them and discards the
    output until it is run with ``repair``.
    """
    path_stats = docs.groupBy(plain_path("volume_path").alias("volume_path")).agg(
        F.count("*").alias("matching_rows"),
        F.bool_or(_is_done(docs, row_types)).alias("done"),
        F.bool_or(accepts_result()).alias("open"),
    )
    reason = (
        F.when(F.isnull("matching_rows"), "new")
        .when(F.col("open"), "retry")
        .otherwise("never_saved")
    )
    pending = candidates.join(path_stats, "volume_path", "left").filter(
        ~F.col("done").eqNullSafe(True)
    )
    return (
        pending.withColumn("reason", reason)
        .fillna({"matching_rows": 0})
        .drop("done", "open")
    )


def assign_waves(pending: DataFrame, n_waves: int) -> DataFrame:
    """Add a 1-based ``wave`` that splits the backlog, oldest first, into batches of similar byte size."""
    ordered = order_rows(pending, ["modified_at", "volume_path"])
    total_bytes = ordered.saved.agg(F.sum("size_bytes")).first()[0] or 1
    wave = (
        F.call_function("div", F.col("bytes_before") * n_waves, F.lit(total_bytes)) + 1
    )
    cumulative_df = ordered.with_sum_before("bytes_before", "size_bytes").rows()
    return cumulative_df.withColumn(
        "wave", F.least(wave, F.lit(n_waves)).cast("int")
    ).drop("bytes_before")


def _is_done(docs: DataFrame, row_types: Sequence[str] | None) -> Column:
    if row_types is None:
        return is_finished(docs)
    return is_finished(docs) & F.col("file_type").isin(*row_types)
