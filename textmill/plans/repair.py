"""Repair jobs for service interruptions and duplicate registrations."""

import logging
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.paths import plain_path, route_of
from textmill.functions.status import is_stale, upload_outcome
from textmill.functions.times import utc_now
from textmill.models import Models
from textmill.operators.consistency import merge_aliases
from textmill.operators.extraction import IS_MISSING_COLUMN, extract_text
from textmill.operators.keyed import join_skewed_lookup
from textmill.schemas import DOCUMENT_COLUMNS
from textmill.sources.scratch import stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.sources.table import affected_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ResumeReport:
    """Reprocessed rows with their route (``finished``) and rows with no file (``without_file``)."""

    finished: DataFrame
    without_file: DataFrame


def resume_stranded(
    store: DocumentStore,
    models: Models,
    *,
    files: DataFrame | None = None,
    now: datetime | None = None,
    min_age: timedelta = rules.PARSE_TIMEOUT,
) -> ResumeReport:
    """Rerun text extraction for rows stuck in processing for ``min_age`` or longer.

    The model is called once per file and route. If ``files`` is a Parquet table with the file
    content, the content is read from it instead of the store's folder.
    """
    is_stuck = is_stale((now or utc_now()) - min_age)
    outcome_cols = upload_outcome("extracted_text", "error_message")
    store.documents.overwriter()
    with temporary_workspace(store.spark) as scratch:
        with store.documents.turn():
            stuck = store.documents.read().filter(is_stuck)
            grouped = stuck.groupBy(
                _task_key().alias("task"),
                plain_path("volume_path").alias("volume_path"),
            )
            tasks = stage(grouped.agg(F.min("file_type").alias("file_type")), scratch)
        tasks_with_content = store.attach_content(tasks, files)
        extracted = extract_text(tasks_with_content, models, store.folder).filter(
            ~F.col(IS_MISSING_COLUMN)
        )
        results = stage(
            extracted.withColumns(outcome_cols).select("task", *outcome_cols), scratch
        )

        def build_updates(docs: DataFrame) -> DataFrame:
            targets = (
                docs.filter(is_stuck)
                .withColumn("task", _task_key())
                .drop(*outcome_cols)
            )
            matched = join_skewed_lookup(targets, results, "task", "inner")
            return matched.withColumn(rules.ACTION_COLUMN, F.lit(rules.UPDATED))

        finished = store.documents.apply(build_updates, report=affected_rows).rows.drop(
            rules.ACTION_COLUMN
        )
    without_file = store.documents.read().filter(is_stuck)
    if logger.isEnabledFor(logging.INFO):
        logger.info("%d stranded rows have no file", without_file.count())
    return ResumeReport(
        finished.withColumn("route", route_of("file_type")), without_file
    )


def deduplicate_by_path(store: DocumentStore) -> DataFrame:
    """Merge rows with the same normalized path; return the table with a ``merged_rows`` count."""
    merge_counts = (
        store.documents.apply(merge_aliases, report=affected_rows)
        .rows.filter(F.col(rules.ACTION_COLUMN) == rules.DELETED)
        .groupBy(plain_path("volume_path").alias("volume_path"))
        .agg(F.count("*").alias("merged_rows"))
    )
    docs = join_skewed_lookup(
        store.documents.read(), merge_counts, "volume_path"
    ).fillna({"merged_rows": 1})
    return docs.select(*DOCUMENT_COLUMNS, "merged_rows")


def _task_key() -> Column:
    return F.concat(route_of("file_type"), F.lit(" "), plain_path("volume_path"))
