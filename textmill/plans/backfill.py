"""Backfill: run text extraction on every stored file that has no text and upsert the results.

By default, the store's folder is listed and tasks open only the pending files. Pass ``files`` to
use an inventory instead. If it is a Parquet table that includes the file content, the content is
read from that table.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.status import FINISHED_FLAG, has_status
from textmill.functions.times import utc_now
from textmill.models import Models
from textmill.operators import backlog, merge
from textmill.operators.extraction import IS_MISSING_COLUMN, extract_text
from textmill.schemas import DOCUMENT_COLUMNS
from textmill.sources.scratch import (
    load_or_compute,
    checkpoint_rows,
    stage,
    temporary_workspace,
)
from textmill.sources.store import DocumentStore
from textmill.sources.table import ReportBuilder, WriteResult, labelled_rows

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillScope:
    """Options that control which files a backfill processes and which rows it may write.

    Attributes:
        file_types: the file extensions to include.
        repair: also fill rows with no status and completed rows with no text, and accept
            finished text regardless of the row's file type.
        min_age: skip files whose upload is more recent than this and is still processing.
    """

    file_types: Sequence[str] = rules.AUDIO_TYPES
    repair: bool = False
    min_age: timedelta | None = None


RECORDINGS_SCOPE = BackfillScope()
ALL_MEDIA_SCOPE = BackfillScope(
    rules.SUPPORTED_TYPES, repair=True, min_age=rules.PARSE_TIMEOUT
)


@dataclass(frozen=True)
class BackfillReport:
    """Counts for a backfill run: pending files, rows per upsert action, and missing files."""

    pending: int = 0
    inserted: int = 0
    updated: int = 0
    skipped: int = 0
    gone: int = 0


class _Wave(NamedTuple):
    number: int = 0
    files: int = 0
    total_bytes: int = 0


def backfill(
    store: DocumentStore,
    models: Models,
    *,
    files: DataFrame | None = None,
    scope: BackfillScope = RECORDINGS_SCOPE,
    now: datetime | None = None,
) -> BackfillReport:
    """Process the entire backlog with one model call per file. An empty backlog is a no-op."""
    now = now or utc_now()
    with temporary_workspace(store.spark) as scratch_dir:
        candidates = _find_candidates(store, files, scope, scratch_dir)
        with store.documents.turn():
            pending = stage(_find_pending(store, candidates, scope, now), scratch_dir)
        pending_count = pending.count()
        logger.info("%d files need text", pending_count)
        if pending_count == 0:
            return BackfillReport()
        records = stage(
            _extract_records(store, models, pending, files, now), scratch_dir
        )
        action_counts = _upsert_records(store, records, scope.repair).counts
        report = BackfillReport(
            pending_count, gone=pending_count - records.count(), **action_counts
        )
    logger.info("%s", report)
    return report


def import_folder(
    store: DocumentStore,
    models: Models,
    *,
    scope: BackfillScope = RECORDINGS_SCOPE,
    now: datetime | None = None,
) -> BackfillReport:
    """Backfill a folder copied into the store, skipping empty and hidden files left by the copy."""
    with temporary_workspace(store.spark) as scratch_dir:
        files = backlog.filter_visible_files(store.files(scratch_dir, scope.file_types))
        return backfill(store, models, files=files, scope=scope, now=now)


def backfill_waves(
    store: DocumentStore,
    models: Models,
    campaign: str,
    *,
    waves: int = 4,
    stop_after: int | None = None,
    files: DataFrame | None = None,
    scope: BackfillScope = RECORDINGS_SCOPE,
    now: datetime | None = None,
) -> DataFrame:
    """Process the backlog in similarly sized waves, oldest first, and return per-wave metrics.

    The backlog and each wave's results are checkpointed in the store under the ``campaign`` name.
    Rerunning with the same name resumes after the last checkpointed wave, whether the job failed
    or was ended early by ``stop_after``.
    """
    now = now or utc_now()

    def run_checkpointed(name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return load_or_compute(
            store.spark, f"{store.root}/campaigns/{campaign}/{name}", compute
        )

    def plan_waves(scratch_dir: str) -> DataFrame:
        candidates = _find_candidates(store, files, scope, scratch_dir)
        with store.documents.turn():
            return backlog.assign_waves(
                _find_pending(store, candidates, scope, now), waves
            )

    with temporary_workspace(store.spark) as scratch_dir:
        plan = run_checkpointed("backlog", partial(plan_waves, scratch_dir))
    wave_sizes = plan.groupBy("wave").agg(F.count("*"), F.sum("size_bytes"))
    planned_waves = sorted(_Wave(*row) for row in wave_sizes.collect())

    def run_wave(wave: _Wave) -> DataFrame:
        pending = plan.filter(F.col("wave") == wave.number)
        extract = partial(_extract_records, store, models, pending, files, now)
        records = run_checkpointed(f"results-{wave.number}", extract)
        _upsert_records(store, records, scope.repair)
        return _compute_wave_metrics(
            records, wave, sum(other.files for other in planned_waves if other > wave)
        )

    waves_to_run = [
        wave
        for wave in planned_waves
        if stop_after is None or wave.number <= stop_after
    ]
    metrics = [
        run_checkpointed(f"figures-{wave.number}", partial(run_wave, wave))
        for wave in waves_to_run
    ]
    if not metrics:
        return _compute_wave_metrics(
            store.documents.read(), _Wave(), files_left=0
        ).limit(0)
    return reduce(DataFrame.unionByName, metrics)


def merge_logged_results(
    store: DocumentStore, batch_results: DataFrame, repair: bool = False
) -> WriteResult:
    """Upsert the latest logged result per path and report the table with each row's ``action``."""
    records = merge.get_latest_records(merge.build_logged_records(batch_results))
    write_result = _upsert_records(store, records, repair, labelled_rows)
    if logger.isEnabledFor(logging.INFO):
        action_counts = write_result.rows.groupBy(rules.ACTION_COLUMN).count()
        logger.info("rows per action: %s", dict(action_counts.collect()))
    return write_result


def replay_logged_runs(store: DocumentStore, batch_results: DataFrame) -> DataFrame:
    """Replay all logged runs into the table in a single write and return row counts per run."""
    run_records = merge.get_latest_per_run_and_path(
        merge.build_logged_records(batch_results)
    )
    metrics = checkpoint_rows(
        merge.compute_replay_metrics(store.documents.read(), run_records)
    )
    _upsert_records(store, merge.compact_records(run_records), repair=False)
    return metrics


def _find_candidates(
    store: DocumentStore,
    files: DataFrame | None,
    scope: BackfillScope,
    scratch_dir: str,
) -> DataFrame:
    files = store.files(scratch_dir, scope.file_types) if files is None else files
    return backlog.filter_candidate_files(files, store.mount, scope.file_types)


def _find_pending(
    store: DocumentStore, candidates: DataFrame, scope: BackfillScope, now: datetime
) -> DataFrame:
    return backlog.find_pending(
        candidates.select("volume_path", "file_type", "modified_at", "size_bytes"),
        store.documents.read(FINISHED_FLAG),
        row_types=None if scope.repair else scope.file_types,
        in_flight_since=None if scope.min_age is None else now - scope.min_age,
    )


def _extract_records(
    store: DocumentStore,
    models: Models,
    pending: DataFrame,
    files: DataFrame | None,
    now: datetime,
) -> DataFrame:
    store.documents.overwriter()
    model_inputs = store.attach_content(
        pending.select("volume_path", "file_type"), files
    )
    results = extract_text(model_inputs, models, store.folder).filter(
        ~F.col(IS_MISSING_COLUMN)
    )
    return merge.build_result_records(results, F.lit(now)).select(*DOCUMENT_COLUMNS)


def _upsert_records(
    store: DocumentStore,
    records: DataFrame,
    repair: bool,
    report: ReportBuilder | None = None,
) -> WriteResult:
    build_changes = partial(merge.merge_results, records=records, repair=repair)
    return store.documents.apply(build_changes, report=report)


def _compute_wave_metrics(
    records: DataFrame, wave: _Wave, files_left: int
) -> DataFrame:
    return records.agg(
        F.lit(wave.number).alias("wave"),
        F.lit(wave.files).cast("long").alias("files"),
        F.lit(wave.total_bytes).cast("long").alias("total_bytes"),
        F.count_if(has_status(rules.COMPLETED)).alias("completed"),
        F.count_if(has_status(rules.FAILED)).alias("failed"),
        F.lit(files_left).cast("long").alias("files_left"),
    )
