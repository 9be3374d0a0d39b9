"""Ingestion: validate uploads, store their content, register them and extract their text."""

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.status import has_status, is_non_empty, upload_outcome
from textmill.functions.times import add_duration, utc_now
from textmill.models import Loader, Models
from textmill.operators import intake
from textmill.operators.extraction import extract_text, run_inference
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.updates import apply_results
from textmill.schemas import (
    DOCUMENT_COLUMNS,
    LONG,
    PARSE_RUNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from textmill.sources.folder import write_files
from textmill.sources.scratch import checkpoint_rows, stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.sources.table import PARTITION_COLUMN, Table, partition_filter

# Backfilled rows are timestamped with the job's start time, which can precede the file's upload.
BACKFILL_HEAD_START = timedelta(days=1)

UPLOAD_LOG_SCHEMA = build_schema(
    upload_id=LONG,
    received_at=TIMESTAMP,
    filename=STRING,
    size_bytes=LONG,
    file_type=STRING,
    document_id=STRING,
    volume_path=STRING,
    reject_reason=STRING,
    store_error=STRING,
)


@dataclass(frozen=True)
class IngestResult:
    """The result of ingesting a batch of uploads, as upload log rows."""

    log: DataFrame

    def stored(self) -> DataFrame:
        """Return the uploads that have a stored file and a document row."""
        return self.log.filter(F.isnull("reject_reason") & F.isnull("store_error"))

    def receipts(self) -> DataFrame:
        """Return the response to send for each stored upload."""
        return intake.build_upload_receipts(self.stored())

    def rejected(self) -> DataFrame:
        """Return the uploads that failed validation, with the rejection reason."""
        return self._failed("reject_reason")

    def unstored(self) -> DataFrame:
        """Return the valid uploads whose file could not be written. They have no document row."""
        return self._failed("store_error")

    def documents(self, store: DocumentStore) -> DataFrame:
        """Return the current document rows for the stored uploads, each with its ``upload_id``."""
        ids = self.stored().select("document_id", "upload_id")
        docs = join_skewed_lookup(store.documents.read(), ids, "document_id", "inner")
        return docs.select("upload_id", *DOCUMENT_COLUMNS)

    def _failed(self, reason_column: str) -> DataFrame:
        return self.log.filter(F.isnotnull(reason_column)).select(
            "upload_id", "filename", reason_column
        )


class _RegistrationResult(NamedTuple):
    intake: IngestResult
    waiting: DataFrame
    within: Column


def upload_log(store: DocumentStore) -> Table:
    """Return the table that logs every upload, whether or not it was stored."""
    return store.table("upload_log", UPLOAD_LOG_SCHEMA, store.by_time("received_at"))


def get_submitted_runs_table(store: DocumentStore) -> Table:
    """Return the table of parse runs started by :func:`submit`, for the jobs that track them."""
    return store.table("parse_runs", PARSE_RUNS, store.by_hash("document_id"))


def register(
    uploads: DataFrame, store: DocumentStore, max_bytes: int = rules.MAX_UPLOAD_BYTES
) -> IngestResult:
    """Store valid uploads and add a ``processing`` row for each. Invalid uploads are only logged.

    An upload provides either its bytes in ``content`` or a ``source`` file to copy. The uploads are
    read once. Redeliveries are deduplicated only after the write, which skips existing files,
    because deduplicating first would shuffle all of the file content.
    """
    with temporary_workspace(store.spark) as scratch_dir:
        return _register_uploads(uploads, store, max_bytes, scratch_dir).intake


def ingest(
    uploads: DataFrame,
    store: DocumentStore,
    models: Models,
    max_bytes: int = rules.MAX_UPLOAD_BYTES,
) -> IngestResult:
    """:func:`register` the uploads, then extract and record the text of those still processing."""
    store.documents.overwriter()
    with temporary_workspace(store.spark) as scratch_dir:
        result, pending, partition_predicate = _register_uploads(
            uploads, store, max_bytes, scratch_dir
        )
        _record_outcomes(
            store,
            stage(_extract_outcomes(pending, store, models), scratch_dir),
            partition_predicate,
        )
    return result


def submit(
    uploads: DataFrame,
    store: DocumentStore,
    service: Loader,
    models: Models,
    *,
    now: datetime | None = None,
    max_bytes: int = rules.MAX_UPLOAD_BYTES,
) -> IngestResult:
    """Like :func:`ingest`, but submit PDFs and images to a parsing service asynchronously.

    ``service`` loads a function that maps ``(content, file_type, upload_id)`` to a run id. The row
    stays ``processing`` with that id as its metadata, and the run is recorded in the table from
    :func:`get_submitted_runs_table`. Documents that already have a run there are not resubmitted.
    """
    store.documents.overwriter()
    is_document = F.col("file_type").isin(*rules.DOCUMENT_TYPES)
    runs_table = get_submitted_runs_table(store)
    with temporary_workspace(store.spark) as scratch_dir:
        result, pending, partition_predicate = _register_uploads(
            uploads, store, max_bytes, scratch_dir
        )
        documents = pending.filter(is_document & ~is_non_empty("parse_metadata"))
        runs_predicate = partition_filter(runs_table.parts_for(documents))
        responses = run_inference(
            documents.join(
                runs_table.read(within=runs_predicate), "document_id", "left_anti"
            ),
            service,
            folder=store.folder,
            arguments=("file_type", "upload_id"),
            tasks=models.tasks,
            calls_per_task=models.calls_per_task,
        )
        run_columns = {
            "run_id": F.col("result"),
            "submitted_at": F.lit(now or utc_now()),
        }
        responses = stage(responses.withColumns(run_columns), scratch_dir)
        runs_table.append(responses.filter(F.isnotnull("run_id")))

        submitted = (
            runs_table.read(within=runs_predicate)
            .join(documents, "document_id", "left_semi")
            .select(
                "document_id",
                F.lit(rules.PROCESSING).alias("parse_status"),
                F.lit("").alias("parsed_content"),
                F.col("run_id").alias("parse_metadata"),
            )
        )
        failed = _build_outcomes(
            responses.filter(F.isnotnull("error_message")), "result"
        )
        speech_outcomes = stage(
            _extract_outcomes(pending.filter(~is_document), store, models), scratch_dir
        )
        _record_outcomes(
            store,
            submitted.unionByName(failed).unionByName(speech_outcomes),
            partition_predicate,
        )
    return result


def _register_uploads(
    uploads: DataFrame, store: DocumentStore, max_bytes: int, scratch_dir: str
) -> _RegistrationResult:
    uploads_with_ids = intake.assign_document_id_and_path(
        intake.check_uploads(uploads, max_bytes=max_bytes), store.mount
    )
    metadata_columns = [
        name for name in UPLOAD_LOG_SCHEMA.names if name != "store_error"
    ]
    payload_column = "content" if "content" in uploads.columns else "source"
    valid_payload = F.when(F.isnull("reject_reason"), F.col(payload_column)).alias(
        payload_column
    )
    files = uploads_with_ids.select(
        *metadata_columns, store.locate().alias("location"), valid_payload
    )
    write_results = write_files(files, store.folder, overwrite=False)
    error_if_all_failed = F.when(
        F.bool_and(F.isnotnull("store_error")), F.min("store_error")
    )
    log_entries = write_results.groupBy(*metadata_columns).agg(
        error_if_all_failed.alias("store_error")
    )
    result = IngestResult(checkpoint_rows(log_entries))
    upload_log(store).upsert(result.log, "upload_id")

    table, stored = store.documents, result.stored()
    lookback_start = result.log.agg(
        add_duration(F.min("received_at"), -BACKFILL_HEAD_START)
    )
    partition_predicate = F.col(PARTITION_COLUMN) >= min(
        table.parts_for(lookback_start.toDF("upload_timestamp"))
    )
    with table.turn():
        docs = table.read(within=partition_predicate).drop("parsed_content")
        existing_docs = stage(
            join_skewed_lookup(
                docs, stored.select("document_id"), "document_id", "left_semi"
            ),
            scratch_dir,
        )
        table.append(intake.register_documents(existing_docs, stored))
        if not existing_docs.filter(intake.is_named_after_file()).isEmpty():
            table.apply(
                partial(intake.reclaim_documents, stored=stored), partition_predicate
            )
    document_states = existing_docs.groupBy("document_id").agg(
        F.bool_or(has_status(rules.PROCESSING)).alias("is_open"),
        F.max("parse_metadata").alias("parse_metadata"),
    )
    pending = stored.join(document_states, "document_id", "left").filter(
        "is_open IS NOT FALSE"
    )
    required_columns = ["document_id", "upload_id", "file_type", "parse_metadata"]
    return _RegistrationResult(
        result,
        pending.select(*required_columns, store.locate().alias("location")),
        partition_predicate,
    )


def _extract_outcomes(
    pending: DataFrame, store: DocumentStore, models: Models
) -> DataFrame:
    return _build_outcomes(
        extract_text(pending, models, store.folder), "extracted_text"
    )


def _build_outcomes(results: DataFrame, text_column: str) -> DataFrame:
    outcome_columns = upload_outcome(text_column, "error_message")
    return results.withColumns(outcome_columns).select("document_id", *outcome_columns)


def _record_outcomes(
    store: DocumentStore, outcomes: DataFrame, partition_predicate: Column
) -> None:
    store.documents.apply(
        partial(apply_results, results=outcomes, protect_completed=True),
        partition_predicate,
    )
