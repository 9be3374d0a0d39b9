"""Extract text from uploads and stored files as they arrive.

Directories are polled on every trigger. Spark's file source would skip empty files and names that
start with ``_`` or ``.``, ignore all top-level files if a ``key=value`` subdirectory exists, and
keep every path it has seen in memory. Files must be fully written before they are moved in.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill.functions.times import utc_now
from textmill.models import Models
from textmill.operators.intake import uploads_from_files
from textmill.plans.backfill import RECORDINGS_SCOPE, BackfillScope, backfill
from textmill.plans.ingest import ingest
from textmill.schemas import LONG, STRING, TIMESTAMP, build_schema
from textmill.sources.folder import list_files
from textmill.sources.scratch import stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.streaming.runner import start_foreach_batch, create_heartbeat_stream

SEEN_UPLOADS_SCHEMA = build_schema(upload_id=LONG, received_at=TIMESTAMP)
SEEN_FILES_SCHEMA = build_schema(
    volume_path=STRING, modified_at=TIMESTAMP, size_bytes=LONG
)


def start_ingest(
    uploads_df: DataFrame,
    store: DocumentStore,
    models: Models,
    checkpoint_location: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Ingest a stream of uploads."""
    return start_foreach_batch(
        uploads_df,
        lambda batch_df: ingest(batch_df, store, models),
        checkpoint_location,
        interval,
    )


def watch_inbox(
    inbox_dir: str,
    store: DocumentStore,
    models: Models,
    checkpoint_location: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Ingest each file in an inbox directory once, retrying files that could not be stored."""
    seen_table = store.table(
        "seen_uploads", SEEN_UPLOADS_SCHEMA, store.by_time("received_at")
    )

    def process_batch(_: DataFrame) -> None:
        with temporary_workspace(store.spark) as scratch_dir:
            uploads_df = uploads_from_files(
                list_files(store.spark, inbox_dir, scratch_dir)
            )
            with seen_table.turn():
                new_uploads_df = stage(
                    uploads_df.join(seen_table.read(), "upload_id", "left_anti"),
                    scratch_dir,
                )
            if not new_uploads_df.isEmpty():
                seen_table.append(
                    ingest(new_uploads_df, store, models).log.filter(
                        F.isnull("store_error")
                    )
                )

    return start_foreach_batch(
        create_heartbeat_stream(store.spark),
        process_batch,
        checkpoint_location,
        interval,
    )


def start_backfill(
    files_df: DataFrame,
    store: DocumentStore,
    models: Models,
    checkpoint_location: str,
    interval: timedelta | None = None,
    *,
    scope: BackfillScope = RECORDINGS_SCOPE,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Backfill each micro-batch of newly stored files without reprocessing earlier files."""

    def process_batch(batch_df: DataFrame) -> None:
        backfill(store, models, files=batch_df, scope=scope, now=clock())

    return start_foreach_batch(files_df, process_batch, checkpoint_location, interval)


def watch_folder(
    store: DocumentStore,
    models: Models,
    checkpoint_location: str,
    interval: timedelta | None = None,
    *,
    scope: BackfillScope = RECORDINGS_SCOPE,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Poll the store's media directory and backfill each new file once."""
    seen_table = store.table(
        "seen_files", SEEN_FILES_SCHEMA, store.by_time("modified_at")
    )

    def process_batch(_: DataFrame) -> None:
        with temporary_workspace(store.spark) as scratch_dir:
            new_files_df = store.files(scratch_dir).join(
                seen_table.read(), SEEN_FILES_SCHEMA.names, "left_anti"
            )
            new_files_df = stage(new_files_df, scratch_dir)
            if not new_files_df.isEmpty():
                backfill(store, models, files=new_files_df, scope=scope, now=clock())
                seen_table.append(new_files_df)

    return start_foreach_batch(
        create_heartbeat_stream(store.spark),
        process_batch,
        checkpoint_location,
        interval,
    )
