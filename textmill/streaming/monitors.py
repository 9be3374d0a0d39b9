"""Windowed metrics over the upload and status change streams.

By default, each row is counted once no matter how late it arrives, so every ID stays in state
indefinitely. Set ``max_lateness`` to an hour or more to add a watermark that evicts older state
and drops late rows.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill import rules
from textmill.functions.status import has_status
from textmill.functions.times import micros
from textmill.operators.intake import check_uploads, file_type_error
from textmill.schemas import DOUBLE, LONG, TIMESTAMP, build_schema
from textmill.sources.store import DocumentStore
from textmill.sources.table import Table
from textmill.streaming.runner import start_foreach_batch

WINDOW_DURATION = timedelta(hours=1)
SLIDE_DURATION = timedelta(minutes=15)

UPLOAD_WINDOWS_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    accepted=LONG,
    accepted_bytes=LONG,
    rejected_type=LONG,
    rejected_size=LONG,
)
FAILURE_RATES_SCHEMA = build_schema(
    window_start=TIMESTAMP,
    outcomes=LONG,
    failures=LONG,
    failure_share=DOUBLE,
    failed_documents=LONG,
)


def upload_windows(store: DocumentStore) -> Table:
    """Return the table of hourly upload metrics."""
    return store.table(
        "upload_windows", UPLOAD_WINDOWS_SCHEMA, store.by_time("window_start")
    )


def failure_rates(store: DocumentStore) -> Table:
    """Return the table of failure metrics per one-hour sliding window."""
    return store.table(
        "failure_rates", FAILURE_RATES_SCHEMA, store.by_time("window_start")
    )


def start_upload_windows(
    uploads: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    interval: timedelta | None = None,
    *,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Stream accepted file and byte counts, and rejections by cause, to :func:`upload_windows`."""
    is_accepted = F.isnull("reject_reason")
    has_invalid_type = file_type_error().isNotNull()
    upload_metadata = uploads.select(
        "upload_id", "received_at", "filename", "size_bytes"
    )
    metrics = (
        check_uploads(
            _deduplicate_within_watermark(
                upload_metadata, ["upload_id"], "received_at", max_lateness
            )
        )
        .groupBy(F.window("received_at", _format_interval(WINDOW_DURATION)))
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.sum(F.when(is_accepted, F.col("size_bytes")).otherwise(0)).alias(
                "accepted_bytes"
            ),
            F.count_if(has_invalid_type).alias("rejected_type"),
            F.count_if(~is_accepted & ~has_invalid_type).alias("rejected_size"),
        )
        .withColumn("window_start", F.col("window.start"))
    )
    upsert_metrics = partial(upload_windows(store).upsert, key="window_start")
    return start_foreach_batch(metrics, upsert_metrics, checkpoint, interval)


def start_failure_rates(
    status_changes: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    interval: timedelta | None = None,
    *,
    max_lateness: timedelta | None = None,
) -> StreamingQuery:
    """Stream metrics to :func:`failure_rates` for one-hour windows sliding every 15 minutes."""
    is_failed = has_status(*rules.FAILURE_STATUSES)
    event_micros = F.unix_micros("changed_at")
    latest_start_micros = event_micros - F.pmod(
        event_micros, F.lit(micros(SLIDE_DURATION))
    )
    window_starts = [
        F.timestamp_micros(latest_start_micros - micros(i * SLIDE_DURATION))
        for i in range(WINDOW_DURATION // SLIDE_DURATION)
    ]
    # Streaming does not support distinct counts, so deduplicate and then count. Each change emits
    # one marker row for itself and, if it failed, one for its document in each window it falls in.
    null_hour = F.lit(None).cast(TIMESTAMP)
    markers = (
        status_changes.filter(is_failed | has_status(rules.COMPLETED))
        .withColumn(
            "hour",
            F.explode_outer(F.when(is_failed, F.array(null_hour, *window_starts))),
        )
        .select(
            F.when(F.isnull("hour"), F.col("change_id")).alias("change_id"),
            "document_id",
            "hour",
            "changed_at",
            is_failed.alias("failed"),
        )
    )
    metrics = (
        _deduplicate_within_watermark(
            markers, ["change_id", "document_id", "hour"], "changed_at", max_lateness
        )
        .select(
            "*",
            F.window(
                "changed_at",
                _format_interval(WINDOW_DURATION),
                _format_interval(SLIDE_DURATION),
            ),
        )
        .groupBy("window")
        .agg(
            F.count("change_id").alias("outcomes"),
            F.count_if(F.isnotnull("change_id") & F.col("failed")).alias("failures"),
            F.count_if(F.col("hour") == F.col("window.start")).alias(
                "failed_documents"
            ),
        )
        .withColumn("failure_share", F.col("failures") / F.col("outcomes"))
        .withColumn("window_start", F.col("window.start"))
    )
    upsert_metrics = partial(failure_rates(store).upsert, key="window_start")
    return start_foreach_batch(metrics, upsert_metrics, checkpoint, interval)


def _deduplicate_within_watermark(
    stream: DataFrame,
    keys: list[str],
    event_time_column: str,
    max_lateness: timedelta | None,
) -> DataFrame:
    # Streaming deduplication has no map-side step, so a heavily duplicated row would skew one task.
    pre_deduplicated = stream.mapInArrow(
        partial(_deduplicate_arrow_batches, keys), stream.schema
    )
    if max_lateness is None:
        return pre_deduplicated.dropDuplicates(keys)
    # A document's marker row must stay in state for the full duration of its window.
    watermarked = pre_deduplicated.withWatermark(
        event_time_column, _format_interval(max(max_lateness, WINDOW_DURATION))
    )
    return watermarked.dropDuplicatesWithinWatermark(keys)


def _deduplicate_arrow_batches(
    keys: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indexed_keys = pa.table(batch.select(keys)).append_column(
            "row", [np.arange(batch.num_rows)]
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("row", "min")]
        )
        yield batch.take(first_indices["row_min"].combine_chunks())


def _format_interval(duration: timedelta) -> str:
    return f"{micros(duration)} microseconds"
