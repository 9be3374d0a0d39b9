"""Update the document table and its counts from streams of status changes and delete requests.

Run at most one of these streams per store: a single writer must track each document's latest change.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill import rules
from textmill.operators.listing import dashboard, count_documents
from textmill.operators.lookups import is_valid_id
from textmill.operators.updates import (
    CHANGE_ORDER,
    apply_results,
    delete_documents,
    latest_changes,
)
from textmill.schemas import (
    BOOLEAN,
    LONG,
    STATUS_CHANGES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from textmill.sources.scratch import stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.sources.table import (
    PARTITION_COLUMN,
    Table,
    partition_filter,
    part_of_file,
)
from textmill.streaming.runner import with_heartbeat, start_foreach_batch

REFRESH_INTERVAL = timedelta(seconds=5)

APPLIED_CHANGES_SCHEMA = build_schema(
    document_id=STRING, changed_at=TIMESTAMP, change_id=LONG
)
INVALID_REQUESTS_SCHEMA = build_schema(request_id=LONG, document_id=STRING)
LIVE_COUNTS_SCHEMA = build_schema(
    scope=STRING,
    total=LONG,
    pdfs=LONG,
    images=LONG,
    audio=LONG,
    processing=LONG,
    completed=LONG,
    failed=LONG,
    any_processing=BOOLEAN,
)


def invalid_requests(store: DocumentStore) -> Table:
    """Return the dead-letter table for streamed delete requests with an invalid document ID."""
    return store.table(
        "invalid_requests", INVALID_REQUESTS_SCHEMA, store.by_hash("request_id")
    )


def live_counts(store: DocumentStore) -> Table:
    """Return the table that holds the published dashboard counts."""
    return store.table("live_counts", LIVE_COUNTS_SCHEMA)


def start_table_changes(
    status_changes_df: DataFrame,
    delete_requests_df: DataFrame,
    store: DocumentStore,
    checkpoint_location: str,
    interval: timedelta | None = None,
    *,
    require_uuid: bool = True,
) -> StreamingQuery:
    """Apply streamed changes and deletes. Changes never insert rows, so deleted rows stay deleted."""
    requests_df = delete_requests_df.select(*INVALID_REQUESTS_SCHEMA.names)

    def process_batch(batch_df: DataFrame) -> None:
        deletes_df = batch_df.filter(F.isnotnull("request_id"))
        is_valid = is_valid_id(require_uuid)
        _apply_batch(
            store, batch_df.filter(F.isnull("request_id")), deletes_df.filter(is_valid)
        )
        invalid_df = (
            deletes_df.filter(~is_valid)
            .select(*INVALID_REQUESTS_SCHEMA.names)
            .distinct()
        )
        invalid_requests(store).upsert(invalid_df, "request_id")

    events_df = status_changes_df.unionByName(requests_df, allowMissingColumns=True)
    return start_foreach_batch(events_df, process_batch, checkpoint_location, interval)


def start_live_counts(
    status_changes_df: DataFrame,
    store: DocumentStore,
    checkpoint_location: str,
    interval: timedelta | None = REFRESH_INTERVAL,
    *,
    page_size: int = rules.PAGE_SIZE,
) -> StreamingQuery:
    """Apply streamed changes and refresh :func:`live_counts` whenever the table changes.

    The table's files are listed on every trigger, so writes from other jobs are counted too. Counts
    are cached per partition and recomputed only for partitions whose files changed.
    """
    table = store.documents
    previous_files: set[str] | None = None
    partition_counts: dict[int, Row] = {}

    def process_batch(batch_df: DataFrame) -> None:
        nonlocal previous_files, partition_counts
        if not batch_df.isEmpty():
            _apply_batch(store, batch_df)
        with table.turn():
            current_files = table.files()
            if current_files != previous_files:
                changed_partitions = set(
                    map(part_of_file, current_files ^ (previous_files or set()))
                )
                counts_df = count_documents(
                    table.read(
                        PARTITION_COLUMN, within=partition_filter(changed_partitions)
                    ),
                    PARTITION_COLUMN,
                )
                partition_counts = {
                    part: row
                    for part, row in partition_counts.items()
                    if part not in changed_partitions
                }
                partition_counts |= {
                    row[PARTITION_COLUMN]: row for row in counts_df.collect()
                }
                live_counts(store).upsert(
                    _build_dashboard(table, partition_counts, page_size), "scope"
                )
                previous_files = current_files

    return start_foreach_batch(
        with_heartbeat(status_changes_df), process_batch, checkpoint_location, interval
    )


def _build_dashboard(
    table: Table, partition_counts: dict[int, Row], page_size: int
) -> DataFrame:
    latest_partitions, row_count = [], 0
    for part in sorted(partition_counts, reverse=True):
        if row_count < page_size:
            latest_partitions.append(part)
            row_count += partition_counts[part].total
    totals = {
        name: sum(row[name] for row in partition_counts.values())
        for name in LIVE_COUNTS_SCHEMA.names[1:-1]
    }
    totals_df = table.spark.range(0, 1, 1, 1).select(
        *(F.lit(value).cast("long").alias(name) for name, value in totals.items()),
        F.lit(totals["processing"] > 0).alias("any_processing"),
    )
    return dashboard(
        table.read(within=partition_filter(latest_partitions)), page_size, totals_df
    )


def _apply_batch(
    store: DocumentStore, changes_df: DataFrame, deletes_df: DataFrame | None = None
) -> None:
    """Apply a micro-batch, skipping changes that are no newer than a document's last applied change.

    The last applied change is tracked in a table because streaming state would also have to hold the
    text. That table is written second, so a failure between the two writes reapplies the batch.
    """
    applied_table = store.table(
        "applied_changes", APPLIED_CHANGES_SCHEMA, store.by_hash("document_id")
    )
    ordering_key = F.struct(*CHANGE_ORDER)
    with temporary_workspace(store.spark) as scratch_dir:
        latest_df = stage(
            latest_changes(changes_df.select(*STATUS_CHANGES.names)), scratch_dir
        )
        applied_df = applied_table.read(
            within=partition_filter(applied_table.parts_for(latest_df))
        )
        pending_df = latest_df.join(
            applied_df.select("document_id", ordering_key.alias("applied")),
            "document_id",
            "left",
        )
        pending_df = pending_df.filter(
            F.isnull("applied") | (ordering_key > F.col("applied"))
        )
        if deletes_df is not None:
            deletes_df = deletes_df.select("document_id").distinct()
            pending_df = pending_df.join(deletes_df, "document_id", "left_anti")

        def plan_changes(documents_df: DataFrame) -> DataFrame:
            updated_df = apply_results(documents_df, pending_df)
            if deletes_df is None:
                return updated_df
            return updated_df.unionByName(
                delete_documents(documents_df, deletes_df), allowMissingColumns=True
            )

        store.documents.apply(plan_changes)
        applied_table.upsert(pending_df, "document_id")
