"""Update the document table from the streams of submitted parse runs and their status events.

Only a document's latest run applies, and while that run is pending the document shows its values
from before any run. This requires two tables in addition to the run outcomes: each document's
latest run, and a snapshot of its rows taken before an outcome first overwrote them.
"""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill import rules
from textmill.functions.times import utc_now
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.runs import latest_runs
from textmill.operators.updates import apply_run_outcomes, tag_runs
from textmill.schemas import DOCUMENT_COLUMNS, DOCUMENTS, OUTCOME_COLUMNS, PARSE_RUNS
from textmill.sources.scratch import stage
from textmill.sources.store import DocumentStore
from textmill.sources.table import partition_filter
from textmill.streaming.runs import start_run_outcomes


def start_tracking(
    runs: DataFrame,
    events: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    interval: timedelta | None = None,
    *,
    clock: Callable[[], datetime] = utc_now,
    deadline: timedelta = rules.PARSE_TIMEOUT,
) -> StreamingQuery:
    """Record each document's latest run when it is submitted, finishes or times out.

    Regardless of arrival order, the final table matches the result of
    :func:`textmill.plans.outcomes.track_runs`. This function wraps
    :func:`textmill.streaming.runs.start_run_outcomes`, so do not run both.
    """
    record_outcomes = partial(_record_outcomes, store)
    options = {"clock": clock, "deadline": deadline, "on_outcomes": record_outcomes}
    return start_run_outcomes(runs, events, store, checkpoint, interval, **options)


def _record_outcomes(store: DocumentStore, outcomes: DataFrame, scratch: str) -> None:
    latest_runs_table = store.table(
        "latest_runs", PARSE_RUNS, store.by_hash("document_id")
    )
    original_rows_table = store.table(
        "original_rows", DOCUMENTS, store.by_hash("document_id")
    )
    partition_predicate = partition_filter(latest_runs_table.parts_for(outcomes))

    batch_runs = latest_runs(outcomes.select(*PARSE_RUNS.names))
    existing_runs = latest_runs_table.read(within=partition_predicate).join(
        batch_runs, "document_id", "left_semi"
    )
    latest_per_document = latest_runs(batch_runs.unionByName(existing_runs))
    latest_outcomes = stage(
        outcomes.join(latest_per_document, "run_id", "left_semi"), scratch
    )
    latest_runs_table.upsert(latest_outcomes, "document_id")

    is_decided = F.isnotnull("decided_at")
    original_rows = original_rows_table.read(within=partition_predicate)
    ids_to_snapshot = latest_outcomes.filter(is_decided).select("document_id")
    ids_to_snapshot = ids_to_snapshot.join(
        original_rows.select("document_id").distinct(), "document_id", "left_anti"
    )
    rows_to_restore = tag_runs(original_rows, latest_outcomes.filter(~is_decided))
    with store.documents.turn():
        original_rows_table.append(
            join_skewed_lookup(
                store.documents.read(), ids_to_snapshot, "document_id", "left_semi"
            )
        )
        store.documents.apply(
            lambda docs: _plan_document_changes(docs, latest_outcomes, rows_to_restore)
        )


def _plan_document_changes(
    docs: DataFrame, latest_outcomes: DataFrame, rows_to_restore: DataFrame
) -> DataFrame:
    # Restore snapshots only for rows that still exist, so deleted rows stay deleted.
    identity_key = F.struct(
        *(name for name in DOCUMENT_COLUMNS if name not in OUTCOME_COLUMNS)
    )
    updated_rows = apply_run_outcomes(docs, latest_outcomes).withColumn(
        "identity", identity_key
    )
    rows_to_restore = rows_to_restore.withColumn("identity", identity_key)
    updated_rows = join_skewed_lookup(
        updated_rows,
        rows_to_restore.select("identity", F.lit(True).alias("saved")).distinct(),
        "identity",
    )
    action = F.when(F.col("saved"), rules.DELETED).otherwise(rules.UPDATED)
    inserts = join_skewed_lookup(
        rows_to_restore,
        updated_rows.select("identity").distinct(),
        "identity",
        "left_semi",
    )
    inserts = inserts.withColumn(rules.ACTION_COLUMN, F.lit(rules.INSERTED))
    return updated_rows.withColumn(rules.ACTION_COLUMN, action).unionByName(
        inserts, allowMissingColumns=True
    )
