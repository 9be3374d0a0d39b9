"""Match the stream of submitted parse runs with the stream of their status events.

A stream-stream join would need a watermark and would drop late data. Instead, an outcomes table
stores each run's earliest terminal event so far, which a late event can still correct. Events that
arrive before their run are buffered in a second table. Both are partitioned by run ID, and each
micro-batch reads only its runs' partitions. An empty trigger reads only a third, small table of
open runs.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textmill import rules
from textmill.functions.status import has_status
from textmill.functions.times import utc_now
from textmill.operators.keyed import join_skewed_lookup
from textmill.operators.runs import resolve_outcomes, filter_terminal_events
from textmill.operators.updates import replace_rows
from textmill.schemas import (
    LONG,
    PARSE_RUNS,
    RUN_EVENTS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from textmill.sources.scratch import stage, temporary_workspace
from textmill.sources.store import DocumentStore
from textmill.sources.table import ROW_LOCATION_COLUMN, Table, partition_filter
from textmill.streaming.runner import with_heartbeat, start_foreach_batch

RUN_OUTCOMES_SCHEMA = build_schema(
    run_id=STRING,
    document_id=STRING,
    parse_status=STRING,
    parsed_content=STRING,
    parse_metadata=STRING,
    decided_at=TIMESTAMP,
    submitted_at=TIMESTAMP,
    event_id=LONG,
)


def run_outcomes(store: DocumentStore) -> Table:
    """Return the table with one row per run, including the event that decided its outcome."""
    return store.table("run_outcomes", RUN_OUTCOMES_SCHEMA, store.by_hash("run_id"))


def early_events(store: DocumentStore) -> Table:
    """Return the table of terminal events whose run has not arrived yet."""
    return store.table("early_events", RUN_EVENTS, store.by_hash("run_id"))


def open_runs(store: DocumentStore) -> Table:
    """Return the table of runs that have neither finished nor timed out."""
    return store.table("open_runs", PARSE_RUNS)


def start_run_outcomes(
    runs: DataFrame,
    events: DataFrame,
    store: DocumentStore,
    checkpoint: str,
    interval: timedelta | None = None,
    *,
    clock: Callable[[], datetime] = utc_now,
    deadline: timedelta = rules.PARSE_TIMEOUT,
    on_outcomes: Callable[[DataFrame, str], None] | None = None,
) -> StreamingQuery:
    """Start a query that keeps :func:`run_outcomes` up to date.

    Runs time out according to ``clock``, even when no data arrives. ``on_outcomes`` receives the
    outcomes of each micro-batch's runs and a scratch directory; it must be idempotent.
    """
    outcomes_table = run_outcomes(store)
    early_events_table = early_events(store)
    open_runs_table = open_runs(store)

    def process_batch(batch: DataFrame) -> None:
        now = clock()
        with temporary_workspace(store.spark) as scratch:
            overdue_runs = open_runs_table.read().filter(
                F.col("submitted_at") <= now - deadline
            )
            staged_batch = stage(
                batch.unionByName(overdue_runs, allowMissingColumns=True), scratch
            )
            if not (partitions := outcomes_table.parts_for(staged_batch)):
                return
            partition_predicate = partition_filter(partitions)
            batch_run_ids = staged_batch.select("run_id").distinct()
            runs = (
                staged_batch.filter(F.isnull("event_id"))
                .select(*PARSE_RUNS.names)
                .distinct()
            )
            terminal_events = staged_batch.filter(F.isnotnull("event_id")).select(
                *RUN_EVENTS.names
            )
            all_terminal_events = terminal_events.unionByName(
                early_events_table.read(within=partition_predicate)
            )
            outcomes_table.apply(
                lambda existing: _plan_outcome_upserts(
                    existing, batch_run_ids, runs, all_terminal_events, now, deadline
                ),
                partition_predicate,
            )

            batch_outcomes = outcomes_table.read(within=partition_predicate).join(
                batch_run_ids, "run_id", "left_semi"
            )
            early_events_table.apply(
                lambda existing: _plan_unmatched_event_changes(
                    existing, terminal_events, batch_outcomes.select("run_id")
                ),
                partition_predicate,
            )
            if on_outcomes is not None:
                on_outcomes(batch_outcomes, scratch)
            # Update open runs last so that overdue runs are reprocessed after an interruption.
            open_runs_table.apply(
                lambda existing: _plan_open_run_changes(existing, batch_outcomes)
            )

    runs_and_events = runs.unionByName(
        filter_terminal_events(events), allowMissingColumns=True
    )
    return start_foreach_batch(
        with_heartbeat(runs_and_events), process_batch, checkpoint, interval
    )


def _plan_outcome_upserts(
    existing_outcomes: DataFrame,
    batch_run_ids: DataFrame,
    runs: DataFrame,
    terminal_events: DataFrame,
    now: datetime,
    deadline: timedelta,
) -> DataFrame:
    decision_key = F.struct("decided_at", "event_id")
    existing_runs = existing_outcomes.select(
        *PARSE_RUNS.names, ROW_LOCATION_COLUMN, decision_key.alias("held")
    )
    runs = existing_runs.join(batch_run_ids, "run_id", "left_semi").unionByName(
        runs.join(existing_outcomes, "run_id", "left_anti"), allowMissingColumns=True
    )
    is_newly_decided = F.isnull("held.decided_at") & F.isnotnull("decided_at")
    has_earlier_event = F.isnotnull("event_id") & (
        F.isnull("held.event_id") | (decision_key < F.col("held"))
    )
    return (
        resolve_outcomes(runs, terminal_events, now, deadline)
        .filter(F.isnull(ROW_LOCATION_COLUMN) | is_newly_decided | has_earlier_event)
        .withColumn(
            rules.ACTION_COLUMN,
            F.nvl2(ROW_LOCATION_COLUMN, F.lit(rules.UPDATED), F.lit(rules.INSERTED)),
        )
    )


def _plan_unmatched_event_changes(
    buffered_events: DataFrame, terminal_events: DataFrame, known_run_ids: DataFrame
) -> DataFrame:
    unmatched_events = join_skewed_lookup(
        terminal_events, known_run_ids, "run_id", "left_anti"
    ).distinct()
    matched_events = join_skewed_lookup(
        buffered_events.drop("content"), known_run_ids, "run_id", "left_semi"
    )
    return replace_rows(
        matched_events, unmatched_events.join(buffered_events, "event_id", "left_anti")
    )


def _plan_open_run_changes(
    existing_open_runs: DataFrame, batch_outcomes: DataFrame
) -> DataFrame:
    is_open = has_status(rules.PROCESSING)
    closed_runs = existing_open_runs.join(
        batch_outcomes.filter(~is_open), "run_id", "left_semi"
    )
    return replace_rows(
        closed_runs,
        batch_outcomes.filter(is_open).join(existing_open_runs, "run_id", "left_anti"),
    )
