"""Update the document table with outcomes reported by workers, models and remote parse runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from textmill import rules
from textmill.functions.times import utc_now
from textmill.operators import updates
from textmill.operators.replies import get_latest_reply_outcomes
from textmill.operators.runs import latest_runs, resolve_outcomes
from textmill.sources.store import DocumentStore
from textmill.sources.table import ReportBuilder, WriteResult


def record_changes(
    store: DocumentStore,
    status_changes: DataFrame,
    protect_completed: bool = False,
    report: ReportBuilder | None = None,
) -> WriteResult:
    """Apply status changes as if they were processed sequentially in timestamp order.

    With ``protect_completed``, further changes to a row are ignored once it is completed.
    """
    select_changes = (
        updates.first_completions if protect_completed else updates.latest_changes
    )
    results = select_changes(status_changes)
    return store.documents.apply(
        lambda docs: updates.apply_results(docs, results, protect_completed),
        report=report,
    )


def record_replies(
    store: DocumentStore, parser_replies: DataFrame, speech_replies: DataFrame
) -> WriteResult:
    """Update each document with the text or error from its latest raw model reply."""
    results = get_latest_reply_outcomes(parser_replies, speech_replies)
    return store.documents.apply(lambda docs: updates.apply_results(docs, results))


def record_submissions(store: DocumentStore, runs: DataFrame) -> WriteResult:
    """Tag each document with the id of its latest parse run."""
    return store.documents.apply(lambda docs: updates.tag_runs(docs, latest_runs(runs)))


def track_runs(
    store: DocumentStore,
    runs: DataFrame,
    events: DataFrame,
    *,
    now: datetime | None = None,
    deadline: timedelta = rules.PARSE_TIMEOUT,
    report: ReportBuilder | None = None,
) -> WriteResult:
    """Record the outcome of each document's latest run, or just the run id if still in progress."""
    outcomes = resolve_outcomes(latest_runs(runs), events, now or utc_now(), deadline)
    return store.documents.apply(
        lambda docs: updates.apply_run_outcomes(docs, outcomes), report=report
    )
