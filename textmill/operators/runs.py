"""Track remote parse runs using their submissions and state events.

Nearly all events only report that a run is still in progress. These are filtered out at the scan.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.status import is_finished, is_stale
from textmill.functions.times import add_duration, seconds_between, utc_date
from textmill.operators.keyed import get_latest_per_key, join_skewed_lookup
from textmill.operators.ordered import order_rows


def latest_runs(runs: DataFrame) -> DataFrame:
    """Return the most recently submitted run for each document."""
    return get_latest_per_key(runs, ["document_id"], ["submitted_at", "run_id"])


def filter_terminal_events(events: DataFrame) -> DataFrame:
    """Return the events with a terminal state."""
    return events.filter(F.col("state").isin(*rules.TERMINAL_STATES))


def join_first_terminal_event(
    runs: DataFrame,
    events: DataFrame,
    event_columns: Sequence[str] = ("state",),
    deadline: timedelta | None = None,
) -> DataFrame:
    """Add ``ended_at``, ``event_id`` and ``event_columns`` from each run's first terminal event.

    Events before the submission, or more than ``deadline`` after it, are ignored. The added
    columns are null for runs with no matching terminal event.
    """
    submissions = runs.select("run_id", "submitted_at")
    terminal_events = join_skewed_lookup(
        filter_terminal_events(events), submissions, "run_id", "inner"
    )
    terminal_events = terminal_events.filter(F.col("ts") >= F.col("submitted_at"))
    if deadline is not None:
        terminal_events = terminal_events.filter(
            F.col("ts") <= add_duration("submitted_at", deadline)
        )
    earliest = F.min(
        F.struct(F.col("ts").alias("ended_at"), "event_id", *event_columns)
    )
    first_events = (
        terminal_events.groupBy("run_id")
        .agg(earliest.alias("first"))
        .select("run_id", "first.*")
    )
    return runs.join(first_events, "run_id", "left")


def resolve_outcomes(
    runs: DataFrame,
    events: DataFrame,
    now: datetime,
    deadline: timedelta = rules.PARSE_TIMEOUT,
) -> DataFrame:
    """Add each run's outcome columns, ``decided_at`` and the ``event_id`` of its terminal event.

    A run that does not end within the deadline times out once ``now`` reaches that deadline. Until
    then it is ``processing``, with its run id as metadata and a null ``decided_at``.
    """
    joined = join_first_terminal_event(
        runs, events, ["state", "content", "error"], deadline
    )
    succeeded = F.col("state") == rules.SUCCEEDED
    has_ended = F.isnotnull("ended_at")
    timeout_at = add_duration("submitted_at", deadline)
    is_overdue = timeout_at <= now
    timeout_message = rules.RUN_TIMEOUT_MESSAGE.format(
        minutes=deadline / timedelta(minutes=1)
    )
    outcome_columns = {
        "parse_status": F.when(succeeded, rules.COMPLETED)
        .when(has_ended | is_overdue, rules.ERROR)
        .otherwise(rules.PROCESSING),
        "parsed_content": F.coalesce(F.when(succeeded, F.col("content")), F.lit("")),
        "parse_metadata": F.when(succeeded, "")
        .when(has_ended, F.coalesce("error", F.lit(rules.RUN_FAILED_MESSAGE)))
        .when(is_overdue, timeout_message)
        .otherwise(F.col("run_id")),
        "decided_at": F.coalesce("ended_at", F.when(is_overdue, timeout_at)),
    }
    return joined.withColumns(outcome_columns).drop(
        "ended_at", "state", "content", "error"
    )


def find_late_results(
    runs: DataFrame,
    events: DataFrame,
    docs: DataFrame,
    deadline: timedelta = rules.PARSE_TIMEOUT,
) -> DataFrame:
    """Return the text of runs that succeeded after the deadline, flagged if it is still needed."""
    late_runs = join_first_terminal_event(runs, events, ["state", "content"]).filter(
        (F.col("state") == rules.SUCCEEDED)
        & (F.col("ended_at") > add_duration("submitted_at", deadline))
    )
    document_flags = docs.groupBy("document_id").agg(
        F.bool_and(~is_finished()).alias("still_needed")
    )
    return join_skewed_lookup(late_runs, document_flags, "document_id").select(
        "run_id",
        "document_id",
        F.col("ended_at").alias("finished_at"),
        F.coalesce("content", F.lit("")).alias("parsed_content"),
        F.coalesce("still_needed", F.lit(False)).alias("still_needed"),
    )


def find_stuck_parses(
    docs: DataFrame, runs: DataFrame, events: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return documents processing since ``cutoff`` or earlier, with their latest run's state."""
    stuck_docs = (
        docs.filter(is_stale(cutoff) & F.isnotnull("document_id"))
        .groupBy("document_id")
        .agg(F.min("upload_timestamp").alias("stuck_since"))
    )
    attempts = runs.groupBy("document_id").agg(
        F.count("*").alias("runs"),
        F.max_by("run_id", F.struct("submitted_at", "run_id")).alias("last_run_id"),
    )
    latest_events = events.groupBy(F.col("run_id").alias("last_run_id")).agg(
        F.max("ts").alias("last_seen_at"),
        F.max_by("state", F.struct("ts", "event_id")).alias("last_state"),
    )
    # Join documents without a run last, or their null run ids would all shuffle to one partition.
    run_states = attempts.join(stuck_docs, "document_id", "left_semi").join(
        latest_events, "last_run_id", "left"
    )
    return (
        stuck_docs.join(run_states, "document_id", "left")
        .fillna({"runs": 0})
        .select(
            "document_id",
            "stuck_since",
            "runs",
            "last_run_id",
            "last_seen_at",
            "last_state",
        )
    )


def compute_daily_latency(runs: DataFrame, events: DataFrame) -> DataFrame:
    """Compute outcome counts and exact latency percentiles of successful runs by submission day."""
    succeeded = F.col("state") == rules.SUCCEEDED
    latency_seconds = F.when(succeeded, seconds_between("submitted_at", "ended_at"))
    histogram = (
        join_first_terminal_event(runs, events)
        .groupBy(
            utc_date("submitted_at").alias("submit_day"),
            latency_seconds.alias("seconds"),
        )
        .agg(F.count("*").alias("size"), F.count_if(~succeeded).alias("failures"))
    )
    ordered = order_rows(histogram, [F.asc_nulls_last("seconds")], key="submit_day")
    daily_counts = ordered.saved.groupBy("submit_day").agg(
        F.sum("size").alias("runs"),
        F.sum(F.nvl2("seconds", "size", F.lit(0))).alias("succeeded"),
        F.sum("failures").alias("failed"),
    )
    daily_counts = daily_counts.withColumn(
        "unended", F.col("runs") - F.col("succeeded") - F.col("failed")
    )

    def percentile(percent: int) -> Column:
        # The longest duration for which under `percent`% of the day's successful runs were faster.
        return F.max(
            F.when(
                F.col("faster") * 100 < F.col("succeeded") * percent, F.col("seconds")
            )
        )

    cumulative_counts = ordered.with_sum_before("faster", "size").rows()
    return (
        join_skewed_lookup(cumulative_counts, daily_counts, "submit_day", "inner")
        .groupBy(*daily_counts.columns)
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def compute_daily_peak_concurrency(
    runs: DataFrame, events: DataFrame, deadline: timedelta = rules.PARSE_TIMEOUT
) -> DataFrame:
    """Compute the peak number of concurrent runs per submission day and when it was first reached.

    Each run contributes +1 at submission and -1 at its end or deadline, so concurrency is a
    running sum and needs no pairwise comparison of runs.
    """
    closed_at = F.coalesce("ended_at", add_duration("submitted_at", deadline))
    deltas = join_first_terminal_event(runs, events, (), deadline).select(
        F.stack(F.lit(2), "submitted_at", F.lit(1), closed_at, F.lit(-1)).alias(
            "instant", "step"
        )
    )
    net_deltas = deltas.groupBy("instant").agg(
        F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("submitted")
    )
    concurrency = F.col("open_before") + F.col("net")
    return (
        order_rows(net_deltas, ["instant"])
        .with_sum_before("open_before", "net")
        .rows()
        .filter(F.col("submitted") > 0)
        .groupBy(utc_date("instant").alias("submit_day"))
        .agg(
            F.sum("submitted").alias("runs"),
            F.max(concurrency).alias("peak_open"),
            F.min_by("instant", F.struct(-concurrency, "instant")).alias("peak_at"),
        )
    )
