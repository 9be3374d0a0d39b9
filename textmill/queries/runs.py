"""Queries on remote parse runs and their state events."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from textmill.operators import forecasts
from textmill.operators.estimates import find_frequent_runs
from textmill.operators.runs import (
    compute_daily_latency,
    compute_daily_peak_concurrency,
    find_late_results,
    find_stuck_parses,
)
from textmill.plans.outcomes import record_submissions, track_runs
from textmill.queries.sql_parts import (
    REFERENCE_TIMESTAMP,
    FINISHED_CONDITION,
    IDENTITY_COLUMNS_SQL,
    STUCK_CONDITION,
    utc_date_sql,
)
from textmill.rules import PARSE_TIMEOUT
from textmill.sources.export import ExportReader, create_scratch_store
from textmill.streaming.runs import run_outcomes, start_run_outcomes
from textmill.streaming.tracking import start_tracking

TRAINING_CUTOFF = datetime(2024, 1, 15, tzinfo=timezone.utc)

LATEST_RUNS = """(
    SELECT *, count(*) OVER (PARTITION BY document_id) AS runs FROM parse_runs
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY submitted_at DESC, run_id DESC) = 1
)"""
RUN_ENDS = """(
    SELECT r.*, ts, state, content, error, (epoch_us(ts) - epoch_us(submitted_at)) / 1e6 AS seconds,
           submitted_at + INTERVAL 300 SECOND AS due_at
    FROM parse_runs r
    LEFT JOIN (FROM run_events WHERE state IN ('SUCCEEDED', 'FAILED', 'CANCELED', 'CLOSED')) e
    ON e.run_id = r.run_id AND ts >= submitted_at
    QUALIFY row_number() OVER (PARTITION BY r.run_id ORDER BY ts, event_id) = 1
)"""


def tag_parse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document table with each document's latest run ID in ``parse_metadata``."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    record_submissions(store, export.table("parse_runs"))
    return store.documents.read()


TAGGED_RUNS_SQL = f"""
SELECT d.* REPLACE (coalesce(run_id, parse_metadata) AS parse_metadata)
FROM parsed_docs d LEFT JOIN {LATEST_RUNS} r ON d.document_id = r.document_id
"""


def stream_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each run's outcome (result, error or timeout) from the run and event streams."""
    export = ExportReader(spark, data_dir)
    store = create_scratch_store(spark)
    runs = export.stream("parse_runs")
    events = export.stream("run_events")
    checkpoint = store.checkpoint("run_outcomes")
    query = start_run_outcomes(
        runs, events, store, checkpoint, clock=lambda: export.clock
    )
    query.awaitTermination()
    return run_outcomes(store).read().drop("submitted_at", "event_id")


RUN_OUTCOMES_SQL = f"""
SELECT run_id, document_id, outcome[1] AS parse_status, outcome[2] AS parsed_content,
       outcome[3] AS parse_metadata,
       CASE WHEN seconds <= 300 THEN ts WHEN due_at <= {REFERENCE_TIMESTAMP} THEN due_at END AS decided_at
FROM (SELECT *, CASE
          WHEN seconds <= 300 AND state = 'SUCCEEDED' THEN ['completed', coalesce(content, ''), '']
          WHEN seconds <= 300 THEN ['error', '', coalesce(error, 'Query failed')]
          WHEN due_at <= {REFERENCE_TIMESTAMP} THEN ['error', '', 'Parsing timed out after 5 minutes']
          ELSE ['processing', '', run_id] END AS outcome
      FROM {RUN_ENDS})
"""


def track_parse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document table updated with the outcome or timeout of each document's latest run."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    track_runs(
        store, export.table("parse_runs"), export.table("run_events"), now=export.clock
    )
    return store.documents.read()


def stream_track_parse_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of :func:`track_parse_runs` on the run and event streams."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    runs = export.stream("parse_runs")
    events = export.stream("run_events")
    checkpoint = store.checkpoint("tracking")
    start_tracking(
        runs, events, store, checkpoint, clock=lambda: export.clock
    ).awaitTermination()
    return store.documents.read()


TRACKED_RUNS_SQL = f"""
SELECT {IDENTITY_COLUMNS_SQL},
       if(decided_at IS NULL, d.parsed_content, o.parsed_content) AS parsed_content,
       if(decided_at IS NULL, d.parse_status, o.parse_status) AS parse_status,
       coalesce(o.parse_metadata, d.parse_metadata) AS parse_metadata
FROM parsed_docs d
LEFT JOIN (FROM ({RUN_OUTCOMES_SQL}) WHERE run_id IN (SELECT run_id FROM {LATEST_RUNS})) o
ON d.document_id = o.document_id
"""


def salvage_late_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parse results that were never read because the run succeeded after the timeout."""
    export = ExportReader(spark, data_dir)
    runs = export.table("parse_runs")
    events = export.table("run_events")
    return find_late_results(runs, events, export.table("parsed_docs"))


LATE_RESULTS_SQL = f"""
SELECT run_id, document_id, ts AS finished_at, coalesce(content, '') AS parsed_content,
       document_id IN (SELECT document_id FROM parsed_docs WHERE document_id IS NOT NULL
                       GROUP BY 1 HAVING NOT bool_or({FINISHED_CONDITION})) AS still_needed
FROM {RUN_ENDS} WHERE state = 'SUCCEEDED' AND seconds > 300
"""


def stuck_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents stuck in processing, with the last event of their latest run."""
    export = ExportReader(spark, data_dir)
    runs = export.table("parse_runs")
    events = export.table("run_events")
    return find_stuck_parses(
        export.table("parsed_docs"), runs, events, export.clock - PARSE_TIMEOUT
    )


STUCK_DOCUMENTS_SQL = f"""
SELECT d.document_id, stuck_since, coalesce(runs, 0) AS runs, r.run_id AS last_run_id,
       ts AS last_seen_at, state AS last_state
FROM (SELECT document_id, min(upload_timestamp) AS stuck_since FROM parsed_docs
      WHERE {STUCK_CONDITION} AND document_id IS NOT NULL GROUP BY 1) d
LEFT JOIN {LATEST_RUNS} r ON d.document_id = r.document_id
LEFT JOIN run_events e ON e.run_id = r.run_id
QUALIFY row_number() OVER (PARTITION BY d.document_id ORDER BY ts DESC, event_id DESC) = 1
"""


def parse_latency_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily parse outcome counts and the exact median, p95 and maximum latency."""
    export = ExportReader(spark, data_dir)
    return compute_daily_latency(export.table("parse_runs"), export.table("run_events"))


DAILY_LATENCY_SQL = f"""
SELECT * EXCLUDE (durations), durations[(succeeded + 1) // 2] AS median_seconds,
       durations[(95 * succeeded + 99) // 100] AS p95_seconds, durations[succeeded] AS max_seconds
FROM (SELECT {utc_date_sql("submitted_at")} AS submit_day, count(*) AS runs,
             count(*) FILTER (state = 'SUCCEEDED') AS succeeded,
             count(*) FILTER (state <> 'SUCCEEDED') AS failed,
             count(*) FILTER (state IS NULL) AS unended,
             list(seconds ORDER BY seconds) FILTER (state = 'SUCCEEDED') AS durations
      FROM {RUN_ENDS} GROUP BY 1)
"""


def peak_open_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent runs per day, for sizing the parsing service."""
    export = ExportReader(spark, data_dir)
    return compute_daily_peak_concurrency(
        export.table("parse_runs"), export.table("run_events")
    )


DAILY_PEAKS_SQL = f"""
WITH spans AS (SELECT submitted_at AS opened, least(ts, due_at) AS closed FROM {RUN_ENDS}),
loads AS (
    SELECT submitted_at, {utc_date_sql("submitted_at")} AS submit_day, count(opened) AS open_runs
    FROM parse_runs LEFT JOIN spans ON opened <= submitted_at AND submitted_at < closed
    GROUP BY run_id, submitted_at)
SELECT submit_day, count(*) AS runs, max(open_runs) AS peak_open,
       first(submitted_at ORDER BY open_runs DESC, submitted_at) AS peak_at
FROM loads GROUP BY 1
"""


def approx_runaway_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs whose polling never stopped and that account for at least 1% of the event log."""
    return find_frequent_runs(ExportReader(spark, data_dir).table("run_events"))


def predict_parse_seconds(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the actual and predicted duration of each run from ``training_cutoff`` onward."""
    return forecasts.forecast_seconds(
        *_load_parse_history(ExportReader(spark, data_dir)), training_cutoff
    )


def predict_parse_failure(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the failure label and predicted risk of each run from ``training_cutoff`` onward."""
    export = ExportReader(spark, data_dir)
    return forecasts.forecast_failures(
        *_load_parse_history(export), training_cutoff, export.clock
    )


def _load_parse_history(export: ExportReader) -> tuple[DataFrame, DataFrame, DataFrame]:
    features = forecasts.build_document_features(
        export.table("parsed_docs"), export.files()
    )
    return export.table("parse_runs"), export.table("run_events"), features
