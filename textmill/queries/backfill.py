"""Queries that find and backfill pending files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmill.models.stand_ins import STUB_MODELS
from textmill.operators.backlog import filter_candidate_files, explain_pending
from textmill.plans.backfill import ALL_MEDIA_SCOPE, backfill, backfill_waves
from textmill.plans.repair import resume_stranded
from textmill.queries.sql_parts import (
    REFERENCE_TIMESTAMP,
    FINISHED_CONDITION,
    IDENTITY_COLUMNS_SQL,
    MEDIA_FILES,
    ROUTE_EXPR,
    STUB_TEXT_EXPR,
    STUCK_CONDITION,
    plain_path_sql,
)
from textmill.sources.export import ExportReader
from textmill.streaming.arrivals import start_backfill

PATH_JOIN_CONDITION = f"{plain_path_sql('d.volume_path')} = f.plain_path"


def _pending_recordings_sql(table: str) -> str:
    return f"""(
    SELECT * FROM {MEDIA_FILES} f WHERE f.file_type = '.mp3' AND NOT EXISTS (
        SELECT 1 FROM {table} d WHERE {PATH_JOIN_CONDITION} AND d.file_type = '.mp3' AND {FINISHED_CONDITION}))"""


def _backfilled_sql(table: str, pending_sql: str, update_condition: str) -> str:
    return f"""
WITH f AS (
    SELECT *, if(text IS NULL, 'failed', 'completed') AS status,
           if(text IS NULL, 'corrupt payload', 'batch_transcribe') AS note
    FROM {pending_sql})
SELECT {IDENTITY_COLUMNS_SQL},
       if(f.path IS NULL, d.parsed_content, f.text) AS parsed_content,
       if(f.path IS NULL, d.parse_status, f.status) AS parse_status,
       if(f.path IS NULL, d.parse_metadata, f.note) AS parse_metadata
FROM {table} d LEFT JOIN f ON CASE WHEN {update_condition} THEN {plain_path_sql("d.volume_path")} END = f.plain_path
UNION ALL
SELECT stem, filename, file_type, {REFERENCE_TIMESTAMP}, plain_path, text, status, note
FROM f WHERE NOT EXISTS (SELECT 1 FROM {table} d WHERE {PATH_JOIN_CONDITION})
"""


def _run_metrics_sql(run_number: int, table: str) -> str:
    return f"""
SELECT {run_number} AS run_number, count(DISTINCT f.path) AS pending,
       count(*) FILTER (stored IS NULL) AS inserted,
       count(f.path) FILTER (parse_status <> 'completed') AS updated,
       count(f.path) FILTER (stored AND coalesce(parse_status = 'completed', true)) AS skipped,
       count(*) FILTER (f.path IS NULL) AS untouched, count(*) AS rows_after
FROM (SELECT *, true AS stored FROM {table}) d
FULL JOIN {_pending_recordings_sql(table)} f ON {PATH_JOIN_CONDITION}
"""


def find_pending_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored recordings that still need a transcript, with the reason for each."""
    export = ExportReader(spark, data_dir)
    recordings = filter_candidate_files(export.files(), export.mount)
    pending = explain_pending(recordings, export.table("parsed_docs"))
    return pending.select("path", "size_bytes", "matching_rows", "reason")


PENDING_RECORDINGS_SQL = f"""
SELECT path, size_bytes, count(d.volume_path) AS matching_rows,
       CASE WHEN matching_rows = 0 THEN 'new'
            WHEN bool_or(parse_status <> 'completed') THEN 'retry' ELSE 'never_saved' END AS reason
FROM {_pending_recordings_sql("parsed_docs")} f LEFT JOIN parsed_docs d ON {PATH_JOIN_CONDITION}
GROUP BY path, size_bytes
"""


def backfill_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe every recording that has no transcript and return the document table."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    backfill(store, STUB_MODELS, files=export.files(), now=export.clock)
    return store.documents.read()


def stream_backfill_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of :func:`backfill_transcripts`."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    files = export.files(streaming=True)
    checkpoint = store.checkpoint("backfill")
    query = start_backfill(
        files, store, STUB_MODELS, checkpoint, clock=lambda: export.clock
    )
    query.awaitTermination()
    return store.documents.read()


BACKFILLED_TRANSCRIPTS_SQL = _backfilled_sql(
    "parsed_docs",
    _pending_recordings_sql("parsed_docs"),
    "d.parse_status <> 'completed'",
)


def backfill_all_media(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and repair all file types, skipping in-flight uploads; return the document table."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    backfill(
        store,
        STUB_MODELS,
        files=export.files(),
        scope=ALL_MEDIA_SCOPE,
        now=export.clock,
    )
    return store.documents.read()


BACKFILLED_MEDIA_SQL = _backfilled_sql(
    "parsed_docs",
    f"""(SELECT * FROM {MEDIA_FILES} f WHERE NOT EXISTS (
        SELECT 1 FROM parsed_docs d
        WHERE {PATH_JOIN_CONDITION} AND ({FINISHED_CONDITION} OR parse_status = 'processing' AND NOT ({STUCK_CONDITION}))))""",
    "true",
)


def backfill_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return backlog and row counts for a backfill and its rerun, showing what is reprocessed."""
    export = ExportReader(spark, data_dir)
    store = export.restore()

    def run_backfill(run_number: int) -> DataFrame:
        report = backfill(store, STUB_MODELS, files=export.files(), now=export.clock)
        row_count = store.documents.read().count()
        action_counts = {
            name: getattr(report, name) for name in ("inserted", "updated", "skipped")
        }
        metrics = {"pending": report.pending, **action_counts}
        metrics |= {
            "untouched": row_count - sum(action_counts.values()),
            "rows_after": row_count,
        }
        return spark.range(0, 1, 1, 1).select(
            F.lit(run_number).alias("run_number"),
            *(F.lit(value).cast("long").alias(name) for name, value in metrics.items()),
        )

    return run_backfill(1).unionByName(run_backfill(2))


BACKFILL_RUN_METRICS_SQL = f"""
WITH after_first AS ({BACKFILLED_TRANSCRIPTS_SQL})
{_run_metrics_sql(1, "parsed_docs")} UNION ALL {_run_metrics_sql(2, "after_first")}
"""


def backfill_in_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics for a backfill in four checkpointed waves, stopped after two and resumed."""
    export = ExportReader(spark, data_dir)
    store, files = export.restore(), export.files()
    backfill_waves(
        store, STUB_MODELS, "catch-up", files=files, now=export.clock, stop_after=2
    )
    return backfill_waves(store, STUB_MODELS, "catch-up", files=files, now=export.clock)


BACKFILL_WAVES_SQL = f"""
WITH placed AS (
    SELECT *, sum(size_bytes) OVER (ORDER BY modified_at, path) - size_bytes AS earlier,
           sum(size_bytes) OVER () AS total
    FROM {_pending_recordings_sql("parsed_docs")}),
waves AS (
    SELECT if(total = 0, 1, least(4, 1 + 4 * earlier // total))::INT AS wave, count(*) AS files,
           sum(size_bytes)::BIGINT AS total_bytes, count(text) AS completed,
           count(*) - count(text) AS failed
    FROM placed GROUP BY 1)
SELECT *, (sum(files) OVER (ORDER BY wave DESC) - files)::BIGINT AS files_left FROM waves
"""


def resume_stranded_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume uploads stuck in processing after a service interruption; return the updated rows."""
    export = ExportReader(spark, data_dir)
    report = resume_stranded(
        export.restore(), STUB_MODELS, files=export.files(), now=export.clock
    )
    return report.finished.select(
        "document_id",
        "volume_path",
        "route",
        "parse_status",
        "parsed_content",
        "parse_metadata",
    )


RESUMED_UPLOADS_SQL = f"""
SELECT document_id, volume_path, route, if(text IS NULL, 'error', 'completed') AS parse_status,
       coalesce(text, '') AS parsed_content,
       if(text IS NULL, 'corrupt payload', '') AS parse_metadata
FROM (SELECT document_id, volume_path, {ROUTE_EXPR} AS route, {STUB_TEXT_EXPR} AS text
      FROM parsed_docs JOIN volume_files ON {plain_path_sql("volume_path")} = {plain_path_sql("path")}
      WHERE {STUCK_CONDITION})
"""
