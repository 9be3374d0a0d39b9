"""Queries on the logged results of earlier backfill runs."""

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.merge import (
    find_failing_paths,
    build_logged_records,
    find_source_conflicts,
)
from textmill.plans.backfill import merge_logged_results, replay_logged_runs
from textmill.queries.sql_parts import IDENTITY_COLUMNS_SQL, plain_path_sql
from textmill.rules import ACTION_COLUMN
from textmill.sources.export import ExportReader


def build_result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each logged transcription to a complete document table row."""
    return build_logged_records(
        ExportReader(spark, data_dir).table("batch_results")
    ).drop("run_at")


RESULT_RECORDS_SQL = f"""
SELECT result_id, if(lower(name) LIKE '%.mp3', left(name, length(name) - 4), '') AS document_id,
       name AS filename, '.mp3' AS file_type, run_at AS upload_timestamp, path AS volume_path,
       transcription.result AS parsed_content,
       if(transcription.error_message IS NULL, 'completed', 'failed') AS parse_status,
       coalesce(transcription.error_message, 'batch_transcribe') AS parse_metadata
FROM (SELECT *, {plain_path_sql("volume_path")} AS path, split_part(path, '/', -1) AS name
      FROM batch_results)
"""


def merge_batch_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest result per path and return all document rows with their merge action."""
    export = ExportReader(spark, data_dir)
    merge_result = merge_logged_results(export.restore(), export.table("batch_results"))
    return merge_result.rows.withColumnRenamed(ACTION_COLUMN, "merge_action")


MERGED_RESULTS_SQL = f"""
WITH s AS (
    SELECT * EXCLUDE (result_id) FROM ({RESULT_RECORDS_SQL})
    QUALIFY row_number() OVER (
        PARTITION BY volume_path ORDER BY upload_timestamp DESC, result_id DESC) = 1),
d AS (SELECT *, coalesce(parse_status <> 'completed', false) AS open FROM parsed_docs)
SELECT {IDENTITY_COLUMNS_SQL},
       if(open AND s.volume_path NOTNULL, s.parsed_content, d.parsed_content) AS parsed_content,
       if(open AND s.volume_path NOTNULL, s.parse_status, d.parse_status) AS parse_status,
       if(open AND s.volume_path NOTNULL, s.parse_metadata, d.parse_metadata) AS parse_metadata,
       CASE WHEN s.volume_path IS NULL THEN 'untouched' WHEN open THEN 'updated' ELSE 'skipped'
       END AS merge_action
FROM d LEFT JOIN s ON {plain_path_sql("d.volume_path")} = s.volume_path
UNION ALL
SELECT s.*, 'inserted' FROM s ANTI JOIN d ON {plain_path_sql("d.volume_path")} = s.volume_path
"""


def merge_source_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paths with multiple results in one run, which must be deduplicated before a merge."""
    export = ExportReader(spark, data_dir)
    return find_source_conflicts(
        export.table("batch_results"), export.table("parsed_docs")
    )


SOURCE_CONFLICTS_SQL = f"""
SELECT *, (SELECT count(*) FROM parsed_docs d WHERE {plain_path_sql("d.volume_path")} = c.volume_path)
          AS target_rows
FROM (SELECT run_at, {plain_path_sql("volume_path")} AS volume_path, count(*) AS source_rows,
             count(DISTINCT [transcription.result, transcription.error_message])
                 AS distinct_outcomes
      FROM batch_results GROUP BY 1, 2 HAVING count(*) > 1) c
"""


def failing_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings whose last three or more attempts failed or produced no text."""
    return find_failing_paths(ExportReader(spark, data_dir).table("batch_results"))


FAILING_RECORDINGS_SQL = f"""
WITH attempts AS (
    SELECT {plain_path_sql("volume_path")} AS path, run_at, transcription.error_message AS error,
           row_number() OVER backwards AS age,
           NOT bool_or(coalesce(transcription.error_message IS NULL
                                AND transcription.result <> '', false)) OVER backwards AS wasted
    FROM batch_results
    WINDOW backwards AS (PARTITION BY {plain_path_sql("volume_path")} ORDER BY run_at DESC, result_id DESC))
SELECT path AS volume_path, count(*) AS attempts, count(*) FILTER (wasted) AS wasted_attempts,
       min(run_at) FILTER (wasted) AS failing_since, max(error) FILTER (age = 1) AS last_error
FROM attempts GROUP BY path HAVING wasted_attempts >= 3
"""


def replay_backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all logged runs against the table and return the affected row counts per run."""
    export = ExportReader(spark, data_dir)
    return replay_logged_runs(export.restore(), export.table("batch_results"))


REPLAYED_RUNS_SQL = f"""
WITH s AS (
    SELECT upload_timestamp AS run_at, volume_path AS path, parse_status = 'completed' AS good
    FROM ({RESULT_RECORDS_SQL})
    QUALIFY row_number() OVER (PARTITION BY run_at, path ORDER BY result_id DESC) = 1),
old AS (SELECT {plain_path_sql("volume_path")} AS path, parse_status AS status FROM parsed_docs),
lives AS (
    SELECT *, CASE WHEN status <> 'completed' THEN
                   (SELECT min(run_at) FROM s WHERE s.path = t.path AND good) END AS done_at
    FROM (SELECT *, NULL AS born_at FROM old
          UNION ALL
          SELECT path, 'new', min(run_at) FROM s ANTI JOIN old USING (path) GROUP BY path) t),
runs AS (
    SELECT run_at, count(DISTINCT path) AS sources, count(*) FILTER (born_at = run_at) AS inserted,
           count(*) FILTER (born_at IS DISTINCT FROM run_at AND status <> 'completed'
                            AND coalesce(run_at <= done_at, true)) AS updated,
           count(*) - inserted - updated AS skipped
    FROM s JOIN lives USING (path) GROUP BY run_at)
SELECT *, (SELECT count(*) FROM lives WHERE coalesce(born_at <= run_at, true)) AS rows_after,
       (SELECT count(*) FROM lives WHERE status = 'completed' OR done_at <= run_at)
           AS completed_after
FROM runs
"""
