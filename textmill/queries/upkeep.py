"""Maintenance queries that initialize, audit and clean up a document store."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from textmill.operators import consistency
from textmill.plans.removal import delete_rows
from textmill.plans.repair import deduplicate_by_path
from textmill.queries.sql_parts import (
    FINISHED_CONDITION,
    MEDIA_FILES,
    extension_sql,
    plain_path_sql,
    is_safe_path_sql,
    valid_id,
)
from textmill.sources.export import ExportReader
from textmill.sources.scratch import new_scratch_path
from textmill.sources.store import DOCUMENT_TABLE, open_store


def init_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store, load the exported rows, reopen it and read the rows from the catalog."""
    root = new_scratch_path(spark, "store")
    namespace = f"textmill_{uuid.uuid4().hex}"
    store = open_store(spark, root, namespace=namespace)
    store.documents.append(ExportReader(spark, data_dir).table("parsed_docs"))
    open_store(spark, root, namespace=namespace)
    return spark.table(f"{namespace}.{DOCUMENT_TABLE}")


LOADED_DOCUMENTS_SQL = "SELECT * FROM parsed_docs"


def audit_document_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that are unreachable by lookup, have duplicate keys or that no backfill will repair."""
    export = ExportReader(spark, data_dir)
    return consistency.find_inconsistent_rows(export.table("parsed_docs"), export.mount)


INCONSISTENT_ROWS_SQL = f"""
SELECT document_id, volume_path, NOT {valid_id("document_id")} AS unreachable_id,
       count(document_id) OVER (PARTITION BY document_id) > 1 AS shared_id,
       count(volume_path) OVER (PARTITION BY {plain_path_sql("volume_path")}) > 1 AS shared_path,
       NOT coalesce({is_safe_path_sql("volume_path")}, false) AS unsafe_path,
       coalesce(parse_status NOT IN ('processing', 'completed', 'error', 'failed'), true)
           AS unknown_status,
       coalesce(parse_status = 'completed' AND coalesce(parsed_content, '') = '', false)
           AS empty_completed
FROM parsed_docs
QUALIFY unreachable_id OR shared_id OR shared_path OR unsafe_path OR unknown_status
        OR empty_completed
"""


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each path as OK, an orphan file, a missing file or registered more than once."""
    export = ExportReader(spark, data_dir)
    return consistency.reconcile(export.files(), export.table("parsed_docs"))


RECONCILED_PATHS_SQL = f"""
SELECT {plain_path_sql("coalesce(path, d.volume_path)")} AS volume_path,
       CASE WHEN count(path) = 0 THEN 'missing_file'
            WHEN count(d.volume_path) = 0 THEN 'orphan_file'
            WHEN count(*) = 1 THEN 'ok' ELSE 'multiple_rows' END AS finding,
       count(d.volume_path) AS table_rows, count(DISTINCT document_id) AS document_ids,
       max(size_bytes) AS size_bytes
FROM volume_files FULL JOIN (FROM parsed_docs WHERE volume_path IS NOT NULL) d
ON {plain_path_sql("path")} = {plain_path_sql("d.volume_path")} GROUP BY 1
"""


def storage_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize storage usage by folder and type, including oversized files and unregistered bytes."""
    export = ExportReader(spark, data_dir)
    return consistency.summarize_usage_by_folder(
        export.files(), export.table("parsed_docs")
    )


STORAGE_USAGE_SQL = f"""
SELECT regexp_extract(path, '(?s)^file:(.*/)', 1) AS folder, {extension_sql("path")} AS file_type,
       count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (size_bytes > 209715200) AS oversized_files,
       coalesce(sum(size_bytes) FILTER (NOT registered), 0)::BIGINT AS unregistered_bytes
FROM (SELECT *, EXISTS (FROM parsed_docs WHERE {plain_path_sql("volume_path")} = {plain_path_sql("path")})
                AS registered
      FROM volume_files)
GROUP BY 1, 2
"""


def returning_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings that the next backfill would re-ingest despite a delete request."""
    export = ExportReader(spark, data_dir)
    docs = export.table("parsed_docs")
    delete_requests = export.requests("delete")
    files = export.files().select("path", "volume_path", "modified_at")
    undeleted = consistency.find_undeleted_recordings(
        files, docs, delete_requests, export.mount
    )
    return undeleted.select(
        "path", "document_id", "delete_requests", "last_requested_at"
    )


UNDELETED_RECORDINGS_SQL = f"""
SELECT path, document_id, count(*) AS delete_requests, max(requested_at) AS last_requested_at
FROM {MEDIA_FILES} JOIN doc_requests ON document_id = stem AND requested_at >= modified_at
WHERE route = 'audio' AND verb = 'delete'
  AND NOT EXISTS (FROM parsed_docs WHERE {plain_path_sql("volume_path")} = plain_path)
GROUP BY 1, 2
"""


def preview_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the delete requests and count the rows, files and bytes to be removed per ID."""
    export = ExportReader(spark, data_dir)
    docs = export.table("parsed_docs")
    delete_requests = export.requests("delete")
    return consistency.purge_effects(
        delete_requests, docs, export.files(), export.mount
    )


PURGE_PREVIEW_SQL = f"""
WITH ids AS (
    SELECT document_id, count(*) AS requests, {valid_id("document_id")} AS valid_id
    FROM doc_requests WHERE verb = 'delete' AND document_id IS NOT NULL GROUP BY 1),
targets AS (
    SELECT document_id AS id, volume_path, coalesce({is_safe_path_sql("volume_path")}, true) AS removed
    FROM parsed_docs WHERE {valid_id("document_id")}),
freed AS (
    SELECT DISTINCT id, path, size_bytes
    FROM targets JOIN volume_files ON {plain_path_sql("volume_path")} = {plain_path_sql("path")} WHERE removed)
SELECT *, (SELECT count(*) FROM targets WHERE id = document_id AND NOT removed) AS rows_refused,
       (SELECT count(*) FROM targets WHERE id = document_id AND removed) AS rows_removed,
       (SELECT count(*) FROM freed WHERE id = document_id) AS files_removed,
       (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM freed WHERE id = document_id)
           AS bytes_freed
FROM ids
"""


def delete_rows_by_any_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete rows with the requested IDs, UUID or not, and return the rest. No files are deleted."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    delete_rows(store, export.requests("delete"))
    return store.documents.read()


REMAINING_ROWS_SQL = """
SELECT * FROM parsed_docs d
ANTI JOIN (FROM doc_requests WHERE verb = 'delete') r ON d.document_id = r.document_id
"""


def merge_path_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate documents by normalized path, keeping the original name and best parse result."""
    return deduplicate_by_path(ExportReader(spark, data_dir).restore())


MERGED_ALIASES_SQL = f"""
SELECT document_id, filename, file_type, upload_timestamp, path AS volume_path,
       first_value(d.parsed_content) OVER best AS parsed_content,
       first_value(d.parse_status) OVER best AS parse_status,
       first_value(d.parse_metadata) OVER best AS parse_metadata,
       count(*) OVER (PARTITION BY path) AS merged_rows
FROM (SELECT *, {plain_path_sql("volume_path")} AS path, {FINISHED_CONDITION} AS finished
      FROM parsed_docs WHERE volume_path IS NOT NULL) d
WINDOW best AS (PARTITION BY path ORDER BY finished DESC, upload_timestamp DESC,
                                           d.parsed_content, d.parse_status, d.parse_metadata)
QUALIFY row_number() OVER (
    PARTITION BY path ORDER BY upload_timestamp, document_id, filename, file_type) = 1
UNION ALL
SELECT *, 1 FROM parsed_docs WHERE volume_path IS NULL
"""
