"""Queries that validate and ingest uploads."""

from pyspark.sql import DataFrame, SparkSession

from textmill.models.stand_ins import STUB_MODELS, numbering_service
from textmill.operators.intake import (
    check_uploads,
    deduplicate_uploads,
    add_queue_labels,
)
from textmill.plans.ingest import IngestResult, ingest, register, submit, upload_log
from textmill.queries.sql_parts import (
    ALL_TYPES,
    ROUTE_EXPR,
    STUB_TEXT_EXPR,
    extension_sql,
)
from textmill.sources.export import ExportReader, create_scratch_store
from textmill.sources.folder import add_file_checksums
from textmill.streaming.arrivals import start_ingest
from textmill.streaming.monitors import start_upload_windows, upload_windows

CHECKED_UPLOADS = f"""(
    SELECT *, file_type NOT IN ({ALL_TYPES}) AS bad_type,
           NOT bad_type AND size_bytes <= 209715200 AS ok
    FROM (SELECT DISTINCT *, {extension_sql("filename")} AS file_type FROM uploads)
)"""


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with its file type and either its route or its rejection reason."""
    validated = check_uploads(
        deduplicate_uploads(ExportReader(spark, data_dir).table("uploads"))
    )
    return validated.select(
        "upload_id", "filename", "file_type", "route", "reject_reason"
    )


VALIDATE_UPLOADS_SQL = f"""
SELECT upload_id, filename, file_type, CASE WHEN ok THEN {ROUTE_EXPR} END AS route,
       CASE WHEN bad_type THEN 'File type ' || file_type || ' not supported. Allowed: '
                 || '.avi, .bmp, .jpeg, .jpg, .mov, .mp3, .mp4, .pdf, .png, .tiff, .webm'
            WHEN NOT ok THEN 'File exceeds 200MB limit' END AS reject_reason
FROM {CHECKED_UPLOADS}
"""


def upload_queue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with the size label and icon shown in the upload queue."""
    return add_queue_labels(ExportReader(spark, data_dir).table("uploads"))


UPLOAD_QUEUE_LABELS_SQL = """
SELECT upload_id, filename,
       CASE WHEN size_bytes < 1024 THEN size_bytes || ' B'
            ELSE tenths // 10 || '.' || tenths % 10 || if(unit = 1024, ' KB', ' MB')
       END AS size_label,
       CASE WHEN ending = 'pdf' THEN 'pdf' WHEN ending = 'mp3' THEN 'audio'
            WHEN ending IN ('png', 'jpg', 'jpeg', 'tiff', 'bmp') THEN 'image' ELSE 'other'
       END AS icon
FROM (SELECT DISTINCT *, if(size_bytes < 1048576, 1024, 1048576) AS unit,
             (size_bytes * 10 + unit // 2) // unit AS tenths,
             lower(split_part(filename, '.', -1)) AS ending
      FROM uploads)
"""


def register_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and register the uploads; return receipts with the checksum of each stored file."""
    export = ExportReader(spark, data_dir)
    store = create_scratch_store(spark)
    store.documents.append(export.table("parsed_docs"))
    receipts = register(export.media("uploads"), store).receipts()
    return add_file_checksums(store.attach_content(receipts)).drop("location")


UPLOAD_DIGESTS_SQL = f"""
SELECT upload_id, filename, file_type, 'processing' AS parse_status,
       NULL::VARCHAR AS content_preview, sha256(content) AS stored_sha256
FROM {CHECKED_UPLOADS} WHERE ok
"""


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into an empty store; return the documents with their upload ids."""
    store = create_scratch_store(spark)
    return ingest(
        ExportReader(spark, data_dir).media("uploads"), store, STUB_MODELS
    ).documents(store)


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of :func:`ingest_uploads`."""
    store = create_scratch_store(spark)
    uploads = ExportReader(spark, data_dir).stream("uploads")
    start_ingest(
        uploads, store, STUB_MODELS, store.checkpoint("ingest")
    ).awaitTermination()
    return IngestResult(upload_log(store).read()).documents(store)


INGESTED_TEXTS_SQL = f"""
SELECT upload_id, filename, file_type, received_at AS upload_timestamp,
       coalesce(text, '') AS parsed_content,
       if(text IS NULL, 'error', 'completed') AS parse_status,
       if(text IS NULL, 'corrupt payload', '') AS parse_metadata
FROM (SELECT *, {STUB_TEXT_EXPR} AS text FROM {CHECKED_UPLOADS} WHERE ok)
"""


def ingest_submit_parses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`ingest_uploads`, but PDFs and images are only submitted and tagged with a run id."""
    export = ExportReader(spark, data_dir)
    store = create_scratch_store(spark)
    result = submit(
        export.media("uploads"), store, numbering_service, STUB_MODELS, now=export.clock
    )
    return result.documents(store)


SUBMITTED_UPLOADS_SQL = f"""
SELECT * EXCLUDE (sent) REPLACE (
    if(sent, '', parsed_content) AS parsed_content,
    if(sent, 'processing', parse_status) AS parse_status,
    if(sent, 'run-' || upload_id, parse_metadata) AS parse_metadata)
FROM (SELECT *, {ROUTE_EXPR} = 'document' AND parse_status = 'completed' AS sent
      FROM ({INGESTED_TEXTS_SQL}))
"""


def stream_upload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the upload stream by hour: accepted files and bytes, and rejections by reason."""
    store = create_scratch_store(spark)
    uploads = ExportReader(spark, data_dir).stream("uploads")
    start_upload_windows(
        uploads, store, store.checkpoint("upload_windows")
    ).awaitTermination()
    return upload_windows(store).read()


UPLOAD_WINDOWS_SQL = f"""
SELECT to_timestamp(floor(epoch(received_at) / 3600) * 3600) AS window_start,
       count(*) FILTER (ok) AS accepted,
       coalesce(sum(size_bytes) FILTER (ok), 0)::BIGINT AS accepted_bytes,
       count(*) FILTER (bad_type) AS rejected_type,
       count(*) FILTER (NOT ok AND NOT bad_type) AS rejected_size
FROM {CHECKED_UPLOADS} GROUP BY 1
"""
