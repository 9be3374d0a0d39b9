"""Queries for the document listing, dashboard and detail view."""

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.listing import (
    paginate_documents,
    dashboard,
    add_listing_labels,
    get_latest_page,
)
from textmill.operators.lookups import (
    resolve_lookups,
    build_detail_views,
    get_latest_per_document,
    get_documents_by_id,
)
from textmill.queries.sql_parts import (
    IMAGE_TYPES,
    LISTING_ORDER,
    dashboard_counts_sql,
    valid_id,
)
from textmill.rules import PAGE_SIZE
from textmill.schemas import DOCUMENT_COLUMNS
from textmill.sources.export import ExportReader

EXAMPLE_ID = "7c1e52b4-93ad-4f60-8b27-d04a6e19c5f3"


def page_all_documents(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a paginated listing of all documents, newest first."""
    return paginate_documents(
        ExportReader(spark, data_dir).table("parsed_docs"), page_size
    )


ALL_PAGES_SQL = f"""
SELECT list_position, (list_position + 49) // 50 AS page_number, * EXCLUDE (list_position)
FROM (SELECT row_number() OVER (ORDER BY {LISTING_ORDER}, length(parsed_content)) AS list_position,
             document_id, filename, file_type, upload_timestamp, parse_status,
             length(parsed_content)::INT AS content_length
      FROM parsed_docs)
"""


def list_documents(
    spark: SparkSession, data_dir: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest documents with their status and content length."""
    return get_latest_page(ExportReader(spark, data_dir).table("parsed_docs"), limit)


NEWEST_PAGE_SQL = f"""
SELECT * EXCLUDE (page_number) REPLACE (list_position::INT AS list_position),
       count(*) OVER () AS total
FROM ({ALL_PAGES_SQL}) WHERE page_number = 1
"""


def listing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with the type, time and length labels shown in the listing."""
    return add_listing_labels(ExportReader(spark, data_dir).table("parsed_docs"))


LISTING_LABELS_SQL = f"""
SELECT document_id, filename, parse_status,
       CASE WHEN file_type = '.pdf' THEN 'PDF' WHEN file_type IN ({IMAGE_TYPES}) THEN 'Image'
            WHEN file_type = '.mp3' THEN 'Audio' ELSE file_type END AS type_label,
       coalesce(strftime(make_timestamp(epoch_us(upload_timestamp)), '%b %-d, %Y, %I:%M %p'), '—')
           AS time_label,
       n::INT AS content_length,
       CASE WHEN coalesce(n, 0) = 0 THEN '—' WHEN n < 1000 THEN n || ' chars'
            ELSE (n + 50) // 1000 || '.' || (n + 50) // 100 % 10 || 'k chars' END AS length_label
FROM (SELECT *, length(parsed_content) AS n FROM parsed_docs)
"""


def dashboard_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts by document type and a processing flag for the latest page and the full table."""
    counts = dashboard(ExportReader(spark, data_dir).table("parsed_docs"))
    return counts.drop("processing", "completed", "failed")


DASHBOARD_COUNTS_SQL = f"""
SELECT * EXCLUDE (processing, completed, failed) FROM ({dashboard_counts_sql("parsed_docs")})
"""


def describe_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail view of every document: content length label, body and error message."""
    return build_detail_views(ExportReader(spark, data_dir).table("parsed_docs"))


DETAIL_VIEWS_SQL = """
SELECT document_id, filename, file_type, parse_status,
       if(parsed_content <> '', format('{:,} characters', length(parsed_content)), 'No content')
           AS content_label,
       if(parsed_content <> '', parsed_content, 'No parsed content available.') AS body,
       CASE WHEN parse_status IN ('error', 'failed') THEN nullif(parse_metadata, '') END
           AS error_text
FROM parsed_docs
"""


def first_row_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per document id, with the number of rows that share the id."""
    return get_latest_per_document(ExportReader(spark, data_dir).table("parsed_docs"))


LATEST_PER_DOCUMENT_SQL = """
SELECT *, count(*) OVER (PARTITION BY document_id) AS rows_with_id
FROM parsed_docs WHERE document_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY document_id ORDER BY upload_timestamp DESC, volume_path, filename, file_type,
                                      parsed_content, parse_status, parse_metadata) = 1
"""


def get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every lookup request to the full record, ``invalid`` or ``not_found``."""
    export = ExportReader(spark, data_dir)
    results = resolve_lookups(export.table("parsed_docs"), export.requests("get"))
    return results.select("request_id", "lookup_status", *DOCUMENT_COLUMNS)


LOOKUP_ANSWERS_SQL = f"""
SELECT request_id,
       CASE WHEN NOT valid THEN 'invalid' WHEN rows_with_id > 0 THEN 'found' ELSE 'not_found' END
           AS lookup_status,
       r.document_id, d.* EXCLUDE (document_id, rows_with_id)
FROM (SELECT *, {valid_id("document_id")} AS valid FROM doc_requests WHERE verb = 'get') r
LEFT JOIN ({LATEST_PER_DOCUMENT_SQL}) d ON CASE WHEN valid THEN r.document_id END = d.document_id
"""


def open_document(
    spark: SparkSession, data_dir: str, document_id: str = EXAMPLE_ID
) -> DataFrame:
    """Resolve a single document id to the full record, ``invalid`` or ``not_found``."""
    result = get_documents_by_id(
        ExportReader(spark, data_dir).table("parsed_docs"), [document_id]
    )
    return result.select("lookup_status", *DOCUMENT_COLUMNS)


OPENED_DOCUMENT_SQL = f"""
SELECT if(rows_with_id > 0, 'found', 'not_found') AS lookup_status, * EXCLUDE (rows_with_id)
FROM (SELECT '{EXAMPLE_ID}' AS document_id) LEFT JOIN ({LATEST_PER_DOCUMENT_SQL}) USING (document_id)
"""
