"""DuckDB SQL fragments shared by the ``*_SQL`` statements."""

IDENTITY_COLUMNS_SQL = (
    "d.document_id, d.filename, d.file_type, d.upload_timestamp, d.volume_path"
)
LISTING_ORDER = "upload_timestamp DESC, document_id, filename, file_type, parse_status"
REFERENCE_TIMESTAMP = "TIMESTAMPTZ '2024-02-01 00:00:00+00'"
IMAGE_TYPES = "'.png', '.jpg', '.jpeg', '.tiff', '.bmp'"
VIDEO_TYPES = "'.mp4', '.mov', '.avi', '.webm'"
ALL_TYPES = f"'.pdf', {IMAGE_TYPES}, '.mp3', {VIDEO_TYPES}"
FINISHED_CONDITION = (
    "coalesce(parse_status = 'completed' AND parsed_content <> '', false)"
)
STUCK_CONDITION = (
    "parse_status = 'processing'"
    f" AND coalesce(upload_timestamp <= {REFERENCE_TIMESTAMP} - INTERVAL 5 MINUTE, true)"
)
ROUTE_EXPR = (
    "CASE WHEN file_type = '.mp3' THEN 'audio'"
    f" WHEN file_type IN ({VIDEO_TYPES}) THEN 'video' ELSE 'document' END"
)
STUB_TEXT_EXPR = f"replace(try(decode(content)), chr(10), repeat(chr(10), if({ROUTE_EXPR} = 'document', 2, 1)))"


def plain_path_sql(path: str) -> str:
    """Build an expression that strips the leading ``file:`` scheme from a path."""
    return f"regexp_replace({path}, '^file:', '')"


def extension_sql(filename: str) -> str:
    """Build an expression that extracts the lowercase extension of a file name."""
    basename = f"split_part(coalesce({filename}, ''), '/', -1)"
    return rf"lower(regexp_extract({basename}, '(?s).(\.[^.]+)$', 1))"


def valid_id(document_id: str) -> str:
    """Build a predicate that checks whether an ID is a valid UUID."""
    unprefixed = f"replace(replace({document_id}, 'urn:', ''), 'uuid:', '')"
    digits = f"replace(trim({unprefixed}, '{{}}'), '-', '')"
    return f"coalesce(regexp_full_match({digits}, '[0-9a-fA-F]{{32}}'), false)"


def utc_date_sql(timestamp: str) -> str:
    """Build an expression that converts a timestamp to its UTC date."""
    return f"CAST(make_timestamp(epoch_us({timestamp})) AS DATE)"


def is_safe_path_sql(path: str) -> str:
    """Build a predicate that checks whether a path stays under ``/vol/`` (null for a null path)."""
    has_traversal = f"list_contains(string_split({path}, '/'), '..')"
    return f"(starts_with({plain_path_sql(path)}, '/vol/') AND NOT {has_traversal})"


def apply_outcomes_sql(outcomes: str) -> str:
    """Build a query that replaces the document table's outcome columns with matching ``outcomes``.

    ``outcomes`` must have at most one row per document. Unmatched documents are unchanged.
    """
    return f"""
SELECT {IDENTITY_COLUMNS_SQL},
       if(o.document_id IS NULL, d.parsed_content, o.parsed_content) AS parsed_content,
       if(o.document_id IS NULL, d.parse_status, o.parse_status) AS parse_status,
       if(o.document_id IS NULL, d.parse_metadata, o.parse_metadata) AS parse_metadata
FROM parsed_docs d LEFT JOIN {outcomes} o ON d.document_id = o.document_id
"""


def dashboard_counts_sql(docs: str) -> str:
    """Build a query for the dashboard counts over the latest page and the full document table."""
    counts = f"""count(*) AS total, count(*) FILTER (file_type = '.pdf') AS pdfs,
       count(*) FILTER (file_type IN ({IMAGE_TYPES})) AS images,
       count(*) FILTER (file_type = '.mp3') AS audio,
       count(*) FILTER (parse_status = 'processing') AS processing,
       count(*) FILTER (parse_status = 'completed') AS completed,
       count(*) FILTER (parse_status IN ('error', 'failed')) AS failed,
       processing > 0 AS any_processing"""
    return f"""
SELECT 'page' AS scope, {counts} FROM (FROM {docs} ORDER BY {LISTING_ORDER} LIMIT 50)
UNION ALL
SELECT 'table', {counts} FROM {docs}
"""


MEDIA_FILES = rf"""(
    SELECT *, {ROUTE_EXPR} AS route, {STUB_TEXT_EXPR} AS text,
           left(filename, length(filename) - length(file_type)) AS stem
    FROM (SELECT *, substr(path, 6) AS plain_path, substr(path, 11) AS filename,
                 lower(regexp_extract(path, '\.[^./]*$')) AS file_type
          FROM volume_files WHERE regexp_full_match(path, 'file:/vol/[^/]*'))
    WHERE file_type IN ({ALL_TYPES})
)"""
