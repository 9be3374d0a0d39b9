"""Queries on the log of status changes emitted by workers."""

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.history import (
    find_overwritten_texts,
    join_status_as_of,
    build_status_periods,
)
from textmill.operators.updates import count_ignored_changes
from textmill.plans.outcomes import record_changes
from textmill.queries.sql_parts import (
    FINISHED_CONDITION,
    IDENTITY_COLUMNS_SQL,
    apply_outcomes_sql,
    dashboard_counts_sql,
    valid_id,
)
from textmill.schemas import DOCUMENT_COLUMNS
from textmill.sources.export import ExportReader, create_scratch_store
from textmill.sources.table import labelled_rows
from textmill.streaming.changes import (
    live_counts,
    start_live_counts,
    start_table_changes,
)
from textmill.streaming.monitors import failure_rates, start_failure_rates

NUMBERED_CHANGES = """(
    SELECT *, row_number() OVER (PARTITION BY document_id ORDER BY changed_at, change_id) AS number,
           count(*) OVER (PARTITION BY document_id) AS changes
    FROM (SELECT DISTINCT * FROM status_changes)
)"""


def apply_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each document's latest status change and return the document table."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    record_changes(store, export.table("status_changes"))
    return store.documents.read()


APPLIED_CHANGES_SQL = apply_outcomes_sql(
    f"(SELECT * FROM {NUMBERED_CHANGES} WHERE number = changes)"
)


def apply_changes_keep_completed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply changes except to completed rows; return the table with an ``ignored_changes`` count."""
    export = ExportReader(spark, data_dir)
    changes = export.table("status_changes")
    store = export.restore()
    write_result = record_changes(
        store, changes, protect_completed=True, report=labelled_rows
    )
    docs_with_counts = count_ignored_changes(write_result.rows, changes)
    return docs_with_counts.select(*DOCUMENT_COLUMNS, "ignored_changes")


PROTECTED_CHANGES_SQL = f"""
WITH s AS (
    SELECT * FROM {NUMBERED_CHANGES}
    QUALIFY number = coalesce(
        min(number) FILTER (parse_status = 'completed') OVER (PARTITION BY document_id), changes)),
d AS (SELECT *, parse_status IS DISTINCT FROM 'completed' AS open FROM parsed_docs)
SELECT {IDENTITY_COLUMNS_SQL},
       if(open AND number > 0, s.parsed_content, d.parsed_content) AS parsed_content,
       if(open AND number > 0, s.parse_status, d.parse_status) AS parse_status,
       if(open AND number > 0, s.parse_metadata, d.parse_metadata) AS parse_metadata,
       coalesce(changes - if(open, number, 0), 0) AS ignored_changes
FROM d LEFT JOIN s ON d.document_id = s.document_id
"""


def recover_overwritten_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed texts that were overwritten by a later error, retry or empty result."""
    return find_overwritten_texts(ExportReader(spark, data_dir).table("status_changes"))


OVERWRITTEN_TEXTS_SQL = f"""
SELECT document_id, change_id, parsed_content, lead(changed_at) OVER history AS lost_at,
       last_value(parse_status) OVER history AS last_status
FROM {NUMBERED_CHANGES}
WINDOW history AS (PARTITION BY document_id ORDER BY number
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY number < changes AND number = max(number) FILTER ({FINISHED_CONDITION}) OVER history
"""


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's status history as ``valid_from``/``valid_to`` periods."""
    return build_status_periods(ExportReader(spark, data_dir).table("status_changes"))


STATUS_HISTORY_SQL = f"""
WITH islands AS (
    SELECT *, number - row_number() OVER (PARTITION BY document_id, parse_status ORDER BY number)
              AS island
    FROM {NUMBERED_CHANGES})
SELECT document_id, row_number() OVER history AS period_number, parse_status,
       min(changed_at) AS valid_from, lead(min(changed_at)) OVER history AS valid_to,
       count(*) AS change_count
FROM islands GROUP BY document_id, parse_status, island
WINDOW history AS (PARTITION BY document_id ORDER BY min(number))
"""


def status_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lookup with the document's status and text availability as of the request time."""
    export = ExportReader(spark, data_dir)
    return join_status_as_of(export.requests("get"), export.table("status_changes"))


STATUS_AT_LOOKUP_SQL = f"""
SELECT request_id, r.document_id, parse_status, changed_at, {FINISHED_CONDITION} AS had_text
FROM (SELECT * FROM doc_requests WHERE verb = 'get') r
ASOF LEFT JOIN (
    SELECT * FROM status_changes
    QUALIFY row_number() OVER (PARTITION BY document_id, changed_at ORDER BY change_id DESC) = 1
) c ON r.document_id = c.document_id AND requested_at >= changed_at
"""


def stream_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the status change and delete request streams and return the document table."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    changes = export.stream("status_changes")
    deletes = export.requests("delete", streaming=True)
    start_table_changes(
        changes, deletes, store, store.checkpoint("changes")
    ).awaitTermination()
    return store.documents.read()


CHANGED_AND_DELETED_SQL = f"""
SELECT * FROM ({APPLIED_CHANGES_SQL}) d
ANTI JOIN (SELECT * FROM doc_requests WHERE verb = 'delete' AND {valid_id("document_id")}) r
ON d.document_id = r.document_id
"""


def stream_live_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the status change stream and return the last published dashboard counts."""
    export = ExportReader(spark, data_dir)
    store = export.restore()
    changes = export.stream("status_changes")
    start_live_counts(
        changes, store, store.checkpoint("counts"), interval=None
    ).awaitTermination()
    return live_counts(store).read()


LIVE_COUNTS_SQL = dashboard_counts_sql(f"({APPLIED_CHANGES_SQL})")


def stream_failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction failure rate per one-hour sliding window of the status change stream."""
    store = create_scratch_store(spark)
    changes = ExportReader(spark, data_dir).stream("status_changes")
    start_failure_rates(
        changes, store, store.checkpoint("failure_rates")
    ).awaitTermination()
    return failure_rates(store).read()


FAILURE_RATES_SQL = """
SELECT to_timestamp((floor(epoch(changed_at) / 900) - quarters) * 900) AS window_start,
       count(*) AS outcomes, count(*) FILTER (parse_status <> 'completed') AS failures,
       failures / outcomes AS failure_share,
       count(DISTINCT document_id) FILTER (parse_status <> 'completed') AS failed_documents
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM (SELECT DISTINCT * FROM status_changes))
WHERE parse_status IN ('completed', 'error', 'failed') GROUP BY 1
"""
