"""Reporting queries on the document collection and its usage."""

from pyspark.sql import DataFrame, SparkSession

from textmill.operators.estimates import (
    estimate_distinct_requested_documents,
    estimate_text_length_quantiles,
)
from textmill.operators.reports import (
    summarize_daily_intake,
    rank_failure_reasons,
    summarize_by_type_and_status,
)
from textmill.queries.sql_parts import ROUTE_EXPR, utc_date_sql
from textmill.sources.export import ExportReader


def library_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate document counts and text length by type and status, with subtotals and a total."""
    return summarize_by_type_and_status(
        ExportReader(spark, data_dir).table("parsed_docs")
    )


LIBRARY_SUMMARY_SQL = """
SELECT ['type_status', 'type', 'status', 'all'][grouping(file_type, parse_status) + 1] AS breakdown,
       file_type, parse_status, count(*) AS table_rows, count(DISTINCT document_id) AS document_ids,
       count(*) FILTER (parsed_content <> '') AS with_text,
       coalesce(sum(length(parsed_content)), 0)::BIGINT AS text_length
FROM parsed_docs GROUP BY CUBE (file_type, parse_status) HAVING count(*) > 0
"""


def daily_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report registered documents, status counts and the cumulative backlog per day and route."""
    return summarize_daily_intake(ExportReader(spark, data_dir).table("parsed_docs"))


DAILY_INTAKE_SQL = f"""
SELECT *, registered - completed - failed - processing AS other_status,
       (sum(registered - completed) OVER (PARTITION BY route ORDER BY upload_day))::BIGINT
           AS unfinished_to_date
FROM (SELECT {utc_date_sql("upload_timestamp")} AS upload_day, {ROUTE_EXPR} AS route, count(*) AS registered,
             count(*) FILTER (parse_status = 'completed') AS completed,
             count(*) FILTER (parse_status IN ('error', 'failed')) AS failed,
             count(*) FILTER (parse_status = 'processing') AS processing
      FROM parsed_docs WHERE upload_timestamp IS NOT NULL GROUP BY 1, 2)
"""


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank extraction failure reasons by frequency within each file type."""
    return rank_failure_reasons(ExportReader(spark, data_dir).table("parsed_docs"))


FAILURE_REASONS_SQL = """
SELECT *, failures / sum(failures) OVER (PARTITION BY file_type) AS share,
       (rank() OVER (PARTITION BY file_type ORDER BY failures DESC))::INT AS reason_rank
FROM (SELECT file_type,
             coalesce(nullif(regexp_replace(split_part(parse_metadata, chr(10), 1),
                                            '[0-9]+', '#', 'g'), ''), 'unknown') AS reason,
             count(*) AS failures
      FROM parsed_docs WHERE parse_status IN ('error', 'failed') GROUP BY 1, 2)
"""


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate text length quantiles per file type to detect empty or short extractions."""
    return estimate_text_length_quantiles(
        ExportReader(spark, data_dir).table("parsed_docs")
    )


def approx_documents_opened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct documents requested per day and per trailing week."""
    return estimate_distinct_requested_documents(
        ExportReader(spark, data_dir).requests("get")
    )
