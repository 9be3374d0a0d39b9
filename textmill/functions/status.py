"""Document status predicates and outcome columns derived from model results."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ColumnOrName, as_column

FINISHED_FLAG = "is_finished"


def is_non_empty(text: ColumnOrName) -> Column:
    """Return whether a string is neither null nor empty. Whitespace counts as content."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def content_length(text: ColumnOrName = "parsed_content") -> Column:
    """Return the text length in code points; null for null input."""
    return F.length(text)


def has_status(*statuses: str) -> Column:
    """Return whether ``parse_status`` exactly matches one of ``statuses``; false for null."""
    status = F.col("parse_status")
    return status.isNotNull() & status.isin(*statuses)


def is_finished(df: DataFrame | None = None) -> Column:
    """Return whether a row is completed and has non-empty text; never null.

    Use the precomputed flag if ``df`` has one, to avoid scanning the text column.
    """
    if df is not None and FINISHED_FLAG in df.columns:
        return F.col(FINISHED_FLAG)
    return has_status(rules.COMPLETED) & is_non_empty("parsed_content")


def is_in_flight(cutoff: datetime) -> Column:
    """Return whether a row is processing and was uploaded after ``cutoff``, so may still finish."""
    return has_status(rules.PROCESSING) & (F.col("upload_timestamp") > cutoff)


def is_stale(cutoff: datetime) -> Column:
    """Return whether a row is processing and its upload time is null or at or before ``cutoff``."""
    uploaded_at = F.col("upload_timestamp")
    return has_status(rules.PROCESSING) & (
        uploaded_at.isNull() | (uploaded_at <= cutoff)
    )


def upload_outcome(text: ColumnOrName, error: ColumnOrName) -> dict[str, Column]:
    """Build the outcome columns for an upload's text extraction. All are non-null."""
    succeeded = F.isnull(error)
    return {
        "parse_status": F.when(succeeded, rules.COMPLETED).otherwise(rules.ERROR),
        "parsed_content": F.coalesce(F.when(succeeded, as_column(text)), F.lit("")),
        "parse_metadata": F.coalesce(error, F.lit("")),
    }


def backfill_outcome(text: ColumnOrName, error: ColumnOrName) -> dict[str, Column]:
    """Build the outcome columns for a backfill. The text is left unchanged, even on error."""
    return {
        "parse_status": F.when(F.isnull(error), rules.COMPLETED).otherwise(
            rules.FAILED
        ),
        "parsed_content": as_column(text),
        "parse_metadata": F.coalesce(error, F.lit(rules.BACKFILL_MARKER)),
    }
