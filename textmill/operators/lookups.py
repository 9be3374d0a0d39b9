"""Document lookups by id in a table that has no primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ascending, timestamp_desc_fields
from textmill.functions.ids import is_uuid
from textmill.functions.labels import text_or_placeholder, content_label
from textmill.functions.status import has_status, is_non_empty
from textmill.operators.keyed import join_skewed_lookup
from textmill.schemas import DOCUMENT_COLUMNS, OUTCOME_COLUMNS


def is_valid_id(require_uuid: bool = True) -> Column:
    """Check whether a request's ``document_id`` is valid.

    Backfilled rows have ids derived from filenames; disable ``require_uuid`` to look them up.
    """
    return is_uuid("document_id") if require_uuid else F.isnotnull("document_id")


def validate_ids(requests: DataFrame, require_uuid: bool = True) -> DataFrame:
    """Return each distinct id with its ``requests`` count and a ``valid_id`` flag."""
    request_counts = requests.groupBy("document_id").agg(F.count("*").alias("requests"))
    return request_counts.withColumn("valid_id", is_valid_id(require_uuid))


def get_latest_per_document(docs: DataFrame) -> DataFrame:
    """Return the latest row for each non-null id, with the id's row count as ``rows_with_id``."""
    tiebreakers = ascending("volume_path", "filename", "file_type", *OUTCOME_COLUMNS)
    latest = F.min(F.struct(*timestamp_desc_fields("upload_timestamp"), *tiebreakers))
    return (
        docs.filter(F.isnotnull("document_id"))
        .groupBy("document_id")
        .agg(latest.alias("first"), F.count("*").alias("rows_with_id"))
        .select("*", "first.*")
        .select(*DOCUMENT_COLUMNS, "rows_with_id")
    )


def resolve_lookups(
    docs: DataFrame, requests: DataFrame, require_uuid: bool = True
) -> DataFrame:
    """Add a ``lookup_status`` to each request, plus the document's columns if it is ``found``.

    The other statuses are ``invalid`` and ``not_found``. Ids must match exactly as they were sent.
    """
    requested_ids = requests.select("document_id").distinct()
    latest_docs = get_latest_per_document(
        join_skewed_lookup(docs, requested_ids, "document_id", "left_semi")
    )
    records = latest_docs.select(
        "document_id", F.struct(*DOCUMENT_COLUMNS[1:]).alias("record")
    )
    status = (
        F.when(~is_valid_id(require_uuid), "invalid")
        .when(F.isnull("record"), "not_found")
        .otherwise("found")
    )
    return (
        join_skewed_lookup(requests, records, "document_id")
        .withColumn("lookup_status", status)
        .withColumn(
            "record", F.when(F.col("lookup_status") == "found", F.col("record"))
        )
        .select(*requests.columns, "lookup_status", "record.*")
    )


def get_documents_by_id(
    docs: DataFrame, document_ids: Sequence[str | None], require_uuid: bool = True
) -> DataFrame:
    """Run :func:`resolve_lookups` for a small list of ids, pushed down to the scan as a filter.

    If none of the ids is valid, the table is not read.
    """
    id_column = F.explode(F.lit(list(document_ids)).cast("array<string>")).alias(
        "document_id"
    )
    requests = docs.sparkSession.range(0, 1, 1, 1).select(id_column)
    valid_ids = [
        row.document_id for row in requests.filter(is_valid_id(require_uuid)).collect()
    ]
    return resolve_lookups(
        docs.filter(F.col("document_id").isin(valid_ids)), requests, require_uuid
    )


def build_detail_views(docs: DataFrame) -> DataFrame:
    """Format each document for display with a length label, body and any failure message."""
    has_error_message = has_status(*rules.FAILURE_STATUSES) & is_non_empty(
        "parse_metadata"
    )
    return docs.select(
        "document_id",
        "filename",
        "file_type",
        "parse_status",
        content_label("parsed_content").alias("content_label"),
        text_or_placeholder("parsed_content").alias("body"),
        F.when(has_error_message, F.col("parse_metadata")).alias("error_text"),
    )
