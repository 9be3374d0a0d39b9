"""Upload validation, id assignment and registration in the document table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.ids import derived_uuid
from textmill.functions.labels import MEGABYTE, icon_kind, size_label
from textmill.functions.paths import base_name, file_extension, route_of
from textmill.operators.keyed import join_skewed_lookup
from textmill.schemas import DOCUMENT_COLUMNS


def deduplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Return the id, filename and size of each upload, dropping duplicate deliveries."""
    return uploads.select("upload_id", "filename", "size_bytes").distinct()


def uploads_from_files(files: DataFrame) -> DataFrame:
    """Convert a folder listing to uploads with a ``source`` path, so rejected files are never read.

    Upload ids are derived from location and modification time, so they are stable across listings.
    """
    # Some listings only have millisecond precision; truncate so that all produce the same ids.
    received_at = F.timestamp_millis(F.unix_millis("modified_at"))
    return files.select(
        F.xxhash64("location", received_at).alias("upload_id"),
        received_at.alias("received_at"),
        "filename",
        "size_bytes",
        F.col("location").alias("source"),
    )


def file_type_error(allowed_types: Sequence[str] = rules.SUPPORTED_TYPES) -> Column:
    """Return an error message if ``file_type`` is unsupported, otherwise null."""
    allowed_list = F.lit(", ".join(sorted(allowed_types)))
    message = F.format_string(rules.UNSUPPORTED_TYPE_MESSAGE, "file_type", allowed_list)
    return F.when(~F.col("file_type").isin(*allowed_types), message)


def file_size_error(max_bytes: int = rules.MAX_UPLOAD_BYTES) -> Column:
    """Return an error message if ``size_bytes`` is strictly above ``max_bytes``, otherwise null."""
    message = rules.TOO_LARGE_MESSAGE.format(megabytes=max_bytes / MEGABYTE)
    return F.when(F.col("size_bytes") > max_bytes, message)


def check_uploads(
    uploads: DataFrame,
    allowed_types: Sequence[str] = rules.SUPPORTED_TYPES,
    max_bytes: int = rules.MAX_UPLOAD_BYTES,
) -> DataFrame:
    """Validate by filename and size only; add ``file_type`` and ``route`` or ``reject_reason``."""
    return (
        uploads.withColumn("file_type", file_extension("filename"))
        .withColumn(
            "reject_reason",
            F.coalesce(file_type_error(allowed_types), file_size_error(max_bytes)),
        )
        .withColumn("route", F.when(F.isnull("reject_reason"), route_of("file_type")))
    )


def assign_document_id_and_path(validated_uploads: DataFrame, folder: str) -> DataFrame:
    """Assign each accepted upload a ``document_id`` and a ``volume_path`` under ``folder``.

    The id is deterministic, so redeliveries and restarts map to the same row and file.
    The client-supplied filename never controls where the file is stored.
    """
    document_id = derived_uuid("upload_id", F.unix_micros("received_at"), "filename")
    with_ids = validated_uploads.withColumn(
        "document_id", F.when(F.isnull("reject_reason"), document_id)
    )
    volume_path = F.concat(F.lit(f"{folder}/"), "document_id", "file_type")
    return with_ids.withColumn("volume_path", volume_path)


def register_documents(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Build a ``processing`` row for each stored upload that is not yet in ``docs``."""
    new_uploads = stored.join(
        docs.select("document_id").distinct(), "document_id", "left_anti"
    )
    initial_values = {
        "upload_timestamp": F.col("received_at"),
        "parsed_content": F.lit(""),
        "parse_status": F.lit(rules.PROCESSING),
        "parse_metadata": F.lit(""),
    }
    return new_uploads.withColumns(initial_values).select(*DOCUMENT_COLUMNS)


def is_named_after_file() -> Column:
    """Check whether ``filename`` is the stored file's name, as in rows inserted by a backfill."""
    return F.col("filename") == base_name("volume_path")


def reclaim_documents(docs: DataFrame, stored: DataFrame) -> DataFrame:
    """Build updates that set the upload's filename and time on backfilled rows, keeping the text."""
    upload_metadata = stored.select(
        "document_id", "filename", F.col("received_at").alias("upload_timestamp")
    )
    backfilled = docs.filter(is_named_after_file()).drop("filename", "upload_timestamp")
    return join_skewed_lookup(
        backfilled, upload_metadata, "document_id", "inner"
    ).withColumn(rules.ACTION_COLUMN, F.lit(rules.UPDATED))


def build_upload_receipts(stored: DataFrame) -> DataFrame:
    """Build the client response for each upload that is stored but not yet parsed."""
    return stored.select(
        "upload_id",
        "document_id",
        "filename",
        "file_type",
        "volume_path",
        F.lit(rules.PROCESSING).alias("parse_status"),
        F.lit(None).cast("string").alias("content_preview"),
    )


def add_queue_labels(uploads: DataFrame) -> DataFrame:
    """Return each distinct upload with a human-readable size and an icon type."""
    return deduplicate_uploads(uploads).select(
        "upload_id",
        "filename",
        size_label("size_bytes").alias("size_label"),
        icon_kind("filename").alias("icon"),
    )
