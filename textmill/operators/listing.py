"""The document listing, sorted newest first, and its summary counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.labels import length_label, time_label, type_label
from textmill.functions.status import content_length, has_status
from textmill.operators.ordered import add_row_numbers

HEADER_COLUMNS = (
    "document_id",
    "filename",
    "file_type",
    "upload_timestamp",
    "parse_status",
)


def summarize_documents(docs: DataFrame) -> DataFrame:
    """Select each document's id, filename, type, upload time, status and text length."""
    return docs.select(*HEADER_COLUMNS, content_length().alias("content_length"))


def get_latest_page(docs: DataFrame, limit: int = rules.PAGE_SIZE) -> DataFrame:
    """Return summaries of the latest ``limit`` rows, with ``list_position`` and ``total``.

    The page's oldest timestamp is computed first by scanning only that column. Pushing it down as
    a filter lets Parquet skip the text of row groups that contain only older rows.
    """
    timestamps = (
        docs.select("upload_timestamp").orderBy(F.desc("upload_timestamp")).limit(limit)
    )
    min_micros = F.min(F.struct(F.unix_micros("upload_timestamp").alias("micros")))[
        "micros"
    ]
    cutoff = timestamps.agg(min_micros).first()[0]
    if cutoff is not None:
        docs = docs.filter(
            F.col("upload_timestamp") >= F.timestamp_micros(F.lit(cutoff))
        )
    order_by = _listing_order("content_length")
    page_window = Window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    page = summarize_documents(docs).orderBy(*order_by).limit(limit)
    return page.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("list_position"),
        "*",
        F.count("*").over(page_window).alias("total"),
    )


def paginate_documents(docs: DataFrame, page_size: int = rules.PAGE_SIZE) -> DataFrame:
    """Return summaries of all rows, newest first, with ``list_position`` and ``page_number``."""
    summaries = summarize_documents(docs)
    numbered = add_row_numbers(
        summaries, _listing_order("content_length"), "list_position"
    )
    page_number = F.ceil(F.col("list_position") / page_size).alias("page_number")
    return numbered.select("list_position", page_number, *summaries.columns)


def add_listing_labels(docs: DataFrame) -> DataFrame:
    """Return document summaries with display labels for type, upload time and length."""
    return summarize_documents(docs).select(
        "document_id",
        "filename",
        "parse_status",
        type_label("file_type").alias("type_label"),
        time_label("upload_timestamp").alias("time_label"),
        "content_length",
        length_label("content_length").alias("length_label"),
    )


def count_documents(docs: DataFrame, *keys: str) -> DataFrame:
    """Count documents by type and status, overall or per key. Videos have no separate count."""
    file_type = F.col("file_type")
    return (
        docs.groupBy(*keys)
        .agg(
            F.count("*").alias("total"),
            F.count_if(file_type.isin(*rules.PDF_TYPES)).alias("pdfs"),
            F.count_if(file_type.isin(*rules.IMAGE_TYPES)).alias("images"),
            F.count_if(file_type.isin(*rules.AUDIO_TYPES)).alias("audio"),
            F.count_if(has_status(rules.PROCESSING)).alias("processing"),
            F.count_if(has_status(rules.COMPLETED)).alias("completed"),
            F.count_if(has_status(*rules.FAILURE_STATUSES)).alias("failed"),
        )
        .withColumn("any_processing", F.col("processing") > 0)
    )


def dashboard(
    docs: DataFrame, limit: int = rules.PAGE_SIZE, totals: DataFrame | None = None
) -> DataFrame:
    """Return :func:`count_documents` for two scopes: the latest ``page`` and the whole ``table``.

    If precomputed ``totals`` are provided, ``docs`` only needs to include the latest rows.
    """
    page_counts = count_documents(docs.orderBy(*_listing_order()).limit(limit))
    table_counts = count_documents(docs) if totals is None else totals
    return page_counts.selectExpr("'page' AS scope", "*").unionByName(
        table_counts.selectExpr("'table' AS scope", "*")
    )


def _listing_order(*extra_tiebreakers: str) -> list[Column]:
    tiebreakers = (
        "document_id",
        "filename",
        "file_type",
        "parse_status",
        *extra_tiebreakers,
    )
    return [F.desc_nulls_last("upload_timestamp"), *map(F.asc_nulls_last, tiebreakers)]
