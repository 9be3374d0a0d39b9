"""Helpers for building row keys and joining results to documents without column name collisions."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_KEY = "row_key"
MAX_BROADCAST_BYTES = 16 << 20
FILTER_SLOTS = 1 << 22


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def row_key() -> Column:
    """Build a row key from the id and a hash of the text. Using a struct makes joins null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a unique name for a temporary column."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = temp_column_name()
    rows = rows.withColumn(temp_col, struct_col)
    columns = {
        field: F.col(temp_col)[field] for field in rows.schema[temp_col].dataType.names
    }
    return rows.withColumns(columns).drop(temp_col)


def left_join_as_struct(
    docs: DataFrame, results: DataFrame, name: str, key: Column | None = None
) -> DataFrame:
    """Left join ``results`` on ``row_key`` as the struct column ``name``, which is null if unmatched."""
    structs = results.select(F.struct("*").alias(name))
    return docs.join(
        structs, (row_key() if key is None else key) == F.col(name)[ROW_KEY], "left"
    )


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it fits in ``MAX_BROADCAST_BYTES``.

    Larger DataFrames use a shuffle join, where adaptive query execution handles skewed keys.
    """
    total_bytes = rows.agg(F.sum(F.lit(row_bytes).cast("long"))).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= MAX_BROADCAST_BYTES else rows


def prefilter_by_hash(rows: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Drop most rows whose ``key`` is not in ``lookup``, without shuffling ``rows``.

    There are no false negatives. Only hash slots are broadcast, at most ``FILTER_SLOTS`` values.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(FILTER_SLOTS))
    slot_col = temp_column_name()
    slots = lookup.select(slot.alias(slot_col)).distinct()
    return rows.join(F.broadcast(slots), slot == F.col(slot_col), "left_semi")
