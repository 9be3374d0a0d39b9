"""Small helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(column) if isinstance(column, str) else column


def ascending(*names: str) -> list[Column]:
    """Return struct fields that contain the columns and sort by them ascending, nulls last.

    ``min`` over the resulting struct selects one full row per group. Unlike a ranking window, it
    is partially aggregated before the shuffle, so a skewed group is never collected in one task.
    """
    return [
        field
        for name in names
        for field in (F.isnull(name).alias(f"_no_{name}"), F.col(name))
    ]


def timestamp_desc_fields(name: str) -> list[Column]:
    """Return struct fields that contain a timestamp and sort by it descending, nulls last."""
    is_null, value = ascending(name)
    return [is_null, (-F.unix_micros(name)).alias(f"_age_{name}"), value]
