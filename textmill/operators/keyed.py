"""Per-key deduplication and joins that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE_COLUMN = "_route"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_columns)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def require_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows with a non-null key. Duplicate keys raise an error at execution time."""
    row = F.struct(*(name for name in df.columns if name != key))
    grouped = df.filter(F.isnotnull(key)).groupBy(key)
    grouped = grouped.agg(F.count("*").alias("copies"), F.first(row).alias("row"))
    duplicate_error = F.raise_error(
        F.concat(F.lit(f"several source rows for one {key}: "), key)
    )
    return grouped.filter(
        F.when(F.col("copies") > 1, duplicate_error).otherwise(True)
    ).select(key, "row.*")


def join_skewed_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, with ``lookup``, which has one row per key.

    Adaptive query execution splits skewed join partitions, but only if each side has its own
    shuffle and no downstream operator relies on that shuffle. A side that was just aggregated by
    the key breaks the first condition, and grouping the result by it breaks the second. Adding a
    hash of the key, specific to this join, as a second join key restores both.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    key_hash = F.xxhash64(key, F.lit(",".join([*df.columns, *lookup.columns])))
    hashed = df.withColumn(_ROUTE_COLUMN, key_hash)
    return hashed.join(
        lookup.withColumn(_ROUTE_COLUMN, key_hash), [key, _ROUTE_COLUMN], how
    ).drop(_ROUTE_COLUMN)
