"""Cumulative calculations over ordered rows, without moving a whole group or table to one task.

A window function sends each group to a single task. This module instead range-partitions the rows
into evenly sized slices, regardless of group boundaries. Windows are evaluated within each slice,
and a group's carry-over from earlier slices comes from an aggregate with at most one row per slice.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from textmill.functions.columns import ColumnOrName
from textmill.session import get_shuffle_partitions
from textmill.sources.scratch import checkpoint_rows

_SLICE_COLUMN = "_slice"
_POSITION_COLUMN = "_place"
_SOURCE_COLUMN = "_source"
_PARTIAL_COLUMN = "_partial"
_CARRY_COLUMN = "_carried"


@dataclass(frozen=True)
class Ordered:
    """Rows in a fixed order, globally or within groups. Created by :func:`order_rows`.

    Attributes:
        saved: the checkpointed input, for aggregations that do not depend on order.
        keys: the grouping column, if any.
        sliced: all rows, one slice per partition, with the columns added so far.
        cut: the subset of rows whose group may span multiple slices.
    """

    saved: DataFrame
    keys: list[str]
    sliced: DataFrame
    cut: DataFrame

    def rows(self) -> DataFrame:
        """Return the rows with the columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN, _POSITION_COLUMN)

    def with_sum_before(self, name: str, value: ColumnOrName) -> "Ordered":
        """Add the sum of ``value`` over the group's preceding rows, or 0 for its first row."""
        carry_df = self._carried(F.sum(value), F.sum(_PARTIAL_COLUMN))
        in_slice = F.sum(value).over(
            _preceding_rows_window([*self.keys, _SLICE_COLUMN], _POSITION_COLUMN)
        )
        return self._with(
            name, F.zeroifnull(in_slice) + F.zeroifnull(_CARRY_COLUMN), carry_df
        )

    def with_last_before(self, name: str, value: ColumnOrName) -> "Ordered":
        """Add the last non-null ``value`` among the group's preceding rows."""
        last_per_slice = F.max_by(
            value, F.when(F.isnotnull(value), F.col(_POSITION_COLUMN))
        )
        carry_df = self._carried(
            last_per_slice, F.last(_PARTIAL_COLUMN, ignorenulls=True)
        )
        in_slice = F.last(value, ignorenulls=True).over(
            _preceding_rows_window([*self.keys, _SLICE_COLUMN], _POSITION_COLUMN)
        )
        return self._with(name, F.coalesce(in_slice, _CARRY_COLUMN), carry_df)

    def _carried(self, partial_agg: Column, merge_agg: Column) -> DataFrame:
        return (
            self.cut.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(partial_agg.alias(_PARTIAL_COLUMN))
            .withColumn(
                _CARRY_COLUMN,
                merge_agg.over(_preceding_rows_window(self.keys, _SLICE_COLUMN)),
            )
            .filter(F.isnotnull(_CARRY_COLUMN))
            .drop(_PARTIAL_COLUMN)
        )

    def _with(self, name: str, value: Column, carry_df: DataFrame) -> "Ordered":
        def add_column(df: DataFrame) -> DataFrame:
            joined = df.join(F.broadcast(carry_df), [*self.keys, _SLICE_COLUMN], "left")
            return joined.withColumn(name, value).drop(_CARRY_COLUMN)

        return replace(
            self,
            sliced=add_column(self.sliced),
            cut=add_column(_repartition_by_slice(self.cut)),
        )


def order_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], key: str | None = None
) -> Ordered:
    """Order rows globally or per ``key``. Values for a null key do not carry across slices."""
    keys = [] if key is None else [key]
    boundary_rows = checkpointed = _assign_slices(df, [*keys, *order_by])
    if key is not None:
        # Only the last group in a slice can continue into the next, so there is one key per slice.
        boundary_keys = (
            checkpointed.groupBy(_SLICE_COLUMN).agg(F.max(key).alias(key)).select(key)
        )
        boundary_rows = checkpointed.join(F.broadcast(boundary_keys), key, "left_semi")
    return Ordered(
        checkpointed.drop(_SLICE_COLUMN, _POSITION_COLUMN),
        keys,
        _repartition_by_slice(checkpointed),
        boundary_rows,
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Add global row numbers starting at 1, with no gaps. Tied rows get consecutive numbers."""
    sliced = _assign_slices(df, order_by)
    slice_stats = sliced.groupBy(_SLICE_COLUMN).agg(
        F.count("*").alias("rows"), F.max(_POSITION_COLUMN).alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy(_SLICE_COLUMN)) - F.col("last")
    offsets = slice_stats.select(_SLICE_COLUMN, offset.alias(_CARRY_COLUMN))
    joined = sliced.join(F.broadcast(offsets), _SLICE_COLUMN)
    return joined.select(
        (F.col(_POSITION_COLUMN) + F.col(_CARRY_COLUMN)).alias(name), *df.columns
    )


def _preceding_rows_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), _SLICE_COLUMN)


def _assign_slices(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    # Break ties by input partition id so that rows with equal sort keys can be split across slices.
    partitioned = df.withColumn(
        _SOURCE_COLUMN, F.spark_partition_id()
    ).repartitionByRange(*order_by, _SOURCE_COLUMN)
    indexed = partitioned.sortWithinPartitions(*order_by).withColumns(
        {
            _SLICE_COLUMN: F.spark_partition_id(),
            _POSITION_COLUMN: F.monotonically_increasing_id(),
        }
    )
    # Range boundaries come from a random sample. Checkpoint so all later reads see the same slices.
    return checkpoint_rows(indexed.drop(_SOURCE_COLUMN))
