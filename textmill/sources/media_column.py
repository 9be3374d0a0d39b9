"""Read media stored in the binary ``content`` column of a Parquet table.

The binary content is never joined or shuffled. Rows carry an address (file path and row index)
instead, and the task that needs the content reads it directly from the Parquet file.
"""

from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from textmill.functions.paths import LOCAL_SCHEME
from textmill.sources.file_access import file_system, is_remote
from textmill.sources.per_file import CONTENT_COLUMN

ADDRESS_COLUMN = "content_address"
# Spark's default batch size of 4,096 rows overflows its buffers on media files of a few megabytes.
SINGLE_ROW_BATCH_OPTIONS = {"spark.sql.parquet.columnarReaderBatchSize": "1"}
CELLS_PER_BATCH = 4


def read_media(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a table and its ``content`` one row per batch. Other scans keep their batch size."""
    # A scan uses the config of the session that created it, regardless of which session runs it.
    scan_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | SINGLE_ROW_BATCH_OPTIONS
    ).items() - scan_session.conf.getAll.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            scan_session.conf.set(key, value)
    return (
        spark.range(0)
        .limit(0)
        .to(schema)
        .union(scan_session.read.schema(schema).parquet(location))
    )


def replace_content_with_address(df: DataFrame) -> DataFrame:
    """Replace ``content`` with its address. The input must come directly from a Parquet scan."""
    address = F.struct("_metadata.file_path", "_metadata.row_index")
    return df.withColumn(ADDRESS_COLUMN, address).drop(CONTENT_COLUMN)


def in_storage_order(rows: DataFrame, tasks: int) -> DataFrame:
    """Range-partition and sort rows by address, so tasks are balanced and read sequentially."""
    return rows.repartitionByRange(tasks, ADDRESS_COLUMN).sortWithinPartitions(
        ADDRESS_COLUMN
    )


class CellReader:
    """Reads content by address within a task. Ascending reads decode each row group only once."""

    def __init__(self) -> None:
        self._path, self._file = None, None
        self._cells: Iterator[pa.Scalar] = iter(())
        self._cell, self._row, self._end = None, 0, 0

    def read(self, address: dict) -> bytes | None:
        """Return the binary content at the given address."""
        path = address["file_path"]
        row_index = address["row_index"]
        if path != self._path:
            location = unquote(
                path if is_remote(path) else path.removeprefix(LOCAL_SCHEME)
            )
            fs, fs_path = file_system(location)
            self._file = pq.ParquetFile(
                fs.open_input_file(fs_path), buffer_size=1 << 20
            )
            self._path, self._end = path, 0
        if not self._row <= row_index < self._end:
            self._enter_group_of(row_index)
        while self._row < row_index:
            self._cell, self._row = next(self._cells), self._row + 1
        return self._cell.as_py()

    def _enter_group_of(self, row_index: int) -> None:
        row_group, self._end = -1, 0
        while self._end <= row_index:
            row_group, self._row = row_group + 1, self._end - 1
            self._end += self._file.metadata.row_group(row_group).num_rows
        batches = self._file.iter_batches(
            CELLS_PER_BATCH, [row_group], [CONTENT_COLUMN], use_threads=False
        )
        self._cells = (cell for batch in batches for cell in batch[CONTENT_COLUMN])
