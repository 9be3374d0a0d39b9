"""List, read and write media files as DataFrames.

Files are addressed by a ``location`` column; see :mod:`textmill.sources.file_access`.
"""

import fnmatch
import hashlib
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from textmill.functions.paths import LOCAL_SCHEME, name_ending
from textmill.schemas import BINARY, LONG, STRING, TIMESTAMP, build_schema
from textmill.sources import hadoop
from textmill.sources.file_access import (
    entry_names,
    file_entries,
    is_file,
    is_linked_out_of,
    is_remote,
    read_bytes,
    write_bytes,
)
from textmill.sources.per_file import CONTENT_COLUMN, Handler, for_each_file, spread
from textmill.sources.scratch import new_scratch_path, stage

# File states reported by probe_files.
PRESENT = "present"
MISSING = "missing"
OUTSIDE = "outside"
UNKNOWN = "unknown"

_ENTRY_SCHEMA = build_schema(filename=STRING, modified_at=TIMESTAMP, size_bytes=LONG)
_ENTRIES_PER_PAGE = 50_000


def to_task_location(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path, possibly relative or schemeless, to the location tasks use."""
    return hadoop.qualify_path(spark, folder).removeprefix(LOCAL_SCHEME)


def to_spark_location(folder: str) -> str:
    """Convert a task location back to a Spark path.

    Local paths need a scheme, or Spark would resolve them against its default file system.
    """
    return f"{LOCAL_SCHEME}{folder}" if folder.startswith("/") else folder


def list_files(
    spark: SparkSession,
    folder: str,
    scratch: str | None = None,
    endings: Sequence[str] | None = None,
) -> DataFrame:
    """List a folder's files non-recursively, with filename, modified_at, size_bytes and location.

    No file is opened. Unlike Spark's file sources, this includes empty files and names that start
    with ``_`` or ``.``. Directory listing is sequential, so names are read in one paginated pass.
    On a mount, the per-file stat calls dominate the cost and are distributed across tasks. The
    listing is staged in the ``scratch`` workspace; without one, it persists after the job ends.

    If ``endings`` (lowercase extensions) is given, other files are filtered out before the stat calls.
    """
    if is_remote(folder):
        entries = _list_remote_entries(spark, folder, scratch).where(
            _has_extension(F.col("filename"), endings)
        )
    else:
        entries = _list_mounted_entries(spark, folder, scratch, endings)
    return entries.withColumn("location", F.concat(F.lit(f"{folder}/"), "filename"))


def scan_files(
    spark: SparkSession, folder: str, pattern: str = "*", scratch: str | None = None
) -> DataFrame:
    """Return the :func:`list_files` rows whose filename matches a glob, with their ``content``."""
    filename_regex = rf"\A{fnmatch.translate(pattern)}\z"
    files = spread(
        list_files(spark, folder, scratch).where(
            F.col("filename").rlike(filename_regex)
        )
    )
    reader_factory = _within(folder, lambda location: (read_bytes(location),))
    return for_each_file(
        files, ["location"], build_schema(content=BINARY), reader_factory
    )


def write_files(files: DataFrame, folder: str, overwrite: bool = True) -> DataFrame:
    """Write a file to each non-null ``location`` under an existing folder and add ``store_error``.

    The bytes come from the ``content`` column if there is one, otherwise from the file at
    ``source``. The task that reads them writes them directly to the folder. Writes are atomic, so
    without ``overwrite`` a retry can safely skip files written by an earlier attempt. Looking up a
    nonexistent name blocks other writers to the folder, so a task checks for existence before
    writing only if its previous file already existed.
    """
    has_content = CONTENT_COLUMN in files.columns
    if not has_content:
        files = spread(files)
    previous_existed = False

    def write(location: str | None, content_or_path: bytes | str) -> tuple[str | None]:
        nonlocal previous_existed
        try:
            if location is not None and not (previous_existed and is_file(location)):
                previous_existed = not write_bytes(
                    location,
                    content_or_path if has_content else read_bytes(content_or_path),
                    overwrite,
                )
        except OSError as error:
            # The source may have been deleted after an earlier attempt copied it.
            with suppress(OSError):
                if previous_existed := not overwrite and is_file(location):
                    return (None,)
            return (str(error),)
        return (None,)

    input_columns = ["location", CONTENT_COLUMN if has_content else "source"]
    return for_each_file(
        files, input_columns, build_schema(store_error=STRING), _within(folder, write)
    )


def add_file_checksums(files: DataFrame) -> DataFrame:
    """Read each file back and add the hex SHA-256 of its bytes as ``stored_sha256``."""

    def compute_checksum(location: str) -> tuple[str]:
        return (hashlib.sha256(read_bytes(location)).hexdigest(),)

    output_schema = build_schema(stored_sha256=STRING)
    return for_each_file(
        spread(files), ["location"], output_schema, lambda: compute_checksum
    )


def probe_files(files: DataFrame, folder: str) -> DataFrame:
    """Check whether a file exists at each ``location`` and add the result as ``file_state``.

    The state is ``outside`` if the location is null or escapes ``folder`` through a symlinked
    subfolder, ``missing`` if it is absent or a directory, and ``unknown`` on a file system error.
    """

    def probe(location: str | None) -> tuple[str]:
        try:
            if location is None:
                return (OUTSIDE,)
            if not is_file(location):
                return (MISSING,)
            return (OUTSIDE if is_linked_out_of(location, folder) else PRESENT,)
        except OSError:
            return (UNKNOWN,)

    output_schema = build_schema(file_state=STRING)
    return for_each_file(
        spread(files), ["location"], output_schema, _within(folder, probe)
    )


def _has_extension(name: Column, endings: Sequence[str] | None) -> Column:
    return F.lit(True) if endings is None else name_ending(name).isin(*endings)


def _list_mounted_entries(
    spark: SparkSession, folder: str, scratch: str | None, endings: Sequence[str] | None
) -> DataFrame:
    def list_names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            for page in batched(entry_names(folder), _ENTRIES_PER_PAGE):
                yield pa.record_batch([list(page)], ["name"])

    def stat_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                file_entries(folder, batch["name"].to_pylist())
            )

    names = spark.range(0, 1, 1, 1).mapInArrow(list_names, "name binary")
    names = names.where(
        _has_extension(F.make_valid_utf8(F.col("name").cast("string")), endings)
    )
    # Materialize the listing so Spark knows its size. Otherwise it would estimate the size from
    # the single-row source range and broadcast the listing.
    return stage(spread(names).mapInArrow(stat_files, _ENTRY_SCHEMA), scratch)


def _list_remote_entries(
    spark: SparkSession, folder: str, scratch: str | None
) -> DataFrame:
    location = (
        f"{scratch}/{uuid.uuid4().hex}"
        if scratch
        else new_scratch_path(spark, "listing")
    )
    hadoop.make_folder(spark, location)
    for page in _to_record_batches(hadoop.iter_file_entries(spark, folder)):
        spark.createDataFrame(pa.table(page), _ENTRY_SCHEMA).write.mode(
            "append"
        ).parquet(location)
    return spark.read.schema(_ENTRY_SCHEMA).parquet(hadoop.escape_glob(location))


def _to_record_batches(entries: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for page in batched(entries, _ENTRIES_PER_PAGE):
        yield pa.record_batch(list(zip(*page)), schema=to_arrow_schema(_ENTRY_SCHEMA))


def _within(folder: str, handler: Handler) -> Callable[[], Handler]:
    # An executor without the mount would write to its local disk and report every file as missing.
    def init_handler() -> Handler:
        if not is_remote(folder) and not os.path.isdir(folder):
            raise FileNotFoundError(f"this executor cannot see the folder {folder}")
        return handler

    return init_handler
