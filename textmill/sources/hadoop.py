"""Utilities for the Hadoop FileSystem API, which Spark uses for its own reads and writes."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, using Spark's default scheme if none is given."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(location: str) -> str:
    """Escape glob characters so Spark readers treat a path such as ``store[1]`` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at the location."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.isDirectory(path) and not fs.mkdirs(path):
        raise OSError(f"cannot create folder {location}")


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it is missing."""
    fs, path = _get_filesystem_and_path(spark, location)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def iter_file_entries(
    spark: SparkSession, location: str
) -> Iterator[tuple[str, int, int]]:
    """Yield each file's name, modification time in microseconds and size from a paginated listing."""
    fs, path = _get_filesystem_and_path(spark, location)
    statuses = fs.listStatusIterator(path)
    while statuses.hasNext():
        status = statuses.next()
        if status.isFile():
            yield status.getPath().getName(), 1000 * status.getModificationTime(), status.getLen()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small text file into a string."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _get_filesystem_and_path(spark, location)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


@contextmanager
def own_folder(
    spark: SparkSession, parent: str, keep_if: str | None = None
) -> Iterator[str]:
    """Yield a unique staging path that Spark readers ignore, and delete it on exit.

    If the block fails after creating the marker named by ``keep_if``, the directory is preserved.
    Otherwise the marker is deleted first, so a partially deleted directory never looks complete.
    """
    location = f"{parent}/_staged-{uuid.uuid4().hex}"
    fs, staging_path = _get_filesystem_and_path(spark, location)
    marker_path = (
        keep_if and _get_filesystem_and_path(spark, f"{location}/{keep_if}")[1]
    )
    try:
        yield location
        if keep_if:
            fs.delete(marker_path, True)
    finally:
        if not (keep_if and fs.exists(marker_path)):
            fs.delete(staging_path, True)


def publish(spark: SparkSession, staged: str, target: str) -> bool:
    """Rename a staging directory from :func:`own_folder` to ``target``.

    If the target already exists, leave the staging directory in place and return False.
    """
    fs, source = _get_filesystem_and_path(spark, staged)
    _, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination):
        return False
    make_folder(spark, destination.getParent().toString())
    if not fs.rename(source, destination):
        if fs.exists(destination):
            return False
        raise OSError(f"cannot rename {staged} to {target}")
    # If the target was created concurrently, the rename nests the source inside it; roll that back.
    _, nested_path = _get_filesystem_and_path(spark, f"{target}/{source.getName()}")
    if not fs.exists(nested_path):
        return True
    if not fs.rename(nested_path, source):
        raise OSError(f"cannot take {staged} back out of {target}")
    return False


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
