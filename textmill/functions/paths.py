"""File name, path and routing expressions. None of them decode URLs or normalise Unicode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ColumnOrName, as_column

LOCAL_SCHEME = "file:"


def plain_path(path: ColumnOrName) -> Column:
    """Normalise a path for comparison by stripping ``file:``. Other schemes are preserved."""
    path = as_column(path)
    without_scheme = F.substr(path, F.lit(len(LOCAL_SCHEME) + 1))
    return F.when(path.startswith(LOCAL_SCHEME), without_scheme).otherwise(path)


def base_name(path: ColumnOrName) -> Column:
    """Return the last segment of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: ColumnOrName) -> Column:
    """Return the path up to and including its last slash."""
    return F.left(path, F.length(path) - F.length(base_name(path)))


def name_stem(path: ColumnOrName) -> Column:
    """Return the base name without its suffix."""
    return F.regexp_replace(base_name(path), r"\.[^.]*\z", "")


def name_ending(path: ColumnOrName) -> Column:
    """Return the lowercase suffix of a stored file's name, starting at the last dot.

    A file named ``.mp3`` has the suffix ``.mp3`` even though it has no :func:`file_extension`.
    """
    return F.lower(F.regexp_extract(base_name(path), r"\.[^.]*\z", 0))


def file_extension(name: ColumnOrName) -> Column:
    """Return the lowercase extension with its dot; ``''`` for null, ``a``, ``a.`` and ``.mp3``."""
    return F.coalesce(
        F.lower(F.regexp_extract(name, r"[^/](\.[^./]+)\z", 1)), F.lit("")
    )


def is_direct_child(path: ColumnOrName, folder: str) -> Column:
    """Return whether a normalised path is directly in ``folder``, excluding subfolders."""
    return F.concat(F.lit(f"{folder}/"), base_name(path)) == as_column(path)


def is_descendant(path: ColumnOrName, folder: str) -> Column:
    """Return whether a normalised path is under ``folder`` with no ``..`` segment; false for null."""
    path = as_column(path)
    has_traversal = path.contains("/../") | path.endswith("/..")
    return path.isNotNull() & path.startswith(f"{folder}/") & ~has_traversal


def route_of(file_type: ColumnOrName) -> Column:
    """Return the route for a file type: audio, video or, by default, the document parser."""
    file_type = as_column(file_type)
    return (
        F.when(file_type.isin(*rules.AUDIO_TYPES), rules.AUDIO)
        .when(file_type.isin(*rules.VIDEO_TYPES), rules.VIDEO)
        .otherwise(rules.DOCUMENT)
    )
