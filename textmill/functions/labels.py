"""English display labels for file types, sizes, text lengths and timestamps."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill import rules
from textmill.functions.columns import ColumnOrName, as_column
from textmill.functions.status import content_length, is_non_empty
from textmill.functions.times import micros, micros_of_day, utc_date

# Placeholders for missing values.
NO_VALUE = "\N{EM DASH}"
NO_CONTENT = "No content"
NO_BODY = "No parsed content available."

KILOBYTE = 1024
MEGABYTE = 1024 * 1024


def type_label(file_type: ColumnOrName) -> Column:
    """Map a file type to ``PDF``, ``Image`` or ``Audio``; return other types unchanged."""
    return F.coalesce(_file_category(as_column(file_type)), file_type)


def icon_kind(filename: ColumnOrName) -> Column:
    """Return ``pdf``, ``image``, ``audio`` or ``other`` based on the suffix after the last dot."""
    suffix = F.concat(F.lit("."), F.lower(F.substring_index(filename, ".", -1)))
    return F.coalesce(F.lower(_file_category(suffix)), F.lit("other"))


def size_label(size_bytes: ColumnOrName) -> Column:
    """Format a file size, e.g. ``512 B``, ``1.3 KB`` or ``200.0 MB``."""
    size = as_column(size_bytes)
    return (
        F.when(size < KILOBYTE, _with_unit(size, " B"))
        .when(size < MEGABYTE, _with_unit(_scale_to_unit(size, KILOBYTE), " KB"))
        .otherwise(_with_unit(_scale_to_unit(size, MEGABYTE), " MB"))
    )


def length_label(characters: ColumnOrName) -> Column:
    """Format a text length, e.g. ``999 chars`` or ``1.2k chars``; use a dash for null or zero."""
    count = as_column(characters)
    return (
        F.when(count >= 1000, _with_unit(_scale_to_unit(count, 1000), "k chars"))
        .when(count > 0, _with_unit(count, " chars"))
        .otherwise(NO_VALUE)
    )


def content_label(text: ColumnOrName) -> Column:
    """The exact length of a text, such as ``1,150 characters``."""
    length = F.format_number(content_length(text), 0)
    return F.when(is_non_empty(text), _with_unit(length, " characters")).otherwise(
        NO_CONTENT
    )


def text_or_placeholder(text: ColumnOrName) -> Column:
    """Return the text, or a placeholder if it is null or empty."""
    return F.when(is_non_empty(text), as_column(text)).otherwise(NO_BODY)


def time_label(instant: ColumnOrName) -> Column:
    """Format a timestamp in UTC, e.g. ``Jan 5, 2024, 03:07 PM``, ignoring the session time zone."""
    minutes = F.floor(micros_of_day(instant) / micros(timedelta(minutes=1)))
    hour = F.floor(minutes / 60)
    label = F.concat(
        F.date_format(utc_date(instant), "MMM d, yyyy, "),
        _zero_pad((hour + 11) % 12 + 1),
        F.lit(":"),
        _zero_pad(minutes % 60),
        F.when(hour < 12, " AM").otherwise(" PM"),
    )
    return F.coalesce(label, F.lit(NO_VALUE))


def _file_category(file_type: Column) -> Column:
    return (
        F.when(file_type.isin(*rules.PDF_TYPES), "PDF")
        .when(file_type.isin(*rules.IMAGE_TYPES), "Image")
        .when(file_type.isin(*rules.AUDIO_TYPES), "Audio")
    )


def _scale_to_unit(count: Column, unit: int) -> Column:
    # Use decimals: as a double, 1.15 is just below the midpoint and would round to 1.1.
    return F.round(count.cast("decimal(19,0)") / unit, 1)


def _with_unit(number: Column, unit: str) -> Column:
    return F.concat(number.cast("string"), F.lit(unit))


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 2, "0")
