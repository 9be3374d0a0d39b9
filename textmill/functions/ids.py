"""Document ID generation and validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from textmill.functions.columns import ColumnOrName


def is_uuid(document_id: ColumnOrName) -> Column:
    """Return whether an ID is a valid UUID; false for null.

    Braces, a URN prefix and hyphens in any position are accepted. Whitespace is not.
    """
    unprefixed = F.replace(F.replace(document_id, F.lit("urn:")), F.lit("uuid:"))
    hex_digits = F.replace(F.btrim(unprefixed, F.lit("{}")), F.lit("-"))
    return F.coalesce(hex_digits.rlike(r"\A[0-9a-fA-F]{32}\z"), F.lit(False))


def derived_uuid(*parts: ColumnOrName) -> Column:
    """Derive a deterministic version 8 UUID from ``parts``, so task retries yield the same ID."""
    digest = F.sha2(F.concat_ws("/", *parts), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "$1-$2-8$3-8$4-$5"
    )
