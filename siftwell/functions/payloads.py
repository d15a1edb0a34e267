"""Parse and build message payloads: pipe-delimited fields, the last of which links to a track."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"
TRACK_URL_PATTERN = r"/track/([A-Za-z0-9]+)"


def decode_payload(value: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def split_fields(text: Column) -> Column:
    """Split a payload into fields, preserving whitespace and empty fields."""
    return F.split(text, rf"\{SEPARATOR}")


def split_field(text: Column, index: int) -> Column:
    """Return the field at the zero-based `index`, or null if it is out of range."""
    return F.get(split_fields(text), index)


def join_fields(*fields: Column) -> Column:
    """Join fields into a pipe-delimited payload.

    Nulls become empty strings and embedded pipes are removed to preserve the field count.
    """
    sanitized_fields = (
        F.replace(F.coalesce(field, F.lit("")), F.lit(SEPARATOR)) for field in fields
    )
    return F.concat_ws(SEPARATOR, *sanitized_fields)


def extract_track_id(urls: Column) -> Column:
    """Extract the ID from the first track URL, or return an empty string if there is none."""
    return F.regexp_extract(urls, TRACK_URL_PATTERN, 1)
