"""Byte and text expressions over raw log payloads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c) -> Column:
    """Binary to text as UTF-8; each maximal invalid byte sequence becomes one U+FFFD.

    Null stays null.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def is_valid_utf8(c) -> Column:
    """True when the bytes are well-formed UTF-8 (no overlong forms, surrogates or stray
    continuation bytes); null for null input."""
    return F.is_valid_utf8(_col(c).cast("string"))


def byte_length(c) -> Column:
    """Size in bytes, not characters."""
    return F.octet_length(_col(c))


def null_as_text(c) -> Column:
    """The text, or the four letters ``null`` when it is missing."""
    return F.coalesce(_col(c), F.lit("null"))


def record_line(key, value) -> Column:
    """``key --> value`` with both sides decoded and null written as ``null``."""
    return F.concat(null_as_text(decode_utf8(key)), F.lit(" --> "), null_as_text(decode_utf8(value)))


def truncate_to_int(c) -> Column:
    """A double cut toward zero to an int (-7.5 becomes -7)."""
    return _col(c).cast("int")


def epoch_hour(ts) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_date(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
