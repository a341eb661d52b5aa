"""Time parsing and formatting; the session zone is UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time with an optional fraction, and 'Z' or a numeric offset.
_ISO_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_OFFSET = r"(Z|[+-]\d{2}:?\d{2})"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(c: Column | str, need_offset: bool = False) -> Column:
    """ISO-8601 text to a UTC timestamp; unreadable text gives null.

    A text without an offset is read as UTC, or is unreadable if ``need_offset``.
    """
    col = _col(c)
    return F.when(col.rlike(_ISO_TIME + _OFFSET + (r"\z" if need_offset else r"?\z")), col.try_cast("timestamp"))


def format_utc(c: Column | str, zulu: bool = False) -> Column:
    """ISO text of a UTC instant: seconds, a six-digit fraction only when non-zero,
    then ``Z`` (``zulu=True``, as sent to the search service) or ``+00:00`` (the stage)."""
    col = _col(c)
    fraction = F.date_format(col, "SSSSSS")
    suffix = F.lit("Z" if zulu else "+00:00")
    return F.concat(
        F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(fraction != "000000", F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
        suffix,
    )


def publish_date(c: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(_col(c))


def ingestion_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` of the publication time (the raw table's partition value)."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def format_stage_time(c: Column | str) -> Column:
    """Stage text of a UTC instant: always a six-digit fraction, then ``+00:00``."""
    return F.concat(F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00"))
