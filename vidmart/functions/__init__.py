"""Column expressions: text normalisation, integer and time parsing, time formatting."""

from vidmart.functions.text import normalize_text, strip_unicode
from vidmart.functions.numbers import safe_int
from vidmart.functions.times import format_stage_time, format_utc, ingestion_date, parse_utc, publish_date

__all__ = [
    "normalize_text", "strip_unicode", "safe_int", "parse_utc", "format_utc", "format_stage_time",
    "publish_date", "ingestion_date",
]
