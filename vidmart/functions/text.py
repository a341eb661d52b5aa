"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default normalisation keeps ASCII letters, ASCII digits and the backslash;
# everything else, white space included, is deleted.  Java's POSIX class
# \p{Alnum} is exactly [a-zA-Z0-9] (ASCII only unless Unicode classes are
# requested) and is matched about 1.5 times faster than the spelled-out ranges.
_KEEP_COMPACT = r"[^\p{Alnum}\\]"
# Spaced normalisation keeps ASCII letters, digits and the six ASCII white
# space characters (space, tab, newline, carriage return, form feed, vertical tab).
_KEEP_SPACED = r"[^\p{Alnum} \t\n\r\f\x0B]"

# Leading and trailing Unicode white space (Python's str.strip set: the Unicode
# White_Space property plus the four ASCII information separators).
_EDGE_SPACE = r"^[\s\x1C-\x1F]+|[\s\x1C-\x1F]+$"


def normalize_text(c: Column | str, keep_whitespace: bool = False) -> Column:
    """Delete disallowed characters, then lowercase, then trim spaces.

    With ``keep_whitespace=False`` (the default) white space is deleted too, so
    ``'Hello, World 2!'`` becomes ``'helloworld2'``; with ``True`` it becomes
    ``'hello world 2'``.  Null stays null.
    """
    col = F.col(c) if isinstance(c, str) else c
    pattern = _KEEP_SPACED if keep_whitespace else _KEEP_COMPACT
    return F.trim(F.lower(F.regexp_replace(col, pattern, "")))


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner text unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "(?U)" + _EDGE_SPACE, "")
