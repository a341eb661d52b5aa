"""Integer parsing of counters delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional surrounding spaces, optional sign, ASCII digits only.
_INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"


def safe_int(c: Column | str) -> Column:
    """Counter text to bigint; anything but a signed ASCII integer within 64 bits is null.

    ``' 12 '`` -> 12, ``'+7'`` -> 7, ``'-3'`` -> -3; ``'1.5'``, ``'1e3'``, ``''``,
    ``'n/a'``, full-width digits and values beyond 64 bits -> null.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(_INTEGER_TEXT), F.trim(col).try_cast("bigint"))
