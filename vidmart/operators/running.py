"""Exclusive running maximum over a time order, computed without a single-task window.

A running maximum over all rows is a prefix scan; a window with no partition
would put every row in one task.  Here the scan runs in two levels: within
each calendar day (a window partitioned by day), and over days (one row per
day, whose count is bounded by the span of the history rather than by the
data volume).  The two are combined with a join on the day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def max_before(df: DataFrame, time_col: str, value_col: str, out_col: str, tie_col: str | None = None) -> DataFrame:
    """Add ``out_col``: the greatest ``value_col`` over rows strictly before each row
    in (``time_col``, ``tie_col``) order; null when there is none.

    Without ``tie_col`` the rows must have distinct times.
    """
    order = [time_col] + ([tie_col] if tie_col else [])
    with_day = df.withColumn("_day", F.to_date(time_col))
    in_day = F.max(value_col).over(
        Window.partitionBy("_day").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))
    per_day = with_day.groupBy("_day").agg(F.max(value_col).alias("_day_max"))
    days_before = per_day.select(
        "_day", F.max("_day_max").over(Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_day"))
    return (with_day.withColumn("_in_day", in_day)
            .join(days_before, "_day")
            .withColumn(out_col, F.greatest("_in_day", "_before_day"))
            .drop("_day", "_in_day", "_before_day"))
