"""Numbering all rows of a table in order, without one task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from vidmart.llm.storage import written

_ROW_BITS = 33  # monotonically_increasing_id puts the partition above these bits and the row within it below


def ranked(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with a column ``rank``: 1, 2, 3 and so on by ``order``.

    Rows are dealt into ranges and sorted there.  A range starts to count after the rows of all ranges
    before it; their sizes are one row per range.
    """
    placed = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ranges")
    placed = placed.withColumn("range", F.shiftright("place", _ROW_BITS))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("range").agg(F.count("*").alias("size"))
              .select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    in_range = F.col("place").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (placed.join(F.broadcast(starts), "range").withColumn("rank", F.col("start") + in_range + 1)
            .drop("place", "range", "start"))
