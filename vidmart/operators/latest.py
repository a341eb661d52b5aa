"""Keep the latest row per key.

"Latest" is the greatest ``(batch_id, ingest_seq)`` pair, which is unique per
observation.  The choice is ``row_number() = 1`` over a window partitioned by
the key.  Spark plans this as a partial ``WindowGroupLimit`` before the
shuffle and a final one after it: each map task keeps only its best row per
key, so a hot key (one channel holding a large share of the rows) is reduced
before it is shuffled and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LATEST_ORDER = ("batch_id", "ingest_seq")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[str] = LATEST_ORDER,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, then the
    greatest ``values`` tuple.

    ``keys`` may be column names or named expressions (``F.coalesce(...).alias(k)``).
    The result has the key columns followed by ``order`` and ``values``
    (default: every other column).  Null keys form their own group.
    """
    expressions = [k for k in keys if not isinstance(k, str)]
    named = df.select("*", *expressions) if expressions else df
    key_names, j = [], 0
    for k in keys:
        if isinstance(k, str):
            key_names.append(k)
        else:
            key_names.append(named.columns[len(df.columns) + j])
            j += 1
    if values is None:
        skip = set(key_names) | set(order)
        values = [c for c in df.columns if c not in skip]
    # Two different rows may claim the same observation (a batch loaded once
    # from raw and again from the stage with finer times); the remaining
    # values, descending and the publication time first, break such ties so the
    # pick never depends on partitioning.  They are compared only when the order
    # columns tie.
    ties = sorted(values, key=lambda c: c != "published_at")
    best_first = Window.partitionBy(*key_names).orderBy(
        *[F.desc(c) for c in order], *[F.desc_nulls_last(c) for c in ties])
    return (named.withColumn("_rn", F.row_number().over(best_first))
            .where(F.col("_rn") == 1)
            .select(*key_names, *order, *values))
