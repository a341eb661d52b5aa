"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from vidmart.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (left, right); component is its smallest id.

    Each step gives every id its smallest neighbour as parent and replaces the links by those
    between parents, until none is left.
    """
    labels = None
    while True:
        links = written(links.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
                        .filter(F.col("left") < F.col("right")).distinct(), "links")
        if labels is not None and links.isEmpty():
            return labels
        ends = links.union(links.select("right", "left"))
        parents = written(ends.groupBy(F.col("left").alias("id")).agg(F.min("right").alias("parent"))
                          .select("id", F.least("id", "parent").alias("parent")), "parents")
        if labels is None:
            labels = parents.select("id", F.col("parent").alias("component"))
        else:
            moved = parents.select(F.col("id").alias("component"), "parent")
            labels = written(labels.join(moved, "component", "left")
                             .select("id", F.coalesce("parent", "component").alias("component")), "labels")
        left, right = (parents.select(F.col("id").alias(side), F.col("parent").alias(f"{side}_parent"))
                       for side in ("left", "right"))
        links = (links.join(left, "left").join(right, "right")
                 .select(F.col("left_parent").alias("left"), F.col("right_parent").alias("right")))
