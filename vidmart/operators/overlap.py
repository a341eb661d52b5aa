"""How much the results of different search keywords overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keyword_redundancy(bridge: DataFrame) -> DataFrame:
    """Per keyword: its videos, those only it finds, and the keyword that shares most videos with it.

    Columns (keyword_name, total_videos, own_videos, closest_keyword,
    shared_videos); ties go to the first keyword in code point order, and a
    keyword that shares nothing has a null neighbour and 0 shared videos.

    Videos found by the same set of keywords are counted together before
    keywords are paired, so the pairs grow with the different sets and not
    with the videos.
    """
    sets = (bridge.groupBy("video_id").agg(F.sort_array(F.collect_set("keyword_name")).alias("keywords"))
            .groupBy("keywords").agg(F.count(F.lit(1)).alias("n")))
    each = sets.select(F.explode("keywords").alias("keyword_name"), "keywords", "n")
    totals = each.groupBy("keyword_name").agg(
        F.sum("n").alias("total_videos"),
        F.sum(F.when(F.size("keywords") == 1, F.col("n")).otherwise(0)).alias("own_videos"))
    shared = (each.select("keyword_name", F.explode("keywords").alias("closest_keyword"), "n")
              .where(F.col("keyword_name") != F.col("closest_keyword"))
              .groupBy("keyword_name", "closest_keyword").agg(F.sum("n").alias("shared_videos")))
    most = Window.partitionBy("keyword_name").orderBy(F.desc("shared_videos"), F.asc("closest_keyword"))
    closest = shared.withColumn("_rank", F.row_number().over(most)).where(F.col("_rank") == 1).drop("_rank")
    return (totals.join(closest, "keyword_name", "left")
            .select("keyword_name", "total_videos", "own_videos", "closest_keyword",
                    F.coalesce("shared_videos", F.lit(0)).cast("bigint").alias("shared_videos")))
