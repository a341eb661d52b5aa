"""Approximate distinct videos per keyword over the full raw history.

Each keyword keeps a HyperLogLog sketch (Apache DataSketches, built into
Spark).  Sketches combine map-side, so a hot keyword costs one sketch per
partition in the shuffle, not its rows.  At small counts the sketch stores the
hashed values themselves and its estimate is exact; beyond that the relative
standard error is about 1.04 / sqrt(2^lg_k) (0.8% at the default lg_k = 14).
Sketches are mergeable: per-day sketches can be stored and unioned later with
``hll_union_agg`` instead of rescanning history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LG_K = 14


def keyword_reach_sketches(raw: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """(keyword, sketch) per distinct non-null keyword."""
    return (raw.where(F.col("keyword").isNotNull())
            .groupBy("keyword").agg(F.hll_sketch_agg("video_id", lg_k).alias("sketch")))


def approx_keyword_reach(raw: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """(keyword, approx_videos): estimated distinct video_id per non-null keyword."""
    return keyword_reach_sketches(raw, lg_k).select(
        "keyword", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_videos"))


def keyword_reach_by_day(raw: DataFrame, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """(keyword, publish_day, sketch): per-day sketches that can be stored and merged later."""
    return (raw.where(F.col("keyword").isNotNull())
            .groupBy("keyword", F.to_date("published_at").alias("publish_day"))
            .agg(F.hll_sketch_agg("video_id", lg_k).alias("sketch")))


def merge_keyword_reach(sketches: DataFrame) -> DataFrame:
    """(keyword, approx_videos) from stored per-day (or per-batch) sketches, without rescanning raw."""
    return (sketches.groupBy("keyword").agg(F.hll_union_agg("sketch").alias("_merged"))
            .select("keyword", F.hll_sketch_estimate("_merged").cast("bigint").alias("approx_videos")))
