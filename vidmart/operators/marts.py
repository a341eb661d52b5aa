"""Staging views and marts over the warehouse star schema.

The warehouse may be dirty (repeated keys, orphans, nulls); every operator
states what repeats do.  Aggregating marts pre-aggregate the fact table by its
join key before joining, so the join moves one row per channel or video rather
than every fact row, and a hot channel cannot pile up in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.schemas import COUNTERS



# Staging views.

def stg_fact_video(fact: DataFrame) -> DataFrame:
    """The six fact columns with null counters read as 0; repeats kept."""
    return fact.select("video_id", "channel_id", "publish_date",
                       *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c) for c in COUNTERS])


def stg_dim_channel(dim: DataFrame) -> DataFrame:
    return dim.select("channel_id", "channel_name")


def stg_dim_keyword(dim: DataFrame) -> DataFrame:
    return dim.select("keyword_name")


def stg_bridge_video_keyword(bridge: DataFrame) -> DataFrame:
    return bridge.select("video_id", "keyword_name")


# Joins.

def videos_with_channel(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Each staged fact row with every channel row of its id, or once with a null name."""
    return (stg_fact_video(fact).join(stg_dim_channel(channels), "channel_id", "left")
            .select("video_id", "channel_name", "publish_date", *COUNTERS))


def channel_videos(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Staged fact rows paired with their channel rows; unknown channels dropped."""
    return (stg_fact_video(fact).join(stg_dim_channel(channels), "channel_id", "inner")
            .select("video_id", "channel_id", "channel_name", *COUNTERS))


def keyword_videos(bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Bridge rows paired with their video's staged counters; repeats multiply."""
    return (stg_bridge_video_keyword(bridge).join(stg_fact_video(fact), "video_id", "inner")
            .select("keyword_name", "video_id", *COUNTERS))


# Aggregates.

def channel_engagement(fact: DataFrame, channels: DataFrame) -> DataFrame:
    """Per (channel_id, channel_name) over channel_videos: sum of views + likes +
    comments and the number of paired rows."""
    per_channel = (stg_fact_video(fact).where(F.col("channel_id").isNotNull())
                   .groupBy("channel_id")
                   .agg(F.sum(F.col("views") + F.col("likes") + F.col("comments")).alias("_eng"),
                        F.count(F.lit(1)).alias("_rows")))
    paired = per_channel.join(stg_dim_channel(channels), "channel_id", "inner")
    return (paired.groupBy("channel_id", "channel_name")
            .agg(F.sum("_eng").cast("bigint").alias("total_engagement"),
                 F.sum("_rows").cast("bigint").alias("total_videos")))


def keyword_totals(bridge: DataFrame, fact: DataFrame) -> DataFrame:
    """Per keyword over keyword_videos: exact distinct videos and counter sums.

    A video counts in full for each of its keywords.  Bridge pairs are counted
    once per distinct (video, keyword) with their multiplicity, and the fact is
    reduced to one row per video first; bridge is shuffled once, by video_id,
    for both the pair count and the join.
    """
    per_video = (stg_fact_video(fact).groupBy("video_id")
                 .agg(*[F.sum(c).alias(f"_{c}") for c in COUNTERS]))
    pairs = (stg_bridge_video_keyword(bridge).repartition("video_id")
             .groupBy("video_id", "keyword_name").agg(F.count(F.lit(1)).alias("_links")))
    paired = pairs.join(per_video, "video_id", "inner")
    return (paired.groupBy("keyword_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_videos"),
                 *[F.sum(F.col("_links") * F.col(f"_{c}")).cast("bigint").alias(f"total_{c}")
                   for c in COUNTERS]))


def video_count_by_day(fact: DataFrame) -> DataFrame:
    """Fact rows per publication day (null day is its own row), ascending."""
    return (stg_fact_video(fact).groupBy("publish_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("video_count"))
            .orderBy(F.asc_nulls_first("publish_date")))


def channel_activity_by_day(fact: DataFrame) -> DataFrame:
    """Fact rows and views per (channel_id, publish_date): the daily mart by channel.

    Null channels and days form their own groups; repeated fact rows count.
    Partial aggregation before the shuffle keeps a hot channel cheap.
    """
    return (stg_fact_video(fact).groupBy("channel_id", "publish_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("video_count"),
                 F.sum("views").cast("bigint").alias("total_views")))


# Top-k marts.  Ties are broken by the key so the result is deterministic.

def top_videos_by_views(fact: DataFrame, channels: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most viewed rows of ``videos_with_channel``.

    Only fact rows whose (views, video_id) pair is among the ``k`` best pairs can
    reach the result (a channel join only repeats a row), so those pairs are
    found first with a per-partition top-k, and only their fact rows and their
    channels' rows are joined.  Neither the fact nor the channel table is shuffled.
    """
    staged = stg_fact_video(fact)
    best_pairs = staged.orderBy(F.desc("views"), F.asc("video_id")).limit(k).select("views", "video_id")
    candidates = staged.join(best_pairs, ["views", "video_id"], "left_semi")
    their_channels = stg_dim_channel(channels).join(candidates.select("channel_id"), "channel_id", "left_semi")
    return (candidates.join(their_channels, "channel_id", "left")
            .select("video_id", "channel_name", "publish_date", *COUNTERS)
            .orderBy(F.desc("views"), F.asc("video_id"), F.asc_nulls_first("channel_name"),
                     F.asc_nulls_first("publish_date"))
            .limit(k))


def top_channels_by_engagement(fact: DataFrame, channels: DataFrame, k: int = 20) -> DataFrame:
    return (channel_engagement(fact, channels)
            .orderBy(F.desc("total_engagement"), F.asc("channel_id"), F.asc_nulls_first("channel_name"))
            .limit(k))


def top_keywords_by_total_views(bridge: DataFrame, fact: DataFrame, k: int = 20) -> DataFrame:
    return (keyword_totals(bridge, fact)
            .orderBy(F.desc("total_views"), F.asc_nulls_first("keyword_name"))
            .limit(k))


def build_marts(star: dict[str, DataFrame], k: int = 20) -> dict[str, DataFrame]:
    """The four marts from the star tables (keys as in ``vidmart.schemas.STAR``)."""
    fact, channels, bridge = star["fact_video"], star["dim_channel"], star["bridge_video_keyword"]
    return {
        "top_videos_by_views": top_videos_by_views(fact, channels, k),
        "top_channels_by_engagement": top_channels_by_engagement(fact, channels, k),
        "top_keywords_by_total_views": top_keywords_by_total_views(bridge, fact, k),
        "video_count_by_day": video_count_by_day(fact),
    }


def staging_views(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four staging views, named as they are published."""
    return {
        "stg_fact_video": stg_fact_video(star["fact_video"]),
        "stg_dim_channel": stg_dim_channel(star["dim_channel"]),
        "stg_dim_keyword": stg_dim_keyword(star["dim_keyword"]),
        "stg_bridge_video_keyword": stg_bridge_video_keyword(star["bridge_video_keyword"]),
    }
