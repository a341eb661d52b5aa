"""View growth of videos between the runs that observed them.

A video is re-observed by later runs with growing counters.  Per (video,
run) the run's latest valid observation gives the views seen by that run;
comparing it with the video's previous run gives the gain, which ranks
fast-rising videos.  Runs are ordered by batch_id (assigned in start order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidmart.operators.clean import has_valid_metrics, is_complete
from vidmart.operators.latest import latest_per_key


def video_view_growth(raw: DataFrame) -> DataFrame:
    """(video_id, batch_id, views, previous_batch_id, previous_views, views_gain).

    Only complete observations with non-negative counters and known views
    count.  The first run of a video has null previous values and gain.
    Exact copies of raw rows cannot change the result.
    """
    valid = raw.where(is_complete() & has_valid_metrics() & F.col("views").isNotNull())
    per_run = latest_per_key(valid.select("video_id", "batch_id", "ingest_seq", "views"),
                             ["video_id", "batch_id"], order=("ingest_seq",), values=["views"])
    previous = Window.partitionBy("video_id").orderBy("batch_id")
    return per_run.select(
        "video_id", "batch_id", "views",
        F.lag("batch_id").over(previous).alias("previous_batch_id"),
        F.lag("views").over(previous).alias("previous_views"),
        (F.col("views") - F.lag("views").over(previous)).alias("views_gain"),
    )


def channel_view_growth(raw: DataFrame) -> DataFrame:
    """Per channel and run: the views its videos gained since they were last observed.

    Columns (channel_id, batch_id, views_gained, videos).  A video's first run
    gives no gain; a later loss of views counts as a negative gain.  A video
    that changed channel counts for the channel it has in the later run.
    """
    valid = raw.where(is_complete() & has_valid_metrics() & F.col("views").isNotNull())
    per_run = latest_per_key(valid.select("video_id", "batch_id", "ingest_seq", "views", "channel_id"),
                             ["video_id", "batch_id"], order=("ingest_seq",), values=["views", "channel_id"])
    previous = Window.partitionBy("video_id").orderBy("batch_id")
    return (per_run.withColumn("_gain", F.col("views") - F.lag("views").over(previous))
            .where(F.col("_gain").isNotNull())
            .groupBy("channel_id", "batch_id")
            .agg(F.sum("_gain").alias("views_gained"), F.count(F.lit(1)).alias("videos")))
