"""What earlier days looked like: the names channels carried and the daily top channels.

Both are derived from the raw history, in which every run's observations stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidmart.operators.clean import has_valid_metrics, is_complete
from vidmart.operators.latest import latest_per_key


def channel_name_history(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per period in which a channel kept its name.

    Columns (channel_id, first_batch_id, channel_name, valid_from, valid_to);
    ``valid_to`` is null for the current name.  A name that comes back opens a
    new period.  Each run is first reduced to one name per channel, so the
    windows hold one row per channel and run.
    """
    valid = (raw.where(is_complete() & has_valid_metrics())
             .select("channel_id", "batch_id", "ingest_seq", "channel_title"))
    names = latest_per_key(valid, ["channel_id", "batch_id"], order=("ingest_seq",), values=["channel_title"])
    in_time = Window.partitionBy("channel_id").orderBy("started_at", "batch_id")
    before = F.lag("channel_title").over(in_time)
    return (names.join(runs.select("batch_id", "started_at"), "batch_id")
            .withColumn("_opens", before.isNull() | (before != F.col("channel_title")))
            .where("_opens")
            .select("channel_id", F.col("batch_id").alias("first_batch_id"),
                    F.col("channel_title").alias("channel_name"), F.col("started_at").alias("valid_from"),
                    F.lead("started_at").over(in_time).alias("valid_to")))


def _in_force(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The latest observation of each key over time, with the days it was the latest.

    It holds from ``day`` until the day before ``until`` (null: still in force).
    A run may start late with an old batch number, so a day's best row counts
    only if it beats every earlier day's.
    """
    per_day = latest_per_key(rows, [*keys, "day"], values=values)
    by_day = Window.partitionBy(*keys).orderBy("day")
    place = F.struct("batch_id", "ingest_seq")
    best_before = F.max(place).over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    return (per_day.withColumn("_before", best_before)
            .where(F.col("_before").isNull() | (place > F.col("_before"))).drop("_before")
            .withColumn("until", F.lead("day").over(by_day)))


def top_channels_history(raw: DataFrame, runs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` channels with the highest engagement on each UTC day of the run history.

    Columns (day, rank, channel_id, channel_name, total_engagement,
    total_videos).  A day shows what a full rebuild at its end would have
    shown; days without runs repeat the standing before them.

    Instead of one rebuild per day, each video's changes are booked on the day
    they happened and summed up per channel.  Only the few channels that reach
    a day's top are then given their names of that day.
    """
    dated = raw.join(runs.select("batch_id", F.to_date("started_at").alias("day")), "batch_id")
    last_day = dated.agg(F.max("day")).first()[0]
    valid = dated.where(is_complete() & has_valid_metrics())

    engagement = sum((F.coalesce(F.col(c), F.lit(0)) for c in ("views", "likes", "comments")), F.lit(0))
    facts = _in_force(valid.select("video_id", "day", "batch_id", "ingest_seq", "channel_id",
                                   engagement.cast("bigint").alias("engagement")),
                      ["video_id"], ["channel_id", "engagement"])
    changes = facts.select("channel_id", F.inline(F.array(
        F.struct(F.col("day"), F.col("engagement"), F.lit(1).alias("videos")),
        F.struct(F.col("until").alias("day"), (-F.col("engagement")).alias("engagement"), F.lit(-1).alias("videos")),
    ))).where(F.col("day").isNotNull())
    daily = changes.groupBy("channel_id", "day").agg(F.sum("engagement").alias("engagement"),
                                                     F.sum("videos").alias("videos"))
    by_day = Window.partitionBy("channel_id").orderBy("day")
    end = F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.lit(last_day).cast("date"))
    standing = daily.select("channel_id", F.col("day").alias("first_day"), end.alias("last_day"),
                            F.sum("engagement").over(by_day).alias("total_engagement"),
                            F.sum("videos").over(by_day).alias("total_videos")).where(F.col("total_videos") > 0)
    best = Window.partitionBy("day").orderBy(F.desc("total_engagement"), F.asc("channel_id"))
    top = (standing.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
           .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
           .select("day", "rank", "channel_id", "total_engagement", "total_videos"))

    titles = _in_force(valid.select("video_id", "keyword", "day", "batch_id", "ingest_seq", "channel_id",
                                    "channel_title"), ["video_id", "keyword"], ["channel_id", "channel_title"])
    named = (titles.groupBy("channel_id", F.col("day").alias("from_day"), "until")
             .agg(F.max(F.struct("batch_id", "ingest_seq", "channel_title")).alias("newest")))
    held = (F.col("from_day") <= F.col("day")) & (F.col("until").isNull() | (F.col("day") < F.col("until")))
    return (top.join(named, "channel_id").where(held)
            .groupBy("day", "rank", "channel_id", "total_engagement", "total_videos")
            .agg(F.max("newest").alias("newest"))
            .select("day", "rank", "channel_id", F.col("newest.channel_title").alias("channel_name"),
                    "total_engagement", "total_videos"))
