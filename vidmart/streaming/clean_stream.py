"""Maintain the clean table continuously as raw observations arrive.

Each micro-batch is cleaned on its own (filters, latest per key, normalised
text) and merged into the clean table day by day: the days it touches (its
own publication days and the days where its keys currently live) are read,
combined with the new rows, reduced to the latest row per (video_id, keyword)
and written back with dynamic partition overwrite; a touched day left without
rows is emptied.  Untouched days are never
rewritten, a row with a smaller (batch_id, ingest_seq) never replaces a
greater one, and an invalid row never reaches the merge.  The merged days are
checkpointed before the overwrite so the write never reads the files it
replaces.  The stream checkpoint makes restarts resume without loss or
double effect; between micro-batches the clean table is an ordinary Parquet
table that can be queried.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.operators.clean import clean_videos, dedup_clean, has_valid_metrics, is_complete
from vidmart.schemas import CLEAN_COLUMNS, RAW
from vidmart.sources.clean_keys import (bucket_count, build_keys, has_keys, keys_in, replace_keys, same_key,
                                        touched_buckets)
from vidmart.sources.lake import clean_write, clear_clean_days, read_clean
from vidmart.sources.landed import file_stream, path_exists


def touched_days(new_rows: DataFrame) -> DataFrame:
    """Distinct UTC publication days of the new rows that pass the clean filters."""
    return (new_rows.where(is_complete() & has_valid_metrics())
            .select(F.to_date("published_at").alias("publish_date")).distinct())


def merge_into_clean(spark: SparkSession, new_raw: DataFrame, clean_dir: str,
                     track_moved_keys: bool = True, own_days_only: bool = False) -> list[date]:
    """Merge a set of raw rows into the clean table, rewriting only touched days; returns those.

    With ``track_moved_keys`` (the default) the days where the new rows' keys
    currently live are touched too, which keeps the result exact when a
    video's publication day changes between observations.  A table that keeps its keys apart
    (``vidmart.sources.clean_keys``) tells these days from the buckets of the new rows' videos;
    otherwise the key columns of the whole clean table are read.  Without it only the new rows'
    own days are read and rewritten, which is exact when videos keep their day.

    With ``own_days_only`` the rows on those other days are compared but left
    in place: a new row that is older than one of them is not added, and one
    that is newer is added without removing it.
    """
    fresh = clean_videos(new_raw).select(*CLEAN_COLUMNS).checkpoint(eager=True)
    days = {r.publish_date for r in touched_days(new_raw).collect()}
    merged = fresh
    keyed = has_keys(spark, clean_dir)
    if path_exists(spark, clean_dir):
        current = read_clean(spark, clean_dir)
        pool = fresh
        if track_moved_keys:
            keys = fresh.select("video_id", "keyword")
            places = current
            if keyed and not own_days_only:
                places = keys_in(spark, clean_dir, touched_buckets(fresh, bucket_count(spark, clean_dir)))
            known = places.join(keys, same_key(places, keys), "left_semi")
            if own_days_only:
                pool = pool.unionByName(known.where(~F.col("publish_date").isin(days)))
            else:
                days |= {r.publish_date for r in known.select("publish_date").distinct().collect()}
        # the calendar bounds the list, and literal days prune the scan to their partitions
        affected = current.where(F.col("publish_date").isin(days))
        merged = dedup_clean(pool.unionByName(affected)).select(*CLEAN_COLUMNS)
        merged = merged.where(F.col("publish_date").isin(days)).checkpoint(eager=True)
    kept = {r.publish_date for r in merged.select("publish_date").distinct().collect()}
    clean_write(merged, clean_dir, replace_days_only=True)
    clear_clean_days(spark, clean_dir, sorted(days - kept))
    if keyed and track_moved_keys and not own_days_only:
        keys = fresh.select("video_id", "keyword")
        replace_keys(spark, clean_dir, keys, merged.join(keys, same_key(merged, keys), "left_semi"))
    elif keyed:
        build_keys(spark, clean_dir)
    return sorted(days)


def raw_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw observations as a file stream with the declared raw schema."""
    return file_stream(spark, path, RAW, files_per_batch)


def stream_clean(spark: SparkSession, raw: DataFrame, clean_dir: str, checkpoint_dir: str,
                 track_moved_keys: bool = True) -> None:
    """Process every available raw micro-batch into the clean table, then stop."""

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_into_clean(spark, batch, clean_dir, track_moved_keys)

    query = (raw.writeStream.foreachBatch(merge)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
