"""Replay landed runs in time order, each run's cursor seeing earlier runs' batches.

Run j's cursor is the latest published_at of raw after runs 1..j-1 were
appended.  So all cursors follow from the latest time that each run appends, by
one running maximum over the runs.

What a run appends depends on its own cursor in turn: of several results for one
video and keyword only the last stays, but a result before the cursor displaces
nothing.  ``reachable_times`` lists, per run, which latest time holds for which cursors
(nearly always a single one).  The plan starts from the latest candidates and repeats
the running maximum until no run appends another latest time than assumed.  Every
pass settles at least one more run, and a few settle all.  All batches are then
built, staged (one folder per batch) and appended in one job.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidmart.operators.ingest import assemble_batches, ingest_seq, video_records, video_statistics
from vidmart.operators.clean import conform_raw
from vidmart.operators.keywords import resolve_keywords
from vidmart.operators.running import max_before
from vidmart.plans.landed import Landed
from vidmart.session import shared_root
from vidmart.sources.lake import raw_append, read_batches
from vidmart.sources.stage import stage_read, stage_write


def _candidates(landed: Landed):
    runs = landed.runs.join(landed.search_pages.select("batch_id").distinct(), "batch_id", "left_semi")
    records = video_records(landed.search_pages, runs)
    resolved = resolve_keywords(runs, landed.feeds, landed.settings)
    statistics = video_statistics(landed.stat_responses)
    return runs, records, resolved, statistics


def _latest_time(batches: DataFrame):
    """The latest publication time in raw, from its per-batch table, as one scalar (None when empty)."""
    return batches.agg(F.max("max_published_at")).first()[0]


def reachable_times(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """(batch_id, times): the latest times that a run's batch can have, as (after, latest) pairs.

    ``latest`` is in the batch if the run's cursor is later than ``after`` (null: however early) and not later than
    ``latest`` itself.  Times that can never be the greatest are left out.
    """
    found = (records.join(resolved.select("batch_id", "keyword", "keyword_rank"), ["batch_id", "keyword"])
             .select("batch_id", "video_id", "keyword", "published_at",
                     ingest_seq(F.col("keyword_rank"), F.col("page_no"), F.col("item_pos")).alias("_seq")))
    displacing = (Window.partitionBy("batch_id", "video_id", "keyword").orderBy("_seq", "published_at")
                  .rowsBetween(1, Window.unboundedFollowing))
    spans = (found.select("batch_id", F.max("published_at").over(displacing).alias("after"),
                          F.col("published_at").alias("latest"))
             .where(F.col("after").isNull() | (F.col("after") < F.col("latest"))))
    always = F.max(F.when(F.col("after").isNull(), F.col("latest"))).over(Window.partitionBy("batch_id"))
    return (spans.withColumn("_always", always).where(F.col("latest") >= F.col("_always"))
            .groupBy("batch_id").agg(F.collect_set(F.struct("after", "latest")).alias("times")))


def replay_cursors(spark: SparkSession, runs: DataFrame, times: DataFrame, start_time: dt.datetime | None) -> DataFrame:
    """Each run's cursor (batch_id, cursor), given its ``reachable_times`` and the latest time of the starting raw.

    While raw has no time at all, a run starts its lookback before its own start.
    """
    shared_root(spark)
    cursor = F.coalesce("_raw", F.timestamp_add("DAY", -F.col("lookback_days"), F.col("started_at")))
    appended = F.array_max(F.transform(
        F.filter("times", lambda t: (t["after"].isNull() | (t["after"] < F.col("cursor"))) & (t["latest"] >= F.col("cursor"))),
        lambda t: t["latest"]))
    assumed = (runs.select("batch_id", "started_at", "lookback_days").join(times, "batch_id", "left")
               .withColumn("_latest", F.array_max(F.transform("times", lambda t: t["latest"]))).checkpoint())
    while True:
        passed = (max_before(assumed, "started_at", "_latest", "_prior", tie_col="batch_id")
                  .withColumn("_raw", F.greatest(F.lit(start_time).cast("timestamp"), F.col("_prior")))
                  .withColumn("cursor", cursor).withColumn("_appended", appended).checkpoint())
        settled = F.greatest("_raw", "_latest").eqNullSafe(F.greatest("_raw", "_appended"))
        if passed.where(~settled).isEmpty():
            return passed.select("batch_id", "cursor")
        assumed = passed.select("batch_id", "started_at", "lookback_days", "times", F.col("_appended").alias("_latest"))


def replay_sequential(spark: SparkSession, landed: Landed, raw_dir: str, stage_dir: str) -> None:
    """The literal replay: one run at a time, staged and appended before the next.

    It takes several jobs for every run; ``replay_landed_runs`` gives the same rows in a few jobs for all.
    """
    runs, records, resolved, statistics = _candidates(landed)
    order = [r.batch_id for r in runs.select("batch_id", "started_at")
             .orderBy("started_at", "batch_id").toLocalIterator()]
    for batch_id in order:
        start_time = _latest_time(read_batches(spark, raw_dir))
        run = runs.where(F.col("batch_id") == batch_id)
        cursor = run.select("batch_id", F.coalesce(
            F.lit(start_time).cast("timestamp"),
            F.timestamp_add("DAY", -F.col("lookback_days"), F.col("started_at"))).alias("cursor"))
        batch = assemble_batches(records.where(F.col("batch_id") == batch_id), resolved, statistics, cursor)
        stage_write(batch, stage_dir)
        staged = stage_read(spark, stage_dir).where(F.col("batch_id") == batch_id)
        raw_append(conform_raw(staged), raw_dir)


def replay_landed_runs(spark: SparkSession, landed: Landed, raw_dir: str, stage_dir: str) -> DataFrame:
    """Replay every landed run onto the raw table at ``raw_dir``; returns the appended batches."""
    runs, records, resolved, statistics = _candidates(landed)
    # both the cursors and the batches need the parsed payloads
    records, resolved = records.persist(StorageLevel.MEMORY_AND_DISK), resolved.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start_time = _latest_time(read_batches(spark, raw_dir))
        cursors = replay_cursors(spark, runs, reachable_times(records, resolved), start_time)
        stage_write(assemble_batches(records, resolved, statistics, cursors), stage_dir)
    finally:
        records.unpersist()
        resolved.unpersist()
    raw_append(conform_raw(stage_read(spark, stage_dir)), raw_dir)
    return stage_read(spark, stage_dir)
