"""Incremental ingest of landed runs into stage batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.operators.ingest import (assemble_batches, run_cursors_from_batches, video_records,
                                      video_statistics)
from vidmart.operators.keywords import resolve_keywords
from vidmart.plans.landed import Landed
from vidmart.sources.stage import stage_read, stage_write


def pages_per_run(search_pages: DataFrame) -> DataFrame:
    """(batch_id, pages): how many search pages have landed for each run."""
    return search_pages.groupBy("batch_id").agg(F.count_distinct("keyword", "page_no").alias("pages"))


def fetched_rows(landed: Landed, batches: DataFrame, due: DataFrame | None = None) -> DataFrame:
    """The deduplicated batch of every landed run (lazy).

    ``batches`` describes what raw already holds, one row per batch
    (batch_id, max_published_at): see ``vidmart.sources.lake.read_batches`` or
    ``batch_maxima``.  Runs are the batches with search pages; each keeps its
    resolved keywords' records published at or after its cursor.  With ``due``,
    only the runs whose batch_id it lists are built.
    """
    runs = landed.runs if due is None else landed.runs.join(due, "batch_id", "left_semi")
    records = video_records(landed.search_pages, runs)
    resolved = resolve_keywords(runs, landed.feeds, landed.settings)
    statistics = video_statistics(landed.stat_responses)
    cursors = run_cursors_from_batches(landed.runs, batches)
    return assemble_batches(records, resolved, statistics, cursors)


def fetch_batch(spark: SparkSession, landed: Landed, batches: DataFrame, stage_dir: str) -> DataFrame:
    """Build every landed run's batch and stage it (one JSON-lines folder per batch).

    The stage is written before anything reaches raw, so the cursor cannot
    move under the fetch.  Returns the staged rows read back.
    """
    stage_write(fetched_rows(landed, batches), stage_dir)
    return stage_read(spark, stage_dir)
