"""Refresh jobs: replace the clean days touched by new raw rows, and the full
refresh from landed runs to marts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.operators.clean import clean_videos
from vidmart.plans.fetch import fetched_rows, pages_per_run
from vidmart.plans.landed import Landed
from vidmart.plans.warehouse import (publish_marts, read_mart, read_star, reload_warehouse, star_buckets,
                                     update_star)
from vidmart.schemas import APPLIED, FETCHED, MARTS
from vidmart.session import catalog_root, shared_root
from vidmart.sources.catalog import LAKE_TABLES, publish_table
from vidmart.sources.clean_keys import bucket_count, build_keys, has_keys
from vidmart.sources.lake import (applied_dir, clean_write, mark_applied, pending_appends, raw_append, read_batches,
                                  read_clean, read_raw)
from vidmart.sources.landed import landed_table, path_exists, table_scan
from vidmart.sources.stage import stage_folder_lines, stage_write
from vidmart.streaming.clean_stream import merge_into_clean
from vidmart.streaming.drain import drain_stage, stage_line_stream


def refresh_clean_days(spark: SparkSession, clean_dir: str, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the clean table, writing only their own publication days.

    Returns those days of the clean table.
    """
    shared_root(spark)
    days = merge_into_clean(spark, new_rows, clean_dir, own_days_only=True)
    return read_clean(spark, clean_dir).where(F.col("publish_date").isin(days))


def appended_rows(spark: SparkSession, raw_dir: str, appends: DataFrame) -> DataFrame:
    """Raw rows of the batches in ``appends`` (side-table rows), read from their days' partitions only."""
    days = [r[0] for r in appends.select(F.date_format("publish_day", "yyyy-MM-dd")).distinct().collect()]
    raw = read_raw(spark, raw_dir)
    in_days = F.col("ingestion_date").isin([d for d in days if d]) | F.col("ingestion_date").isNull()
    return raw.where(in_days).join(appends.select("batch_id").distinct(), "batch_id", "left_semi").select(*raw.columns)


def bring_clean_up_to_date(spark: SparkSession, raw_dir: str, clean_dir: str) -> None:
    """Make the clean table reflect every raw append.

    The first time the whole table is built; afterwards the rows of appends not
    yet reflected are merged in, which also moves videos whose publication day
    changed.  The pending appends are fixed (checkpointed) before the work, so
    appends that land meanwhile are left for the next call.
    """
    shared_root(spark)
    pending = pending_appends(spark, raw_dir, clean_dir).checkpoint(eager=True)
    if not path_exists(spark, clean_dir):
        clean_write(clean_videos(read_raw(spark, raw_dir)), clean_dir, replace_days_only=False)
        build_keys(spark, clean_dir)
    elif not pending.isEmpty():
        if not has_keys(spark, clean_dir):
            build_keys(spark, clean_dir)
        merge_into_clean(spark, appended_rows(spark, raw_dir, pending), clean_dir)
    mark_applied(pending, clean_dir)


def bring_star_up_to_date(spark: SparkSession, raw_dir: str, clean_dir: str, warehouse_dir: str) -> list[int] | None:
    """Make the star reflect the clean table.

    Everything is built the first time, and when the number of buckets has changed.  Otherwise only videos in raw appends
    that came since are computed anew.
    Returns the buckets of videos that were replaced; None if all were.
    """
    shared_root(spark)
    merged = table_scan(spark, applied_dir(clean_dir), APPLIED)
    pending = pending_appends(spark, raw_dir, warehouse_dir).join(merged, "append_id", "left_semi").checkpoint(eager=True)
    replaced, buckets = [], bucket_count(spark, clean_dir) or 1
    if star_buckets(spark, warehouse_dir) != buckets:
        reload_warehouse(spark, read_clean(spark, clean_dir), warehouse_dir, buckets)
        replaced = None
    elif not pending.isEmpty():
        replaced = update_star(spark, clean_dir, warehouse_dir,
                               appended_rows(spark, raw_dir, pending).select("video_id").distinct())
    mark_applied(pending, warehouse_dir)
    return replaced


@dataclass
class RefreshLayout:
    """Where a refresh keeps its tables, all under one root folder."""

    root: str

    @property
    def stage(self) -> str:
        return f"{self.root}/stage"

    @property
    def fetched(self) -> str:
        """The log of fetched runs."""
        return f"{self.root}/stage_fetched"

    @property
    def raw(self) -> str:
        return f"{self.root}/lake/raw_videos"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/lake/stage_quarantine"

    @property
    def clean(self) -> str:
        return f"{self.root}/lake/clean_videos"

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"

    @property
    def drain_checkpoint(self) -> str:
        return f"{self.root}/checkpoints/drain"


def seed_raw(spark: SparkSession, folder: str, layout: RefreshLayout) -> None:
    """Start an empty store with the landed raw history; a store that holds raw rows is left alone."""
    if read_batches(spark, layout.raw).isEmpty():
        raw_append(landed_table(spark, folder, "video_observations"), layout.raw)


# The five tasks of a refresh.  Each needs only the store (and the landed inputs, where it takes them), so
# they can run in separate sessions, and a failed one can be repeated without those before it.

def fetch_task(spark: SparkSession, landed: Landed, layout: RefreshLayout) -> None:
    """Stage the batches of landed runs not fetched yet, and of runs for which more pages have landed since."""
    shared_root(spark)
    fetched = table_scan(spark, layout.fetched, FETCHED)
    due = pages_per_run(landed.search_pages).join(fetched, ["batch_id", "pages"], "left_anti").checkpoint()
    if due.isEmpty():
        return
    stage_write(fetched_rows(landed, read_batches(spark, layout.raw), due), layout.stage)
    due.repartition(1).write.mode("append").parquet(layout.fetched)


def load_task(spark: SparkSession, stage_lines_path: str, layout: RefreshLayout) -> None:
    """Append every pending stage line, landed or staged by a fetch, to raw."""
    pending = stage_line_stream(spark, stage_lines_path).unionByName(
        stage_folder_lines(spark, layout.stage, streaming=True))
    drain_stage(spark, pending, layout.raw, layout.quarantine, layout.drain_checkpoint)
    publish_table(spark, catalog_root(spark), "lake", "raw_videos", layout.raw, *LAKE_TABLES["raw_videos"])


def clean_task(spark: SparkSession, layout: RefreshLayout) -> None:
    """Bring the clean table up to date with raw."""
    bring_clean_up_to_date(spark, layout.raw, layout.clean)
    publish_table(spark, catalog_root(spark), "lake", "clean_videos", layout.clean, *LAKE_TABLES["clean_videos"])


def warehouse_task(spark: SparkSession, layout: RefreshLayout) -> None:
    """Validate and replace the star rows of videos that changed."""
    bring_star_up_to_date(spark, layout.raw, layout.clean, layout.warehouse)


def marts_task(spark: SparkSession, layout: RefreshLayout, k: int = 20) -> None:
    """Rebuild the four marts."""
    publish_marts(spark, read_star(spark, layout.warehouse), layout.marts, k)


def table_sizes(spark: SparkSession, layout: RefreshLayout) -> DataFrame:
    """(table_name, row_count) of raw, clean, the star and the marts in the store."""
    tables = {"raw_videos": read_raw(spark, layout.raw), "clean_videos": read_clean(spark, layout.clean),
              **read_star(spark, layout.warehouse),
              **{name: read_mart(spark, layout.marts, name) for name in MARTS}}
    return reduce(DataFrame.unionByName, [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, table in tables.items()])


def refresh_analytics(spark: SparkSession, landed: Landed, stage_lines_path: str,
                      layout: RefreshLayout, k: int = 20) -> DataFrame:
    """One full refresh: the five tasks in order; returns the top channels by engagement.

    A second refresh with no new landed or staged input changes no mart.
    """
    fetch_task(spark, landed, layout)
    load_task(spark, stage_lines_path, layout)
    clean_task(spark, layout)
    warehouse_task(spark, layout)
    marts_task(spark, layout, k)
    return (read_mart(spark, layout.marts, "top_channels_by_engagement")
            .orderBy(F.desc("total_engagement"), F.asc("channel_id"), F.asc_nulls_first("channel_name")))
