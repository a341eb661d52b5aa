"""The tasks of a refresh one by one, repair of raw, and the star in a database."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from vidmart import jobs
from vidmart.operators.history import channel_name_history, top_channels_history
from vidmart.plans import refresh, repair
from vidmart.plans.landed import Landed
from vidmart.schemas import DIM_CHANNEL, DIM_KEYWORD, BRIDGE_VIDEO_KEYWORD, FACT_VIDEO, FETCH_RUNS
from vidmart.sources import lake
from tests.helpers import raw_frame, rows


def test_tasks_equal_one_refresh_and_repeat_without_effect(spark, sf0001):
    landed, lines = Landed.read(spark, sf0001), f"{sf0001}/stage_lines.parquet"
    whole = refresh.RefreshLayout(tempfile.mkdtemp(prefix="whole-"))
    refresh.seed_raw(spark, sf0001, whole)
    refresh.refresh_analytics(spark, landed, lines, whole)
    sizes = rows(refresh.table_sizes(spark, whole))
    assert rows(jobs.scheduled_refresh(spark, sf0001)) == sizes and len(sizes) == 10
    for task in (lambda: refresh.fetch_task(spark, landed, whole), lambda: refresh.load_task(spark, lines, whole),
                 lambda: refresh.clean_task(spark, whole), lambda: refresh.warehouse_task(spark, whole)):
        task()
        assert rows(refresh.table_sizes(spark, whole)) == sizes
    counts = dict(sizes)
    assert spark.table("lake.clean_videos").where("publish_date is not null").count() > 0
    assert counts["raw_videos"] > counts["clean_videos"] > 0


def test_pages_that_land_later_are_fetched(spark, sf0001):
    landed = Landed.read(spark, sf0001)
    layout = refresh.RefreshLayout(tempfile.mkdtemp(prefix="pages-"))
    refresh.seed_raw(spark, sf0001, layout)
    everything = landed.search_pages
    landed.search_pages = everything.where(F.col("page_no") <= everything.agg(F.min("page_no")).first()[0])
    refresh.fetch_task(spark, landed, layout)
    first = spark.read.parquet(layout.fetched).count()
    landed.search_pages = everything
    refresh.fetch_task(spark, landed, layout)
    assert spark.read.parquet(layout.fetched).count() > first


def _raw_rows(spark, observations):
    return raw_frame(spark, [dict(batch_id=b, ingest_seq=s, video_id=f"v{s}", title="t", description="d",
                                  published_at=datetime(2025, 3, day), channel_id="c", channel_title="n",
                                  views=1, keyword="k") for b, s, day in observations])


def _files(raw_dir, day):
    return sorted(os.listdir(os.path.join(raw_dir, f"ingestion_date=2025-03-0{day}")))


def test_repair_rewrites_only_days_with_copies(spark):
    raw_dir = os.path.join(tempfile.mkdtemp(prefix="repair-"), "raw")
    lake.raw_append(_raw_rows(spark, [(1, 1, 1), (1, 2, 2), (1, 2, 2)]), raw_dir)
    untouched = _files(raw_dir, 1)
    assert repair.repair_raw(spark, raw_dir) == ["2025-03-02"]
    assert rows(lake.read_raw(spark, raw_dir), "ingest_seq") == [(1,), (2,)] and _files(raw_dir, 1) == untouched
    assert repair.repair_raw(spark, raw_dir) == []


def test_a_stopped_repair_loses_nothing(spark, monkeypatch):
    raw_dir = os.path.join(tempfile.mkdtemp(prefix="repair-"), "raw")
    lake.raw_append(_raw_rows(spark, [(1, 1, 1), (1, 2, 2), (1, 2, 2), (1, 3, 2)]), raw_dir)

    def stop(saved, folder):
        # the day's old files are gone and only part of the new ones has arrived
        lake.raw_replace_days(saved.where("ingest_seq = 2"), folder)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(repair, "raw_replace_days", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            repair.repair_raw(spark, raw_dir)
    assert lake.read_raw(spark, raw_dir).count() == 2
    repair.repair_raw(spark, raw_dir)
    assert rows(lake.read_raw(spark, raw_dir), "ingest_seq") == [(1,), (2,), (3,)]
    assert repair.repair_raw(spark, raw_dir) == []


def test_history_follows_names_and_late_runs(spark):
    run = lambda batch, day: (batch, "US", datetime(2025, 3, day), "manual", 1, 7, 50, 1)
    # run 2 starts after run 3, so its older numbers never replace those of run 3
    runs = spark.createDataFrame([run(1, 1), run(3, 2), run(2, 4)], FETCH_RUNS)
    seen = lambda batch, name, views, channel="c": dict(
        batch_id=batch, ingest_seq=1, video_id="v", title="t", description="d", published_at=datetime(2025, 2, 1),
        channel_id=channel, channel_title=name, views=views, keyword="k")
    raw = raw_frame(spark, [seen(1, "one", 5), seen(1, "one", 5), seen(3, "two", 9), seen(2, "one", 7)])
    assert [tuple(r)[1:3] for r in channel_name_history(raw, runs).orderBy("valid_from").collect()] == \
        [(1, "one"), (3, "two"), (2, "one")]
    assert [(r.day.day, r.channel_name, r.total_engagement) for r in
            top_channels_history(raw, runs).orderBy("day").collect()] == [(1, "one", 5), (2, "two", 9), (3, "two", 9), (4, "two", 9)]
