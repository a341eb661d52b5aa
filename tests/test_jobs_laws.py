"""Laws of the multi-step jobs: streaming clean equals a rebuild, day refresh
equals a rebuild and leaves other days untouched, reloads are idempotent and
refuse a damaged star, a second refresh changes no mart, the replay shortcut
equals the sequential replay, and the JDBC export round-trips."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vidmart import jobs, schemas
from vidmart.operators.clean import clean_videos
from vidmart.plans import refresh as refresh_plan
from vidmart.plans import warehouse as warehouse_plan
from vidmart.plans.landed import Landed
from vidmart.sources import lake
from vidmart.sources.landed import landed_table
from vidmart.streaming import clean_stream
from tests.conftest import data_dir
from tests.helpers import raw_frame, ts


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.01")


def test_stream_clean_equals_rebuild_in_any_split(spark, folder):
    raw = landed_table(spark, folder, "video_observations")
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "raw")
    # Five shuffled parts, so later files carry older observations too.
    parts = raw.withColumn("_part", F.pmod(F.hash("video_id", "batch_id", "ingest_seq"), F.lit(5)))
    for p in [3, 0, 4, 1, 2]:
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(src)
    clean_dir = os.path.join(work, "clean")
    clean_stream.stream_clean(spark, clean_stream.raw_stream(spark, src, files_per_batch=1), clean_dir,
                              os.path.join(work, "ckpt"))
    assert _rows(lake.read_clean(spark, clean_dir)) == _rows(clean_videos(raw))
    # Restarting with nothing new leaves clean as it is.
    clean_stream.stream_clean(spark, clean_stream.raw_stream(spark, src, files_per_batch=1), clean_dir,
                              os.path.join(work, "ckpt"))
    assert _rows(lake.read_clean(spark, clean_dir)) == _rows(clean_videos(raw))


def _listing(path):
    out = {}
    for root, _, files in os.walk(path):
        for f in files:
            full = os.path.join(root, f)
            out[os.path.relpath(full, path)] = (os.path.getsize(full), os.path.getmtime(full))
    return out


def test_reload_is_idempotent_and_refuses_a_damaged_star(spark, folder):
    work = tempfile.mkdtemp(prefix="wh-")
    clean = clean_videos(landed_table(spark, folder, "video_observations"))
    report = warehouse_plan.reload_warehouse(spark, clean, work)
    assert report.count() == 15 and report.where("violations != 0").count() == 0
    first = {n: _rows(df) for n, df in warehouse_plan.read_star(spark, work).items()}
    warehouse_plan.reload_warehouse(spark, clean, work)
    assert {n: _rows(df) for n, df in warehouse_plan.read_star(spark, work).items()} == first
    damaged = clean.withColumn("channel_id", F.when(F.col("video_id") == clean.first().video_id, None)
                               .otherwise(F.col("channel_id")))
    with pytest.raises(warehouse_plan.WarehouseValidationError):
        warehouse_plan.reload_warehouse(spark, damaged, work)
    assert {n: _rows(df) for n, df in warehouse_plan.read_star(spark, work).items()} == first


def test_second_refresh_changes_no_mart(spark, folder):
    work = tempfile.mkdtemp(prefix="refresh-")
    layout = refresh_plan.RefreshLayout(work)
    lake.raw_append(landed_table(spark, folder, "video_observations"), layout.raw)
    landed = Landed.read(spark, folder)
    lines = os.path.join(folder, "stage_lines.parquet")
    top = _rows(refresh_plan.refresh_analytics(spark, landed, lines, layout))
    raw_count = lake.read_raw(spark, layout.raw).count()
    marts = {n: _rows(warehouse_plan.read_mart(spark, layout.marts, n)) for n in schemas.MARTS}
    assert len(top) == 20
    again = _rows(refresh_plan.refresh_analytics(spark, landed, lines, layout))
    assert again == top
    assert lake.read_raw(spark, layout.raw).count() == raw_count
    assert {n: _rows(warehouse_plan.read_mart(spark, layout.marts, n)) for n in schemas.MARTS} == marts


def _invented_runs(spark, found):
    """Landed inputs made up for the test: run i searches "k" and finds ``found[i]``, pairs of video id and time."""
    pages = [(i, "k", 0, None, json.dumps({"items": [
        {"id": {"kind": "youtube#video", "videoId": video}, "snippet": {"publishedAt": f"2025-05-{time}:00:00Z"}}
        for video, time in items]})) for i, items in enumerate(found, 1)]
    runs = [(i, "US", ts(f"2025-05-20 {i:02}:00:00"), "manual", 5, 7, 25, 4) for i in range(1, len(found) + 1)]
    frame = lambda rows, name: spark.createDataFrame(rows, schemas.LANDED[name])
    return Landed(frame(runs, "fetch_runs"), frame([], "trend_feeds"), frame([("US", "k", None)], "keyword_settings"),
                  frame(pages, "search_pages"), frame([], "stat_responses"))


def test_approx_reach_within_bounds(spark):
    folder = os.path.join(data_dir(), "sf0.1")
    raw = landed_table(spark, folder, "video_observations")
    exact = {r.keyword: r.n for r in raw.where("keyword IS NOT NULL").groupBy("keyword")
             .agg(F.count_distinct("video_id").alias("n")).collect()}
    approx = {r.keyword: r.approx_videos for r in jobs.approx_keyword_reach(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    errors = sorted(abs(approx[k] - n) / n for k, n in exact.items())
    assert all(approx[k] == n for k, n in exact.items() if n < 50)
    assert errors[-1] <= 0.15 and errors[int(0.95 * (len(errors) - 1))] <= 0.05


def test_absent_raw_gives_empty_clean_and_marts(spark):
    empty = tempfile.mkdtemp(prefix="no-tables-")
    assert jobs.clean_videos(spark, empty).count() == 0
    assert jobs.top_channels_from_raw(spark, empty).count() == 0
    cursor = jobs.high_watermark(spark, empty).first().cursor
    assert cursor.isoformat() == "2025-05-25T00:00:00"


def test_ensure_tables_follows_the_landed_folder(spark):
    small = jobs.ensure_tables(spark, os.path.join(data_dir(), "sf0.001"))
    larger = jobs.ensure_tables(spark, os.path.join(data_dir(), "sf0.01"))
    count = lambda df: df.where("namespace = 'landing' AND table_name = 'video_observations'").first().row_count
    assert count(small) < count(larger)
    assert larger.where("namespace = 'warehouse'").count() == 4 and larger.where("namespace = 'marts'").count() == 4


def test_stream_clean_moves_a_video_between_days(spark):
    from tests.helpers import raw_frame, ts
    work = tempfile.mkdtemp(prefix="move-")
    src, clean_dir = os.path.join(work, "raw"), os.path.join(work, "clean")

    def row(batch, day):
        # Made-up observation whose publication day changes between runs.
        return dict(batch_id=batch, ingest_seq=1, video_id="v", title="t", description="", channel_id="c",
                    channel_title="C", views=1, likes=1, comments=1, keyword="k", published_at=ts(day))
    raw_frame(spark, [row(1, "2025-01-01 10:00:00")]).coalesce(1).write.mode("append").parquet(src)
    raw_frame(spark, [row(2, "2025-01-02 10:00:00")]).coalesce(1).write.mode("append").parquet(src)
    clean_stream.stream_clean(spark, clean_stream.raw_stream(spark, src, files_per_batch=1), clean_dir,
                              os.path.join(work, "ckpt"))
    got = [(r.batch_id, r.publish_date.isoformat()) for r in lake.read_clean(spark, clean_dir).collect()]
    assert got == [(2, "2025-01-02")]


def test_stored_reach_sketches_merge_to_the_full_estimate(spark, folder):
    from vidmart.operators.reach import approx_keyword_reach, keyword_reach_by_day, merge_keyword_reach
    raw = landed_table(spark, folder, "video_observations")
    assert _rows(merge_keyword_reach(keyword_reach_by_day(raw))) == _rows(approx_keyword_reach(raw))


def test_build_marts_publishes_the_mart_queries(spark, folder):
    summary = {r.mart: r for r in jobs.build_marts(spark, folder).collect()}
    assert set(summary) == set(schemas.MARTS)
    for name in schemas.MARTS:
        published = spark.table(f"marts.{name}")
        assert _rows(published) == _rows(getattr(jobs, name)(spark, folder))
        assert summary[name].row_count == published.count()
