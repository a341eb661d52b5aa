"""Physical-plan properties the library relies on at scale."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from vidmart import jobs
from vidmart.operators import marts
from vidmart.operators.clean import clean_videos
from vidmart.sources.lake import clean_write, raw_by_day
from vidmart.sources.landed import landed_table
from vidmart.streaming import clean_stream


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _lazy_jobs():
    writing = {"clean_videos", "refresh_clean_days", "stream_clean", "fetch_batch", "replay_landed_runs",
               "stage_roundtrip", "drain_stage", "drain_stage_strict", "reload_warehouse", "build_marts",
               "refresh_analytics", "export_star_jdbc", "reload_star_database", "repair_raw", "scheduled_refresh",
               "top_channels_history", "ensure_tables", "top_videos_by_views",
               "top_channels_by_engagement", "top_keywords_by_total_views", "video_count_by_day"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in writing)


@pytest.mark.parametrize("name", _lazy_jobs())
def test_no_python_evaluation_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_latest_row_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(jobs.dim_channel(spark, sf001))
    assert "row_number(), 1, Partial" in plan


def test_engagement_aggregates_before_the_join(spark, sf001):
    plan = _plan(jobs.channel_engagement(spark, sf001))
    assert "partial_sum" in plan and "partial_count" in plan


def test_top_videos_moves_no_table(spark, sf001):
    fact = landed_table(spark, sf001, "wh_videos")
    channels = landed_table(spark, sf001, "wh_channels")
    assert "Exchange hashpartitioning" not in _plan(marts.top_videos_by_views(fact, channels))


def test_clean_filters_reach_the_scan(spark, sf001):
    plan = _plan(jobs.drop_incomplete(spark, sf001))
    assert "PushedFilters: [IsNotNull(video_id), IsNotNull(title)" in plan


def test_keyword_reach_combines_sketches_map_side(spark, sf001):
    plan = _plan(jobs.approx_keyword_reach(spark, sf001))
    assert "partial_hll_sketch_agg" in plan


def _tasks_per_video(df) -> int:
    tasks = df.select("video_id", F.spark_partition_id().alias("task")).groupBy("video_id")
    return tasks.agg(F.count_distinct("task").alias("tasks")).agg(F.max("tasks")).first()[0]


@pytest.fixture
def many_tasks(spark):
    """Small exchanges keep their partitions, as large ones do."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_clean_keeps_rows_of_a_video_together(spark, sf001, many_tasks):
    clean = clean_videos(landed_table(spark, sf001, "video_observations"))
    assert _tasks_per_video(clean) == 1
    assert re.search(r"Exchange hashpartitioning\(video_id#\d+, .*\n.*Sort \[video_id#\d+ ASC", _plan(clean))


def test_raw_rows_of_a_video_enter_the_exchange_together(spark, sf001):
    plan = _plan(raw_by_day(landed_table(spark, sf001, "video_observations")))
    assert re.search(r"Exchange hashpartitioning\(ingestion_date(?s:.*)Sort \[video_id#\d+ ASC", plan)


def test_merge_into_clean_keeps_rows_of_a_video_together(spark, sf001, many_tasks, monkeypatch, tmp_path):
    raw = landed_table(spark, sf001, "video_observations")
    clean_write(clean_videos(raw), str(tmp_path / "clean"), replace_days_only=False)
    merged = []
    monkeypatch.setattr(clean_stream, "clean_write", lambda rows, *place, **how: merged.append(rows))
    clean_stream.merge_into_clean(spark, raw.where("ingest_seq % 5 = 0"), str(tmp_path / "clean"), own_days_only=True)
    assert merged[0].count() > 0 and _tasks_per_video(merged[0]) == 1
