"""Eight hand-written raw rows through clean, star and marts, with exact expected output."""

from __future__ import annotations

import datetime as dt

import pytest

from vidmart.operators.clean import clean_videos
from vidmart.operators.ingest import high_watermark
from vidmart.operators.marts import build_marts
from tests.helpers import raw_frame, rows, ts

D = dt.date


@pytest.fixture(scope="module")
def golden(spark):
    def row(b, s, v, title, pub, ch, cht, views, likes, comments, kw):
        return dict(batch_id=b, ingest_seq=s, video_id=v, title=title, description="",
                    published_at=ts(pub), channel_id=ch, channel_title=cht,
                    views=views, likes=likes, comments=comments, keyword=kw)
    return raw_frame(spark, [
        row(1, 1, "v1", "Hello, World 2!", "2024-01-01 10:00:00", "c1", "Old", 100, 10, 1, "spark"),
        row(1, 2, "v2", "Café Noir", "2024-01-01 23:59:59", "c1", "Old", None, 5, None, "spark"),
        row(1, 3, "v3", "日本語", "2024-01-02 00:00:00", "c2", "Two", 3000000000, 0, 0, None),
        row(1, 4, "v4", "neg", "2024-01-02 12:00:00", "c3", "Three", 7, -1, 0, "sql"),
        row(1, 5, "v5", None, "2024-01-03 12:00:00", "c3", "Three", 7, 1, 0, "sql"),
        row(1, 6, "v6", "Tie", "2024-01-04 08:00:00", "c2", "Two", 160, 0, 0, "Spark"),
        row(2, 1, "v1", "Hello, World 2!", "2024-01-01 10:00:00", "c1", "New", 150, 15, 2, "spark"),
        row(2, 2, "v1", "Hello, World 2!", "2024-01-01 10:00:00", "c1", "New", 160, 16, 2, "sql"),
    ])


def test_watermark(golden):
    assert golden and high_watermark(golden, "2024-01-31 00:00:00").first()["cursor"] == ts("2024-01-04 08:00:00")


def test_clean(golden):
    clean = clean_videos(golden)
    assert rows(clean, "video_id", "keyword", "title", "views") == sorted([
        ("v1", "spark", "helloworld2", 150), ("v1", "sql", "helloworld2", 160),
        ("v2", "spark", "cafnoir", None), ("v3", None, "", 3000000000), ("v6", "Spark", "tie", 160)], key=repr)
    assert rows(clean, "video_id", "publish_date") == sorted([
        ("v1", D(2024, 1, 1)), ("v1", D(2024, 1, 1)), ("v2", D(2024, 1, 1)), ("v3", D(2024, 1, 2)),
        ("v6", D(2024, 1, 4))], key=repr)
