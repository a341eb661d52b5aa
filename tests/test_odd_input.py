"""Inputs that are odd in one place cost only that place; a moved publication day leaves no second row."""

from __future__ import annotations

import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from vidmart.functions.numbers import safe_int
from vidmart.functions.times import parse_utc
from vidmart.operators.clean import clean_videos
from vidmart.operators.ingest import search_items, video_statistics
from vidmart.plans.refresh import bring_clean_up_to_date, refresh_clean_days
from vidmart.schemas import RAW
from vidmart.sources import lake


def test_an_odd_item_keeps_the_rest_of_its_page(spark):
    payload = ('{"nextPageToken": "n", "items": [{"id": {"videoId": "a"}, "snippet": "text"}, 7, '
               '{"id": {"videoId": "b"}, "snippet": {"title": "t", "channelId": {"x": 1}}}]}')
    pages = spark.createDataFrame([(1, "k", 0, payload)], "batch_id long, keyword string, page_no int, payload string")
    rows = search_items(pages).orderBy("item_pos").collect()
    assert [(r.video_id, r.title) for r in rows] == [("a", None), (None, None), ("b", "t")]


def test_an_odd_answer_keeps_the_rest_of_its_response(spark):
    payload = '{"items": [{"id": "a", "statistics": []}, {"id": "b", "statistics": {"viewCount": "5", "likeCount": "5\\n"}}]}'
    answers = spark.createDataFrame([(1, "k", 0, payload)],
                                    "batch_id long, keyword string, response_no int, payload string")
    rows = {r.video_id: (r.views, r.likes) for r in video_statistics(answers).collect()}
    assert rows == {"a": (None, None), "b": (5, None)}


def test_texts_are_read_to_their_very_end(spark):
    row = spark.range(1).select(safe_int(F.lit("5\n")).alias("number"), parse_utc(F.lit("2025-03-01T00:00:00Z\n")).alias("time"),
                                parse_utc(F.lit("2025-03-01T00:00:00"), need_offset=True).alias("no_offset"),
                                parse_utc(F.lit("2025-03-01T00:00:00")).alias("lenient")).first()
    assert (row.number, row.time, row.no_offset) == (None, None, None) and row.lenient is not None


def observation(seq, day, video="v", views=1):
    at = datetime(2025, 3, day)
    return (video, "t", "d", at, "c", "n", views, 1, 1, "k", at.date().isoformat(), seq, 1)


def test_refresh_follows_a_video_to_its_new_day(spark):
    order = ["video_id", "title", "description", "published_at", "channel_id", "channel_title", "views", "likes",
             "comments", "keyword", "ingestion_date", "batch_id", "ingest_seq"]
    make = lambda rows: spark.createDataFrame(rows, order).select(*[F.col(f.name).cast(f.dataType) for f in RAW])
    work = tempfile.mkdtemp(prefix="moved-")
    raw_dir, clean_dir = f"{work}/raw", f"{work}/clean"
    for rows in ([observation(1, 1), observation(1, 1, "w")], [observation(2, 2)], [observation(3, 1, views=9)]):
        lake.raw_append(make(rows), raw_dir)
        bring_clean_up_to_date(spark, raw_dir, clean_dir)
        clean, rebuilt = lake.read_clean(spark, clean_dir), clean_videos(lake.read_raw(spark, raw_dir))
        assert sorted(map(str, clean.collect())) == sorted(map(str, rebuilt.select(*clean.columns).collect()))
    # an older observation on another day does not come back
    assert refresh_clean_days(spark, clean_dir, make([observation(2, 5)])).count() == 0
    assert lake.read_clean(spark, clean_dir).count() == 2
