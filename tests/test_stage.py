"""Stage round trip, line validation and the restartable drain."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vidmart import schemas
from vidmart.sources import lake
from vidmart.streaming import drain


def _stage_rows(spark):
    # Made-up observations for the test: nulls, empty strings, Unicode, newlines,
    # microseconds and a 64-bit counter.
    t = dt.datetime(2025, 3, 1, 12, 0, 0, 123456)
    data = [
        (1, 1, "v1", "Tïtle 😀", "line1\nline2", t, "c1", "Chan", 2**40, None, 0, None),
        (1, 2, "v2", "", "", dt.datetime(2025, 3, 1), "", "", None, None, None, ""),
        (2, 1, "v3", "a\\b \"q\"", "x", t, "c3", "C3", -1, 5, 6, "kw"),
    ]
    return spark.createDataFrame(data, schemas.STAGE)


def _lines(spark, lines):
    return spark.createDataFrame([(9, i, line) for i, line in enumerate(lines)], schemas.STAGE_LINES)


# A made-up stage line for the tests; the variants below corrupt it on purpose.
GOOD = ('{"video_id": "v", "title": "t", "description": "", "published_at": "2025-01-01T00:00:00+00:00", '
        '"channel_id": "c", "channel_title": "ct", "views": 1, "likes": null, "batch_id": 9, "ingest_seq": 3}')


def _landed_lines(spark, lines):
    folder = tempfile.mkdtemp(prefix="lines-")
    _lines(spark, lines).coalesce(1).write.parquet(os.path.join(folder, "pending"))
    return os.path.join(folder, "pending")


def test_drain_appends_once_and_quarantines(spark):
    src = _landed_lines(spark, [GOOD, GOOD[:30], GOOD.replace('"ingest_seq": 3', '"ingest_seq": 4')])
    work = tempfile.mkdtemp(prefix="drain-")
    raw, quarantine, ckpt = (os.path.join(work, p) for p in ("raw", "quarantine", "ckpt"))
    drain.drain_stage(spark, drain.stage_line_stream(spark, src), raw, quarantine, ckpt)
    first = lake.read_raw(spark, raw)
    assert sorted(r.ingest_seq for r in first.collect()) == [3, 4]
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["malformed"]
    assert first.first().ingestion_date == "2025-01-01"
    # A second run with nothing new appends nothing.
    drain.drain_stage(spark, drain.stage_line_stream(spark, src), raw, quarantine, ckpt)
    assert lake.read_raw(spark, raw).count() == 2
    # New pending lines are picked up by the same stream.
    _lines(spark, [GOOD.replace('"ingest_seq": 3', '"ingest_seq": 5')]).coalesce(1) \
        .write.mode("append").parquet(src)
    drain.drain_stage(spark, drain.stage_line_stream(spark, src), raw, quarantine, ckpt)
    assert sorted(r.ingest_seq for r in lake.read_raw(spark, raw).collect()) == [3, 4, 5]


def test_strict_drain_appends_nothing_on_a_bad_line(spark):
    src = _landed_lines(spark, [GOOD, GOOD[:30]])
    work = tempfile.mkdtemp(prefix="drain-")
    with pytest.raises(drain.StageValidationError):
        drain.drain_stage(spark, drain.stage_line_stream(spark, src), os.path.join(work, "raw"),
                          os.path.join(work, "q"), os.path.join(work, "ckpt"), strict=True)
    assert lake.read_raw(spark, os.path.join(work, "raw")).count() == 0


def test_raw_append_records_batches(spark):
    work = tempfile.mkdtemp(prefix="raw-")
    raw_dir = os.path.join(work, "raw")
    rows = _stage_rows(spark).withColumn("ingestion_date", F.date_format("published_at", "yyyy-MM-dd"))
    lake.raw_append(rows, raw_dir)
    lake.raw_append(rows.where("batch_id = 2"), raw_dir)
    got = sorted(tuple(r) for r in lake.read_batches(spark, raw_dir).collect())
    expected = sorted(tuple(r) for r in lake.batch_maxima(lake.read_raw(spark, raw_dir)).collect())
    assert got == expected and [r[2] for r in got] == [2, 2]


def test_a_retried_micro_batch_with_finished_writes_is_skipped(spark):
    src = _landed_lines(spark, [GOOD])
    work = tempfile.mkdtemp(prefix="drain-")
    raw, ckpt = os.path.join(work, "raw"), os.path.join(work, "ckpt")

    def run():
        drain.drain_stage(spark, drain.stage_line_stream(spark, src), raw, os.path.join(work, "q"), ckpt)
        return lake.read_raw(spark, raw).count()

    assert run() == 1
    # as if the stream had stopped between the writes of micro-batch 0 and its own commit
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(ckpt, "stream", "commits", name))
    assert run() == 1


def test_markers_of_another_stream_hide_no_lines(spark):
    src = _landed_lines(spark, [GOOD])
    work = tempfile.mkdtemp(prefix="drain-")
    raw, ckpt = os.path.join(work, "raw"), os.path.join(work, "ckpt")
    for left_over in ("0", "another-stream/0"):
        os.makedirs(os.path.join(ckpt, "sink-commits", left_over))
    drain.drain_stage(spark, drain.stage_line_stream(spark, src), raw, os.path.join(work, "q"), ckpt)
    assert lake.read_raw(spark, raw).count() == 1


def test_drain_in_bounded_micro_batches(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    src = os.path.join(folder, "pending")
    for seq in (3, 4, 5):
        _lines(spark, [GOOD.replace('"ingest_seq": 3', f'"ingest_seq": {seq}')]).coalesce(1) \
            .write.mode("append").parquet(src)
    work = tempfile.mkdtemp(prefix="drain-")
    drain.drain_stage(spark, drain.stage_line_stream(spark, src, files_per_batch=1), os.path.join(work, "raw"),
                      os.path.join(work, "q"), os.path.join(work, "ckpt"))
    assert sorted(r.ingest_seq for r in lake.read_raw(spark, os.path.join(work, "raw")).collect()) == [3, 4, 5]
    stream = drain.stream_id(spark, os.path.join(work, "ckpt"))
    commits = os.listdir(os.path.join(work, "ckpt", "sink-commits", stream))
    assert sorted(p for p in commits if not p.startswith(".")) == ["0", "1", "2"]
