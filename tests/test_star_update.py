"""A small refresh recomputes the star rows of changed videos only and equals a rebuild."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest

from vidmart.operators.clean import clean_videos
from vidmart.plans import refresh, warehouse
from vidmart.sources import lake
from tests.helpers import raw_frame, rows


def seen(batch, video, day, channel="c", keyword="k", name="n", views=1):
    return dict(batch_id=batch, ingest_seq=int(video[1:]), video_id=video, title="t", description="d",
                published_at=datetime(2025, 3, day), channel_id=channel, channel_title=name, views=views, keyword=keyword)


def listing(folder):
    return {os.path.relpath(os.path.join(top, f), folder) for top, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


@pytest.fixture
def store(spark):
    layout = refresh.RefreshLayout(tempfile.mkdtemp(prefix="star-"))
    first = [seen(1, f"v{i}", 1 + i % 5, channel=f"c{i % 7}", keyword=None if i % 11 == 0 else f"k{i % 3}") for i in range(60)]
    first += [seen(1, "v99", 2, channel="only here", keyword="once"), seen(1, "v98", 2, name="")]
    lake.raw_append(raw_frame(spark, first), layout.raw)
    refresh.bring_clean_up_to_date(spark, layout.raw, layout.clean)
    assert refresh.bring_star_up_to_date(spark, layout.raw, layout.clean, layout.warehouse) is None
    return layout


def test_a_reload_that_stopped_leaves_the_old_star(spark, store, monkeypatch):
    before = {name: rows(df) for name, df in warehouse.read_star(spark, store.warehouse).items()}
    clean = clean_videos(raw_frame(spark, [seen(5, "v1", 1)]))

    def stop(table, path):
        if path.endswith("dim_keyword"):
            raise RuntimeError("stopped")
        lake.write_table(table, path)

    with monkeypatch.context() as patch:
        patch.setattr(warehouse, "write_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.reload_warehouse(spark, clean, store.warehouse)
    assert {name: rows(df) for name, df in warehouse.read_star(spark, store.warehouse).items()} == before
    warehouse.reload_warehouse(spark, clean, store.warehouse)
    assert rows(warehouse.read_star(spark, store.warehouse)["dim_keyword"]) == [("k",)]
