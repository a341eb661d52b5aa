"""The fetch path (feeds, keywords, pages, statistics, cursors, batches) against a
plain-Python restatement, on the small tables and on the odd rows."""

from __future__ import annotations

import os

import pytest

from vidmart import jobs
from tests import bruteforce
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _rows(df):
    return sorted([tuple(r) for r in df.collect()], key=repr)


@pytest.mark.parametrize("sf", FOLDERS)
def test_feed_keywords(spark, sf):
    folder = os.path.join(data_dir(), sf)
    expected = sorted([(b, geo, pos, k) for b, (geo, titles) in bruteforce.feed_lists(folder).items()
                       for pos, k in enumerate(titles)], key=repr)
    assert _rows(jobs.feed_keywords(spark, folder)) == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_resolve_keywords(spark, sf):
    folder = os.path.join(data_dir(), sf)
    assert _rows(jobs.resolve_keywords(spark, folder)) == sorted(bruteforce.resolved(folder), key=repr)


@pytest.mark.parametrize("sf", FOLDERS)
def test_run_cursors(spark, sf):
    folder = os.path.join(data_dir(), sf)
    expected = sorted(bruteforce.cursors(folder).items(), key=repr)
    assert _rows(jobs.run_cursors(spark, folder)) == expected


@pytest.mark.parametrize("sf", FOLDERS)
def test_fetch_batch(spark, sf):
    folder = os.path.join(data_dir(), sf)
    assert _rows(jobs.fetch_batch(spark, folder)) == bruteforce.fetch_batch(folder)


@pytest.mark.parametrize("sf", FOLDERS)
def test_keyword_fanout(spark, sf):
    folder = os.path.join(data_dir(), sf)
    ranks = {(b, k): rank for b, rank, k, _ in bruteforce.resolved(folder)}
    expected = sorted([(r["batch_id"], ranks[(r["batch_id"], r["keyword"])], r["keyword"], r["page_no"],
                        r["item_pos"], r["video_id"]) for r in bruteforce.records(folder)
                       if (r["batch_id"], r["keyword"]) in ranks], key=repr)
    assert _rows(jobs.keyword_fanout(spark, folder)) == expected
