"""Keyword resolution and page capping on made-up landed payloads."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from vidmart import schemas
from vidmart.operators.ingest import capped_search_pages, dedup_batch, video_records
from vidmart.operators.keywords import feed_keyword_lists, feed_keywords, manual_keywords, resolve_keywords

T0 = dt.datetime(2025, 4, 1)


def _feed(*titles, channel=True):
    """A made-up trend feed document for the tests."""
    items = "".join(f"<item>{t}</item>" for t in titles)
    body = f"<channel><title>Feed title</title>{items}</channel>" if channel else items
    return f'<?xml version="1.0" encoding="UTF-8"?><rss version="2.0" xmlns:ht="https://x.invalid/">{body}</rss>'


def test_feed_titles_entities_cdata_blank_and_missing(spark):
    # Made-up feeds: one landed twice, one truncated on purpose, one without a channel.
    payload = _feed("<title> a &amp; b </title>", "<title><![CDATA[c<d]]></title>", "<ht:x>1</ht:x>",
                    "<title>   </title>", "<title>007</title>")
    feeds = spark.createDataFrame([(1, "US", T0, payload), (1, "US", T0, payload), (2, "FR", T0, "<rss><chan"),
                                   (3, "DE", T0, _feed("<title>x</title>", channel=False))], schemas.TREND_FEEDS)
    got = sorted(tuple(r) for r in feed_keywords(feeds).collect())
    assert got == [(1, "US", 0, "a & b"), (1, "US", 1, "c<d"), (1, "US", 2, "007")]


def test_only_whole_feed_documents_count(spark):
    # Made-up feeds, most of them broken on purpose.
    one = "<rss><channel><item><title>q</title></item></channel></rss>"
    head = '<?xml version="1.0"?>'
    payloads = {f"{head}\n<!-- c -->{one}\n": ["q"], f"\ufeff{head}{one}": ["q"], f"<!DOCTYPE rss>{one}": ["q"],
                one.replace("rss", "feed"): [], f"{one} text": [], f"{one}<rss/>": [], f"{one}<other/>": [], f"text {one}": [],
                f" {head}{one}": [], f"</feed>{one}<feed>": [], "": [], "text": [],
                one.replace(">q<", ">a <b>bold</b>tail<"): ["a tail"], one.replace(">q<", "><b>x</b><"): [],
                one.replace(">q<", ">a <![CDATA[<b>]]><!-- no --> &amp; c<"): ["a <b> & c"],
                one.replace("<title>q</title>", "<title>1</title><title>2</title>"): ["1"],
                one.replace("</channel>", "</channel><channel/><channel><item/><item><title>r</title></item></channel>"): ["q", "r"]}
    feeds = spark.createDataFrame([(i, "US", T0, p) for i, p in enumerate(payloads)], schemas.TREND_FEEDS)
    found = {r.batch_id: r.keywords for r in feed_keyword_lists(feeds).collect()}
    assert [found[i] for i in range(len(payloads))] == list(payloads.values())


def _settings(spark, rows):
    return spark.createDataFrame(rows, schemas.KEYWORD_SETTINGS)


def test_manual_list_split_strip_distinct(spark):
    settings = _settings(spark, [("US", " b, a,,b ,B,c", None), ("FR", "", "x"), ("DE", " ", "x"),
                                 ("IT", None, None)])
    got = sorted(tuple(r) for r in manual_keywords(settings).collect())
    assert got == [("FR", 0, "x"), ("US", 0, "b"), ("US", 1, "a"), ("US", 2, "B"), ("US", 3, "c")]


def _runs(spark, rows):
    return spark.createDataFrame([(b, geo, T0, src, limit, 7, 25, 4) for b, geo, src, limit in rows],
                                 schemas.FETCH_RUNS)


def test_resolve_prefers_usable_feed_and_never_mixes(spark):
    settings = _settings(spark, [("US", " b, a,,b ,B,c", None), ("FR", "m1,m2", None)])
    feeds = spark.createDataFrame([
        (1, "US", T0, _feed("<title>only</title>")),
        (2, "US", T0, "<rss><channel><item><title>trunc"),
        (3, "FR", T0, _feed()),
        (5, "US", T0, _feed("<title>f</title>")),
    ], schemas.TREND_FEEDS)
    runs = _runs(spark, [(1, "US", "google_trends_rss", 10), (2, "US", "google_trends_rss", 3),
                         (3, "FR", "google_trends_rss", 10), (4, "US", "manual", 3),
                         (5, "US", "Google_Trends_RSS", 1), (6, "ZZ", "manual", 5)])
    got = sorted(tuple(r) for r in resolve_keywords(runs, feeds, settings).collect())
    assert got == [
        (1, 0, "only", True),
        (2, 0, "b", False), (2, 1, "a", False), (2, 2, "B", False),
        (3, 0, "m1", False), (3, 1, "m2", False),
        (4, 0, "b", False), (4, 1, "a", False), (4, 2, "B", False),
        (5, 0, "b", False),
    ]


def _page(token, items):
    doc = {"items": items}
    if token is not None:
        doc["nextPageToken"] = token
    return json.dumps(doc)


def _item(video_id, published="2025-04-01T00:00:00Z", **snippet):
    item = {"id": {"kind": "video"}, "snippet": {"publishedAt": published, **snippet}}
    if video_id is not None:
        item["id"]["videoId"] = video_id
    return item


def test_page_cap_and_stop_token(spark):
    # Made-up search pages; batch 3 page 0 is truncated JSON on purpose.
    pages = [(1, "k", p, T0, _page("t", [])) for p in range(6)]
    pages += [(2, "k", p, T0, _page(None if p == 1 else "t", [])) for p in range(4)]
    pages += [(3, "k", 0, T0, '{"items": [')]
    pages += [(3, "k", 1, T0, _page("t", []))]
    df = spark.createDataFrame(pages, schemas.SEARCH_PAGES)
    runs = _runs(spark, [(1, "US", "manual", 10), (2, "US", "manual", 10)])
    got = sorted(tuple(r) for r in capped_search_pages(df, runs).collect())
    assert got == [(1, "k", 0), (1, "k", 1), (1, "k", 2), (1, "k", 3), (2, "k", 0), (2, "k", 1), (3, "k", 0)]


def test_records_drop_idless_default_text_and_lenient_times(spark):
    items = [_item(None), _item(""), _item("v1"), _item("v2", published="not reported"),
             _item("v3", published="2024-01-01T23:30:00-05:00", title="T")]
    df = spark.createDataFrame([(1, "k", 0, T0, _page(None, items))], schemas.SEARCH_PAGES)
    runs = _runs(spark, [(1, "US", "manual", 10)])
    got = sorted((r.video_id, r.title, r.channel_id, r.published_at)
                 for r in video_records(df, runs).collect())
    assert got == [("v1", "", "", dt.datetime(2025, 4, 1)), ("v3", "T", "", dt.datetime(2024, 1, 2, 4, 30))]


def test_dedup_batch_merges_null_and_empty_keyword(spark):
    rows = spark.createDataFrame([(1, 1, "v", None), (1, 2, "v", ""), (1, 3, "v", "K"), (1, 3, "v", "K")],
                                 "batch_id bigint, ingest_seq bigint, video_id string, keyword string")
    got = sorted(tuple(r) for r in dedup_batch(rows).select("batch_id", "ingest_seq", "video_id", "keyword")
                 .collect())
    assert got == [(1, 2, "v", ""), (1, 3, "v", "K")]


def test_distinct_and_first_keywords_rows(spark):
    from vidmart.operators.keywords import first_keywords
    rows = spark.createDataFrame([("US", 0, "b"), ("US", 1, "a"), ("US", 2, "b"), ("US", 3, "B"), ("US", 4, "c"),
                                  ("FR", 0, "x")], "geo string, pos int, keyword string")
    got = sorted(tuple(r) for r in first_keywords(rows, 3).collect())
    assert got == [("FR", "x", 0), ("US", "B", 2), ("US", "a", 1), ("US", "b", 0)]


def test_conform_raw_rejects_missing_required(spark):
    import pytest
    from vidmart.operators.clean import conform_raw
    good = spark.createDataFrame([(1, 1, "v", "t", "", dt.datetime(2025, 1, 2), "c", "ct", 1, 2, 3, "k")],
                                 schemas.STAGE)
    row = conform_raw(good).first()
    assert row.ingestion_date == "2025-01-02" and conform_raw(good).columns == schemas.RAW_COLUMNS
    bad = good.withColumn("title", F.lit(None).cast("string"))
    with pytest.raises(Exception, match="raw row without title"):
        conform_raw(bad).collect()


def test_dedup_clean_keeps_null_and_empty_keywords_apart(spark):
    from vidmart.operators.clean import dedup_clean
    rows = spark.createDataFrame([("v", None, 1, 1, 10), ("v", "", 1, 2, 20), ("v", None, 2, 1, 30)],
                                 "video_id string, keyword string, batch_id bigint, ingest_seq bigint, views bigint")
    got = {r.keyword: r.views for r in dedup_clean(rows).collect()}
    assert got == {"": 20, None: 30}


def test_only_items_directly_under_the_channel_count(spark):
    # Made-up feed with an item nested inside another element.
    payload = ("<rss><channel><item><title>top</title></item>"
               "<section><item><title>nested</title></item></section></channel></rss>")
    feeds = spark.createDataFrame([(1, "US", T0, payload)], schemas.TREND_FEEDS)
    assert [r.keyword for r in feed_keywords(feeds).collect()] == ["top"]


def test_strict_records_fail_on_an_unreadable_time(spark):
    import pytest
    items = [_item("v1"), _item("v2", published="not reported")]
    df = spark.createDataFrame([(1, "k", 0, T0, _page(None, items))], schemas.SEARCH_PAGES)
    runs = _runs(spark, [(1, "US", "manual", 10)])
    with pytest.raises(Exception, match="unreadable publishedAt"):
        video_records(df, runs, strict=True).collect()
