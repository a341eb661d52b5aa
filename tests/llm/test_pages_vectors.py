"""URL filters, nearest neighbours and archive fixity on small rows, odd ones included."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vidmart.llm import fixity, neighbours, url_filters

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block")]
URLS = {None: (None, "allow"), "no scheme": (None, "allow"), "http://example.net": (None, "allow"),
        "http://EXAMPLE.net/de/": ("net/", "block"), "http://w.example.net/en/1?q": ("example.net/en/", "allow"),
        "https://a.example.net/en/xy": ("a.example.net/en/x", "block"), "http://myexample.net/en/": ("net/", "block"),
        "http://net.org/": (None, "allow"), "x://net/#a": ("net/", "block")}


def test_longest_rule_decides_at_every_range_size(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    for size in (1, 50_000):
        rows = url_filters.filter_urls(pages, rules, rows_per_range=size).collect()
        assert {r.page_id: (r.rule, r.verdict) for r in rows} == dict(enumerate(URLS.values()))
    assert url_filters.filter_urls(pages.limit(0), rules).count() == 0


def test_nearest_equal_brute_force(spark):
    vectors = {i: [math.sin(i * 1.7), math.cos(i * i), (i % 5) / 3] for i in range(60)}
    vectors |= {7: None, 8: [0.0, 0.0, 0.0], 9: [1.0, None, 2.0], 10: [math.nan, 1.0, 1.0], 12: vectors[11]}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.filter("vec_id % 10 = 0"), k=4, query_block=2, candidate_block=7).collect()
    usable = {i: v for i, v in vectors.items() if i not in (7, 8, 9, 10)}
    for query in (0, 20, 30, 40, 50):
        best = sorted((math.dist(usable[query], v), i) for i, v in usable.items() if i != query)[:4]
        rows = sorted((r.rank, r.vec_id) for r in found if r.query_id == query)
        assert rows == [(n, i) for n, (_, i) in enumerate(best, 1)]
    assert not [r for r in found if r.query_id == 10]


def test_repeated_vectors_take_one_place(spark):
    vectors = {i: [math.sin(i * 1.7), math.cos(i * i), (i % 5) / 3] for i in range(40)}
    rows = [row for row in vectors.items() for _ in range(1 + row[0] % 4 * 3)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, frame.filter("vec_id < 8"), k=4, query_block=3, candidate_block=50).collect()
    for query in range(8):
        best = sorted((math.dist(vectors[query], v), i) for i, v in vectors.items() if i != query)[:4]
        assert sorted((r.rank, r.vec_id) for r in found if r.query_id == query) == [(n, i) for n, (_, i) in enumerate(best, 1)]


def test_audit_finds_each_damaged_record(spark):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
                                    F.repeat(F.lit("<p>é</p>"), (F.col("id") * 7 % 90).cast("int")).alias("html"))
    records = fixity.warc_records(pages, pages_per_archive=100)
    copy = records.filter("page_id <> 5").withColumn(
        "record", F.when(F.col("page_id").isin(17, 250), F.translate("record", "p", "q")).otherwise(F.col("record")))
    assert fixity.audit(records, records).count() == 0
    found = {(r.left_page_id, r.fault) for r in fixity.audit(records, copy).collect()}
    assert found == {(5, "missing"), (17, "altered"), (250, "altered")}
    assert {r.fault for r in fixity.audit(records.limit(0), records.filter("page_id = 1")).collect()} == {"added"}


def test_audit_of_written_archives_ignores_moved_records(spark, tmp_path):
    pages = spark.range(300).select(F.col("id").alias("page_id"), F.lit("http://a/").alias("url"),
                                    F.repeat(F.lit("<p>é</p>\r\n\r\n"), (F.col("id") * 7 % 90).cast("int")).alias("html"))
    shorter = pages.filter("page_id <> 5").withColumn(
        "html", F.when(F.col("page_id") == 117, F.lit("<p>")).otherwise(F.col("html")))
    stored = []
    for name, some in (("whole", pages), ("damaged", shorter)):
        fixity.write_archives(fixity.warc_records(some, pages_per_archive=100), str(tmp_path / name))
        stored.append(fixity.read_archives(spark, str(tmp_path / name)))
    laid_out = fixity.warc_records(pages, pages_per_archive=100).withColumn("record", F.col("record").cast("binary"))
    assert sorted(stored[0].collect()) == sorted(laid_out.collect())
    found = [(r.left_page_id, r.right_page_id, r.fault) for r in fixity.audit(*stored).collect()]
    assert sorted(found) == [(5, None, "missing"), (117, 117, "altered")]


def test_records_with_damaged_heads_end_at_the_next_one():
    # Deliberately corrupted records, made up for the test.
    record = b"WARC/1.1\r\nWARC-Record-ID: <urn:page:%d>\r\nContent-Length: %s\r\n\r\nbody\r\n\r\n"
    parts = [record % (1, b"4"), record % (2, b"9"), record % (3, b"?"), (record % (4, b"4"))[:-6]]
    assert [(page, data) for _, _, page, data in fixity.split_records(b"".join(parts))] == list(enumerate(parts, 1))
