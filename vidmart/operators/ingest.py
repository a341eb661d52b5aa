"""Landed search and statistics responses to a deduplicated batch of observations.

A live fetch calls the trend feed, search and statistics services page by
page; here their landed responses are tables and every step is a join,
aggregate or window over them:

    search_pages -> pages (parsed, distinct) -> capped pages -> items -> records
    stat_responses -> statistics (last answer wins)
    records + resolved keywords + statistics + run cursor -> batch (dedup)
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vidmart.functions.numbers import safe_int
from vidmart.functions.times import parse_utc
from vidmart.operators.latest import latest_per_key
from vidmart.operators.running import max_before
from vidmart.schemas import (COUNTERS_JSON, ITEM_ID_JSON, PAYLOAD_JSON, SEARCH_ITEM_JSON, SNIPPET_JSON,
                             STATISTICS_ITEM_JSON)

DEFAULT_MAX_PAGES = 4
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
PAGE_KEY = ["batch_id", "keyword", "page_no"]
ITEM_KEY = ["batch_id", "keyword", "page_no", "item_pos"]


# Search pages.

def _parsed_pages(search_pages: DataFrame) -> DataFrame:
    """Parse each landed page into (batch_id, keyword, page_no, has_next, items).

    ``has_next`` is false when the payload has no, a null or an empty
    ``nextPageToken``, or is not valid JSON.  ``items`` keeps only the fields the
    library reads, so later shuffles carry a slim projection, not the payload.
    """
    parsed = search_pages.select(*PAGE_KEY, F.from_json("payload", PAYLOAD_JSON, _JSON_OPTIONS).alias("_j"))
    ok = F.col("_j._corrupt_record").isNull() & F.col("_j").isNotNull()
    token = F.col("_j.nextPageToken")
    return parsed.select(*PAGE_KEY,
                         F.coalesce(ok & token.isNotNull() & (token != ""), F.lit(False)).alias("has_next"),
                         F.when(ok, F.transform("_j.items", _search_item)).alias("items"))


def _search_item(item: Column) -> Column:
    """The fields of one item's text; what is missing or not an object gives nulls."""
    parts = F.from_json(item, SEARCH_ITEM_JSON)
    found, snippet = F.from_json(parts["id"], ITEM_ID_JSON), F.from_json(parts["snippet"], SNIPPET_JSON)
    return F.struct(
        found["kind"].alias("kind"),
        found["videoId"].alias("video_id"),
        snippet["publishedAt"].alias("published_at_text"),
        snippet["channelId"].alias("channel_id"),
        snippet["title"].alias("title"),
        snippet["description"].alias("description"),
        snippet["channelTitle"].alias("channel_title"),
    )


def search_page_items(search_pages: DataFrame) -> DataFrame:
    """Distinct parsed pages; pages landed twice are identical copies."""
    return _parsed_pages(search_pages).dropDuplicates(PAGE_KEY)


def _explode_items(pages: DataFrame) -> DataFrame:
    return pages.select(*PAGE_KEY, F.posexplode("items").alias("item_pos", "_i")).select(
        *ITEM_KEY, "_i.kind", "_i.video_id", "_i.published_at_text", "_i.channel_id",
        "_i.title", "_i.description", "_i.channel_title")


def search_items(search_pages: DataFrame) -> DataFrame:
    """One row per item of every distinct page, fields as delivered (no cap, no filter)."""
    return _explode_items(search_page_items(search_pages))


def capped_pages(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """Distinct pages a run would really have fetched, with their items.

    Per (batch_id, keyword): pages up to and including the first without a
    next-page token, and below the run's ``max_pages`` (4 when the run is absent).
    The pages are clustered by (batch_id, keyword) once; deduplication and the
    stop window both reuse that clustering.
    """
    pages = _parsed_pages(search_pages).repartition("batch_id", "keyword").dropDuplicates(PAGE_KEY)
    per_keyword = Window.partitionBy("batch_id", "keyword")
    stop = F.min(F.when(~F.col("has_next"), F.col("page_no"))).over(per_keyword)
    limits = runs.select("batch_id", F.col("max_pages").alias("_max_pages"))
    return (pages.withColumn("_stop", stop)
            .join(limits, "batch_id", "left")
            .where((F.col("_stop").isNull() | (F.col("page_no") <= F.col("_stop")))
                   & (F.col("page_no") < F.coalesce(F.col("_max_pages"), F.lit(DEFAULT_MAX_PAGES))))
            .select(*PAGE_KEY, "has_next", "items"))


def capped_search_pages(search_pages: DataFrame, runs: DataFrame) -> DataFrame:
    """(batch_id, keyword, page_no) of every kept page."""
    return capped_pages(search_pages, runs).select(*PAGE_KEY)


def drop_idless_items(items: DataFrame) -> DataFrame:
    """Items whose video id is present and non-empty (channel and playlist results have none)."""
    return items.where(F.col("video_id").isNotNull() & (F.col("video_id") != ""))


def video_records(search_pages: DataFrame, runs: DataFrame, strict: bool = False) -> DataFrame:
    """Items of kept pages as observation records.

    Items without a video id are dropped; missing text fields become ``''``;
    ``publishedAt`` is read as ISO-8601 and converted to UTC.  An item whose
    time is missing or unreadable is dropped, or fails the job when ``strict``.
    """
    items = drop_idless_items(_explode_items(capped_pages(search_pages, runs)))
    published = parse_utc("published_at_text", need_offset=True)
    if strict:
        published = F.when(published.isNotNull(), published).otherwise(
            F.raise_error(F.concat(F.lit("unreadable publishedAt for video "), F.col("video_id"))))
    records = items.select(*ITEM_KEY, "video_id",
                           *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("title", "description")],
                           published.alias("published_at"),
                           *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("channel_id", "channel_title")])
    return records.where(F.col("published_at").isNotNull())


# Statistics.

def video_statistics(stat_responses: DataFrame) -> DataFrame:
    """Counters per (batch_id, keyword, video_id); the last answer wins.

    The occurrence with the greatest response_no, then the greatest position in
    the items array, wins.  Invalid JSON responses contribute nothing; an item
    without statistics gives three nulls.
    """
    parsed = stat_responses.select("batch_id", "keyword", "response_no",
                                   F.from_json("payload", PAYLOAD_JSON, _JSON_OPTIONS).alias("_j"))
    ok = F.col("_j._corrupt_record").isNull() & F.col("_j").isNotNull()
    items = (parsed.select("batch_id", "keyword", "response_no",
                           F.posexplode(F.when(ok, F.col("_j.items"))).alias("_pos", "_i"))
             .withColumn("_i", F.from_json("_i", STATISTICS_ITEM_JSON))
             .where(F.col("_i.id").isNotNull())
             .withColumn("_counts", F.from_json("_i.statistics", COUNTERS_JSON))
             .select("batch_id", "keyword", F.col("_i.id").alias("video_id"), "response_no", "_pos",
                     safe_int("_counts.viewCount").alias("views"),
                     safe_int("_counts.likeCount").alias("likes"),
                     safe_int("_counts.commentCount").alias("comments")))
    return latest_per_key(items, ["batch_id", "keyword", "video_id"], order=("response_no", "_pos"),
                          values=["views", "likes", "comments"]).drop("response_no", "_pos")


def attach_statistics(records: DataFrame, statistics: DataFrame) -> DataFrame:
    """Each record with the counters of its (batch_id, keyword, video_id), or nulls."""
    return (records.join(statistics, ["batch_id", "keyword", "video_id"], "left")
            .select(*ITEM_KEY, "video_id", "views", "likes", "comments"))


def keyword_fanout(records: DataFrame, resolved: DataFrame) -> DataFrame:
    """Records whose (batch_id, keyword) is a resolved keyword of the run, with its rank.

    Stray pages for keywords the run did not resolve are dropped.
    """
    return (records.join(resolved.select("batch_id", "keyword", "keyword_rank"), ["batch_id", "keyword"])
            .select("batch_id", "keyword_rank", "keyword", "page_no", "item_pos", "video_id"))


# Cursors.

def high_watermark(raw: DataFrame, now: dt.datetime | str, lookback_days: int = 7) -> DataFrame:
    """One row, ``cursor``: the latest published_at in raw, else ``now`` minus the lookback."""
    now_col = F.lit(now.isoformat() if isinstance(now, dt.datetime) else now).cast("timestamp")
    fallback = F.timestamp_add("DAY", F.lit(-lookback_days), now_col)
    return raw.agg(F.coalesce(F.max("published_at"), fallback).alias("cursor"))


def run_cursors(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Per run: the latest published_at among raw rows of runs started strictly earlier,
    else ``started_at`` minus ``lookback_days``."""
    per_batch = raw.groupBy("batch_id").agg(F.max("published_at").alias("max_published_at"))
    return run_cursors_from_batches(runs, per_batch)


def run_cursors_from_batches(runs: DataFrame, batches: DataFrame) -> DataFrame:
    """``run_cursors`` from a table of (batch_id, max_published_at), one row per batch.

    The exclusive running maximum over start times is computed in two levels
    (see ``vidmart.operators.running``), so no single task sees every run.
    """
    per_run = (runs.select("batch_id", "started_at")
               .join(batches.select("batch_id", F.col("max_published_at").alias("_m")), "batch_id", "left"))
    per_start = per_run.groupBy("started_at").agg(F.max("_m").alias("_m"))
    prefix = max_before(per_start, "started_at", "_m", "_prev").select("started_at", "_prev")
    fallback = F.timestamp_add("DAY", -F.col("lookback_days"), F.col("started_at"))
    return (runs.select("batch_id", "started_at", "lookback_days")
            .join(prefix, "started_at", "left")
            .select("batch_id", F.coalesce("_prev", fallback).alias("cursor")))


def late_search_items(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records published strictly before their run's cursor (excluded as late data)."""
    return (records.join(cursors, "batch_id")
            .where(F.col("published_at") < F.col("cursor"))
            .select(*ITEM_KEY, "video_id", "published_at", "cursor"))


def late_share_by_keyword(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per search keyword: fetched records of runs with a cursor, how many were late
    (published before the cursor) and their share.  A high share means the
    keyword's results are mostly old videos and the fetch cursor discards them."""
    late = (F.col("published_at") < F.col("cursor")).cast("bigint")
    return (records.join(cursors, "batch_id")
            .groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(late).alias("late_records"))
            .select("keyword", "records", "late_records",
                    (F.col("late_records") / F.col("records")).alias("late_share")))


def published_after(records: DataFrame, cursors: DataFrame) -> DataFrame:
    """Records published at or after their run's cursor."""
    return (records.join(cursors, "batch_id")
            .where(F.col("published_at") >= F.col("cursor")).drop("cursor"))


# Batch assembly.

def ingest_seq(keyword_rank, page_no, item_pos):
    """Position of a result within its batch: keyword, then page, then item."""
    return ((keyword_rank.cast("bigint") * 10000 + page_no.cast("bigint")) * 10000 + item_pos.cast("bigint"))


def dedup_batch(rows: DataFrame) -> DataFrame:
    """Within each batch, the last row (greatest ingest_seq) per video and keyword.

    A null and an empty keyword are one key; other keywords compare exactly.
    Exact copies of a row cannot change the result.  All columns are kept.
    """
    merged = F.coalesce(F.col("keyword"), F.lit("")).alias("_kw")
    values = [c for c in rows.columns if c not in ("batch_id", "video_id", "ingest_seq")]
    return (latest_per_key(rows, ["batch_id", "video_id", merged], order=("ingest_seq",), values=values)
            .drop("_kw"))


def assemble_batches(records: DataFrame, resolved: DataFrame, statistics: DataFrame,
                     cursors: DataFrame) -> DataFrame:
    """The deduplicated batch of each run: resolved keywords' records with counters,
    at or after the run's cursor, last result per (video, keyword)."""
    rows = (records.join(resolved.select("batch_id", "keyword", "keyword_rank"), ["batch_id", "keyword"])
            .join(statistics, ["batch_id", "keyword", "video_id"], "left"))
    rows = published_after(rows, cursors).select(
        "batch_id",
        ingest_seq(F.col("keyword_rank"), F.col("page_no"), F.col("item_pos")).alias("ingest_seq"),
        "video_id", "title", "description", "published_at", "channel_id", "channel_title",
        "views", "likes", "comments", "keyword")
    batch = dedup_batch(rows)
    return batch.select("batch_id", "ingest_seq", "video_id", "title", "description", "published_at",
                        "channel_id", "channel_title", "views", "likes", "comments", "keyword")


def top_per_keyword(rows: DataFrame, order_by: str = "views", n: int = 100) -> DataFrame:
    """The ``n`` best results per (batch_id, keyword): ``order_by`` descending (nulls
    last), then video_id, then ingest_seq.

    Exact copies share every ordering field, so ``dense_rank`` over the copies
    equals ``row_number`` over distinct rows; Spark applies the rank limit
    before the shuffle, and copies are removed within the same partitions.
    """
    w = Window.partitionBy("batch_id", "keyword").orderBy(
        F.desc_nulls_last(order_by), F.asc("video_id"), F.asc("ingest_seq"))
    ranked = (rows.select("batch_id", "keyword", "video_id", "ingest_seq", order_by)
              .withColumn("rank", F.dense_rank().over(w))
              .where(F.col("rank") <= n))
    return (ranked.dropDuplicates(["batch_id", "keyword", "ingest_seq"])
            .select("batch_id", "keyword", "rank", "video_id", "ingest_seq", order_by))
