"""Plain-Python restatements of the fetch path, used to check the Spark jobs on small tables.

They read the landed Parquet files with pyarrow and follow the rules one row
at a time; they are deliberately simple and only meant for small inputs.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?$")
INT = re.compile(r"^ *[+-]?[0-9]+ *$")
FEED_SOURCE = "google_trends_rss"


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def naive_utc(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def parse_time(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    text = text.replace("Z", "+00:00")
    frac = re.search(r"\.(\d+)", text)
    if frac and len(frac.group(1)) > 6:
        text = text.replace(frac.group(0), "." + frac.group(1)[:6])
    try:
        value = dt.datetime.fromisoformat(text)
    except ValueError:
        return None
    if value.tzinfo is None:
        return value
    return naive_utc(value)


def to_int(text):
    if not isinstance(text, str) or not INT.match(text):
        return None
    value = int(text.strip())
    return value if -2**63 <= value < 2**63 else None


def feed_lists(folder):
    out = {}
    for row in table(folder, "trend_feeds"):
        if row["batch_id"] in out:
            continue
        titles = []
        try:
            root = ET.fromstring(row["payload"])
        except ET.ParseError:
            root = None
        channel = root.find("channel") if root is not None else None
        if channel is not None:
            for item in channel.findall("item"):
                title = item.find("title")
                if title is None:
                    continue
                text = "".join(title.itertext()).strip()
                if text:
                    titles.append(text)
        out[row["batch_id"]] = (row["geo"], titles)
    return out


def manual_lists(folder):
    out = {}
    for row in table(folder, "keyword_settings"):
        source = row["fallback_csv"] if row["fallback_csv"] not in (None, "") else row["search_keyword"]
        kept = []
        if source is not None:
            for piece in source.split(","):
                piece = piece.strip()
                if piece and piece not in kept:
                    kept.append(piece)
        out[row["geo"]] = kept
    return out


def resolved(folder):
    feeds, manual = feed_lists(folder), manual_lists(folder)
    out = []
    for run in table(folder, "fetch_runs"):
        feed = feeds.get(run["batch_id"], (None, []))[1]
        from_feed = run["keyword_source"] == FEED_SOURCE and len(feed) > 0
        chosen = feed if from_feed else manual.get(run["geo"], [])
        distinct = []
        for k in chosen:
            if k not in distinct:
                distinct.append(k)
        for rank, k in enumerate(distinct[:max(run["keyword_limit"], 0)]):
            out.append((run["batch_id"], rank, k, from_feed))
    return out


def records(folder):
    runs = {r["batch_id"]: r for r in table(folder, "fetch_runs")}
    pages = {}
    for row in table(folder, "search_pages"):
        pages.setdefault((row["batch_id"], row["keyword"], row["page_no"]), row["payload"])
    parsed = {}
    for key, payload in pages.items():
        try:
            doc = json.loads(payload)
        except ValueError:
            doc = None
        if not isinstance(doc, dict):
            doc = None
        token = doc.get("nextPageToken") if doc else None
        parsed[key] = (doc, token not in (None, ""))
    stops = {}
    for (b, k, p), (_, has_next) in parsed.items():
        if not has_next:
            stops[(b, k)] = min(stops.get((b, k), p), p)
    out = []
    for (b, k, p), (doc, _) in parsed.items():
        stop = stops.get((b, k))
        cap = runs[b]["max_pages"] if b in runs else 4
        if (stop is not None and p > stop) or p >= cap or doc is None:
            continue
        items = doc.get("items")
        if not isinstance(items, list):
            continue
        for pos, item in enumerate(items):
            ident = item.get("id") or {}
            snippet = item.get("snippet") or {}
            video_id = ident.get("videoId")
            if not video_id:
                continue
            published = parse_time(snippet.get("publishedAt"))
            if published is None:
                continue
            out.append(dict(batch_id=b, keyword=k, page_no=p, item_pos=pos, video_id=video_id,
                            title=snippet.get("title") or "", description=snippet.get("description") or "",
                            published_at=published, channel_id=snippet.get("channelId") or "",
                            channel_title=snippet.get("channelTitle") or ""))
    return out


def statistics(folder):
    best = {}
    for row in table(folder, "stat_responses"):
        try:
            doc = json.loads(row["payload"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or not isinstance(doc.get("items"), list):
            continue
        for pos, item in enumerate(doc["items"]):
            if item.get("id") is None:
                continue
            key = (row["batch_id"], row["keyword"], item["id"])
            rank = (row["response_no"], pos)
            stats = item.get("statistics") or {}
            value = (to_int(stats.get("viewCount")), to_int(stats.get("likeCount")), to_int(stats.get("commentCount")))
            if key not in best or best[key][0] < rank:
                best[key] = (rank, value)
    return {k: v[1] for k, v in best.items()}


def cursors(folder):
    runs = table(folder, "fetch_runs")
    started = {r["batch_id"]: naive_utc(r["started_at"]) for r in runs}
    latest = {}
    for row in table(folder, "video_observations"):
        if row["batch_id"] in started and row["published_at"] is not None:
            t = naive_utc(row["published_at"])
            latest[row["batch_id"]] = max(latest.get(row["batch_id"], t), t)
    out = {}
    for r in runs:
        s = started[r["batch_id"]]
        earlier = [m for b, m in latest.items() if started[b] < s]
        out[r["batch_id"]] = max(earlier) if earlier else s - dt.timedelta(days=r["lookback_days"])
    return out


def fetch_batch(folder):
    ranks = {(b, k): rank for b, rank, k, _ in resolved(folder)}
    stats, cur = statistics(folder), cursors(folder)
    best = {}
    for rec in records(folder):
        rank = ranks.get((rec["batch_id"], rec["keyword"]))
        if rank is None or rec["published_at"] < cur[rec["batch_id"]]:
            continue
        views, likes, comments = stats.get((rec["batch_id"], rec["keyword"], rec["video_id"]), (None, None, None))
        seq = (rank * 10000 + rec["page_no"]) * 10000 + rec["item_pos"]
        row = (rec["batch_id"], seq, rec["video_id"], rec["title"], rec["description"], rec["published_at"],
               rec["channel_id"], rec["channel_title"], views, likes, comments, rec["keyword"])
        key = (rec["batch_id"], rec["video_id"], rec["keyword"] or "")
        if key not in best or best[key][1] < seq:
            best[key] = row
    return sorted(best.values(), key=repr)
