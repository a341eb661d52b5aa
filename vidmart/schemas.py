"""Declared schemas of every table the library reads or writes.

Schemas are fixed and declared, never inferred, so that a JSON or Parquet read
does not depend on which rows happen to be present.
"""

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
TS = T.TimestampType()
D = T.DateType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


REQUIRED_TEXT = ["video_id", "title", "description", "published_at", "channel_id", "channel_title"]
COUNTERS = ["views", "likes", "comments"]

# The append-only raw table: one observation of a video under a keyword in a run.
RAW = _schema(
    ("video_id", S), ("title", S), ("description", S), ("published_at", TS),
    ("channel_id", S), ("channel_title", S), ("views", L), ("likes", L), ("comments", L),
    ("keyword", S), ("ingestion_date", S), ("batch_id", L), ("ingest_seq", L),
)
RAW_COLUMNS = RAW.fieldNames()

# Side table of the raw table: one row per (append, batch, publication day).
BATCHES = _schema(("append_id", S), ("batch_id", L), ("publish_day", D), ("max_published_at", TS), ("rows", L))
# Appends already reflected in the clean table.
APPLIED = _schema(("append_id", S))
# Runs fetched so far, with the number of search pages each had.
FETCHED = _schema(("batch_id", L), ("pages", L))
# Repairs of the raw table: rows saved, then days replaced ("done").
REPAIRS = _schema(("repair_id", S), ("state", S))

# Order in which drained and appended rows are reported.
APPENDED_COLUMNS = [
    "batch_id", "ingest_seq", "video_id", "title", "description", "published_at",
    "channel_id", "channel_title", "views", "likes", "comments", "keyword", "ingestion_date",
]

# The twelve fields of a staged record.
STAGE = _schema(
    ("batch_id", L), ("ingest_seq", L), ("video_id", S), ("title", S), ("description", S),
    ("published_at", TS), ("channel_id", S), ("channel_title", S), ("views", L), ("likes", L),
    ("comments", L), ("keyword", S),
)
STAGE_COLUMNS = STAGE.fieldNames()

# Clean table: one row per (video_id, keyword), latest valid observation.
CLEAN = _schema(
    ("video_id", S), ("title", S), ("description", S), ("published_at", TS), ("publish_date", D),
    ("channel_id", S), ("channel_title", S), ("views", L), ("likes", L), ("comments", L),
    ("keyword", S), ("ingestion_date", S), ("batch_id", L), ("ingest_seq", L),
)
CLEAN_COLUMNS = CLEAN.fieldNames()

# What the star needs of clean rows, and the table that keeps it by bucket of videos.
STAR_INPUT = ["video_id", "keyword", "channel_id", "channel_title", "publish_date",
              "views", "likes", "comments", "batch_id", "ingest_seq"]
CLEAN_KEYS = T.StructType([*[CLEAN[name] for name in STAR_INPUT], T.StructField("buckets", I), T.StructField("bucket", I)])

# Warehouse star schema.
DIM_CHANNEL = _schema(("channel_id", S), ("channel_name", S))
DIM_KEYWORD = _schema(("keyword_name", S))
FACT_VIDEO = _schema(
    ("video_id", S), ("channel_id", S), ("publish_date", D), ("views", L), ("likes", L), ("comments", L),
)
BRIDGE_VIDEO_KEYWORD = _schema(("video_id", S), ("keyword_name", S))

STAR = {
    "dim_channel": DIM_CHANNEL,
    "dim_keyword": DIM_KEYWORD,
    "fact_video": FACT_VIDEO,
    "bridge_video_keyword": BRIDGE_VIDEO_KEYWORD,
}

# Which of its two folders each warehouse table is read from, and its buckets of videos; the last switch counts.
SWITCHES = _schema(("switch", L), ("table_name", S), ("slot", S), ("buckets", I))

# Marts.
TOP_VIDEOS = _schema(
    ("video_id", S), ("channel_name", S), ("publish_date", D), ("views", L), ("likes", L), ("comments", L),
)
TOP_CHANNELS = _schema(("channel_id", S), ("channel_name", S), ("total_engagement", L), ("total_videos", L))
TOP_KEYWORDS = _schema(
    ("keyword_name", S), ("total_videos", L), ("total_views", L), ("total_likes", L), ("total_comments", L),
)
VIDEO_COUNT_BY_DAY = _schema(("publish_date", D), ("video_count", L))

MARTS = {
    "top_videos_by_views": TOP_VIDEOS,
    "top_channels_by_engagement": TOP_CHANNELS,
    "top_keywords_by_total_views": TOP_KEYWORDS,
    "video_count_by_day": VIDEO_COUNT_BY_DAY,
}

# Landed inputs.
FETCH_RUNS = _schema(
    ("batch_id", L), ("geo", S), ("started_at", TS), ("keyword_source", S), ("keyword_limit", I),
    ("lookback_days", I), ("page_size", I), ("max_pages", I),
)
KEYWORD_SETTINGS = _schema(("geo", S), ("fallback_csv", S), ("search_keyword", S))
TREND_FEEDS = _schema(("batch_id", L), ("geo", S), ("fetched_at", TS), ("payload", S))
SEARCH_PAGES = _schema(("batch_id", L), ("keyword", S), ("page_no", I), ("fetched_at", TS), ("payload", S))
STAT_RESPONSES = _schema(("batch_id", L), ("keyword", S), ("response_no", I), ("payload", S))
STAGE_LINES = _schema(("batch_id", L), ("line_no", I), ("line", S))

LANDED = {
    "video_observations": RAW,
    "fetch_runs": FETCH_RUNS,
    "keyword_settings": KEYWORD_SETTINGS,
    "trend_feeds": TREND_FEEDS,
    "search_pages": SEARCH_PAGES,
    "stat_responses": STAT_RESPONSES,
    "stage_lines": STAGE_LINES,
    "wh_channels": DIM_CHANNEL,
    "wh_keywords": DIM_KEYWORD,
    "wh_videos": FACT_VIDEO,
    "wh_video_keywords": BRIDGE_VIDEO_KEYWORD,
}

# Payload shapes (only the fields the library reads).
# A feed is read inside an element of its own, which shows whether anything stands beside its root: text comes as
# _VALUE, other elements as xs_any.  A title's own text comes in pieces if other markup interrupts it.
FEED_XML = ("rss ARRAY<STRUCT<channel: ARRAY<STRUCT<item: ARRAY<STRUCT<title: ARRAY<STRUCT<_VALUE: ARRAY<STRING>>>>>>>>>, "
            "_VALUE STRING, xs_any ARRAY<STRING>, _corrupt_record STRING")
# Items, and the objects within them, stay text at first, so that an odd one costs only its own fields.
PAYLOAD_JSON = "nextPageToken STRING, items ARRAY<STRING>, _corrupt_record STRING"
SEARCH_ITEM_JSON = "id STRING, snippet STRING"
ITEM_ID_JSON = "kind STRING, videoId STRING"
SNIPPET_JSON = "publishedAt STRING, channelId STRING, title STRING, description STRING, channelTitle STRING"
STATISTICS_ITEM_JSON = "id STRING, statistics STRING"
COUNTERS_JSON = "viewCount STRING, likeCount STRING, commentCount STRING"
# A stage line as text; counters must be JSON integers, so they are parsed as bigint.
# The line is read as the only element of an array, which shows whether anything follows the first object on it.
STAGE_LINE_JSON = (
    "line ARRAY<STRUCT<video_id STRING, title STRING, description STRING, published_at STRING, channel_id STRING, "
    "channel_title STRING, views BIGINT, likes BIGINT, comments BIGINT, keyword STRING, "
    "batch_id BIGINT, ingest_seq BIGINT>>, _corrupt_record STRING"
)
