"""Raw to clean: drop incomplete and negative rows, keep the latest per (video, keyword).

Filters run before deduplication, so an invalid observation never displaces a
valid one.  Exact copies of raw rows (batches appended twice) cannot change the
result, because copies share their ``(batch_id, ingest_seq)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidmart.functions.text import normalize_text
from vidmart.functions.times import ingestion_date, publish_date
from vidmart.operators.latest import latest_per_key
from vidmart.schemas import CLEAN_COLUMNS, COUNTERS, RAW_COLUMNS, REQUIRED_TEXT


def is_complete():
    """All required text and time fields present; empty strings are values."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in REQUIRED_TEXT])


def has_valid_metrics():
    """Each counter is null or non-negative."""
    return reduce(lambda a, b: a & b, [F.col(c).isNull() | (F.col(c) >= 0) for c in COUNTERS])


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows whose required text and time fields are all non-null."""
    return raw.where(is_complete())


def valid_metrics(raw: DataFrame) -> DataFrame:
    """Rows whose counters are each null or >= 0; one negative counter drops the row."""
    return raw.where(has_valid_metrics())


# Fields a raw row must carry (the observation's text, time and the derived day).
RAW_REQUIRED = REQUIRED_TEXT + ["ingestion_date"]


def conform_raw(records: DataFrame) -> DataFrame:
    """Observation records as raw rows: the raw columns in order, ``ingestion_date``
    derived from ``published_at``, and a job failure on a null required field."""
    with_day = records.withColumn("ingestion_date", ingestion_date("published_at"))
    checked = []
    for c in RAW_COLUMNS:
        col = F.col(c)
        if c in RAW_REQUIRED:
            col = F.when(col.isNotNull(), col).otherwise(
                F.raise_error(F.lit(f"raw row without {c}"))).alias(c)
        checked.append(col)
    return with_day.select(*checked)


def by_video(rows: DataFrame) -> DataFrame:
    """Deal rows to tasks by video, the rows of one video side by side.

    A video found by several keywords has the same texts in each of its rows.  Next to each other they
    take a fraction of the space in this exchange and in the one that follows.
    """
    return rows.sortWithinPartitions("video_id").repartition("video_id")


def dedup_clean(rows: DataFrame) -> DataFrame:
    """One row per (video_id, keyword) over all history: the latest observation.

    Null and empty keywords are different keys; keywords compare exactly.
    """
    values = [c for c in rows.columns if c not in ("video_id", "keyword", "batch_id", "ingest_seq")]
    ordered = [c for c in RAW_COLUMNS if c in values] + [c for c in values if c not in RAW_COLUMNS]
    return latest_per_key(by_video(rows), ["video_id", "keyword"], values=ordered).select(*rows.columns)


def clean_videos(raw: DataFrame, keep_whitespace: bool = False) -> DataFrame:
    """The clean table: per (video_id, keyword) the latest valid observation.

    Null and empty keywords are different keys.  Title and description are
    normalised, ``publish_date`` is the UTC day of ``published_at``.
    """
    latest = dedup_clean(raw.where(is_complete() & has_valid_metrics()).select(*RAW_COLUMNS))
    return latest.select(
        "video_id",
        normalize_text("title", keep_whitespace).alias("title"),
        normalize_text("description", keep_whitespace).alias("description"),
        "published_at",
        publish_date("published_at").alias("publish_date"),
        *[c for c in CLEAN_COLUMNS if c not in ("video_id", "title", "description", "published_at", "publish_date")],
    )
