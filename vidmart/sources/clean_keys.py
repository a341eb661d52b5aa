"""The keys of the clean table: a copy of it without texts, dealt into buckets by video.

It tells on which day a key's row lies, and holds all that the star needs of a
video.  So a change to some videos reads their buckets only, not the whole of clean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidmart.schemas import CLEAN_KEYS, STAR_INPUT
from vidmart.sources.lake import clear_partitions, read_clean
from vidmart.sources.landed import path_exists, table_scan

ROWS_PER_BUCKET = 2_000_000
LEAST_BUCKETS = 16


def keys_dir(clean_dir: str) -> str:
    return clean_dir.rstrip("/") + "_keys"


def has_keys(spark: SparkSession, clean_dir: str) -> bool:
    return path_exists(spark, keys_dir(clean_dir))


def bucket_of(buckets: int, video_id: str = "video_id") -> Column:
    return F.pmod(F.xxhash64(video_id), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, clean_dir: str, buckets: int, whole: bool) -> None:
    (rows.select(*STAR_INPUT, F.lit(buckets).alias("buckets"), bucket_of(buckets).alias("bucket"))
     .hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic")
     .partitionBy("buckets", "bucket").parquet(keys_dir(clean_dir)))


def build_keys(spark: SparkSession, clean_dir: str) -> None:
    """Derive the keys anew from the whole clean table, in as many buckets as its size asks for."""
    clean = read_clean(spark, clean_dir)
    _write(clean, clean_dir, max(LEAST_BUCKETS, 1 << (clean.count() // ROWS_PER_BUCKET).bit_length()), whole=True)


def bucket_count(spark: SparkSession, clean_dir: str) -> int:
    """Into how many buckets the keys are dealt; 0 if there are none."""
    first = table_scan(spark, keys_dir(clean_dir), CLEAN_KEYS).select("buckets").first()
    return first["buckets"] if first else 0


def touched_buckets(videos: DataFrame, buckets: int) -> list[int]:
    return sorted(r[0] for r in videos.select(bucket_of(buckets)).distinct().collect())


def keys_in(spark: SparkSession, clean_dir: str, buckets: list[int] | None) -> DataFrame:
    """The keys in some buckets (None: in all); no other files are read."""
    keys = table_scan(spark, keys_dir(clean_dir), CLEAN_KEYS)
    return (keys if buckets is None else keys.where(F.col("bucket").isin(buckets))).select(*STAR_INPUT)


def same_key(one: DataFrame, other: DataFrame) -> Column:
    return (one["video_id"] == other["video_id"]) & one["keyword"].eqNullSafe(other["keyword"])


def replace_keys(spark: SparkSession, clean_dir: str, keys: DataFrame, rows: DataFrame) -> None:
    """Let ``rows`` take the place of what is known of ``keys`` (video_id, keyword); keys without a row are gone.

    The clean table itself must have changed before.
    """
    buckets = bucket_count(spark, clean_dir)
    touched = touched_buckets(keys, buckets)
    known = keys_in(spark, clean_dir, touched)
    # written files must not be read while they are replaced
    left = known.join(keys, same_key(known, keys), "left_anti").unionByName(rows.select(*STAR_INPUT)).checkpoint()
    if left.count() > 4 * ROWS_PER_BUCKET * len(touched):
        build_keys(spark, clean_dir)  # the table has outgrown its buckets
        return
    _write(left, clean_dir, buckets, whole=False)
    emptied = set(touched) - set(touched_buckets(left, buckets))
    rest = StructType([field for field in CLEAN_KEYS if field.name not in ("buckets", "bucket")])
    clear_partitions(spark, f"{keys_dir(clean_dir)}/buckets={buckets}", rest, "bucket INT", [str(b) for b in sorted(emptied)])
