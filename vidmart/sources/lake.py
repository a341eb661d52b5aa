"""Lake tables on Parquet: the append-only raw table and the clean table.

Raw is partitioned by ``ingestion_date`` (the publication day) and clean by
``publish_date``, so a day's clean rows depend only on that day's raw
partition and a refresh can prune to the days it touches.  Writes rebalance
rows by day first (Spark's REBALANCE: adaptive execution splits a large day
over several tasks and packs small days together), so each day gets a few
large files instead of one file per task and day.  Within a day, files are
sorted by channel so that channel filters skip row groups.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidmart.schemas import APPLIED, BATCHES, CLEAN, CLEAN_COLUMNS, RAW, RAW_COLUMNS
from vidmart.sources.landed import table_scan


def batches_dir(raw_dir: str) -> str:
    """The raw table's side table: one row per (append, batch, publication day)."""
    return raw_dir.rstrip("/") + "_batches"


def applied_dir(clean_dir: str) -> str:
    """The clean table's log of raw appends already reflected in it."""
    return clean_dir.rstrip("/") + "_applied"


def batch_maxima(raw: DataFrame) -> DataFrame:
    """(batch_id, max_published_at, rows) of a raw frame."""
    return raw.groupBy("batch_id").agg(F.max("published_at").alias("max_published_at"),
                                       F.count(F.lit(1)).alias("rows"))


def raw_by_day(rows: DataFrame) -> DataFrame:
    """Raw rows dealt by day and sorted by channel, as the raw table holds them.

    Rows of one video repeat its texts, so they enter the exchange side by side, where they take less space.
    Spark would drop that sort for the later one if nothing between them looked at the rows; hence the count.
    """
    return (rows.sortWithinPartitions("video_id").observe("raw_rows", F.count(F.lit(1)).alias("rows"))
            .hint("rebalance", "ingestion_date").sortWithinPartitions("ingestion_date", "channel_id"))


def raw_append(rows: DataFrame, raw_dir: str) -> str:
    """Append rows to the raw table with no check against existing rows.

    Each append also records, per batch and publication day, the latest
    publication time and the row count in the side table, under a new append
    id (returned).  Cursors and "already loaded" checks read that small table
    instead of scanning raw, and the clean table uses it to find the days
    touched since it was last brought up to date.
    """
    append_id = uuid.uuid4().hex
    rows = rows.select(*RAW_COLUMNS)
    raw_by_day(rows).write.mode("append").partitionBy("ingestion_date").parquet(raw_dir)
    # One row per (batch, day) of this append: a second, narrow pass, written as one file.
    (rows.groupBy("batch_id", F.to_date("published_at").alias("publish_day"))
     .agg(F.max("published_at").alias("max_published_at"), F.count(F.lit(1)).alias("rows"))
     .select(F.lit(append_id).alias("append_id"), "batch_id", "publish_day", "max_published_at", "rows")
     .repartition(1).write.mode("append").parquet(batches_dir(raw_dir)))
    return append_id


def read_appends(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The side table: (append_id, batch_id, publish_day, max_published_at, rows)."""
    return table_scan(spark, batches_dir(raw_dir), BATCHES)


def read_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(batch_id, max_published_at, rows) per batch present in the raw table."""
    return read_appends(spark, raw_dir).groupBy("batch_id").agg(
        F.max("max_published_at").alias("max_published_at"), F.sum("rows").alias("rows"))


def pending_appends(spark: SparkSession, raw_dir: str, clean_dir: str) -> DataFrame:
    """Side-table rows of raw appends not yet reflected in the clean table."""
    applied = table_scan(spark, applied_dir(clean_dir), APPLIED)
    return read_appends(spark, raw_dir).join(applied, "append_id", "left_anti")


def mark_applied(appends: DataFrame, clean_dir: str) -> None:
    """Record raw appends as reflected in the clean table."""
    (appends.select("append_id").distinct().repartition(1)
     .write.mode("append").parquet(applied_dir(clean_dir)))


def read_raw(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The raw table (an absent table reads as empty)."""
    return table_scan(spark, raw_dir, RAW).select(*RAW_COLUMNS)


def raw_replace_days(rows: DataFrame, raw_dir: str) -> None:
    """Replace the publication days present in ``rows``; other days' files stay as they are."""
    (raw_by_day(rows.select(*RAW_COLUMNS))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ingestion_date").parquet(raw_dir))


def clean_write(clean: DataFrame, clean_dir: str, replace_days_only: bool = True) -> None:
    """Write the clean table partitioned by ``publish_date``.

    With ``replace_days_only`` (the default) only the day partitions present in
    ``clean`` are replaced and other days are left untouched; otherwise the
    whole table is replaced (a full rebuild).
    """
    writer = (clean.select(*CLEAN_COLUMNS)
              .hint("rebalance", "publish_date")
              .sortWithinPartitions("publish_date", "channel_id")
              .write.mode("overwrite"))
    if replace_days_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.option("partitionOverwriteMode", "static")
    writer.partitionBy("publish_date").parquet(clean_dir)


def clear_clean_days(spark: SparkSession, clean_dir: str, days: list) -> None:
    """Empty the clean partitions of ``days`` (dates whose every row moved to another day)."""
    rest = StructType([field for field in CLEAN if field.name != "publish_date"])
    clear_partitions(spark, clean_dir, rest, "publish_date DATE", [f"DATE'{day.isoformat()}'" for day in days])


def clear_partitions(spark: SparkSession, path: str, schema: StructType, partition: str, values: list[str]) -> None:
    """Empty some partitions of a Parquet table, given as SQL values of the partition column.

    A dynamic overwrite cannot empty a partition (it only replaces those
    present in its input), so each one is overwritten with no rows through a
    static-partition ``INSERT OVERWRITE`` on a temporary catalog entry for the
    table.  Dropping that entry leaves the data alone.  ``schema`` has the other columns.
    """
    if not values:
        return
    name = f"vidmart_parts_{uuid.uuid4().hex[:12]}"
    column = partition.split()[0]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE `{name}` ({columns}, {partition}) USING parquet PARTITIONED BY ({column}) LOCATION '{path}'")
    try:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema)
        for value in values:
            spark.sql(f"INSERT OVERWRITE TABLE `{name}` PARTITION ({column} = {value}) SELECT * FROM (SELECT {nothing}) WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")


def read_clean(spark: SparkSession, clean_dir: str) -> DataFrame:
    """The clean table with its declared column order (absent reads as empty)."""
    return table_scan(spark, clean_dir, CLEAN).select(*CLEAN_COLUMNS)


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole Parquet table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)

