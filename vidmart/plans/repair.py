"""Repair of the raw table after batches were loaded more than once."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.schemas import RAW, RAW_COLUMNS, REPAIRS
from vidmart.session import use_utc
from vidmart.sources.lake import raw_replace_days, read_raw
from vidmart.sources.landed import table_scan


def days_with_copies(raw: DataFrame) -> list[str | None]:
    """Publication days that hold a row more than once; as many as the calendar has at most."""
    others = [c for c in RAW_COLUMNS if c not in ("ingestion_date", "batch_id", "ingest_seq")]
    values = F.xxhash64(*others, *[F.col(c).isNull() for c in others])
    per_row = raw.groupBy("ingestion_date", "batch_id", "ingest_seq", values.alias("values")).agg(
        F.count(F.lit(1)).alias("copies"))
    return [r[0] for r in per_row.where("copies > 1").select("ingestion_date").distinct().collect()]


def _on_days(days: set[str | None]) -> Column:
    listed = F.col("ingestion_date").isin([d for d in days if d is not None])
    return listed | F.col("ingestion_date").isNull() if None in days else listed


def repair_raw(spark: SparkSession, raw_dir: str) -> list[str | None]:
    """Remove repeated rows from the raw table; returns the days that were rewritten.

    Only days that hold copies are rewritten.  Their rows are first saved beside
    the table and noted in a log.  A repair that stops while it replaces days
    loses nothing: the next one puts the saved rows back.  Nothing else may write
    to the table meanwhile.
    """
    use_utc(spark)
    log = f"{raw_dir.rstrip('/')}_repairs/log"
    rows_of = lambda repair: f"{raw_dir.rstrip('/')}_repairs/rows-{repair}"

    def note(repairs: list[str], state: str) -> None:
        spark.createDataFrame([(r, state) for r in repairs], REPAIRS).coalesce(1).write.mode("append").parquet(log)

    states = table_scan(spark, log, REPAIRS)
    stopped = [r.repair_id for r in states.where("state = 'saved'").join(
        states.where("state = 'done'"), "repair_id", "left_anti").collect()]
    saved = [spark.read.schema(RAW).parquet(rows_of(r)).select(*RAW_COLUMNS) for r in stopped]
    raw = read_raw(spark, raw_dir)
    days = set(days_with_copies(raw))
    for rows in saved:
        days |= {r[0] for r in rows.select("ingestion_date").distinct().collect()}
    if not days:
        return []

    repair = uuid.uuid4().hex
    reduce(DataFrame.unionByName, saved, raw.where(_on_days(days))).distinct().write.parquet(rows_of(repair))
    note([repair], "saved")
    raw_replace_days(spark.read.schema(RAW).parquet(rows_of(repair)), raw_dir)
    note([repair, *stopped], "done")
    return sorted(days, key=lambda d: d or "")
