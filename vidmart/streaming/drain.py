"""Drain pending stage lines into the raw table as a restartable stream.

The stage is read as a file stream, so the stream's checkpoint records which
files were consumed: a rerun with nothing new appends nothing, and a restart
after a failure resumes without re-appending committed micro-batches.  Each
micro-batch validates its lines, appends the loadable ones to raw and writes
the others with their reason to a quarantine table.  A marker per committed
micro-batch makes a retried micro-batch whose writes already finished a no-op;
markers belong to one stream, so a stream with a new checkpoint starts afresh.

In strict mode any unloadable line fails the micro-batch before anything is
written, so the run appends nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidmart.operators.clean import conform_raw
from vidmart.schemas import APPENDED_COLUMNS, STAGE_LINES
from vidmart.sources import files
from vidmart.sources.lake import raw_append
from vidmart.sources.landed import file_stream
from vidmart.sources.stage import parse_stage_lines


class StageValidationError(RuntimeError):
    """Raised in strict mode when a pending stage line cannot be loaded."""


def stage_line_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed stage lines (batch_id, line_no, line) as a file stream.

    ``files_per_batch`` bounds each micro-batch, so a large backlog is drained
    in steps; leave it unset for a strict drain, which must see every pending
    line in one micro-batch to stay all-or-nothing.
    """
    return file_stream(spark, path, STAGE_LINES, files_per_batch).select("batch_id", "line_no", "line")


def stream_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that Spark gave the stream when it first used this checkpoint."""
    return spark.read.json(f"{checkpoint_dir}/stream/metadata").first()["id"]


def drain_stage(spark: SparkSession, lines: DataFrame, raw_dir: str, quarantine_dir: str,
                checkpoint_dir: str, strict: bool = False) -> None:
    """Run the drain until every pending line is processed, then stop.

    ``lines`` is a streaming frame of (batch_id, line_no, line).  Raises
    :class:`StageValidationError` in strict mode when a line cannot be loaded.
    """
    def load(batch: DataFrame, epoch: int) -> None:
        marker = f"{checkpoint_dir}/sink-commits/{stream_id(spark, checkpoint_dir)}/{epoch}"
        if files.exists(spark, marker):
            return
        parsed = parse_stage_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if strict and parsed.where(F.col("reason").isNotNull()).limit(1).count():
                raise StageValidationError("stage holds lines that cannot be loaded; nothing appended")
            raw_append(conform_raw(parsed.where(F.col("reason").isNull()).select(*APPENDED_COLUMNS)), raw_dir)
            if not strict:
                (parsed.where(F.col("reason").isNotNull())
                 .select(F.col("stage_batch_id").alias("batch_id"), "line_no", "reason", "line")
                 .write.mode("append").parquet(quarantine_dir))
        finally:
            parsed.unpersist()
        files.touch(spark, marker)

    query = (lines.writeStream
             .foreachBatch(load)
             .option("checkpointLocation", f"{checkpoint_dir}/stream")
             .trigger(availableNow=True)
             .start())
    try:
        query.awaitTermination()
    except Exception as exc:
        if "StageValidationError" in str(exc) or "cannot be loaded" in str(exc):
            raise StageValidationError(str(exc).splitlines()[0]) from exc
        raise
