"""Reading landed tables and cutting long plans at written tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

import vidmart
from vidmart.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python workers look for this package where it was installed for the driver
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(vidmart.__file__).parent.parent))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bound_batches(spark: SparkSession, size: str = "8m") -> None:
    """Hand Python workers about ``size`` of rows at a time.

    Spark's own limit counts mostly rows; thousands of whole texts, held by Spark and its worker at once and
    unpacked there, would take several times the memory that the work itself needs.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and return it as read from there.

    What is built on the result neither repeats the work behind it nor depends
    on the executors that did it.
    """
    spark = frame.sparkSession
    bound_batches(spark)
    path = run_folder(spark, name)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
