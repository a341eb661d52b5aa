"""Scans of landed tables and lake tables with declared schemas (table_scan)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidmart import schemas
from vidmart.sources import files


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    return files.exists(spark, path)


def table_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Full scan of a Parquet table with a declared schema.

    An absent table is not an error: it reads as an empty frame of that schema,
    so downstream marts come out empty rather than failing.
    """
    if not files.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def landed_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the library's declared schema for it."""
    schema = schemas.LANDED.get(name)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if schema is None:
        return spark.read.parquet(path)
    return table_scan(spark, path, schema)


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path``, which may be a folder or a single file.

    A single file is watched through its folder with a file-name filter, so
    new files of the same name pattern in that folder are picked up too.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if files.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)
