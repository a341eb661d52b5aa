"""The few file-system operations the library needs: existence, kind, folder
creation and empty marker files.  They go through Hadoop's FileSystem, so
they work on any cluster store Spark can write to.  A remote session has no
access to it: existence is then asked of Spark's reader, and the other
operations fail."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def is_remote(spark: SparkSession) -> bool:
    """Whether the session is a client of a Spark process elsewhere."""
    return type(spark).__module__.startswith("pyspark.sql.connect")


def exists(spark: SparkSession, path: str) -> bool:
    if is_remote(spark):
        return readable(spark, path)
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def readable(spark: SparkSession, path: str) -> bool:
    """Existence as Spark's reader sees it; lists the whole folder, so it is the slower way."""
    try:
        return bool(spark.read.format("text").load(path).columns)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def is_file(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, jpath = _hadoop(spark, path)
    fs.mkdirs(jpath)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file (overwriting one that exists)."""
    fs, jpath = _hadoop(spark, path)
    fs.create(jpath, True).close()
