"""Warehouse reload and mart publication.

The reload builds the star from the clean table, validates keys and
references, and replaces the four warehouse tables only when every check is
zero.  The clean table is scanned once: its projection is persisted and the
four tables and their checks are derived from that copy.

Every warehouse table has two folders.  A reload writes the one that is not in use, and
when all four tables are there a single small file switches readers over.  A reload that stops before leaves the
old star as it was.

The fact and the bridge are dealt into buckets of videos, so that ``update_star``
can replace the buckets of changed videos only.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vidmart import schemas
from vidmart.operators.marts import build_marts, staging_views
from vidmart.operators.quality import star_violations
from vidmart.operators.star import build_star
from vidmart.session import catalog_root
from vidmart.sources.catalog import publish_table
from vidmart.sources.clean_keys import bucket_count, bucket_of, keys_in, touched_buckets
from vidmart.sources.lake import clear_partitions, write_table
from vidmart.sources.landed import table_scan

BY_VIDEO = ("fact_video", "bridge_video_keyword")


def in_parallel(task, items: list) -> list:
    """Run ``task`` on each item from its own thread; Spark runs the resulting
    jobs side by side, which keeps executors busy while small tables are written."""
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        return list(pool.map(task, items))


class WarehouseValidationError(RuntimeError):
    """Raised when a rebuilt star has key or reference violations; nothing is replaced."""


def _switches(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return table_scan(spark, f"{warehouse_dir}/switches", schemas.SWITCHES)


def star_paths(spark: SparkSession, warehouse_dir: str) -> dict[str, str]:
    """Where each warehouse table is read from now; empty before the first reload."""
    latest = _switches(spark, warehouse_dir).groupBy("table_name").agg(F.max_by("slot", "switch").alias("slot"))
    return {r["table_name"]: f"{warehouse_dir}/{r['slot']}/{r['table_name']}" for r in latest.collect()}


def star_buckets(spark: SparkSession, warehouse_dir: str) -> int:
    """Into how many buckets of videos the fact and the bridge are dealt; 0 before the first reload."""
    fact = _switches(spark, warehouse_dir).where("table_name = 'fact_video'")
    return fact.agg(F.max_by("buckets", "switch")).first()[0] or 0


def read_star(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """The four warehouse tables under ``warehouse_dir`` (absent ones read as empty)."""
    paths = star_paths(spark, warehouse_dir)
    return {name: table_scan(spark, paths.get(name, f"{warehouse_dir}/none"), schema).select(*schema.names)
            for name, schema in schemas.STAR.items()}


def write_by_video(rows: DataFrame, path: str, buckets: int, whole: bool = True) -> None:
    """Write a table by buckets of videos; unless ``whole``, buckets without rows here stay as they are."""
    (rows.withColumn("bucket", bucket_of(buckets)).hint("rebalance", "bucket").write.mode("overwrite")
     .option("partitionOverwriteMode", "static" if whole else "dynamic").partitionBy("bucket").parquet(path))


def replace_star_tables(spark: SparkSession, tables: dict[str, DataFrame], warehouse_dir: str, buckets: int) -> None:
    """Write whole tables into their unused folders, then switch readers to all of them at once."""
    paths = star_paths(spark, warehouse_dir)
    slots = {name: "b" if paths.get(name, "").startswith(f"{warehouse_dir}/a/") else "a" for name in tables}

    def write(name: str) -> None:
        path = f"{warehouse_dir}/{slots[name]}/{name}"
        if name in BY_VIDEO:
            write_by_video(tables[name], path, buckets)
        else:
            write_table(tables[name], path)

    in_parallel(write, list(tables))
    last = _switches(spark, warehouse_dir).agg(F.max("switch")).first()[0] or 0
    (spark.createDataFrame([(last + 1, name, slot, buckets) for name, slot in slots.items()], schemas.SWITCHES)
     .coalesce(1).write.mode("append").parquet(f"{warehouse_dir}/switches"))


def publish_star(spark: SparkSession, warehouse_dir: str) -> None:
    """Point the catalog tables ``warehouse.<name>`` at the folders in use."""
    for name, path in star_paths(spark, warehouse_dir).items():
        schema, partition = schemas.STAR[name], None
        if name in BY_VIDEO:
            schema, partition = StructType([*schema, StructField("bucket", IntegerType())]), "bucket"
        publish_table(spark, catalog_root(spark), "warehouse", name, path, schema, partition)


def validated(star: dict[str, DataFrame]) -> DataFrame:
    """The fifteen checks of a star; raises :class:`WarehouseValidationError` when any is not zero."""
    checks = star_violations(star)
    report = checks.collect()
    failing = [check.asDict() for check in report if check.violations]
    if failing:
        raise WarehouseValidationError(f"star has violations: {failing}")
    return next(iter(star.values())).sparkSession.createDataFrame(report, checks.schema)


def reload_warehouse(spark: SparkSession, clean: DataFrame, warehouse_dir: str, buckets: int = 1) -> DataFrame:
    """Rebuild, validate and replace the star; returns the fifteen checks of the new tables.

    Raises :class:`WarehouseValidationError` (and leaves the old tables in place)
    when any check is non-zero.
    """
    source = clean.select(*schemas.STAR_INPUT).persist(StorageLevel.MEMORY_AND_DISK)
    star = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in build_star(source).items()}
    try:
        report = validated(star)
        replace_star_tables(spark, star, warehouse_dir, buckets)
    finally:
        for df in star.values():
            df.unpersist()
        source.unpersist()
    publish_star(spark, warehouse_dir)
    return report


def update_star(spark: SparkSession, clean_dir: str, warehouse_dir: str, videos: DataFrame) -> list[int]:
    """Bring the star up to date after changes to ``videos`` (column video_id) in clean; returns the buckets replaced.

    Fact and bridge are computed anew for the buckets of these videos only, from the keys of the clean table.  The two
    dimensions, which a change anywhere can touch, come from a few columns of all keys.  They are switched first, so that new rows find
    what they refer to.  The result equals a reload.  Repeating an update that stopped completes it.
    """
    buckets = bucket_count(spark, clean_dir)
    touched = touched_buckets(videos, buckets)
    keys, every = keys_in(spark, clean_dir, touched), keys_in(spark, clean_dir, None)
    star = {**build_star(every), **{name: table for name, table in build_star(keys).items() if name in BY_VIDEO}}
    star = {name: df.persist(StorageLevel.MEMORY_AND_DISK) for name, df in star.items()}
    try:
        validated(star)
        replace_star_tables(spark, {name: df for name, df in star.items() if name not in BY_VIDEO}, warehouse_dir, buckets)
        paths = star_paths(spark, warehouse_dir)
        for name in BY_VIDEO:
            write_by_video(star[name], paths[name], buckets, whole=False)
            emptied = set(touched) - set(touched_buckets(star[name], buckets))
            clear_partitions(spark, paths[name], schemas.STAR[name], "bucket INT", [str(b) for b in sorted(emptied)])
    finally:
        for df in star.values():
            df.unpersist()
    publish_star(spark, warehouse_dir)
    return touched


def publish_marts(spark: SparkSession, star: dict[str, DataFrame], marts_dir: str, k: int = 20) -> dict[str, str]:
    """Publish the four staging views and rebuild the four mart tables.

    The staging views are registered as temporary views under their names;
    each mart is written in full (overwrite) and published as the catalog
    table ``marts.<name>``.  Returns mart name -> path.
    """
    for name, view in staging_views(star).items():
        view.createOrReplaceTempView(name)
    marts = build_marts(star, k)
    return dict(zip(marts, in_parallel(lambda name: publish_mart(spark, marts[name], marts_dir, name), list(marts))))


def publish_mart(spark: SparkSession, mart: DataFrame, marts_dir: str, name: str) -> str:
    """Overwrite one mart's Parquet data and point ``marts.<name>`` at it."""
    path = f"{marts_dir}/{name}"
    # Marts are small by construction (k rows, or one row per day): one file each.
    write_table(mart.coalesce(1), path)
    publish_table(spark, catalog_root(spark), "marts", name, path, schemas.MARTS[name])
    return path


def read_mart(spark: SparkSession, marts_dir: str, name: str) -> DataFrame:
    """One published mart table under ``marts_dir``."""
    return table_scan(spark, f"{marts_dir}/{name}", schemas.MARTS[name])
