"""Namespaces and table declarations in the session catalog.

``ensure_tables`` creates what is missing and leaves existing namespaces and
tables alone, so it can run before every job; the keyword tables added to the
warehouse later are just two more declarations.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from vidmart import schemas
from vidmart.sources import files

LAKE_TABLES = {
    "raw_videos": (schemas.RAW, "ingestion_date"),
    "clean_videos": (schemas.CLEAN, "publish_date"),
}
WAREHOUSE_TABLES = {
    "dim_channel": (schemas.DIM_CHANNEL, None),
    "fact_video": (schemas.FACT_VIDEO, None),
    # Keyword tables, added to the warehouse after the first release.
    "dim_keyword": (schemas.DIM_KEYWORD, None),
    "bridge_video_keyword": (schemas.BRIDGE_VIDEO_KEYWORD, None),
}
MART_TABLES = {name: (schema, None) for name, schema in schemas.MARTS.items()}

NAMESPACES = {"lake": LAKE_TABLES, "warehouse": WAREHOUSE_TABLES, "marts": MART_TABLES}


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _declare(spark: SparkSession, name: str, schema: StructType, partition: str | None, path: str) -> None:
    partitioned = f" PARTITIONED BY (`{partition}`)" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{partitioned} LOCATION '{path}'")


def _find_partitions(spark: SparkSession, name: str) -> None:
    """Bring the catalog's own list of partitions in line with those on storage, if anything was written yet."""
    listed = spark.conf.get("spark.sql.hive.manageFilesourcePartitions") == "true"
    if listed and files.exists(spark, table_location(spark, name)):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")


def table_location(spark: SparkSession, name: str) -> str:
    """Where the catalog says a table's data lies."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name}")
    return described.where("col_name = 'Location'").first()["data_type"]


def ensure_tables(spark: SparkSession, root: str) -> list[tuple[str, str, str]]:
    """Create missing namespaces and Parquet tables under ``root``.

    Returns ``(namespace, table, location)`` for every declared table; a table
    that existed before keeps its own location.
    """
    declared = []
    for namespace, tables in NAMESPACES.items():
        ns_path = f"{root}/{namespace}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{ns_path}'")
        for table, (schema, partition) in tables.items():
            name = f"`{namespace}`.`{table}`"
            _declare(spark, name, schema, partition, f"{ns_path}/{table}")
            if partition:
                _find_partitions(spark, name)
            declared.append((namespace, table, table_location(spark, name)))
    return declared


def register_landed(spark: SparkSession, folder: str, root: str,
                    namespace: str = "landing") -> list[tuple[str, str, str]]:
    """Declare the landed input tables found in ``folder`` as external tables.

    Landed tables always follow the folder given: an existing declaration is
    re-pointed (its data is never touched).
    """
    declared = []
    for table, schema in schemas.LANDED.items():
        location = f"{folder.rstrip('/')}/{table}.parquet"
        publish_table(spark, root, namespace, table, location, schema)
        declared.append((namespace, table, location))
    return declared


def publish_table(spark: SparkSession, root: str, namespace: str, table: str, path: str,
                  schema: StructType, partition: str | None = None) -> None:
    """Point the catalog table ``namespace.table`` at the Parquet data in ``path``.

    The table is external, so its data is never touched.  An existing table is
    moved to the new data in one step, and readers always find one; only a
    partitioned table that moves is declared anew, since its listed partitions
    stay where they were.  The namespace is created under ``root`` when missing.
    """
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{root}/{namespace}.db'")
    _declare(spark, name, schema, partition, path)
    if not partition:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    else:
        if table_location(spark, name).removeprefix("file:") != path.removeprefix("file:"):
            spark.sql(f"DROP TABLE {name}")
            _declare(spark, name, schema, partition, path)
        _find_partitions(spark, name)
    spark.sql(f"REFRESH TABLE {name}")
