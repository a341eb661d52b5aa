"""Session settings and the shared work folder.

Jobs that write tables (stage, raw, clean, warehouse, marts, checkpoints) place
them under the folder the cluster names in ``spark.checkpoint.dir``: it is the
one location every executor and the driver can reach.  Each job run takes its
own sub-folder there, so concurrent runs never share files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """All times in this library are UTC instants; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    The ``spark.checkpoint.dir`` setting comes first, then a checkpoint
    directory set on the context.  Only when neither exists (a bare local
    session, as in tests) a fresh folder is created and registered as the
    checkpoint directory, so that ``DataFrame.checkpoint`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="vidmart-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A path for one run of ``job`` under the shared root; Spark creates it on first write."""
    return f"{shared_root(spark)}/vidmart/{job}-{uuid.uuid4().hex[:12]}"


def catalog_root(spark: SparkSession) -> str:
    """Where catalog namespaces created by this library keep their folders."""
    return f"{shared_root(spark)}/vidmart/catalog"
