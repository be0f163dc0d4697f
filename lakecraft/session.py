"""Session-level helpers: the shared folders.

Nothing here creates or stops a session; every function takes the caller's.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_dir(spark: SparkSession) -> str:
    """The catalog's warehouse location, where published lake tables live."""
    return spark.conf.get("spark.sql.warehouse.dir")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Streaming progress and lineage cuts go below it. The setting must point at storage every
    executor can reach; it is never replaced by a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")
