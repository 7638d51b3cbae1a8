"""Where jobs keep their intermediate and output tables.

Jobs that cut lineage or write tables put them under the session's
``spark.checkpoint.dir``, a shared, fault-tolerant folder that survives the loss
of executors. Where it is unset they use a folder in the session's warehouse. On a
cluster that must be a shared one too: a local folder would be another one on
every machine, so jobs refuse to start there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(master: str, folder: str) -> bool:
    """Whether all processes of a session see the same files in ``folder``: on one machine, or in a remote store."""
    scheme = folder.partition(":")[0] if ":" in folder else "file"
    return master.startswith("local") and not master.startswith("local-cluster") or scheme != "file"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a new one in the warehouse where none is set.

    Raises an error on a cluster whose warehouse is a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if not shared_folder(spark.sparkContext.master, warehouse):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = os.path.join(warehouse, f"checkpoints-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the checkpoint root, unique to this call."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def drop_own_table(spark: SparkSession, path: str) -> None:
    """Delete an intermediate table that the calling job wrote with :func:`write_table`."""
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    table.getFileSystem(spark._jsc.hadoopConfiguration()).delete(table, True)


def write_table(df: DataFrame, name: str) -> str:
    """Write ``df`` as a parquet table in a new folder under the checkpoint folder; return its path."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a parquet table under the checkpoint folder and read it back.

    The table cuts the lineage, is computed exactly once, and lets work lost with
    an executor resume from it instead of from the start.
    """
    return df.sparkSession.read.parquet(write_table(df, name))
