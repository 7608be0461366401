"""Session helpers: where jobs write their tables, and how they name them.

Jobs that write intermediate or final tables put them under the shared folder
the cluster names in ``spark.checkpoint.dir``. That folder is read from the
session. Only a local session (``local[...]`` master) without one gets a fresh
folder of its own; on a cluster an unset checkpoint folder is an error, because
a folder on one machine's disk is not visible to the executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up first for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir() or conf
    if not sc.master.startswith("local"):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can read and write"
        )
    local = tempfile.mkdtemp(prefix="itemtrail-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def settled(df: DataFrame) -> DataFrame:
    """``df`` worked out now and written to the shared checkpoint folder.

    Every later read sees the same rows in the same partitions, and nothing
    stays in the executors' memory or is served to other jobs.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def output_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for the tables of one run of job ``name``.

    Runs never share a folder, so a job never has to delete what another run
    left behind.
    """
    base = checkpoint_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "itemtrail", f"{name}-{uuid.uuid4().hex[:12]}")


def table_path(data_dir: str, name: str) -> str:
    """Path of Parquet table ``name`` inside a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str):
    return spark.read.parquet(table_path(data_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
