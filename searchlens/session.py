"""Session helpers: building a session and finding shared scratch space.

Jobs that cut lineage or keep streaming state write under the folder named by
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...), so it is always read from the session.  Only a local-mode
session with no setting gets a fresh temporary folder, which is what tests
and single-machine runs need.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "searchlens",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution switched on.

    ``shuffle_partitions`` is Spark's own setting if not given.  A stateful stream
    keeps the number it was first started with, so choose it for the cluster."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small shuffle outputs that feed CPU-heavy steps (segmentation
        # candidates, session windows) stay spread over several tasks.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Uses the context's checkpoint folder, or ``spark.checkpoint.dir``.  When
    neither is set, a local-mode session gets a new temporary folder; any
    other session fails, since a machine-local folder is useless on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        configured = tempfile.mkdtemp(prefix="searchlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root.rstrip('/')}/searchlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` as Parquet to a new folder under the checkpoint root and
    read it back: the plan's lineage is cut, later steps scan the written
    columns, and a lost executor never replays what came before.  One job,
    where a reliable ``checkpoint()`` computes its input twice."""
    spark = df.sparkSession
    path = f"{work_dir(spark, 'materialized')}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_by_value(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to tasks.

    Modules whose functions run inside tasks (``mapInPandas`` bodies and
    their helpers) call this, so executors need not have this package
    installed; only its third-party imports must be present there.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
