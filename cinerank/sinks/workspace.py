"""Where jobs keep checkpoints, stored tables and saved models.

Everything a job writes goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so that a lost executor (or a restarted job) finds its
state again. Without the setting, jobs that write raise an error.
"""

from __future__ import annotations

import os
import uuid

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders that :func:`new_run_dir` has named in this process.
_named: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's state (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder that the driver and every executor can reach"
        )
    return root


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``Dataset.checkpoint`` and ALS lineage cuts write to the shared folder."""
    root = shared_root(spark)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    path = os.path.join(shared_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    _named.add(path)
    return path


def remove_run_dir(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_run_dir` named in this process; any other raises an error."""
    _named.remove(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove shuffle files and cached blocks that no plan refers to any more.

    Spark does so once the driver's garbage collector finds them; left alone, that may be
    after the job.
    """
    spark.sparkContext._jvm.System.gc()


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared root and read it back.

    What several plans read is then computed once, and a lost executor costs no more than
    reading it again.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pickle_package_by_value() -> None:
    """Send this package's functions to Python workers with their code.

    Jobs that run Python inside tasks then need no copy of the package on the executors.
    """
    import cinerank

    cloudpickle.register_pickle_by_value(cinerank)
