"""Session settings the jobs rely on: a shared folder for checkpoints and job state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class NoSharedFolder(RuntimeError):
    """Raised on a cluster when no shared checkpoint folder is configured."""


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the session's checkpoint directory (``spark.checkpoint.dir``).

    Job state (finished-sample ledgers, stream checkpoints, written tables) lives in
    the folder the cluster names, so it survives the loss of any executor. Only a
    local session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise NoSharedFolder(f"set {CHECKPOINT_SETTING} to a folder all executors share")
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        spark.conf.set(CHECKPOINT_SETTING, root)
        spark.sparkContext.setCheckpointDir(root)
    return os.path.join(root, *parts) if parts else root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Makes ``df.checkpoint()`` write under the shared folder; returns that folder."""
    root = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


#: Rows that a task groups or sorts at once. At some 700 bytes each they take a small part of an executor's memory.
ROWS_PER_TASK = 500_000


def parts_for(df) -> int:
    """Into how many parts to deal ``df``, so that a task's share stays the same however many rows there are.

    It counts the rows, which for a whole Parquet table takes only the files' footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checkpointed(df):
    """A reliable checkpoint of ``df`` in the shared folder, computed once.

    Spark writes a checkpoint in a second pass over its input; caching first lets
    that pass read the cache instead of recomputing the plan. The cache is dropped
    once the checkpoint files are written.
    """
    from pyspark import StorageLevel
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    result = kept.checkpoint(eager=True)
    kept.unpersist()
    return result
