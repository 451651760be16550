"""Session-level helpers: the shared work folder and settings the jobs rely on.

Jobs never build their own SparkSession; they take the caller's. Intermediate tables and
checkpoints go below the folder the session names in ``spark.checkpoint.dir`` so that they are
on storage every executor can reach. Only a local-mode session without that setting gets a
fresh folder of its own (the usual case in unit tests).
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for checkpoints and "
            "intermediate tables; set it to a path every executor can reach"
        )
    local = tempfile.mkdtemp(prefix="playlens-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def passing_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder as in :func:`work_path` that is deleted at the end of the block."""
    made = work_path(spark, name)
    try:
        yield made
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def default_parallelism(spark: SparkSession) -> int:
    """Number of task slots the session offers (used to size model blocks)."""
    return max(1, spark.sparkContext.defaultParallelism)
