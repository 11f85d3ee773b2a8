"""Shared scratch space for intermediate tables, stream checkpoints and publishes.

The location comes from the session's `spark.checkpoint.dir`, which a cluster
points at shared storage.  Only a local-mode session without that setting gets
a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def workspace_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only in local mode when unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name a shared folder when running on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tallyhire-")
        spark.conf.set(CHECKPOINT_CONF, root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in the file system that the session resolves `path` to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def stable_dir(spark: SparkSession, purpose: str, source_dir: str) -> str:
    """The same path under the workspace root for every run over one source folder."""
    name = hashlib.sha256(source_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{workspace_root(spark)}/tallyhire/{purpose}/{name}"


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A path no earlier run has used, under the workspace root."""
    return f"{workspace_root(spark)}/tallyhire/{purpose}/{uuid.uuid4().hex}"


def materialize(df, path: str):
    """Write `df` once to `path` and read it back, cutting the lineage."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)
