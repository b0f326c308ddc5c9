"""Where jobs keep checkpoints, side outputs and intermediate tables.

Jobs write to the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent and Spark runs in
local mode (tests, a laptop) does the library create a private folder and set
it, so that nothing on a cluster ever lands on one machine's local disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder of this session (``spark.checkpoint.dir``)."""
    root = spark.conf.get(_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {_CONF} to a folder that every executor can reach before running jobs"
        )
    root = tempfile.mkdtemp(prefix="tributary-")
    spark.conf.set(_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (and those above it) unless it exists, wherever Spark's file systems reach."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(at)


def materialize(df):
    """Compute ``df`` once into the shared work folder and cut its lineage.

    Used before a plan reads the same intermediate result several times (the
    two passes of a bucketed scan), so the upstream parse and shuffle run once,
    and a lost executor recomputes from the written files, not from the source.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
