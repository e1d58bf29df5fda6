"""Where jobs keep intermediate and output folders.

Jobs that cut lineage (iterative graph algorithms) or that write tables without an
explicit output path use the cluster's shared checkpoint folder, read from the
session setting ``spark.checkpoint.dir``. Only a local-mode session without that
setting gets a fresh temporary folder; on a cluster the setting is required, because a
machine-local folder would not survive the loss of an executor.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="postlens-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared checkpoint folder, unique to this run of ``job``."""
    return f"{checkpoint_root(spark)}/postlens/{job}/{uuid.uuid4().hex}"
