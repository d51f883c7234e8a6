"""Where jobs keep the tables, models and stream checkpoints they write.

Everything goes under the session's ``spark.checkpoint.dir``, the shared folder a cluster names
for durable intermediate data. Only a local-mode session without that setting gets a fresh
private folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set for local sessions when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # setCheckpointDir adds a random sub-folder; keep outputs beside it.
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running sharecast jobs")
        root = tempfile.mkdtemp(prefix="sharecast-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "sharecast", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder for one run of a job."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


# Tables that jobs of this process wrote between their steps.
_intermediates: list[str] = []


def intermediate_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder for a table that a job needs only until its result has been read."""
    _intermediates.append(fresh_dir(spark, *parts))
    return _intermediates[-1]


def remove_intermediates(spark: SparkSession) -> None:
    """Delete what jobs of this process wrote between their steps.

    Call it when results are written or collected: a DataFrame that was returned but not read yet may
    still need these tables. Nothing else is touched, and later jobs write anew what they need.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    while _intermediates:
        path = jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        path.getFileSystem(conf).delete(path, True)


def is_kept(path: str) -> bool:
    """Whether an intermediate folder was not removed yet."""
    return path in _intermediates
