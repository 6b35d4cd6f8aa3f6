"""Session settings the jobs rely on, and where jobs put the files they write."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import SparkSession

# Settings every job needs: timestamps are UTC instants and "the date of a timestamp" is its
# UTC calendar date; adaptive execution re-plans joins and skewed partitions at run time.
# An archive has thousands of small folders, and Spark would start a task for each to list them.
_RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "100",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    "spark.sql.parquet.int96RebaseModeInWrite": "CORRECTED",
}

# What a step shuffled is of no use once it is over, but payload rows would lie in shuffle files until the
# driver happens to collect its garbage.  Slice lists are small in bytes, yet take work for every slice.
_STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume (UTC session zone, adaptive execution)."""
    for key, value in _RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def in_steps(job: Callable) -> Callable:
    """Settings for a ``job`` that writes down whatever several of its steps need; its first argument is the session."""

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        before = {key: spark.conf.get(key) for key in _STEP_CONF}
        try:
            for key, value in _STEP_CONF.items():
                spark.conf.set(key, value)
            return job(spark, *args, **kwargs)
        finally:
            for key, value in before.items():
                spark.conf.set(key, value)

    return run


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: the cluster's ``spark.checkpoint.dir``.

    Only when the setting is absent and Spark runs in local mode (tests, a laptop) is a
    fresh temporary folder created and registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="slicekeeper-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared root for one job run."""
    return f"{shared_root(spark)}/slicekeeper/{label}-{uuid.uuid4().hex[:12]}"
