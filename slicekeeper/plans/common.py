"""Small helpers shared by the jobs."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from slicekeeper.sources.live_files import COMPRESSION


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` (a folder this job owns) and read it back.

    Used to pin a job's intermediate results: later steps and any retry read the written
    table instead of recomputing its lineage from the inputs.
    """
    df.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
    return spark.read.parquet(path)


def at_once(*jobs: Callable) -> list:
    """The results of independent ``jobs``, run side by side: short stages leave most of a cluster idle.

    If one fails, the others still come to their end before the error is raised.
    """
    with ThreadPoolExecutor(max(1, len(jobs))) as pool:
        started = [pool.submit(inheritable_thread_target(job)) for job in jobs]
        return [job.result() for job in started]
