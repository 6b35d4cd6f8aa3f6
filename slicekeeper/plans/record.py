"""What a run has finished, kept on storage, so that a stopped run can go on."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


class RunRecord:
    """The finished steps of a run, each a table in ``folder``, which is the run's own.

    A step counts once Spark has committed its table.  Running again then reads it instead of doing the
    work anew, whatever the inputs look like by now.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def finished(self, name: str) -> bool:
        mark = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}/_SUCCESS")
        return mark.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)

    def step(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The table of step ``name``, made and written unless it is there."""
        if not self.finished(name):
            make().write.mode("overwrite").parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")


def run_steps(archive_root: str, run_id: str) -> str:
    """Folder of an archive run's finished steps, beside the archive it writes."""
    return f"{archive_root.rstrip('/')}/_runs/run_id={run_id}"
