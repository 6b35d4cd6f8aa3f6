"""How jobs run their steps: independent ones side by side, each without leaving shuffle files behind."""

import threading
import time

from slicekeeper import session


def test_a_step_leaves_no_shuffle_files(spark, tmp_path):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {name for name in str(disk.getAllFiles().mkString("\n")).split("\n") if "/shuffle_" in name}

    @session.in_steps
    def job(spark):
        spark.range(1000).repartition(3, "id").write.parquet(str(tmp_path / "step"))

    before, settings = shuffled(), {key: spark.conf.get(key) for key in session._STEP_CONF}
    job(spark)
    deadline = time.time() + 20
    while shuffled() - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert spark.read.parquet(str(tmp_path / "step")).count() == 1000
    assert {key: spark.conf.get(key) for key in settings} == settings
