"""Repeating archive runs, retiring undated tables, long fields and slices that cannot be restored."""

import datetime as dt
import gzip
import os
from slicekeeper.operators import archive as arc
from slicekeeper.operators import purge
from slicekeeper.operators import selection as sel


def test_table_with_rows_is_kept_whatever_its_date_column(spark):
    rows = spark.createDataFrame([("s", "dated", dt.date(2024, 1, 1)), ("s", "undated", None)],
                                 "schema_name string, table_name string, day date")
    candidates = spark.createDataFrame(
        [("s", "dated", 1, None), ("s", "undated", 1, "unknown"), ("s", "empty", 1, "day")],
        "schema_name string, table_name string, policy_id int, date_col string")
    removed = spark.createDataFrame([], "schema_name string, table_name string, rows bigint")
    for date_cols in (["day"], ["unknown"]):
        counts = sel.slice_counts({"rows": rows}, date_cols)
        assert [r.table_name for r in purge.retirable_tables(candidates, counts, removed).collect()] == ["empty"]


def test_paths_follow_the_default_file_system(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert arc.qualified(spark, "/archive") == "file:///archive"
    before = conf.get("fs.defaultFS")
    conf.set("fs.defaultFS", "viewfs://store/")
    conf.set("fs.viewfs.mounttable.store.link./archive", "file:///archive")
    try:
        assert arc.qualified(spark, "/archive") == "viewfs://store/archive"
        assert not arc.arrow_can_write("viewfs://store/archive")
    finally:
        conf.set("fs.defaultFS", before)
