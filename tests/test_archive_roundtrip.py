"""Archive round trips: what is written reads back unchanged, and archiving loses or doubles nothing."""

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import archive as arc

UTC = dt.timezone.utc


def test_slices_read_back_unchanged(spark, tmp_path):
    session.prepare(spark)
    ts = dt.datetime(2024, 1, 1, 10, 0, 0, 123456, tzinfo=UTC)
    rows = [
        ("s", "t", dt.date(2024, 1, 1), 1, "", decimal.Decimal("0.12345"), ts),
        ("s", "t", dt.date(2024, 1, 1), 1, "", decimal.Decimal("0.12345"), ts),  # a repeated row
        ("s", "t", dt.date(2024, 1, 1), 2, "NULL", None, None),
        ("s", "t=1/x", dt.date(2024, 1, 2), 3, "two\nlines; \"quoted\"", decimal.Decimal("-1.00000"), ts),
        ("s", "t", dt.date(2024, 1, 3), 4, "  Grüße  ", decimal.Decimal("9999999.99999"), ts),
    ]
    df = spark.createDataFrame(rows, "schema_name string, table_name string, content_date date, call_id bigint, "
                                     "cdr_raw string, charge decimal(12,5), start_ts timestamp")
    root = str(tmp_path / "archive")
    counts = {(r["table_name"], r["content_date"]): r["rows_written"]
              for r in arc.export_slices(spark, df.withColumn(arc.SLICE_ROWS, F.lit(2)), root, "r1").collect()}
    assert counts == {("t", dt.date(2024, 1, 1)): 3, ("t=1/x", dt.date(2024, 1, 2)): 1, ("t", dt.date(2024, 1, 3)): 1}
    back = arc.read_run(spark, root, "r1", arc.archive_schema(df)).select(*df.columns)
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # each slice is its own folder
    assert os.path.isdir(f"{root}/run_id=r1/schema_name=s/table_name=t/content_date=2024-01-03")


def test_spark_writer_fallback_gives_the_same_layout(spark, tmp_path):
    session.prepare(spark)
    rows = spark.createDataFrame(
        [("s", "t", dt.date(2024, 1, 1), 1, "x"), ("s", "t", dt.date(2024, 1, 1), 1, "x"), ("s", "u", dt.date(2024, 1, 2), 2, "")],
        "schema_name string, table_name string, content_date date, call_id bigint, cdr_raw string")
    a, b = str(tmp_path / "arrow"), str(tmp_path / "spark")
    la = arc.stored_slice_counts(arc.write_slices(rows, a, "r1"))
    lb = arc.stored_slice_counts(arc.write_slices(rows, b, "r1", force_spark_writer=True))
    assert sorted(map(tuple, la.collect())) == sorted(map(tuple, lb.collect()))
    schema = arc.archive_schema(rows)
    ra, rb = (arc.read_run(spark, r, "r1", schema).select(*rows.columns) for r in (a, b))
    assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0 and ra.exceptAll(rows).count() == 0


@pytest.mark.parametrize("arrow", [True, False])
def test_small_slices_of_a_day_share_a_file(spark, tmp_path, arrow):
    session.prepare(spark)
    days = [dt.date(2024, 1, d) for d in (1, 2)]
    rows = spark.createDataFrame([("s", f"t{i % 20}", days[i % 2], i) for i in range(60)],
                                 "schema_name string, table_name string, content_date date, call_id int")
    slices = arc.share_files(rows.groupBy(*SLICE_KEY).agg(F.count("*").alias(arc.SLICE_ROWS)), F.lit(7))
    root = str(tmp_path / "archive")
    log = arc.write_slices(rows.join(slices, SLICE_KEY), root, "r1", force_spark_writer=not arrow)
    assert log.select("file").distinct().count() == 2
    counts = {(r.table_name, r.content_date): r.actual_rows for r in arc.stored_slice_counts(log).collect()}
    assert counts == {(f"t{i}", days[i % 2]): 3 for i in range(20)}
    back = arc.read_slices(spark, root, arc.archive_schema(rows)).select(*rows.columns)
    assert back.exceptAll(rows).isEmpty() and rows.exceptAll(back).isEmpty()
    some = rows.filter("table_name = 't0'").select(*SLICE_KEY)
    assert arc.files_without_others(log, some).isEmpty()
    assert arc.files_without_others(log, rows.filter(F.col("content_date") == days[0])).select("file").distinct().count() == 1
