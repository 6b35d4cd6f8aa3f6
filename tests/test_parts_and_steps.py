"""Slices archived by several runs, runs stopped after every step, and files that a purge leaves alone."""

import datetime as dt
import gzip
import itertools
import os

import pytest

from slicekeeper.operators import archive as arc
from slicekeeper.operators import manifest as man
from slicekeeper.plans.delete_only import delete_only_run
from slicekeeper.plans.record import RunRecord
from slicekeeper.sources import live_files as lf

from .small_store import CALLS, call, make_store, rows_of

UTC = dt.timezone.utc
AS_OF = "2024-02-01"


def at(day):
    return dt.datetime(2024, 2, day, tzinfo=UTC)


def add(spark, live, rows, folder):
    return live | {"call_records": lf.with_rows(live["call_records"], spark.createDataFrame(rows, CALLS), str(folder))}


def restorable(spark, root, manifest, schema):
    """Every row a restore can still reach, from all runs."""
    parts = man.slice_parts(manifest).filter("held and run_id is not null")
    stored = arc.read_slices(spark, f"{root}/call_records", arc.archive_schema(spark.createDataFrame([], schema)))
    return stored.join(parts, ["schema_name", "table_name", "content_date", "run_id"], "left_semi")


class Stopped(Exception):
    pass


def stop_after(monkeypatch, steps):
    """The run breaks off once it has finished ``steps`` steps."""
    plain, done = RunRecord.step, itertools.count(1)

    def step(self, name, make):
        result = plain(self, name, make)
        if next(done) == steps:
            raise Stopped
        return result

    monkeypatch.setattr(RunRecord, "step", step)


def test_purge_leaves_files_without_due_rows_alone(spark, tmp_path):
    recent = [[call(10 * i + n, 25 + i, "u") for n in range(5)] for i in range(4)]
    t = make_store(spark, tmp_path / "store", [[call(1, 1), call(2, 28)], *recent], keep_days=-1)
    before = t.payload()["call_records"]
    stamps = {name: os.stat(name[7:]).st_mtime_ns for name in lf.files_of(before)}
    done = delete_only_run(spark, t, AS_OF, str(tmp_path / "out"))
    after = set(lf.files_of(done.live["call_records"]))
    assert len(after & set(stamps)) == 4 and len(after) == 5
    assert {name: os.stat(name[7:]).st_mtime_ns for name in stamps} == stamps
    assert rows_of(done.live["call_records"]) == sorted([call(2, 28), *itertools.chain(*recent)], key=str)
    again = delete_only_run(spark, t, AS_OF, str(tmp_path / "two"), payload=done.live)
    assert set(lf.files_of(again.live["call_records"])) == after
