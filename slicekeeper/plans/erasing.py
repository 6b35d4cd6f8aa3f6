"""Erasing one carrier's call records from the live tables and from archives, old-dialect files or this library's own."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.functions.dates import lit_ts
from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import archive as arc
from slicekeeper.operators import manifest as man
from slicekeeper.plans.archive import archive_run
from slicekeeper.plans.common import materialize
from slicekeeper.plans.retention import free_files
from slicekeeper.sources import archive_files as af
from slicekeeper.sources import live_files as lf
from slicekeeper.sources.tables import Tables


@dataclass
class Erasure:
    """``report``: what each table lost.  ``unreadable``: files that may still hold the carrier's records."""

    report: DataFrame
    live: DataFrame
    contents: DataFrame
    manifest: DataFrame
    unreadable: DataFrame


def erase_carrier(spark: SparkSession, live: DataFrame, contents: DataFrame, manifest: DataFrame, carrier_id: int,
                  root: str, out_dir: str, run_ts) -> Erasure:
    """Remove the rows of ``live`` and the archived records in ``contents`` that carry ``carrier_id``.

    NULL never matches.  All other rows and records stay as they are, repeated ones included.  Only
    files that lose records are written anew; a file that loses all of them is left out of the new
    contents and its slice is tombstoned at ``run_ts``.  Unreadable files stay and are listed.  The
    inputs are not changed, and erasing again from the results removes nothing.
    """
    out = out_dir.rstrip("/")
    gone = F.coalesce(F.col("carrier_id") == carrier_id, F.lit(False))
    left = materialize(spark, live.filter(~gone), f"{out}/live/call_records")
    checked = af.without_records(contents, "carrier_id", carrier_id).filter("removed > 0 or error is not null")
    checked = materialize(spark, checked, f"{out}/changed_files")
    changed = checked.filter("removed > 0")
    files = contents.select("path", "content").join(changed.select("path"), "path", "left_anti").unionByName(
        changed.filter("kept > 0").select("path", "content"))

    counts = changed.groupBy("path").agg(F.max("kept").alias("_kept"))
    emptied = (F.col("_kept") == 0) & F.col("deleted_at").isNull()
    corrected = manifest.join(counts, "path", "left").withColumns({
        "content_rows": F.when(F.col("_kept") > 0, F.col("_kept")).otherwise(F.col("content_rows")),
        "deleted_at": F.when(emptied, lit_ts(run_ts)).otherwise(F.col("deleted_at")),
    })
    corrected = materialize(spark, corrected.select(*manifest.columns), f"{out}/manifest")

    none = F.lit(0).cast("bigint")
    from_live = live.filter(gone).groupBy("schema_name", "table_name").agg(F.count("*").alias("live_rows")).withColumns(
        {"archived_rows": none, "files_rewritten": none, "files_removed": none})
    schema_name, _, table_name = af.slice_of_path(F.col("path"), root)
    from_files = changed.select(
        schema_name, table_name, none.alias("live_rows"), F.col("removed").alias("archived_rows"),
        (F.col("kept") > 0).cast("bigint").alias("files_rewritten"), (F.col("kept") == 0).cast("bigint").alias("files_removed"))
    totals = [F.sum(c).alias(c) for c in ("live_rows", "archived_rows", "files_rewritten", "files_removed")]
    report = from_live.unionByName(from_files).groupBy("schema_name", "table_name").agg(*totals)
    return Erasure(materialize(spark, report, f"{out}/report"), left, files, corrected,
                   checked.filter("error is not null").select("path", "error"))


@session.in_steps
def archive_and_erase(spark: SparkSession, tables: Tables, as_of, carrier_id: int, run_id: str) -> Erasure:
    """Archive the due call records below a fresh folder, then erase ``carrier_id`` from that archive and the live rows.

    Slices that hold the carrier's records, and those that share files with them, are written anew without
    them, counted, and only then take the place of the old ones in the manifest; after that the old files go.  A slice left without rows is
    tombstoned.  NULL never matches.  Only files this call wrote are deleted, and live files without the
    carrier's rows stay as they are.  ``report`` says per table what it lost and what its archive still holds.
    """
    work = session.new_work_dir(spark, "archive_and_erase")
    root, now = arc.qualified(spark, f"{work}/archive"), dt.datetime.now(dt.timezone.utc)
    calls = tables.payload()["call_records"]
    done = archive_run(spark, tables, as_of, run_id, root, f"{work}/archived", payload={"call_records": calls})
    archive, new_run = f"{root}/call_records", f"{run_id}-erased"
    gone = F.coalesce(F.col("carrier_id") == carrier_id, F.lit(False))
    stored = arc.read_run(spark, archive, run_id, arc.archive_schema(calls)).drop("run_id")
    slices = stored.groupBy(*SLICE_KEY).agg(F.count_if(gone).alias("removed"), F.count_if(~gone).alias("kept"))
    old, shared_by = spark.read.parquet(arc.commit_log(archive, run_id)), F.regexp_extract("file", f"/{arc.SHARED_BY}=([^/]+)/", 1)
    slices = slices.join(old.select(*SLICE_KEY, shared_by.alias(arc.SHARED_BY)).distinct(), SLICE_KEY)
    slices = materialize(spark, slices, f"{work}/slices")
    folder = ["content_date", arc.SHARED_BY]
    hit = slices.join(slices.filter("removed > 0").select(*folder).distinct(), folder, "left_semi")
    sizes = hit.filter("kept > 0").select(*SLICE_KEY, F.col("kept").alias(arc.SLICE_ROWS), arc.SHARED_BY)
    sizes = arc.share_files(sizes, F.col(arc.SHARED_BY))
    log = arc.write_slices(stored.filter(~gone).join(sizes, SLICE_KEY), archive, new_run)
    counts = hit.join(arc.stored_slice_counts(log), SLICE_KEY, "left").withColumn("actual_rows", F.coalesce("actual_rows", F.lit(0)))
    if not counts.filter("actual_rows <> kept").isEmpty():
        raise RuntimeError("the rewritten slices do not hold the rows they should; nothing was replaced")
    manifest = man.replace_parts(done.manifest, run_id, hit.select(*SLICE_KEY, F.col("kept").alias("content_rows")), new_run, now)
    manifest = materialize(spark, manifest, f"{work}/manifest")
    free_files(old.join(hit.select(*SLICE_KEY), SLICE_KEY, "left_semi"), root)

    live, table = done.live["call_records"], ["schema_name", "table_name"]
    lost = materialize(spark, live.filter(gone).groupBy(*table).agg(F.count("*").alias("live_rows")), f"{work}/lost")
    live = lf.exchange(live, *lf.rewrite(live, lambda rows: rows.filter(gone), lambda rows: rows.filter(~gone), f"{work}/live"))
    archived = slices.groupBy(*table).agg(F.sum("removed").alias("archived_rows"), F.sum("kept").alias("archived_left"))
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    report = lost.join(archived, table, "full_outer").select(*table, *map(number, ["live_rows", "archived_rows", "archived_left"]))
    report = materialize(spark, report.filter("live_rows + archived_rows > 0"), f"{work}/report")
    contents = arc.read_slices(spark, archive, arc.archive_schema(calls))
    return Erasure(report, live, contents, manifest, spark.createDataFrame([], "path string, error string"))
