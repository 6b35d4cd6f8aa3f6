"""Restore jobs and the reports that prepare them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import purge as pur
from slicekeeper.operators import restore as rst
from slicekeeper.operators import reports as rep
from slicekeeper.plans import erasing
from slicekeeper.plans import importing as imp
from slicekeeper.plans import restore as job
from slicekeeper.plans import returning as ret
from slicekeeper.plans.common import materialize
from slicekeeper.queries import defaults as D
from slicekeeper.sources import archive_files as af
from slicekeeper.sources.live_files import by_file
from slicekeeper.sources.tables import Tables


def _tables(spark, folder) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def select_restorable(spark: SparkSession, folder: str) -> DataFrame:
    """Archived slices a restore up to the default date would load, with archived and current template."""
    t = _tables(spark, folder)
    return rst.select_restorable(t.manifest, t.policies, D.RESTORE_UPTO).select(
        "policy_id", *SLICE_KEY, "whole_table", "path", "content_rows", "template", "current_template")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Typed call-record rows of every sound old-dialect archive file, tagged with their slice."""
    t = _tables(spark, folder)
    return rst.read_archive(t.archive_contents, D.LEGACY_ROOT)


def align_to_template(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rater rows projected onto the current rater template by column name."""
    t = _tables(spark, folder)
    tpl = [(r["column_name"], rst.spark_type(r["data_type"])) for r in
           t.template_columns.filter((F.col("schema_name") == "rater_out") & (F.col("template_name") == "_template_rt"))
           .select("column_name", "data_type", "ordinal_position").distinct().orderBy("ordinal_position").collect()]
    rater = t.archive_contents.filter(F.col("path").startswith(D.LEGACY_ROOT.rstrip("/") + "/rater_out/"))
    return rst.align_to_template(af.records(af.parse_archives(rater)), tpl)


def _restore(spark, folder, mode="strict") -> job.RestoreResult:
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "restore_run")
    return job.restore_run(spark, t.archive_contents, t.manifest, t.policies, t.template_columns, t.table_inventory,
                           D.RESTORE_UPTO, work, D.RESTORE_TS, policy_id=None, mode=mode, live=by_file(t.call_records))


def restore_run(spark: SparkSession, folder: str) -> DataFrame:
    """Restore every policy's archived slices up to the default date, verified and stamped."""
    return _restore(spark, folder).report


def restore_slices(spark: SparkSession, folder: str) -> DataFrame:
    """The call-record rows the restore appends: verified, not yet restored slices, once each."""
    return _restore(spark, folder).rows


def template_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per archived slice: template columns missing from the archive and archive columns the template dropped."""
    t = _tables(spark, folder)
    return rst.template_drift(t.manifest, rst.template_column_lists(t.template_columns))


def held_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Restored slices still inside their hold, with the first day each may be archived again."""
    t = _tables(spark, folder)
    return rep.held_slices(t.manifest, t.policies, D.AS_OF)


def reconcile_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded versus actual record counts of every stored archive file."""
    t = _tables(spark, folder)
    status = af.file_status(af.parse_archives(t.archive_contents, with_records=False))
    expected = t.manifest.filter(F.col("deleted_at").isNull()).groupBy("path").agg(
        F.max("content_rows").alias("expected_rows"))
    j = status.join(expected, "path", "left")
    st = (F.when(F.col("rows_read").isNull(), "unreadable").when(F.col("expected_rows").isNull(), "extra")
          .when(F.col("expected_rows") == F.col("rows_read"), "ok").otherwise("mismatch"))
    return j.select("path", F.col("expected_rows").cast("bigint"), F.col("rows_read").cast("bigint").alias("actual_rows"),
                    st.alias("status"))


def import_legacy_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Validate old-layout archives; import sound files as typed slices and quarantine the rest."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "import_archives")
    return imp.import_legacy_archives(spark, t.archive_contents, t.manifest, D.LEGACY_ROOT, work).report


def rebuild_manifest_from_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest rows rebuilt from the archive files themselves."""
    t = _tables(spark, folder)
    status = af.file_status(af.parse_archives(t.archive_contents, with_records=False))
    return imp.rebuild_manifest(status, t.archive_files, t.policies, D.LEGACY_ROOT)


def archive_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored archive file: sizes, rows, st_date range, manifest times and template."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "archive_statistics")
    parsed = materialize(spark, af.parse_archives(t.archive_contents), f"{work}/parsed")
    status = af.file_status(parsed)
    return rep.archive_statistics(status, af.records(parsed), t.archive_files, t.manifest)


def restore_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the due call-record slices, then restore them from the fresh Parquet archive.

    Per slice: the manifest count, the rows stored in the archive and ``restored`` or
    ``mismatch``.  A freshly archived slice must come back whole, also where another tool archived
    other rows of it before.
    """
    from slicekeeper.plans import archive as archive_job

    session.prepare(spark)
    t = Tables(spark, folder)
    work = session.new_work_dir(spark, "restore_from_archive")
    res = archive_job.archive_run(spark, t, D.AS_OF, D.RUN_ID, f"{work}/archive", f"{work}/out",
                                  keep_source=True, run_ts=D.RUN_TS)
    calls = res.slices.filter(F.col("source") == "call_records").select(*SLICE_KEY)
    archived = res.report.filter(F.col("status") == "archived").select(*SLICE_KEY).join(calls, SLICE_KEY, "left_semi")
    mine = res.manifest.join(archived, SLICE_KEY, "left_semi")
    status, _ = job.restore_from_archive(spark, f"{work}/archive/call_records", t.call_records.schema, mine,
                                         t.policies, D.RESTORE_UPTO)
    return status.select("policy_id", *SLICE_KEY, F.col("content_rows").cast("bigint"),
                         F.col("stored_rows").cast("bigint"), "status")


def _live_rows(payload: dict[str, DataFrame], name: str) -> DataFrame:
    counts = [df.groupBy("schema_name", "table_name").agg(F.count("*").alias(name)) for df in payload.values()]
    return pur.union_all(counts)


def restore_live_tables(spark: SparkSession, folder: str, as_of=D.LAST_DAY, upto=D.RETURN_UPTO) -> DataFrame:
    """Archive all due data, return it up to a date, and report per table what left, came back and was recreated."""
    from slicekeeper.plans import archive as archive_job

    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "restore_live_tables")
    now = dt.datetime.now(dt.timezone.utc)
    gone = archive_job.archive_run(spark, t, as_of, D.RUN_ID, f"{work}/archive", f"{work}/archived", run_ts=now)
    back = ret.restore_archive_run(spark, f"{work}/archive", D.RUN_ID, gone.manifest, t.policies, gone.live, gone.inventory,
                                   upto, f"{work}/restored", dt.datetime.now(dt.timezone.utc))
    key = ["schema_name", "table_name"]
    removed = gone.report.filter("status = 'archived'").groupBy(*key, "policy_id").agg(F.sum("content_rows").alias("rows_archived"))
    dropped = gone.retired.select(*key, "policy_id", F.lit(True).alias("_dropped"))
    returned = back.report.groupBy(*key).agg(F.sum("rows_restored").alias("rows_restored"))
    exists = back.inventory.select(*key).distinct().withColumn("_exists", F.lit(True))
    report = removed.join(dropped, [*key, "policy_id"], "full_outer")
    for part in (_live_rows(t.payload(), "rows_before"), returned, _live_rows(back.live, "rows_after"), exists):
        report = report.join(part, key, "left")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    was_dropped = F.coalesce("_dropped", F.lit(False))
    return report.select(
        *key, F.col("policy_id").cast("int"), *map(number, ["rows_before", "rows_archived", "rows_restored", "rows_after"]),
        was_dropped.alias("dropped"), (was_dropped & F.col("_exists").isNotNull()).alias("recreated"))


def restore_rates(spark: SparkSession, folder: str, upto=D.LAST_DAY, policy_id: int | None = None) -> DataFrame:
    """The rates after every sound archived rating slice up to a date came back."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "restore_rates")
    return ret.restore_files(spark, t.rate_archive_contents, t.manifest, t.policies, t.table_inventory, by_file(t.rates), "rating",
                             upto, work, dt.datetime.now(dt.timezone.utc), policy_id).live["rating"]


def full_call_history(spark: SparkSession, folder: str) -> DataFrame:
    """All call records, live and archived, as one table, without restoring anything."""
    t = _tables(spark, folder)
    return ret.call_history(t.call_records, t.manifest, t.archive_contents)


def erase_from_own_archives(spark: SparkSession, folder: str, carrier_id: int = D.ERASED_CARRIER, as_of=D.LAST_DAY) -> DataFrame:
    """Archive the due call records, erase one carrier from that archive and the live tables, and report per table."""
    return erasing.archive_and_erase(spark, _tables(spark, folder), as_of, carrier_id, D.RUN_ID).report


def erase_carrier(spark: SparkSession, folder: str, carrier_id: int = D.ERASED_CARRIER) -> DataFrame:
    """Erase one carrier's call records from live tables and archive files, and report what each table lost."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "erase_carrier")
    return erasing.erase_carrier(spark, t.call_records, t.archive_contents, t.manifest, carrier_id, D.LEGACY_ROOT, work,
                                 dt.datetime.now(dt.timezone.utc)).report
