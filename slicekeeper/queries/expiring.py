"""Archive storage, expiry and retention reports and the expire job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicekeeper import session
from slicekeeper.operators import expiry as exp
from slicekeeper.operators import reports as rep
from slicekeeper.plans import expire as job
from slicekeeper.plans.retention import archive_and_expire
from slicekeeper.queries import defaults as D
from slicekeeper.sources.tables import Tables


def _tables(spark, folder) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def scan_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive storage paths as schema, content date and table rows."""
    t = _tables(spark, folder)
    return exp.scan_archive_files(t.archive_files, D.LEGACY_ROOT)


def expire_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files whose slice's own policy retention has passed, listed after tombstoning."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "expire_archives")
    return job.expire_run(spark, t.manifest, t.policies, t.archive_files, D.AS_OF, work, D.RUN_TS, D.LEGACY_ROOT).expired_files


def expire_run(spark: SparkSession, folder: str) -> DataFrame:
    """Tombstone expired slices per policy and list their files for removal."""
    t = _tables(spark, folder)
    work = session.new_work_dir(spark, "expire_run")
    return job.expire_run(spark, t.manifest, t.policies, t.archive_files, D.AS_OF, work, D.RUN_TS, D.LEGACY_ROOT).report


def expire_own_archives(spark: SparkSession, folder: str, as_of=D.LAST_DAY, expire_on=D.EXPIRE_ON) -> DataFrame:
    """Archive all due data, then free the slices whose policy's retention has passed by a later date."""
    return archive_and_expire(spark, _tables(spark, folder), as_of, expire_on, D.RUN_ID)


def expiry_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Slices, rows and bytes each policy's retention expires per day over the next days."""
    t = _tables(spark, folder)
    return exp.expiry_forecast(t.manifest, t.policies, t.archive_files, D.AS_OF, D.FORECAST_HORIZON_DAYS)


def retention_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Archives tombstoned before their own policy allowed."""
    t = _tables(spark, folder)
    return exp.retention_breaches(t.manifest, t.policies)


def storage_usage_by_schema_month(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes on storage beside live manifest slices, per schema and content month."""
    t = _tables(spark, folder)
    return rep.storage_usage_by_schema_month(exp.scan_archive_files(t.archive_files, D.LEGACY_ROOT), t.manifest)


def storage_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Every storage or manifest path classified as ok, missing, stale, orphaned, tombstoned or not a slice."""
    t = _tables(spark, folder)
    return rep.storage_reconcile(t.archive_files, t.manifest, D.LEGACY_ROOT)


def approx_archive_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile archive file size per schema."""
    t = _tables(spark, folder)
    return rep.size_quantiles(exp.scan_archive_files(t.archive_files, D.LEGACY_ROOT))
