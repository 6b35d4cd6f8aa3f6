"""The expire job: tombstone expired slices in a new manifest version, then list their files.

Tombstones are written first, so a crash afterwards leaves only files no live manifest row
references.  The job never deletes storage paths taken from the data: it writes the list of
expired slice files found on storage (``path``, ``policy_id`` and the slice key) for the
storage's own lifecycle or deletion tooling to act on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import expiry as exp
from slicekeeper.operators import manifest as man
from slicekeeper.plans.common import materialize

REPORT_COLUMNS = ["policy_id", "schema_name", "table_name", "content_date", "path", "file_present"]


@dataclass
class ExpireResult:
    report: DataFrame
    manifest: DataFrame
    expired_files: DataFrame


def expire_run(spark: SparkSession, manifest: DataFrame, policies: DataFrame, files: DataFrame, as_of,
               out_dir: str, run_ts, root: str) -> ExpireResult:
    """Expire slices per policy (never per schema) whose retention has passed on ``as_of``.

    ``files`` is the storage listing (``path``, ``length``); ``root`` the old layout's root.
    The file list holds the listed slice files of expired slices (see
    :func:`slicekeeper.operators.expiry.expire_archives`), written after the tombstones.
    """
    out = out_dir.rstrip("/")
    listed = files.select("path").distinct().withColumn("file_present", F.lit(True))
    expired = exp.expired_slices(manifest, policies, as_of).select("policy_id", *SLICE_KEY, "path").distinct()
    report = materialize(
        spark,
        expired.join(listed, "path", "left").select(*REPORT_COLUMNS[:-1], F.coalesce("file_present", F.lit(False)).alias("file_present")),
        f"{out}/report",
    )
    stamped = materialize(spark, man.stamp(manifest, report, "deleted_at", run_ts), f"{out}/manifest")
    scanned = exp.scan_archive_files(files, root)
    to_delete = materialize(spark, exp.expire_archives(scanned, manifest, policies, as_of), f"{out}/expired_files")
    return ExpireResult(report=report, manifest=stamped, expired_files=to_delete)
