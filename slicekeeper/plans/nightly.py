"""One night's work: expire old archives, then archive or delete under every policy whose schedule is open."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import events as ev
from slicekeeper.operators import expiry as exp
from slicekeeper.operators import manifest as man
from slicekeeper.plans.archive import archive_run
from slicekeeper.plans.common import materialize
from slicekeeper.plans.delete_only import delete_only_run
from slicekeeper.sources.tables import Tables


@dataclass
class NightResult:
    """``report`` has one row per policy; the rest is the state the next night starts from."""

    report: DataFrame
    live: dict[str, DataFrame]
    manifest: DataFrame
    inventory: DataFrame


def nightly_run(spark: SparkSession, tables: Tables, at: dt.datetime, archive_root: str, out_dir: str,
                manifest: DataFrame | None = None, inventory: DataFrame | None = None,
                live: dict[str, DataFrame] | None = None) -> NightResult:
    """Run the night of the UTC instant ``at``, from the tables' state or the one given.

    Archives expire under all policies.  Then each policy whose schedule contains ``at`` handles the
    tables it wins among all policies; tables won by a policy that did not start stay untouched.
    Running the same instant again on the resulting state archives and deletes nothing further.
    """
    out, as_of = out_dir.rstrip("/"), at.astimezone(dt.timezone.utc).date()
    manifest = tables.manifest if manifest is None else manifest
    expired = materialize(
        spark, exp.expired_slices(manifest, tables.policies, as_of).select("policy_id", *SLICE_KEY).distinct(), f"{out}/expired")
    manifest = materialize(spark, man.stamp(manifest, expired, "deleted_at", at), f"{out}/expired_manifest")
    due_now = ev.policies_due_now(tables.schedules, tables.policies, at).select("policy_id").distinct()
    started = [row["policy_id"] for row in due_now.collect()]  # a few ids of the policy table
    archived = archive_run(spark, tables, as_of, f"night-{at:%Y%m%dT%H%M%S}", archive_root, f"{out}/archived",
                           policy_id=started, run_ts=at, manifest=manifest, inventory=inventory, payload=live)
    deleted = delete_only_run(spark, tables, as_of, f"{out}/deleted", policy_id=started,
                              inventory=archived.inventory, payload=archived.live)
    count = F.count("*")
    verified = archived.report.filter("status = 'archived'")
    parts = [
        expired.groupBy("policy_id").agg(count.alias("slices_expired")),
        verified.groupBy("policy_id").agg(count.alias("slices_archived"), F.sum("content_rows").alias("rows_archived")),
        deleted.report.groupBy("policy_id").agg(F.sum("rows_deleted").alias("rows_deleted")),
        archived.retired.select("policy_id").unionByName(deleted.retired.select("policy_id"))
        .groupBy("policy_id").agg(count.alias("tables_dropped")),
    ]
    report = tables.policies.select("policy_id", F.col("policy_id").isin(started).alias("started"))
    for part in parts:
        report = report.join(part, "policy_id", "left")
    numbers = [c for c in report.columns if c not in ("policy_id", "started")]
    report = report.select("policy_id", "started", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in numbers])
    return NightResult(materialize(spark, report, f"{out}/report"), deleted.live, archived.manifest, deleted.inventory)
