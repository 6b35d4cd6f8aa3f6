"""Import of archives in the old gzip CSV layout into typed, day-partitioned archive data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import SLICE_KEY
from slicekeeper.plans.common import materialize
from slicekeeper.sources import archive_files as af

REPORT_COLUMNS = ["path", "schema_name", "table_name", "content_date", "rows_read", "manifest_rows", "status"]


@dataclass
class ImportResult:
    report: DataFrame
    imported: DataFrame
    quarantine: DataFrame
    columns: DataFrame


def file_report(status: DataFrame, manifest: DataFrame, root: str) -> DataFrame:
    """Per file: slice from the path, records read, manifest count and status.

    ``ok`` when both counts agree, ``count_mismatch`` when they differ, ``no_manifest`` when
    no manifest row names the path, ``unreadable`` when it does not decompress or parse.
    """
    m = manifest.groupBy("path").agg(F.max("content_rows").alias("manifest_rows"))
    j = status.join(m, "path", "left")
    st = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("manifest_rows").isNull(), "no_manifest")
        .when(F.col("rows_read") == F.col("manifest_rows"), "ok")
        .otherwise("count_mismatch")
    )
    return j.select("path", *af.slice_of_path(F.col("path"), root), "rows_read",
                    F.col("manifest_rows").cast("bigint"), st.alias("status"), "header", "error")


def import_legacy_archives(spark: SparkSession, contents: DataFrame, manifest: DataFrame, root: str,
                              out_dir: str) -> ImportResult:
    """Validate every old-layout file; import the sound ones, quarantine the rest.

    Imported rows are typed call records written partitioned by slice; each imported slice's
    column list is kept beside them, so later restores know what the file held.
    """
    out = out_dir.rstrip("/")
    parsed = materialize(spark, af.parse_archives(contents), f"{out}/parsed")
    status = af.file_status(parsed)
    report = materialize(spark, file_report(status, manifest, root), f"{out}/report")
    good = report.filter(F.col("status") == "ok").select("path", *SLICE_KEY)
    recs = af.records(parsed).join(good, "path")
    typed = recs.select("path", *SLICE_KEY, *af.typed_columns(F.col("values")))
    typed.write.mode("overwrite").partitionBy(*SLICE_KEY).parquet(f"{out}/imported")
    quarantine = materialize(spark, report.filter(F.col("status") != "ok").select("path", "status", "error"),
                             f"{out}/quarantine")
    columns = materialize(spark, report.filter(F.col("status") == "ok").select(*SLICE_KEY, "path", F.col("header").alias("column_names")),
                          f"{out}/columns")
    imported = spark.read.parquet(f"{out}/imported")
    return ImportResult(report=report.select(*REPORT_COLUMNS), imported=imported, quarantine=quarantine, columns=columns)


def rebuild_manifest(status: DataFrame, files: DataFrame, policies: DataFrame, root: str) -> DataFrame:
    """Manifest rows rebuilt from sound old-layout files: slice, count, columns, size, owning policy.

    The owner is the lowest policy of the schema whose pattern matches the table name.
    """
    from slicekeeper.functions import paths as P
    from slicekeeper.operators.selection import valid_regex

    s = status.filter(F.col("readable") & P.is_legacy_slice_file(F.col("path"), root)).select(
        "path", *af.slice_of_path(F.col("path"), root), F.col("rows_read").cast("bigint").alias("content_rows"),
        F.col("header").alias("column_names"))
    sizes = files.groupBy("path").agg(F.max("length").alias("length"))
    pol = policies.filter(valid_regex(F.col("table_pattern"))).select(
        "policy_id", F.col("schema_name").alias("p_schema"), "table_pattern", "entity")
    cand = s.select("path", "schema_name", "table_name").join(
        pol, (F.col("schema_name") == F.col("p_schema")) & F.expr("table_name RLIKE table_pattern"))
    owner = cand.groupBy("path").agg(F.min_by(F.struct("policy_id", "entity"), "policy_id").alias("o"))
    return s.join(sizes, "path", "left").join(owner, "path", "left").select(
        "path", "schema_name", "table_name", "content_date", "content_rows", "column_names",
        F.col("length").cast("bigint"), F.col("o.policy_id").alias("policy_id"),
        F.when(F.col("o").isNotNull(), F.col("o.entity") == "table").alias("whole_table"),
    )
