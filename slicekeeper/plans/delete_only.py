"""Delete-only policies (``keep_days < 0``): remove due rows and emptied due tables, archive nothing."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import purge as pur
from slicekeeper.plans.common import materialize
from slicekeeper.plans.scope import RetentionScope
from slicekeeper.sources import live_files as lf
from slicekeeper.sources.tables import Tables


@dataclass
class DeleteResult:
    report: DataFrame
    live: dict[str, DataFrame] = field(default_factory=dict)
    inventory: DataFrame | None = None
    retired: DataFrame | None = None


def delete_only_run(spark: SparkSession, tables: Tables, as_of, out_dir: str, policy_id: int | list[int] | None = None,
                    inventory: DataFrame | None = None, payload: dict[str, DataFrame] | None = None) -> DeleteResult:
    """Remove rows dated before the cutoff under delete-only policies; retire tables left empty.

    Record policies remove old rows of their tables; name-dated table policies remove the
    old rows of due tables and retire a due table once no row remains.  One report row per
    removed ``(table, day)``; no archive and no manifest row is written.
    """
    scope = RetentionScope(spark, tables, as_of, policy_id, inventory=inventory, payload=payload)
    out = out_dir.rstrip("/")
    counts = materialize(spark, scope.counts, f"{out}/slice_counts")
    scope.pin_counts(counts)
    gone = materialize(
        spark, scope.deleting().select(*SLICE_KEY, "policy_id", "rows", "source", "date_col", "entity"), f"{out}/removed"
    )
    candidates = scope.worklist.filter((F.col("entity") == "table") & (F.col("keep_days") < 0))
    retired = materialize(spark, pur.retirable_tables(candidates, counts, gone), f"{out}/retired")
    report = gone.join(retired.select("schema_name", "table_name", F.lit(True).alias("_r")), ["schema_name", "table_name"], "left") \
        .select("policy_id", *SLICE_KEY, F.col("rows").cast("bigint").alias("rows_deleted"),
                F.coalesce(F.col("_r"), F.lit(False)).alias("table_retired"))
    result = DeleteResult(report=materialize(spark, report, f"{out}/report"), retired=retired)
    for name, df in scope.payload.items():
        df = lf.as_files(df, f"{out}/live/{name}")
        result.live[name] = lf.exchange(df, *pur.purge_files(
            df, gone.filter(F.col("source") == name), scope.date_cols, scope.row_bound, f"{out}/live/{name}"))
    result.inventory = materialize(spark, pur.drop_tables(scope.inventory, retired), f"{out}/table_inventory")
    return result
