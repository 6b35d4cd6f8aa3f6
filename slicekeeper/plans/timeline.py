"""What the policies would have done to the data, month by month, had the service run from the start."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import purge as pur
from slicekeeper.operators import selection as sel
from slicekeeper.plans.common import materialize
from slicekeeper.plans.scope import RetentionScope
from slicekeeper.sources.tables import Tables

RUNS_PER_PLAN = 9


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(month // 12, month % 12 + 1, 1) - dt.timedelta(days=1) for month in months]


def retention_timeline(spark: SparkSession, tables: Tables, runs: list[dt.date], arrived_at: dict[str, str], out_dir: str) -> DataFrame:
    """Rows live, archived, expired and deleted per schema after each of the service's ``runs``.

    ``arrived_at`` names each payload table's arrival column; a row takes part from the first run on or
    after that day.  A run frees expired archives first, then archives or deletes what is due.  A slice
    keeps the policy that archived it first.  Rows without a date, and those of tables no policy selects,
    stay live.  Payload rows are counted per slice and arriving run once; all else works on those counts.
    """
    out, table = out_dir.rstrip("/"), ["schema_name", "table_name"]
    scope = RetentionScope(spark, tables, runs[0])
    for start in range(0, len(runs), RUNS_PER_PLAN):
        works = [
            sel.worklist(spark, scope.inventory, scope.policies, scope.parents, run, None, scope.policy_rows).select(
                F.lit(run).alias("run"), *table, "policy_id", "keep_days", "date_col", "cutoff")
            for run in runs[start : start + RUNS_PER_PLAN]
        ]
        pur.union_all(works).write.mode("overwrite").parquet(f"{out}/work/part={start}")
    work = spark.read.parquet(f"{out}/work").drop("part")

    calendar = F.array(*[F.lit(run) for run in runs])
    first_run = lambda day: F.array_min(F.filter(calendar, lambda run: run >= day))
    counts = []
    for name, df in tables.payload().items():
        named = [c for c in scope.date_cols if c in df.columns]
        daily = df.select(*table, F.to_date(arrived_at[name]).alias("_day"), *[F.to_date(c).alias(c) for c in named])
        daily = daily.groupBy(*table, "_day", *named).agg(F.count("*").alias("rows")).withColumn("arrived", first_run(F.col("_day")))
        dates = [F.struct(F.lit(c).alias("date_col"), F.col(c).alias("content_date")) for c in named]
        counts.append(daily.select(*table, "arrived", "rows", F.array(*dates).alias("dates")))
    groups = pur.union_all(counts).filter("arrived is not null").withColumn("group", F.monotonically_increasing_id())
    groups = materialize(spark, groups, f"{out}/groups")

    dated = groups.select(*table, "arrived", "group", F.explode("dates").alias("d")).select(*table, "arrived", "group", "d.*")
    due = dated.join(work, [*table, "date_col"]).filter((F.col("run") >= F.col("arrived")) & (F.col("content_date") < F.col("cutoff")))
    taken = due.groupBy("group").agg(F.min(F.struct("run", "policy_id", "keep_days", "content_date")).alias("t"))
    moved = groups.join(taken, "group", "left").select(*table, "arrived", "rows", "t.*")
    owner = moved.filter("keep_days >= 0").groupBy(*SLICE_KEY).agg(F.min(F.struct("run", "keep_days")).alias("o"))
    freed = F.when(F.col("o.keep_days") > 0, F.array_min(F.filter(
        calendar, lambda run: (run > F.col("run")) & (run >= F.date_add("content_date", F.col("o.keep_days"))))))
    states = moved.join(owner, SLICE_KEY, "left").select(
        "schema_name", "arrived", "rows", F.when(F.col("keep_days") < 0, F.col("run")).alias("deleted"),
        F.when(F.col("keep_days") >= 0, F.col("run")).alias("archived"), F.when(F.col("keep_days") >= 0, freed).alias("freed"))
    states = states.groupBy("schema_name", "arrived", "deleted", "archived", "freed").agg(F.sum("rows").alias("rows"))

    def rows_if(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0)).cast("bigint")

    by_now = lambda column: F.coalesce(F.col(column) <= F.col("month_end"), F.lit(False))
    return states.withColumn("month_end", F.explode(F.filter(calendar, lambda run: run >= F.col("arrived")))).groupBy("month_end", "schema_name").agg(
        rows_if(~by_now("deleted") & ~by_now("archived")).alias("live_rows"), rows_if(by_now("archived") & ~by_now("freed")).alias("archived_rows"),
        rows_if(by_now("freed")).alias("expired_rows"), rows_if(by_now("deleted")).alias("deleted_rows"))
