"""Selecting due data: which tables a policy manages, which are due, and which day slices.

Policies are a small configuration table.  Every join against a policy-derived table is a
plain join: Spark broadcasts it when its size estimate (file statistics) or, under adaptive
execution, its measured shuffle size is below the broadcast threshold, and falls back to a
shuffle join otherwise.  Payload rows are never joined row by row to the worklist: they are
first aggregated per ``(schema_name, table_name, day)`` with map-side partial aggregation,
so a table or day holding a large share of all rows costs one row per task after the
partial aggregate, and the joins run on those small aggregates.
"""

from __future__ import annotations

import calendar
import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.functions.dates import (
    lit_date,
    minus_age,
    name_date,
    name_reference_date,
    policy_cutoff,
    unquote,
)
from slicekeeper.operators import SLICE_KEY

POLICY_SETTINGS = ["policy_id", "entity", "date_col", "keep_days", "template", "hold_days", "age", "age_unit"]


def valid_regex(pattern: Column) -> Column:
    """True when ``pattern`` compiles as a Java regular expression (the engine behind RLIKE)."""
    compiled = F.call_function(
        "try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern
    )
    return pattern.isNotNull() & compiled.isNotNull()


def inventory_tables(tables: DataFrame) -> DataFrame:
    """Distinct ``(schema_name, table_name)`` of an inventory that may list a table twice."""
    return tables.select("schema_name", "table_name").distinct()


def _pattern_pairs(tables: DataFrame, policies: DataFrame) -> DataFrame:
    """Inventory tables joined to every policy of the same schema whose pattern matches the name.

    The match is case-sensitive and unanchored unless the pattern has anchors.  Policies
    whose pattern does not compile match nothing instead of failing the job.
    """
    pol = policies.filter(valid_regex(F.col("table_pattern"))).withColumnRenamed("schema_name", "p_schema")
    inv = inventory_tables(tables)
    cond = (inv["schema_name"] == pol["p_schema"]) & F.expr("table_name RLIKE table_pattern")
    return inv.join(pol, cond, "inner").drop("p_schema")


def match_tables(tables: DataFrame, policies: DataFrame) -> DataFrame:
    """One row per (table, policy) with equal schema and a matching name pattern."""
    return _pattern_pairs(tables, policies).select(
        "schema_name", "table_name", "policy_id", "entity", (F.col("keep_days") >= 0).alias("do_backup")
    )


def due_by_name(tables: DataFrame, policies: DataFrame, as_of) -> DataFrame:
    """Tables of name-dated table policies whose name date lies strictly before the cutoff."""
    return _due_by_name(_pattern_pairs(tables, policies), as_of)


def _due_by_name(pairs: DataFrame, as_of) -> DataFrame:
    pairs = pairs.filter((F.col("entity") == "table") & F.col("parent_query").isNull())
    nd = name_date(F.col("table_name"), F.col("name_date_regex"), F.col("name_date_format"))
    ref = name_reference_date(as_of, F.col("name_date_format"))
    return (
        pairs.select(
            "schema_name", "table_name", "policy_id",
            nd.alias("name_date"),
            minus_age(ref, F.col("age"), F.col("age_unit")).alias("cutoff"),
        )
        .filter(F.col("name_date") < F.col("cutoff"))
    )


def months_before(day: dt.date, months: int) -> dt.date:
    """``day`` less ``months`` calendar months, clamping to the month's last day."""
    total = day.year * 12 + (day.month - 1) - months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def cutoff_of(as_of: dt.date, age: int | None, unit: str | None) -> dt.date | None:
    """Driver-side twin of :func:`slicekeeper.functions.dates.minus_age` for binding SQL parameters."""
    if age is None:
        return None
    if unit == "DAY":
        return as_of - dt.timedelta(days=age)
    if unit == "MONTH":
        return months_before(as_of, age)
    if unit == "YEAR":
        return months_before(as_of, 12 * age)
    return None


def parent_query_names(spark: SparkSession, policies: DataFrame, parents: dict[str, DataFrame], as_of,
                       policy_rows: list | None = None) -> DataFrame:
    """Child table names produced by each table policy's parent query, with policy and cutoff.

    A parent query is Spark SQL stored in the policy; ``:cutoff`` is bound to the policy's
    cutoff and the business tables it reads (``parents``, e.g. ``{"invoices": df}``) are
    registered as temporary views.  Only the few policy rows are brought to the driver; the
    queries themselves run distributed.
    """
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    for name, df in parents.items():
        df.createOrReplaceTempView(name)
    if policy_rows is None:
        policy_rows = policies.collect()
    rows = [r for r in policy_rows if r["entity"] == "table" and r["parent_query"] is not None]
    parts = []
    for r in rows:
        cutoff = cutoff_of(as_of, r["age"], r["age_unit"])
        if cutoff is None:
            continue
        named = spark.sql(r["parent_query"], args={"cutoff": cutoff}).select(
            F.col("table_name").cast("string").alias("table_name")
        )
        parts.append(
            named.select(
                F.lit(r["schema_name"]).alias("schema_name"),
                "table_name",
                F.lit(r["policy_id"]).cast("int").alias("policy_id"),
                F.lit(cutoff).cast("date").alias("cutoff"),
            )
        )
    if not parts:
        return spark.createDataFrame([], "schema_name string, table_name string, policy_id int, cutoff date")
    return reduce(DataFrame.unionByName, parts)


def due_by_query(
    spark: SparkSession, tables: DataFrame, policies: DataFrame, parents: dict[str, DataFrame], as_of,
    policy_rows: list | None = None,
) -> DataFrame:
    """Child tables named by parent queries that exist in the policy's schema; no name pattern applied."""
    named = parent_query_names(spark, policies, parents, as_of, policy_rows)
    return named.join(inventory_tables(tables), ["schema_name", "table_name"], "left_semi").distinct()


def worklist(
    spark: SparkSession,
    tables: DataFrame,
    policies: DataFrame,
    parents: dict[str, DataFrame],
    as_of,
    policy_id: int | list[int] | None = None,
    policy_rows: list | None = None,
) -> DataFrame:
    """One row per selected table with the settings of the lowest-numbered selecting policy.

    ``policy_id`` keeps the tables won by one policy or by any of a list; the other policies
    still take part in deciding who wins.

    Selected are: every table matched by a record policy, tables due by name, and tables
    named by parent queries.  Carries ``keep_days``, ``age`` and ``age_unit`` besides the
    columns of :func:`due_tables`.
    """
    pairs = _pattern_pairs(tables, policies)
    record = pairs.filter(F.col("entity") == "record").select("schema_name", "table_name", "policy_id")
    by_name = _due_by_name(pairs, as_of).select("schema_name", "table_name", "policy_id")
    by_query = due_by_query(spark, tables, policies, parents, as_of, policy_rows).select(
        "schema_name", "table_name", "policy_id")
    selected = record.unionByName(by_name).unionByName(by_query)
    winners = selected.groupBy("schema_name", "table_name").agg(F.min("policy_id").alias("policy_id"))
    out = winners.join(policies.select(*POLICY_SETTINGS), "policy_id").select(
        "schema_name", "table_name", "policy_id", "entity", "date_col",
        policy_cutoff(as_of).alias("cutoff"),
        (F.col("keep_days") >= 0).alias("do_backup"),
        "template", "hold_days", "keep_days", "age", "age_unit",
    )
    if policy_id is not None:
        wanted = policy_id if isinstance(policy_id, list) else [int(policy_id)]
        out = out.filter(F.col("policy_id").isin(wanted))
    return out


DUE_TABLES_COLUMNS = [
    "schema_name", "table_name", "policy_id", "entity", "date_col", "cutoff", "do_backup", "template", "hold_days",
]


def due_tables(spark, tables, policies, parents, as_of, policy_id=None) -> DataFrame:
    """The worklist in its published form (see :func:`worklist`)."""
    return worklist(spark, tables, policies, parents, as_of, policy_id).select(*DUE_TABLES_COLUMNS)


def policy_date_columns(policies: DataFrame, policy_rows: list | None = None) -> list[str]:
    """The distinct date columns the policies name (a handful of strings from the config table)."""
    rows = policies.select("date_col").collect() if policy_rows is None else policy_rows
    return sorted({r["date_col"] for r in rows if r["date_col"] is not None})


def slice_counts(payload: dict[str, DataFrame], date_cols: list[str], before: dt.date | None = None) -> DataFrame:
    """Live rows per ``(schema_name, table_name, UTC day of date_col)`` for each payload table.

    Counted once per date column a policy may use and that the payload table has; rows with
    a NULL date form their own group.  Repeated rows count each time.  Only the key and the
    date column are read from the payload, and the partial aggregate runs before the shuffle.
    ``before`` is pushed into the scan: later rows and rows without a date are then not counted.
    Without it, a payload table with none of the date columns is counted under a NULL one.
    """
    parts = []
    for source, df in payload.items():
        if before is None and not set(date_cols) & set(df.columns):
            undated = df.groupBy("schema_name", "table_name").agg(F.count(F.lit(1)).alias("rows"))
            parts.append(undated.select(F.lit(source).alias("source"), F.lit(None).cast("string").alias("date_col"),
                                        "schema_name", "table_name", F.lit(None).cast("date").alias("content_date"), "rows"))
        for c in date_cols:
            if c not in df.columns:
                continue
            scoped = df.filter(before_day(df, c, before)) if before is not None else df
            parts.append(
                scoped.groupBy("schema_name", "table_name", F.to_date(F.col(c)).alias("content_date"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(source).alias("source"), F.lit(c).alias("date_col"),
                        "schema_name", "table_name", "content_date", "rows")
            )
    return reduce(DataFrame.unionByName, parts)


def due_slices(work: DataFrame, counts: DataFrame) -> DataFrame:
    """Day slices of worklist tables strictly before each table's cutoff, with their live row counts."""
    return (
        counts.join(work, ["schema_name", "table_name", "date_col"], "inner")
        .filter(F.col("content_date") < F.col("cutoff"))
    )


def held_keys(manifest: DataFrame, policies: DataFrame, as_of) -> DataFrame:
    """Slice keys restored recently enough that their policy's hold still applies on ``as_of``.

    A NULL hold means no hold.  Restored 2024-01-01 with hold 14 is held through 01-15.
    """
    m = manifest.select(
        "policy_id", "schema_name", unquote(F.col("table_name")).alias("table_name"), "content_date", "restored_at"
    ).filter(F.col("restored_at").isNotNull())
    hold = policies.select("policy_id", "hold_days").filter(F.col("hold_days").isNotNull())
    return (
        m.join(hold, "policy_id")
        .filter(F.date_add(F.to_date("restored_at"), F.col("hold_days")) >= lit_date(as_of))
        .select(*SLICE_KEY)
        .distinct()
    )


def apply_restore_hold(slices: DataFrame, manifest: DataFrame, policies: DataFrame, as_of) -> DataFrame:
    """Drop slices still inside a restore hold; slices without manifest row or restore pass."""
    return slices.join(held_keys(manifest, policies, as_of), SLICE_KEY, "left_anti")


def before_day(source: DataFrame, column: str, day: dt.date) -> Column:
    """``column`` lies before UTC midnight of ``day``, written so the Parquet scan can skip row groups."""
    kind = source.schema[column].dataType.simpleString()
    if kind == "date":
        return F.col(column) < lit_date(day)
    return F.col(column) < F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)).cast(kind)


def max_cutoff(policies: DataFrame, as_of, policy_rows: list | None = None) -> dt.date | None:
    """The latest cutoff any policy can have on ``as_of`` (from the small policy table)."""
    as_of = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    rows = policies.select("age", "age_unit").collect() if policy_rows is None else policy_rows
    cuts = [cutoff_of(as_of, r["age"], r["age_unit"]) for r in rows]
    cuts = [c for c in cuts if c is not None]
    return max(cuts) if cuts else None


def rows_of_slices(source: DataFrame, slices: DataFrame, date_cols: list[str], extra: list[str] = (),
                   before: dt.date | None = None) -> DataFrame:
    """Rows of ``source`` that fall in ``slices`` (which carry ``date_col``), all columns unchanged.

    Adds ``content_date`` and the slice columns in ``extra``.  ``before``, a day no slice
    reaches (the latest cutoff), is pushed into the scan.  The slice list is much smaller than
    the rows, so the join is broadcast when the measured slice list is small and a skew-split
    sort-merge join otherwise.
    """
    parts = []
    for c in date_cols:
        if c not in source.columns:
            continue
        scoped = source.filter(before_day(source, c, before)) if before is not None else source
        keyed = scoped.withColumn("content_date", F.to_date(F.col(c)))
        wanted = slices.filter(F.col("date_col") == c).select(*SLICE_KEY, *extra)
        parts.append(keyed.join(wanted, SLICE_KEY, "inner"))
    cols = source.columns + ["content_date", *extra]
    if not parts:
        return source.withColumn("content_date", F.lit(None).cast("date")).select(
            *source.columns, "content_date", *[F.lit(None).alias(e) for e in extra]
        ).limit(0)
    return reduce(DataFrame.unionByName, [p.select(*cols) for p in parts])


def unmatched_tables(tables: DataFrame, policies: DataFrame) -> DataFrame:
    """Inventory tables of policy-managed schemas that no policy pattern matches."""
    managed = policies.select("schema_name").distinct()
    matched = _pattern_pairs(tables, policies).select("schema_name", "table_name")
    return (
        inventory_tables(tables)
        .join(managed, "schema_name", "left_semi")
        .join(matched, ["schema_name", "table_name"], "left_anti")
    )


def overlapping_policy_matches(tables: DataFrame, policies: DataFrame) -> DataFrame:
    """Tables matched by two or more policies, one row per policy; the lowest id wins."""
    pairs = _pattern_pairs(tables, policies).select("schema_name", "table_name", "policy_id")
    multi = (
        pairs.groupBy("schema_name", "table_name")
        .agg(F.count(F.lit(1)).alias("n"), F.min("policy_id").alias("winner"))
        .filter(F.col("n") >= 2)
    )
    return pairs.join(multi, ["schema_name", "table_name"]).select(
        "schema_name", "table_name", "policy_id", (F.col("policy_id") == F.col("winner")).alias("wins")
    )


def policy_due_counts(work: DataFrame, policies: DataFrame) -> DataFrame:
    """Tables each policy wins in the worklist; policies selecting nothing count 0."""
    won = work.groupBy("policy_id").agg(F.count(F.lit(1)).alias("tables_due"))
    return policies.select("policy_id", "entity").join(won, "policy_id", "left").select(
        "policy_id", "entity", F.coalesce("tables_due", F.lit(0)).cast("bigint").alias("tables_due")
    )
