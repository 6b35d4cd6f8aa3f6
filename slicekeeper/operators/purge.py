"""Removing archived or expired-without-archive rows and retiring emptied tables.

Plain Parquet tables cannot delete rows in place, so every purge writes the surviving rows to a new
location; the input is never modified.  Only files that hold a row to remove are written anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicekeeper.operators import selection as sel
from slicekeeper.sources import live_files as lf

def purge_slices(source: DataFrame, slices: DataFrame, date_cols: list[str]) -> DataFrame:
    """Rows of ``source`` outside ``slices`` (which carry ``date_col``); all columns unchanged.

    A row is removed when its table's slice for the UTC day of the slice's date column is
    listed.  Rows with a NULL date are never removed.
    """
    out = source
    for c in date_cols:
        if c not in source.columns:
            continue
        gone = slices.filter(F.col("date_col") == c).select(
            "schema_name", "table_name", F.col("content_date").alias("_purge_day")
        )
        out = out.withColumn("_purge_day", F.to_date(F.col(c))).join(
            gone, ["schema_name", "table_name", "_purge_day"], "left_anti"
        ).drop("_purge_day")
    return out.select(*source.columns)


def purge_files(source: DataFrame, slices: DataFrame, date_cols: list[str], before, folder: str) -> tuple[list[str], list[str]]:
    """Write anew the files of ``source`` that hold rows of ``slices``: (files replaced, files written).

    The search reads only the key and date columns of rows dated before ``before``, a day no slice reaches.
    """
    if slices.isEmpty():
        return [], []
    return lf.rewrite(source, lambda rows: sel.rows_of_slices(rows, slices, date_cols, before=before),
                      lambda rows: purge_slices(rows, slices, date_cols), folder)


def purge_before_cutoff(source: DataFrame, work: DataFrame, date_cols: list[str]) -> DataFrame:
    """Rows of ``source`` kept under delete-only record policies: drop rows dated before the cutoff.

    ``work`` holds the tables concerned with their ``date_col`` and ``cutoff``.  Rows with a
    NULL date, rows at or after the cutoff and rows of other tables remain.
    """
    out = source
    for c in date_cols:
        if c not in source.columns:
            continue
        w = work.filter(F.col("date_col") == c).select(
            "schema_name", "table_name", F.col("cutoff").alias("_cutoff")
        )
        flagged = out.join(w, ["schema_name", "table_name"], "left")
        out = flagged.filter(
            F.col("_cutoff").isNull() | F.col(c).isNull() | (F.to_date(F.col(c)) >= F.col("_cutoff"))
        ).drop("_cutoff")
    return out.select(*source.columns)


def retirable_tables(candidates: DataFrame, counts: DataFrame, removed: DataFrame) -> DataFrame:
    """Candidate tables whose every live row lies in ``removed`` slices, or that have no rows.

    ``candidates``: worklist rows (schema, table, policy_id, date_col).  ``counts``: rows per
    slice for every date column (NULL dates included).  ``removed``: slices with ``rows``.
    Every date column counts all rows of a table, so a table's rows are known whatever column its
    policy names.
    """
    live = (
        counts.groupBy("schema_name", "table_name", "source", "date_col").agg(F.sum("rows").alias("rows"))
        .groupBy("schema_name", "table_name", "source").agg(F.max("rows").alias("rows"))
        .groupBy("schema_name", "table_name").agg(F.sum("rows").alias("live_rows"))
    )
    gone = removed.groupBy("schema_name", "table_name").agg(F.sum("rows").alias("removed_rows"))
    j = candidates.select("schema_name", "table_name", "policy_id").join(live, ["schema_name", "table_name"], "left").join(
        gone, ["schema_name", "table_name"], "left"
    )
    live_rows = F.coalesce(F.col("live_rows"), F.lit(0))
    return j.filter(live_rows == F.coalesce(F.col("removed_rows"), F.lit(0))).select(
        "schema_name", "table_name", "policy_id", live_rows.cast("bigint").alias("live_rows")
    )


def drop_tables(inventory: DataFrame, retired: DataFrame) -> DataFrame:
    """The inventory without the retired tables."""
    return inventory.join(retired.select("schema_name", "table_name"), ["schema_name", "table_name"], "left_anti")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)

