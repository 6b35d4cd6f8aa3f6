"""Which tables and day slices the policies select."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.operators import selection as sel
from slicekeeper.plans.scope import RetentionScope
from slicekeeper.queries import defaults as D
from slicekeeper.sources.tables import Tables


def _scope(spark: SparkSession, folder: str, as_of=D.AS_OF, policy_id=None) -> RetentionScope:
    session.prepare(spark)
    return RetentionScope(spark, Tables(spark, folder), as_of, policy_id)


def match_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Each live table paired with every policy whose schema and name pattern match it."""
    s = _scope(spark, folder)
    return sel.match_tables(s.inventory, s.policies)


def due_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Tables whose name encodes a date before their table policy's cutoff."""
    s = _scope(spark, folder)
    return sel.due_by_name(s.inventory, s.policies, s.as_of)


def due_by_query(spark: SparkSession, folder: str) -> DataFrame:
    """Child tables named by old invoices through each policy's parent query."""
    s = _scope(spark, folder)
    return sel.due_by_query(spark, s.inventory, s.policies, s.parents, s.as_of)


def due_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The worklist: one row per selected table with its winning policy's settings."""
    return _scope(spark, folder).worklist.select(*sel.DUE_TABLES_COLUMNS)


def due_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct dates of worklist tables strictly before their cutoff."""
    return _scope(spark, folder).due.select("schema_name", "table_name", "policy_id", "content_date")


def apply_restore_hold(spark: SparkSession, folder: str) -> DataFrame:
    """Due slices left after dropping those restored too recently."""
    return _scope(spark, folder).unheld.select("schema_name", "table_name", "policy_id", "content_date")


def scan_due_rows(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """All columns of the call records in due, unheld slices, with slice date and policy."""
    s = _scope(spark, folder, as_of)
    slices = s.unheld.filter(F.col("source") == "call_records")
    return sel.rows_of_slices(s.payload["call_records"], slices, s.date_cols, extra=["policy_id"], before=s.row_bound)


def policy_due_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tables each policy would process, after overlaps are resolved."""
    s = _scope(spark, folder)
    return sel.policy_due_counts(s.worklist, s.policies)


def overlapping_policy_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Tables matched by several policies, and which policy wins."""
    s = _scope(spark, folder)
    return sel.overlapping_policy_matches(s.inventory, s.policies)


def unmatched_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Live tables of managed schemas that no policy pattern matches."""
    s = _scope(spark, folder)
    return sel.unmatched_tables(s.inventory, s.policies)

