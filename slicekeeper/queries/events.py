"""Calendar windows and throttling over the service log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicekeeper import session
from slicekeeper.operators import events as ev
from slicekeeper.queries import defaults as D
from slicekeeper.sources.tables import Tables


def _tables(spark, folder) -> Tables:
    session.prepare(spark)
    return Tables(spark, folder)


def in_calendar_window(spark: SparkSession, folder: str) -> DataFrame:
    """Each log event tagged with whether it falls in the default weekend-night window."""
    t = _tables(spark, folder)
    return ev.in_calendar_window(t.app_logs.select("log_id", "logged_at"), "logged_at", D.WINDOW_KIND, D.WINDOW_DAYS,
                                 D.WINDOW_START_S, D.WINDOW_STOP_S)


def policy_windows_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Concrete run windows of the enabled schedules in the default date range."""
    t = _tables(spark, folder)
    return ev.policy_windows_in_range(t.schedules, D.WINDOWS_FROM, D.WINDOWS_TO)


def policies_due_now(spark: SparkSession, folder: str) -> DataFrame:
    """Enabled policies whose schedule window contains the default instant."""
    t = _tables(spark, folder)
    return ev.policies_due_now(t.schedules, t.policies, D.DUE_NOW_AT)


def policy_window_events(spark: SparkSession, folder: str) -> DataFrame:
    """Service log events by level inside each policy's scheduled windows."""
    t = _tables(spark, folder)
    return ev.window_events(t.app_logs, "logged_at", ev.schedule_rules(t.schedules), ["level"]).select(
        "policy_id", "level", "events")


def throttle_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Log events kept by the per-key throttle with the default period."""
    t = _tables(spark, folder)
    return ev.throttle_by_key(t.app_logs, period=D.THROTTLE_PERIOD_S).select("log_id", "source_key", "logged_at")


def throttled_log_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each kept log event with its level, message and how many events of its key it hid."""
    t = _tables(spark, folder)
    kept = ev.throttle_by_key(t.app_logs, period=D.THROTTLE_PERIOD_S, carry=["level", "message"])
    return kept.select("log_id", "source_key", "logged_at", "level", "message", "suppressed")
