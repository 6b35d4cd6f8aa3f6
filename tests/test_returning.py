"""Archived rows return to the live tables, expire from storage and read as one history, each exactly once."""

import csv
import datetime as dt
import gzip
import io
import os
from collections import Counter

import pytest

from slicekeeper import session
from slicekeeper.plans import nightly
from slicekeeper.queries import defaults as D
from slicekeeper.queries import expiring, restoring
from slicekeeper.sources.tables import Tables


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def tables(spark, folder):
    return Tables(session.prepare(spark), folder)


def now():
    return dt.datetime.now(dt.timezone.utc)


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_table_report_adds_up(spark, folder):
    rows = restoring.restore_live_tables(spark, folder).collect()
    assert rows and any(r.rows_restored for r in rows) and any(r.rows_restored < r.rows_archived for r in rows)
    for r in rows:
        assert r.rows_after == r.rows_before - r.rows_archived + r.rows_restored
        assert r.recreated == (r.dropped and r.rows_restored > 0)


def test_expired_archives_leave_storage_and_nothing_else(spark, folder, tables):
    keep = {r.policy_id: r.keep_days for r in tables.policies.collect()}
    rows = expiring.expire_own_archives(spark, folder).collect()
    assert {r.expired for r in rows} == {True, False}
    for r in rows:
        days = keep[r.policy_id]
        assert r.expired == (days > 0 and D.EXPIRE_ON >= r.content_date + dt.timedelta(days=days))
        assert r.rows_left == (0 if r.expired else r.content_rows)


def test_second_night_of_the_same_instant_changes_nothing(spark, tables, tmp_path):
    first = nightly.nightly_run(spark, tables, D.NIGHT_AT, str(tmp_path / "archive"), str(tmp_path / "one"))
    report = {r.policy_id: r for r in first.report.collect()}
    assert len(report) == tables.policies.count() and any(r.rows_archived for r in report.values())
    removed = sum(df.count() for df in tables.payload().values()) - sum(df.count() for df in first.live.values())
    assert removed == sum(r.rows_archived + r.rows_deleted for r in report.values())
    assert all(r.started or not (r.rows_archived or r.rows_deleted or r.tables_dropped) for r in report.values())
    dropped = tables.table_inventory.distinct().count() - first.inventory.distinct().count()
    assert dropped == sum(r.tables_dropped for r in report.values())
    second = nightly.nightly_run(spark, tables, D.NIGHT_AT, str(tmp_path / "archive"), str(tmp_path / "two"),
                                 first.manifest, first.inventory, first.live)
    assert all(second.live[name].count() == df.count() for name, df in first.live.items())


def read_plainly(content):
    """Header and records of one archive file, or None when it cannot be read."""
    try:
        text = gzip.decompress(content).decode()
        header, *records = csv.reader(io.StringIO(text, newline=""), delimiter=";", strict=True)
        records = [r for r in records if r]
        assert all(len(r) == len(header) for r in records)
        return [{k: None if v == "NULL" else v for k, v in zip(header, r, strict=True)} for r in records]
    except Exception:
        return None


def test_rates_return_from_sound_files_only(spark, folder, tables):
    files = {r.path: read_plainly(bytes(r.content)) for r in tables.rate_archive_contents.collect()}
    policies = {r.policy_id for r in tables.policies.collect()}
    names = {r.table_name for r in tables.table_inventory.filter("schema_name = 'rating'").collect()}
    want = Counter((r.table_name, r.rate_id) for r in tables.rates.select("table_name", "rate_id").collect())
    for m in tables.manifest.filter("schema_name = 'rating' and deleted_at is null").collect():
        name, records = m.table_name.strip('"'), files.get(m.path)
        live = m.restored_at is not None and m.restored_at >= m.archived_at
        sound = records is not None and len(records) == m.content_rows
        if sound and not live and m.content_date <= D.LAST_DAY and m.policy_id in policies and name in names:
            want.update((name, int(r["rate_id"])) for r in records)
    found = restoring.restore_rates(spark, folder).select("table_name", "rate_id").collect()
    assert Counter(map(tuple, found)) == want and len(found) > tables.rates.count()


def test_history_holds_live_and_archived_records(spark, folder, tables):
    files = {r.path: read_plainly(bytes(r.content)) for r in tables.archive_contents.collect()}
    want = Counter(("live", r.table_name, r.call_id) for r in tables.call_records.select("table_name", "call_id").collect())
    for m in tables.manifest.filter("deleted_at is null").collect():
        if not (m.restored_at is not None and m.restored_at >= m.archived_at):
            for r in files.get(m.path) or []:
                want["archive", m.table_name.strip('"'), int(r["call_id"])] += 1
    found = restoring.full_call_history(spark, folder).select("source", "table_name", "call_id").collect()
    assert Counter(map(tuple, found)) == want
