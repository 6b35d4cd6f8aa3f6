"""Hand-made edge cases of the retention rules, on small rows the tests build."""

import datetime as dt
import gzip
import random

import pytest
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.functions.calendar import in_window
from slicekeeper.functions.dates import lit_date, minus_age
from slicekeeper.operators import events as ev
from slicekeeper.operators import manifest as man
from slicekeeper.operators import selection as sel

UTC = dt.timezone.utc

POLICY_SCHEMA = (
    "policy_id int, schema_name string, table_pattern string, age int, age_unit string, keep_days int, "
    "entity string, parent_query string, date_col string, name_date_regex string, name_date_format string, "
    "template string, hold_days int"
)
MANIFEST_SCHEMA = (
    "policy_id int, schema_name string, table_name string, content_date date, whole_table boolean, path string, "
    "content_rows bigint, archived_at timestamp, restored_at timestamp, deleted_at timestamp, template string, "
    "schema_json string, run_ids array<string>"
)


def d(s):
    return dt.date.fromisoformat(s)


def ts(s):
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


@pytest.fixture(autouse=True)
def _prepared(spark):
    session.prepare(spark)


def test_month_end_clamps(spark):
    row = spark.range(1).select(minus_age(lit_date("2024-08-31"), F.lit(6), F.lit("MONTH")).alias("c")).first()
    assert row["c"] == d("2024-02-29")
    row = spark.range(1).select(minus_age(lit_date("2024-02-29"), F.lit(1), F.lit("YEAR")).alias("c")).first()
    assert row["c"] == d("2023-02-28")


def _policies(spark, rows):
    return spark.createDataFrame(rows, POLICY_SCHEMA)


def test_month_names_measure_from_month_start_and_bad_names_are_skipped(spark):
    pol = _policies(spark, [
        (3, "applog", r"^log_\d{6}$", 2, "YEAR", -1, "table", None, "logged_at", r"\d{6}$", "yyyyMM", None, None),
        (6, "rater", r"^rt", 6, "MONTH", 0, "table", None, "st_date", r"\d{8}$", "yyyyMMdd", None, 14),
    ])
    inv = spark.createDataFrame([("applog", "log_199503"), ("applog", "log_199504"), ("rater", "rt20240230"),
                                 ("rater", "rtnodigits"), ("rater", "rt20230101")], "schema_name string, table_name string")
    got = {r["table_name"] for r in sel.due_by_name(inv, pol, "1997-04-15").collect()} | {
        r["table_name"] for r in sel.due_by_name(inv.filter("schema_name = 'rater'"), pol, "2024-08-31").collect()}
    assert got == {"log_199503", "rt20230101"}


def test_pattern_match_is_case_sensitive_and_unanchored(spark):
    pol = _policies(spark, [(6, "r", r"^rt_", 1, "DAY", 0, "table", None, "d", None, None, None, None),
                            (7, "r", r"_2024", 1, "DAY", 0, "table", None, "d", None, None, None, None)])
    inv = spark.createDataFrame([("r", "RT_1_20240101"), ("r", "rt_1_20240101"), ("r", "rt_1_20240101")],
                                "schema_name string, table_name string")
    got = sorted((r["table_name"], r["policy_id"]) for r in sel.match_tables(inv, pol).collect())
    assert got == [("RT_1_20240101", 7), ("rt_1_20240101", 6), ("rt_1_20240101", 7)]


def test_due_days_exclude_cutoff_day_and_null_dates(spark):
    work = spark.createDataFrame([("s", "t", "d", d("2024-02-29"), 1, 0)],
                                 "schema_name string, table_name string, date_col string, cutoff date, policy_id int, keep_days int")
    payload = spark.createDataFrame(
        [("s", "t", ts("2024-02-28 23:59:59")), ("s", "t", ts("2024-02-29 00:00:00")), ("s", "t", None),
         ("s", "t", ts("2024-02-28 10:00:00"))],
        "schema_name string, table_name string, d timestamp")
    counts = sel.slice_counts({"p": payload}, ["d"])
    due = sel.due_slices(work, counts).collect()
    assert [(r["content_date"], r["rows"]) for r in due] == [(d("2024-02-28"), 2)]


def _manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def test_restore_hold_boundary(spark):
    pol = _policies(spark, [(1, "s", "t", 1, "DAY", 10, "record", None, "d", None, None, None, 14),
                            (2, "s", "u", 1, "DAY", 10, "record", None, "d", None, None, None, None)])
    m = _manifest(spark, [
        (1, "s", "t", d("2023-12-01"), False, "p", 1, ts("2023-12-05 00:00:00"), ts("2024-01-01 23:00:00"), None, None, "[]", ["a"]),
        (2, "s", "u", d("2023-12-01"), False, "p", 1, ts("2023-12-05 00:00:00"), ts("2024-01-01 23:00:00"), None, None, "[]", ["a"]),
    ])
    assert [r["table_name"] for r in sel.held_keys(m, pol, "2024-01-15").collect()] == ["t"]
    assert sel.held_keys(m, pol, "2024-01-16").count() == 0


def _gz(text: str) -> bytes:
    return gzip.compress(text.encode("utf-8"))


def test_upsert_adds_late_rows_replaces_restored_and_is_idempotent(spark):
    old = _manifest(spark, [
        (1, "s", '"T"', d("2024-01-01"), False, "p", 5, ts("2024-02-01 00:00:00"), None, None, None, "[]", ["r1"]),
        (1, "s", "u", d("2024-01-01"), False, "p", 5, ts("2024-02-01 00:00:00"), ts("2024-03-01 00:00:00"), None, None, "[]", ["r1"]),
        (1, "s", "v", d("2024-01-01"), False, "p", 5, ts("2024-02-01 00:00:00"), None, ts("2024-03-01 00:00:00"), None, "[]", ["r1"]),
    ])
    new = spark.createDataFrame([
        (1, "s", "T", d("2024-01-01"), False, "q", 1, ts("2024-04-01 00:00:00"), None, "[]"),
        (1, "s", "u", d("2024-01-01"), False, "q", 7, ts("2024-04-01 00:00:00"), None, "[]"),
        (1, "s", "v", d("2024-01-01"), False, "q", 2, ts("2024-04-01 00:00:00"), None, "[]"),
        (1, "s", "w", d("2024-01-01"), False, "q", 3, ts("2024-04-01 00:00:00"), None, "[]"),
    ], "policy_id int, schema_name string, table_name string, content_date date, whole_table boolean, path string, "
       "content_rows bigint, archived_at timestamp, template string, schema_json string")
    once = man.upsert_manifest(old, new, "r2")
    got = {r["table_name"]: (r["content_rows"], r["deleted_at"], list(r["run_ids"])) for r in once.collect()}
    assert got == {"T": (6, None, ["r1", "r2"]), "u": (7, None, ["r1", "r2"]), "v": (2, None, ["r1", "r2"]),
                   "w": (3, None, ["r2"])}
    twice = man.upsert_manifest(once, new, "r2")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_normalize_keeps_latest_copy_and_clears_stale_tombstones(spark):
    m = _manifest(spark, [
        (1, "s", '"T"', d("2024-01-01"), False, "p", 5, ts("2024-02-01 00:00:00"), None, None, None, "[]", ["r1"]),
        (1, "s", "T", d("2024-01-01"), False, "p", 9, ts("2024-03-01 00:00:00"), None, ts("2024-02-15 00:00:00"), None, "[]", ["r2"]),
    ])
    once = man.normalize_manifest(m)
    rows = once.collect()
    assert len(rows) == 1 and rows[0]["content_rows"] == 9 and rows[0]["deleted_at"] is None
    assert man.normalize_manifest(once).collect() == rows


def test_calendar_month_last_day_window_crossing_midnight(spark):
    df = spark.createDataFrame([(ts("2024-03-01 01:00:00"),), (ts("2024-03-01 03:00:00"),), (ts("2024-02-29 22:00:00"),),
                                (ts("2024-02-28 23:00:00"),), (None,)], "t timestamp")
    got = [r["inside"] for r in df.select(in_window(F.col("t"), "MONTH", [-1], 79200, 7200).alias("inside")).collect()]
    assert got == [True, False, True, False, None]


def test_calendar_weekday_is_iso_and_kind_is_case_sensitive(spark):
    df = spark.createDataFrame([(ts("2024-01-07 12:00:00"),)], "t timestamp")  # a Sunday, the 7th
    assert df.select(in_window(F.col("t"), "WEEK", [7], 0, 86399)).first()[0] is True
    assert df.select(in_window(F.col("t"), "month", [7], 0, 86399)).first()[0] is True
    assert df.select(in_window(F.col("t"), "MONTH", [1], 0, 86399)).first()[0] is False


def _throttle_brute(events, period):
    kept = []
    by_key = {}
    for log_id, key, t in events:
        by_key.setdefault(key, []).append((t, log_id))
    for key, evs in by_key.items():
        last = None
        for t, log_id in sorted(evs):
            sec = int(t.timestamp() // 1)
            if last is None or sec - last > period:
                kept.append(log_id)
                last = sec
    return sorted(kept)


def test_throttle_example_and_brute_force(spark):
    base = ts("2024-01-01 00:00:00")
    example = [(i, "k", base + dt.timedelta(seconds=s)) for i, s in enumerate([0, 60, 61, 121, 122])]
    df = spark.createDataFrame(example, "log_id bigint, source_key string, logged_at timestamp")
    assert sorted(r["log_id"] for r in ev.throttle_by_key(df, period=60).collect()) == [0, 2, 4]
    rnd = random.Random(7)
    keys = ["a", "a ", "A", "b"]
    evs = [(i, rnd.choice(keys), base + dt.timedelta(microseconds=rnd.randrange(0, 3_600_000_000))) for i in range(600)]
    evs += [(600, "a", None), (601, "b", evs[5][2])]  # a NULL time and a tie in the same second
    df = spark.createDataFrame(evs, "log_id bigint, source_key string, logged_at timestamp")
    got = sorted(r["log_id"] for r in ev.throttle_by_key(df, period=60).collect())
    assert got == _throttle_brute([e for e in evs if e[2] is not None], 60)


def test_throttle_segments_across_buckets_match_brute_force(spark):
    base = ts("2024-01-01 00:00:00")
    rnd = random.Random(11)
    evs = []
    i = 0
    for burst in range(40):
        # bursts every ~20 minutes, some straddling an hour boundary, gaps inside bursts up to 90 s
        start = burst * 1200 + rnd.choice([0, 3590, 3540, 30])
        t = start
        for _ in range(rnd.randrange(1, 25)):
            t += rnd.choice([0, 1, 5, 30, 59, 60, 61, 90])
            evs.append((i, rnd.choice(["hot", "hot", "hot", "cold"]), base + dt.timedelta(seconds=t, microseconds=rnd.randrange(10**6))))
            i += 1
    df = spark.createDataFrame(evs, "log_id bigint, source_key string, logged_at timestamp")
    kept = ev.throttle_by_key(df, period=60).collect()
    assert sorted(r["log_id"] for r in kept) == _throttle_brute(evs, 60)
    assert sum(r["suppressed"] for r in kept) == len(evs) - len(kept)


def test_expire_run_tombstones_expired_slices_and_lists_their_files(spark, tmp_path):
    from slicekeeper.plans.expire import expire_run

    pol = _policies(spark, [(1, "s", "a", 1, "DAY", 10, "record", None, "d", None, None, None, None),
                            (2, "s", "b", 1, "DAY", 0, "record", None, "d", None, None, None, None)])
    m = _manifest(spark, [
        (1, "s", "a", d("2024-01-01"), False, "/r/s/20240101/a.backup.gz", 1, ts("2024-01-02 00:00:00"), None, None, None, "[]", ["x"]),
        (1, "s", "a", d("2024-01-05"), False, "/r/s/20240105/a.backup.gz", 1, ts("2024-01-06 00:00:00"), None, None, None, "[]", ["x"]),
        (2, "s", "b", d("2024-01-01"), False, "/r/s/20240101/b.backup.gz", 1, ts("2024-01-02 00:00:00"), None, None, None, "[]", ["x"]),
    ])
    files = spark.createDataFrame([("/r/s/20240101/a.backup.gz", 5), ("/r/s/20240101/b.backup.gz", 5),
                                   ("/r/s/20240105/a.backup.gz", 5)], "path string, length bigint")
    res = expire_run(spark, m, pol, files, "2024-01-12", str(tmp_path / "out"), ts("2024-01-12 00:00:00"), "/r")
    gone = {(r["table_name"], r["content_date"]) for r in res.manifest.filter("deleted_at IS NOT NULL").collect()}
    assert gone == {("a", d("2024-01-01"))}
    assert [r["path"] for r in res.expired_files.collect()] == ["/r/s/20240101/a.backup.gz"]
    assert [r["file_present"] for r in res.report.collect()] == [True]


def _in_window_brute(t, kind, days, start, stop):
    import calendar as cal

    def num(day):
        if kind == "MONTH":
            last = cal.monthrange(day.year, day.month)[1]
            return day.day in days or (-1 in days and day.day == last)
        return day.isoweekday() in days

    day = t.date()
    sec = t.hour * 3600 + t.minute * 60 + t.second
    if start <= stop:
        return start <= sec <= stop and num(day)
    return (sec >= start and num(day)) or (sec <= stop and num(day - dt.timedelta(days=1)))


def test_calendar_windows_match_a_plain_evaluation(spark):
    rnd = random.Random(3)
    rules = []
    for _ in range(40):
        kind = rnd.choice(["MONTH", "WEEK", "week", "month"])
        days = rnd.sample([-1, 0, 1, 2, 5, 7, 8, 15, 28, 29, 30, 31, 32], rnd.randrange(0, 4))
        start, stop = rnd.randrange(0, 86400), rnd.randrange(0, 86400)
        if rnd.random() < 0.1:
            stop = start
        rules.append((kind, days, start, stop))
    base = ts("2024-01-01 00:00:00")
    instants = [base + dt.timedelta(seconds=rnd.randrange(0, 400 * 86400), microseconds=rnd.randrange(10**6))
                for _ in range(300)]
    instants += [ts("2024-03-01 00:00:00"), ts("2024-02-29 23:59:59"), ts("2024-12-31 23:59:59.999999")]
    cols = [in_window(F.col("t"), k, d, s, e).alias(f"r{i}") for i, (k, d, s, e) in enumerate(rules)]
    df = spark.createDataFrame([(n, t) for n, t in enumerate(instants)], "n int, t timestamp")
    got = df.select("n", *cols).collect()
    for row in got:
        t = instants[row["n"]]
        for i, (k, d, s, e) in enumerate(rules):
            assert row[f"r{i}"] == _in_window_brute(t, k, d, s, e), (t, rules[i])
