"""A tiny retention store with made-up call records, for tests that run whole jobs many times."""

import datetime as dt

from slicekeeper import session
from slicekeeper.sources.tables import Tables

D = dt.date
CALLS = "call_id bigint, schema_name string, table_name string, st_date date, note string"
POLICIES = ("policy_id int, schema_name string, table_pattern string, age int, age_unit string, keep_days int, entity string, "
            "parent_query string, date_col string, name_date_regex string, name_date_format string, template string, hold_days int")
MANIFEST = ("policy_id int, schema_name string, table_name string, content_date date, whole_table boolean, path string, "
            "content_rows bigint, archived_at timestamp, restored_at timestamp, deleted_at timestamp, template string, "
            "schema_json string, run_ids array<string>")


def call(i, day, table="t", note="x"):
    return i, "s", table, D(2024, 1, day) if day else None, note


def make_store(spark, folder, files, manifest=(), keep_days=30, hold_days=None, policies=None):
    """Tables below ``folder``: ``policies``, or one for records of schema ``s`` older than ten days; ``files`` of call records."""
    session.prepare(spark)
    folder = str(folder)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")

    write("policies", policies or [(1, "s", ".", 10, "DAY", keep_days, "record", None, "st_date", None, None, None, hold_days)], POLICIES)
    write("table_inventory", [("s", name, "owner") for name in ("t", "u", "v")], "schema_name string, table_name string, table_owner string")
    write("invoices", [], "invoice_id bigint, invoice_date date")
    write("rates", [], "rate_id bigint, schema_name string, table_name string, valid_to date")
    write("app_logs", [], "log_id bigint, schema_name string, table_name string, logged_at timestamp")
    write("manifest", list(manifest), MANIFEST)
    for rows in files or [[]]:
        write("call_records", rows, CALLS)
    return Tables(spark, folder)


def rows_of(df):
    return sorted(map(tuple, df.select("call_id", "schema_name", "table_name", "st_date", "note").collect()), key=str)
