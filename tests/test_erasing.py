"""One carrier's records leave live tables and archive files; everything else stays byte for byte."""

import csv
import datetime as dt
import gzip
import io
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from slicekeeper import session
from slicekeeper.plans.erasing import erase_carrier
from slicekeeper.queries import defaults as D
from slicekeeper.queries import restoring
from slicekeeper.sources.tables import Tables

WHEN = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
HEAD = "call_id;carrier_id;cdr_raw\n"


def records(content):
    """Records of one archive file by column, or None when it cannot be read."""
    try:
        header, *rows = filter(None, csv.reader(io.StringIO(gzip.decompress(content).decode(), newline=""), delimiter=";", strict=True))
        return [dict(zip(header, r, strict=True)) for r in rows]
    except Exception:
        return None


def test_report_matches_a_plain_reading(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    t = Tables(session.prepare(spark), folder)
    want = {}
    for r in t.call_records.filter(F.col("carrier_id") == D.ERASED_CARRIER).groupBy("schema_name", "table_name").count().collect():
        want[r.schema_name, r.table_name] = [r["count"], 0, 0, 0]
    for path, content in t.archive_contents.select("path", "content").collect():
        found = records(bytes(content)) or []
        hits = sum(r.get("carrier_id") == str(D.ERASED_CARRIER) for r in found)
        if hits:
            schema, _, name = path.split("/")[-3:]
            row = want.setdefault((schema, name.removesuffix(".backup.gz")), [0, 0, 0, 0])
            row[1] += hits
            row[2 if hits < len(found) else 3] += 1
    got = {(r[0], r[1]): list(r[2:]) for r in restoring.erase_carrier(spark, folder).collect()}
    assert got == want and any(r[1] for r in want.values())


@pytest.fixture(scope="module")
def made_up(spark, data_root):
    """Invented files: one mixed, one of the carrier alone, one of others, one cut short, one without carriers."""
    session.prepare(spark)
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    texts = {
        "mixed": HEAD + '1;7;"a;""b""\r\nc"\n2;8; x \r\n1;7;"a;""b""\r\nc"\n3;NULL;"7"\n4;77;7\n4;77;7\n',
        "own": HEAD + "1;7;a\n2; +07;b\n", "others": HEAD + "1;8;7\n", "plain": "rate_id\n7\n", "empty": HEAD,
    }
    files = {f"/srv/archive/s/20240101/{k}.backup.gz": gzip.compress(v.encode()) for k, v in texts.items()}
    files["/srv/archive/s/20240101/cut.backup.gz"] = gzip.compress((HEAD + "1;7;a\n").encode())[:-9]
    contents = spark.createDataFrame([(p, bytearray(c)) for p, c in files.items()], "path string, content binary")
    manifest = t.manifest.limit(1).withColumns({
        "path": F.explode(F.lit(list(files))), "content_rows": F.lit(9).cast("bigint"), "deleted_at": F.lit(None).cast("timestamp"),
    }).withColumn("table_name", F.regexp_extract("path", r"([a-z]+)\.backup", 1))
    live = t.call_records.limit(4).withColumn("carrier_id", F.expr("CASE call_id % 2 WHEN 0 THEN 7 END").cast("bigint"))
    return files, contents, manifest, live


def test_other_records_keep_their_text_and_a_second_run_finds_nothing(spark, made_up, tmp_path):
    files, contents, manifest, live = made_up
    done = erase_carrier(spark, live, contents, manifest, 7, "/srv/archive", str(tmp_path / "one"), WHEN)
    left = {r.path.split("/")[-1].split(".")[0]: bytes(r.content) for r in done.contents.collect()}
    assert set(left) == {"mixed", "others", "plain", "empty", "cut"}
    assert gzip.decompress(left["mixed"]).decode() == HEAD + '2;8; x \r\n3;NULL;"7"\n4;77;7\n4;77;7\n'
    assert all(left[p.split("/")[-1].split(".")[0]] == c for p, c in files.items() if "mixed" not in p and "own" not in p)
    assert [r.path.split("/")[-1] for r in done.unreadable.collect()] == ["cut.backup.gz"]
    state = {r.table_name: (r.content_rows, r.deleted_at is not None) for r in done.manifest.collect()}
    assert state == {"mixed": (4, False), "own": (9, True), **dict.fromkeys(["others", "plain", "empty", "cut"], (9, False))}
    lost = {r.table_name: tuple(r[3:]) for r in done.report.filter("archived_rows > 0").collect()}
    assert lost == {"mixed": (2, 1, 0), "own": (2, 0, 1)}
    again = erase_carrier(spark, done.live, done.contents, done.manifest, 7, "/srv/archive", str(tmp_path / "two"), WHEN)
    assert again.report.isEmpty()
    assert Counter(map(tuple, again.manifest.select("path", "content_rows", "deleted_at").collect())) == Counter(
        map(tuple, done.manifest.select("path", "content_rows", "deleted_at").collect()))
