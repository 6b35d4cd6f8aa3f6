"""Export in the old archive dialect: one gzip CSV per table and day, old folder layout.

Files are ``<root>/<schema>/<yyyyMMdd>/<table>.backup.gz``: ``;`` separated, a header line,
``NULL`` for null, fields holding ``;``, a quote, a line break or edge spaces (and empty
strings) double-quoted with inner quotes doubled; timestamps to the microsecond with a
``+00`` zone.  Every line is formatted by Spark expressions; Python only streams the
finished lines into gzip.  A large slice is compressed as several gzip members by several
tasks and the members are joined into its one file by a byte copy.  A slice
holding a text value equal to the null marker is refused, since it could not be told from
null when read back.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators.archive import arrow_can_write, qualified, runs_of_equal_keys, write_tasks
from slicekeeper.session import new_work_dir
from slicekeeper.sources.archive_files import DELIMITER, NULL_MARKER

TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSx"


def field_text(c: Column, dtype: T.DataType) -> Column:
    """The dialect's text for one value."""
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        s = F.date_format(c, TS_FORMAT)
    elif isinstance(dtype, T.DateType):
        s = F.date_format(c, "yyyy-MM-dd")
    elif isinstance(dtype, T.BooleanType):
        s = F.when(c, "t").otherwise("f")
    elif isinstance(dtype, T.ArrayType | T.MapType | T.StructType):
        s = F.to_json(c)
    elif isinstance(dtype, T.BinaryType):
        s = F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    else:
        s = c.cast("string")
    needs_quotes = F.regexp_like(s, F.lit(r"[;\"\r\n]|^\s|\s$|^$"))
    quoted = F.concat(F.lit('"'), F.replace(s, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(c.isNull(), F.lit(NULL_MARKER)).when(needs_quotes, quoted).otherwise(s)


def csv_line(df: DataFrame, columns: list[str]) -> Column:
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.concat_ws(DELIMITER, *[field_text(F.col(c), types[c]) for c in columns])


def holds_null_literal(df: DataFrame, columns: list[str]) -> Column:
    """Per row: whether any text column equals the null marker."""
    texts = [F.coalesce(F.col(f.name) == NULL_MARKER, F.lit(False)) for f in df.schema.fields
             if f.name in columns and isinstance(f.dataType, T.StringType)]
    return F.greatest(*texts) if len(texts) > 1 else (texts[0] if texts else F.lit(False))


WRITTEN_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("content_date", T.DateType()),
    T.StructField("member", T.LongType()),
    T.StructField("members", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


def _member_writer(root: str, header: str):
    """Write each (slice, member) as one gzip member; a slice of one member goes straight to its file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        state = {"key": None, "stream": None, "gz": None, "n": 0, "tmp": None, "final": None}
        done = []

        def close():
            if state["gz"] is not None:
                state["gz"].close()
                state["stream"].close()
                filesystem.move(state["tmp"], state["final"])
                done.append((*state["key"], state["n"]))
            state["gz"] = None

        def open_for(key):
            schema_name, table_name, day, member, members = key
            folder = f"{base}/{schema_name}/{day.strftime('%Y%m%d')}"
            filesystem.create_dir(folder, recursive=True)
            final = f"{folder}/{table_name}.backup.gz"
            if members > 1:
                final = f"{folder}/.{table_name}.backup.gz.member-{member:06d}"
            state.update(key=key, n=0, final=final, tmp=f"{final}.writing-{uuid.uuid4().hex}")
            state["stream"] = filesystem.open_output_stream(state["tmp"])
            state["gz"] = gzip.GzipFile(fileobj=state["stream"], mode="wb")
            if members == 1:
                state["gz"].write((header + "\n").encode("utf-8"))

        for batch in batches:
            for key, start, length in runs_of_equal_keys(batch, [*SLICE_KEY, "_member", "_members"]):
                if key != state["key"]:
                    close()
                    open_for(key)
                lines = batch.column("line").slice(start, length).to_pylist()
                state["gz"].write(("\n".join(lines) + "\n").encode("utf-8"))
                state["n"] += length
        close()
        if done:
            kinds = [pa.string(), pa.string(), pa.date32(), pa.int64(), pa.int64(), pa.int64()]
            arrays = [pa.array(values, kind) for values, kind in zip(zip(*done, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=WRITTEN_SCHEMA.fieldNames())

    return run


JOINED_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("content_date", T.DateType()),
])


def _member_joiner(root: str, header: str):
    """Join a slice's gzip members into its file: a header member, then the members in order.

    Only bytes are copied; nothing is decompressed or compressed again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root)
        base = base.rstrip("/")
        head = gzip.compress((header + "\n").encode("utf-8"))
        done = []
        for pdf in batches:
            for s, t, d, numbers in zip(pdf["schema_name"], pdf["table_name"], pdf["content_date"], pdf["parts"]):
                folder = f"{base}/{s}/{d.strftime('%Y%m%d')}"
                final = f"{folder}/{t}.backup.gz"
                tmp = f"{final}.writing-{uuid.uuid4().hex}"
                parts = [f"{folder}/.{t}.backup.gz.member-{int(m):06d}" for m in numbers]
                present = [p.type != pafs.FileType.NotFound for p in filesystem.get_file_info(parts)]
                if not all(present):
                    # a retried task: this slice was joined and its members removed already
                    if filesystem.get_file_info(final).type != pafs.FileType.NotFound:
                        done.append((s, t, d))
                        continue
                    raise FileNotFoundError(f"gzip members missing for {final}")
                with filesystem.open_output_stream(tmp) as out:
                    out.write(head)
                    for part in parts:
                        with filesystem.open_input_stream(part) as src:
                            while True:
                                chunk = src.read(1 << 22)
                                if not chunk:
                                    break
                                out.write(chunk)
                filesystem.move(tmp, final)
                for part in parts:
                    filesystem.delete_file(part)
                done.append((s, t, d))
        if done:
            yield pd.DataFrame(done, columns=JOINED_SCHEMA.fieldNames())

    return run


def export_legacy_csv(spark: SparkSession, rows: DataFrame, root: str, columns: list[str] | None = None,
                      rows_per_member: int = 2_000_000, work_dir: str | None = None) -> DataFrame:
    """Write each slice of ``rows`` (payload plus ``content_date``) as one old-dialect file.

    A slice is compressed as ``ceil(rows / rows_per_member)`` gzip members by as many tasks;
    members are then joined in order into the slice's file, which standard gzip readers read
    as one stream.  Returns ``(slice key, status, rows_written)`` with status ``written`` or
    ``refused_null_literal``.  The members' log is kept under ``work_dir`` (a fresh folder of
    the session's shared root by default), so members are written once before they are joined.
    """
    root = qualified(spark, root)
    if not arrow_can_write(root):
        raise ValueError(f"old-dialect files need storage that pyarrow can open, not {root}")
    if columns is None:
        columns = [c for c in rows.columns if c not in SLICE_KEY]
    flagged = rows.withColumn("_null_text", holds_null_literal(rows, columns))
    log_dir = work_dir or new_work_dir(spark, "legacy_export")
    flagged.groupBy(*SLICE_KEY).agg(F.bool_or("_null_text").alias("refused"), F.count(F.lit(1)).alias("_rows")) \
        .write.mode("overwrite").parquet(f"{log_dir}/slices")
    per_slice = spark.read.parquet(f"{log_dir}/slices")
    members = F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_member))).cast("bigint")
    ok = flagged.join(per_slice.filter(~F.col("refused")).select(*SLICE_KEY, members.alias("_members")), SLICE_KEY)
    lines = ok.select(*SLICE_KEY, "_members", csv_line(ok, columns).alias("line")).withColumn(
        "_member", F.pmod(F.xxhash64("line"), F.col("_members")))
    header = DELIMITER.join(columns)
    n = write_tasks(spark, per_slice.agg(F.sum("_rows")).first()[0])
    written = lines.repartition(n, *SLICE_KEY, "_member").sortWithinPartitions(*SLICE_KEY, "_member").mapInArrow(
        _member_writer(root, header), WRITTEN_SCHEMA
    )
    written.write.mode("overwrite").parquet(f"{log_dir}/members")
    log = spark.read.parquet(f"{log_dir}/members")
    split = log.filter(F.col("members") > 1)
    if split.take(1):
        multi = split.groupBy(*SLICE_KEY).agg(F.array_sort(F.collect_list("member")).alias("parts"))
        multi.repartition(n, *SLICE_KEY).mapInPandas(_member_joiner(root, header), JOINED_SCHEMA) \
            .write.mode("overwrite").parquet(f"{log_dir}/joined")
    counts = log.groupBy(*SLICE_KEY).agg(F.sum("rows_written").alias("rows_written"))
    return per_slice.join(counts, SLICE_KEY, "left").select(
        *SLICE_KEY,
        F.when(F.col("refused"), "refused_null_literal").otherwise("written").alias("status"),
        F.when(F.col("refused"), F.lit(0)).otherwise(F.col("rows_written")).cast("bigint").alias("rows_written"),
    )
