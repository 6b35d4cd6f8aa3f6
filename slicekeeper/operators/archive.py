"""Archiving: writing day slices to archive storage, reading them back, describing them.

The archive is a Parquet dataset per payload table in Spark's partition folder layout, so Spark's
Parquet reader reads any set of slices back with partition pruning.  A retried run overwrites only its own run folder,
and a later run's late rows for a slice land in that run's folder, adding to the slice.
Reading a slice means reading its rows in each run the manifest lists for it.

A day slice often holds a handful of rows, while a Parquet file takes kilobytes however few rows it has.
Slices that ``share_files`` brings together therefore lie in
``<root>/run_id=<run>/_shared_by=<policy>/content_date=<d>/``: the slices of one day that expire together,
one after the other, so files grow in number with days and not with tables.  Others get a folder each,
``<root>/run_id=<run>/schema_name=<s>/table_name=<t>/content_date=<d>/``.  An archive keeps to one of the two.

A folder is split into files by its known row count: it gets ``ceil(rows / rows_per_file)`` buckets and
rows are repartitioned on ``(folder, bucket)``.  A small slice lies in one bucket, a slice with more rows
than a file takes is spread over all, so it is written by many tasks in parallel.  Tasks stream their
sorted Arrow batches straight into the files: the per-file cost of a generic partitioned write (tens of
milliseconds of task time per file) would dominate.
"""

from __future__ import annotations

import json

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slicekeeper.functions.dates import lit_ts
from slicekeeper.functions.paths import legacy_path
from slicekeeper.operators import SLICE_KEY
from slicekeeper.sources.live_files import COMPRESSION

SLICE_ROWS = "_slice_rows"
SHARED_BY = "_shared_by"
SHARED_ROWS = "_shared_rows"
_HELPERS = (SLICE_ROWS, SHARED_BY, SHARED_ROWS)
ROWS_PER_WRITE_TASK = 2_000_000


def write_tasks(spark: SparkSession, rows: int | None) -> int:
    """Tasks for writing ``rows`` rows: the shuffle default, or more when there are many rows."""
    default = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(default, -(-int(rows or 0) // ROWS_PER_WRITE_TASK))


def share_files(slices: DataFrame, by: Column) -> DataFrame:
    """Let the ``slices`` (key and ``_slice_rows``) of one day with equal, non-null ``by`` share files."""
    together = Window.partitionBy("content_date", SHARED_BY)
    return slices.withColumn(SHARED_BY, by.cast("string")).withColumn(SHARED_ROWS, F.sum(SLICE_ROWS).over(together))


def runs_of_equal_keys(batch: pa.RecordBatch, keys: list[str]) -> list[tuple[tuple, int, int]]:
    """Each run of rows with equal, non-null ``keys`` as (key values, first row, number of rows)."""
    if not batch.num_rows:
        return []
    changes = pa.array([False] * (batch.num_rows - 1), pa.bool_())
    for name in keys:
        column = batch.column(name)
        changes = pc.or_(changes, pc.not_equal(column[1:], column[:-1]))
    starts = [0, *(i + 1 for i in pc.indices_nonzero(changes).to_pylist())]
    values = zip(*(batch.column(name).take(pa.array(starts)).to_pylist() for name in keys), strict=True)
    ends = [*starts[1:], batch.num_rows]
    return [(key, start, end - start) for key, start, end in zip(values, starts, ends, strict=True)]


def archive_schema(rows: DataFrame) -> T.StructType:
    """Schema of an archive dataset: the payload columns plus ``content_date`` and ``run_id``."""
    fields = [f for f in rows.schema.fields if f.name not in ("content_date", "run_id", *_HELPERS)]
    return T.StructType(fields + [T.StructField("run_id", T.StringType()), T.StructField("content_date", T.DateType())])


def schema_json(schema: T.StructType, exclude=("content_date", "run_id", *_HELPERS)) -> str:
    """The archived column list as JSON ``[{"name": ..., "type": ...}]``."""
    return json.dumps([{"name": f.name, "type": f.dataType.simpleString()} for f in schema.fields if f.name not in exclude])


def run_folder(root: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/run_id={run_id}"


# Characters Spark escapes (as %XX) in partition folder names.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')


WRITTEN_SCHEMA = T.StructType([
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("content_date", T.DateType()),
    T.StructField("bucket", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("file", T.StringType()),
])


def _slice_file_writer(folder: str, layout: list[str], payload: list[str]):
    """Stream sorted Arrow batches into one Parquet file per folder (the columns ``layout``) and bucket.

    Files are written under a hidden temporary name and moved into place when complete, and
    their names depend only on the folder and bucket, so a retried task replaces its own files.
    Each finished file is opened again from storage and the rows it holds of each slice are reported.
    """

    key_cols = [*layout, "_bucket"]
    names = [c for c in SLICE_KEY if c not in layout]
    escaped = frozenset(_ESCAPED)

    def escape(value: str) -> str:
        return "".join(f"%{ord(c):02X}" if (c in escaped or ord(c) < 0x20) else c for c in value)

    def run(batches):
        import uuid
        from collections import Counter

        import pyarrow.parquet as pq
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(folder)
        base = base.rstrip("/")
        state = {"key": None, "writer": None, "stream": None, "tmp": None, "final": None}
        done = []

        def stored_rows(path):
            with filesystem.open_input_file(path) as f:
                file = pq.ParquetFile(f)
                if not names:
                    return {(): file.metadata.num_rows}
                counts = Counter()
                for part in file.iter_batches(columns=names):
                    for name, _, length in runs_of_equal_keys(part, names):
                        counts[name] += length
                return counts

        def close():
            if state["writer"] is not None:
                state["writer"].close()
                state["stream"].close()  # object stores show a file only once its stream is closed
                filesystem.move(state["tmp"], state["final"])
                # read the finished file back from storage: what it holds is what is archived
                place = dict(zip(key_cols, state["key"], strict=True))
                for name, rows in stored_rows(state["final"]).items():
                    key = place | dict(zip(names, name, strict=True))
                    done.append((*[key[c] for c in SLICE_KEY], key["_bucket"], rows, state["final"]))
            state["writer"] = None

        def open_for(key, schema):
            *values, bucket = key
            slice_dir = "/".join([base, *[f"{name}={escape(str(value))}" for name, value in zip(layout, values, strict=True)]])
            filesystem.create_dir(slice_dir, recursive=True)
            state.update(key=key, final=f"{slice_dir}/part-{bucket:05d}.parquet",
                         tmp=f"{slice_dir}/.part-{bucket:05d}.{uuid.uuid4().hex}.tmp")
            state["stream"] = filesystem.open_output_stream(state["tmp"])
            state["writer"] = pq.ParquetWriter(state["stream"], schema, compression=COMPRESSION)

        def report():
            cols = list(zip(*done))
            done.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(cols[0], pa.string()), pa.array(cols[1], pa.string()), pa.array(cols[2], pa.date32()),
                 pa.array(cols[3], pa.int64()), pa.array(cols[4], pa.int64()), pa.array(cols[5], pa.string())],
                names=WRITTEN_SCHEMA.fieldNames())

        for batch in batches:
            data = batch.select(payload)
            for key, start, length in runs_of_equal_keys(batch, key_cols):
                if key != state["key"] or state["writer"] is None:
                    close()
                    open_for(key, data.schema)
                state["writer"].write_batch(data.slice(start, length))
            if len(done) >= 10_000:
                yield report()
        close()
        if done:
            yield report()

    return run


def commit_log(root: str, run_id: str) -> str:
    """Folder of a run's commit log: each file it wrote with its slices and the rows of each read back from it."""
    return f"{root.rstrip('/')}/_commits/run_id={run_id}"


def write_slices(rows: DataFrame, root: str, run_id: str, rows_per_file: int = 1_000_000,
                 num_partitions: int | None = None, force_spark_writer: bool = False) -> DataFrame:
    """Write ``rows`` (payload, ``content_date`` and optionally ``_slice_rows``) so that each slice can be read by itself.

    ``_slice_rows``, the slice's row count, sets how many files (and tasks) the slice is
    spread over; without it every slice is one file.  With the columns of ``share_files`` small
    slices of a day share files, else each has a folder of its own.  Spark hash partitions the rows on
    ``(folder, bucket)`` and sorts them within partitions; each task then streams its Arrow
    batches into the files, one open file at a time, and reads each slice's rows in the finished
    file back from storage.  Returns the run's commit log (one row per file and slice), written
    beside the data so it is computed once and survives the job.  Where pyarrow cannot open
    the storage (or ``force_spark_writer``), Spark's partitioned writer writes the same layout
    and the log is counted from the written files.
    """
    shared = SHARED_BY in rows.columns
    layout = [SHARED_BY, "content_date"] if shared else SLICE_KEY
    payload = [c for c in rows.columns if c not in (*layout, *_HELPERS)]
    hashed = [c for c in rows.columns if c not in _HELPERS]
    if SLICE_ROWS in rows.columns:
        buckets = F.greatest(F.lit(1), F.ceil(F.col(SHARED_ROWS if shared else SLICE_ROWS) / F.lit(rows_per_file))).cast("bigint")
        large = F.col(SLICE_ROWS) > rows_per_file
        salt = F.when(large, F.pmod(F.xxhash64(*hashed), buckets)).otherwise(F.pmod(F.xxhash64(*SLICE_KEY), buckets))
    else:
        salt = F.lit(0).cast("bigint")
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [*layout, "_bucket"]
    spread = (
        rows.withColumn("_bucket", salt.cast("bigint"))
        .repartition(n, *place)
        .sortWithinPartitions(*place, *[c for c in SLICE_KEY if c not in layout])
        .select(*place, *payload)
    )
    spark = rows.sparkSession
    root = qualified(spark, root)
    log = commit_log(root, run_id)
    if arrow_can_write(root) and not force_spark_writer:
        written = spread.mapInArrow(_slice_file_writer(run_folder(root, run_id), layout, payload), WRITTEN_SCHEMA)
        written.write.mode("overwrite").parquet(log)
    else:
        # storage pyarrow cannot open: Spark's own partitioned writer, same folder layout
        spread.drop("_bucket").write.mode("overwrite").option("maxRecordsPerFile", rows_per_file) \
            .option("compression", COMPRESSION).partitionBy(*layout).parquet(run_folder(root, run_id))
        stored = spark.read.schema(T.StructType([rows.schema[c] for c in payload])).parquet(run_folder(root, run_id))
        stored.groupBy(*SLICE_KEY, F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("rows")).select(
            *SLICE_KEY, F.lit(0).cast("bigint").alias("bucket"), F.col("rows").cast("bigint"), "file"
        ).write.mode("overwrite").parquet(log)
    return spark.read.parquet(log)


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme and host Spark would use for it.

    pyarrow takes a path without a scheme for the local disk, Spark for the cluster's default
    file system; both must write to the same place.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    full = hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hadoop).toString()
    return f"file://{full[5:]}" if full.startswith("file:/") and not full.startswith("file://") else full


def arrow_can_write(root: str) -> bool:
    """Whether pyarrow can open the storage behind ``root`` (local, S3, GCS, HDFS with libhdfs)."""
    try:
        from pyarrow import fs as pafs

        pafs.FileSystem.from_uri(root)
        return True
    except Exception:
        return False


def supersede_log(root: str, run_id: str) -> str:
    """Folder listing the slices whose earlier run folders ``run_id`` replaces."""
    return f"{root.rstrip('/')}/_supersedes/run_id={run_id}"


def live_runs(spark: SparkSession, root: str, slices: DataFrame) -> DataFrame:
    """``(slice key, run_id)`` of the run folders that hold each slice's archived rows now.

    ``slices`` carries ``run_ids`` in the order runs were recorded.  A run that re-archived a
    restored or tombstoned slice replaced it, so only that run and later ones count.
    """
    runs = slices.select(*SLICE_KEY, F.posexplode("run_ids").alias("pos", "run_id"))
    try:
        marks = spark.read.parquet(f"{root.rstrip('/')}/_supersedes")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        # no run has replaced any slice yet
        return runs.select(*SLICE_KEY, "run_id")
    first = runs.join(marks.select(*SLICE_KEY, "run_id"), [*SLICE_KEY, "run_id"], "left_semi") \
        .groupBy(*SLICE_KEY).agg(F.max("pos").alias("from_pos"))
    kept = runs.join(first, SLICE_KEY, "left").filter(F.col("from_pos").isNull() | (F.col("pos") >= F.col("from_pos")))
    return kept.select(*SLICE_KEY, "run_id")


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Index of an archive dataset: slice key, ``run_id``, rows and path of every file any run wrote."""
    schema = T.StructType([*WRITTEN_SCHEMA.fields, T.StructField("run_id", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/_commits")


def files_without_others(log: DataFrame, slices: DataFrame) -> DataFrame:
    """The rows of a commit log for files that hold nothing but ``slices``: only these may go with them."""
    others = log.join(slices.select(*SLICE_KEY), SLICE_KEY, "left_anti").select("file").distinct()
    return log.join(others, "file", "left_anti")


def stored_slice_counts(log: DataFrame) -> DataFrame:
    """Rows per slice as read back from storage, from a run's commit log."""
    return log.groupBy(*SLICE_KEY).agg(F.sum("rows").alias("actual_rows"))


def read_slices(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a whole archive dataset (all runs) with its declared types."""
    return spark.read.schema(schema).option("basePath", root).parquet(root).select(*[f"`{name}`" for name in schema.fieldNames()])


def read_run(spark: SparkSession, root: str, run_id: str, schema: T.StructType) -> DataFrame:
    """Read the folders one run wrote."""
    fields = [f for f in schema.fields if f.name != "run_id"]
    rows = spark.read.schema(T.StructType(fields)).parquet(run_folder(root, run_id))
    return rows.select(*[f"`{f.name}`" for f in fields], F.lit(run_id).alias("run_id"))


def column_types(columns_json: str) -> dict[str, str]:
    """The column list of a manifest row as name -> type."""
    return {c["name"]: c["type"] for c in json.loads(columns_json)}


def stored_parts(spark: SparkSession, root: str, run_ids: list[str], columns_json: str, merged: list[str] = ()) -> DataFrame:
    """What several runs wrote in one column layout, with ``run_id``, ``content_date``, and each row's ``_file`` and ``_bytes``.

    With ``merged``, folders of files that hold many slices are read in place of the runs' own folders.
    """
    names = {f"`{name.replace('`', '``')}`": kind for name, kind in column_types(columns_json).items()}
    ddl = ", ".join(f"{name} {kind}" for name, kind in names.items())
    reader = spark.read.schema(f"{ddl}, run_id string, content_date date")
    if merged:
        rows = reader.parquet(*merged)
    else:
        rows = reader.option("basePath", root).parquet(*[run_folder(root, run_id) for run_id in run_ids])
    place = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_size").alias("_bytes")]
    return rows.select(*names, "run_id", "content_date", *place)


def read_runs(spark: SparkSession, root: str, run_ids: list[str], columns_json: str, target: T.StructType,
              merged: list[str] = ()) -> DataFrame:
    """``stored_parts`` in the columns and types of ``target``.

    Columns go by name: those the layout lacks are NULL, those ``target`` lacks are dropped.  ``_unfit``
    tells whether a value was lost because it does not fit its present type.  ``run_id`` and
    ``content_date`` come along.
    """
    layout = column_types(columns_json)
    rows = stored_parts(spark, root, run_ids, columns_json, merged)
    unfit, columns = F.lit(False), []
    for field in target.fields:
        kind = field.dataType.simpleString()
        value = F.col(f"`{field.name}`") if field.name in layout else F.lit(None).cast(kind)
        if layout.get(field.name, kind) != kind:
            unfit = unfit | (value.isNotNull() & value.try_cast(kind).isNull())
            value = value.try_cast(kind)
        columns.append(value.alias(field.name))
    return rows.select(*columns, "run_id", "content_date", unfit.alias("_unfit"))


def merged_root(root: str) -> str:
    """Folder below which merged files of the archive at ``root`` lie."""
    return f"{root.rstrip('/')}/_merged"


def is_merged(path) -> F.Column:
    """Whether a part's path in the manifest names a folder of merged files."""
    return F.coalesce(path.contains("/_merged/"), F.lit(False))


def slice_row_counts(archived: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rows per slice as stored; with ``run_id``, only that run's folders (partition pruned)."""
    if run_id is not None:
        archived = archived.filter(F.col("run_id") == run_id)
    return archived.groupBy(*SLICE_KEY).agg(F.count(F.lit(1)).alias("actual_rows"))


def export_slices(spark: SparkSession, rows: DataFrame, root: str, run_id: str, tasks: int | None = None) -> DataFrame:
    """Write every slice of ``rows`` under ``root`` with ``tasks`` tasks and return the rows read back per slice."""
    back = stored_slice_counts(write_slices(rows, root, run_id, num_partitions=tasks))
    return back.select(*SLICE_KEY, F.col("actual_rows").cast("bigint").alias("rows_written"))


def slice_manifest(slices: DataFrame, run_ts, path: F.Column | None = None, root: str = "") -> DataFrame:
    """Manifest rows for archived slices: policy, count, whole-table flag, path, time, template.

    ``slices`` carries the slice key, ``policy_id``, ``entity``, ``template`` and ``rows``.
    Without an explicit ``path`` column the old layout's file name under ``root`` is used.
    """
    if path is None:
        path = legacy_path(root, F.col("schema_name"), F.col("content_date"), F.col("table_name"))
    return slices.select(
        F.col("policy_id").cast("int").alias("policy_id"),
        "schema_name", "table_name", "content_date",
        (F.col("entity") == "table").alias("whole_table"),
        path.alias("path"),
        F.col("rows").cast("bigint").alias("content_rows"),
        lit_ts(run_ts).alias("archived_at"),
        F.col("template"),
    )


def reconcile_counts(expected: DataFrame, actual: DataFrame, key: list[str] = SLICE_KEY) -> DataFrame:
    """Compare expected and actual counts per key: ``ok``, ``mismatch``, ``missing`` or ``extra``."""
    j = expected.select(*key, "expected_rows").join(actual.select(*key, "actual_rows"), key, "full_outer")
    status = (
        F.when(F.col("actual_rows").isNull(), "missing")
        .when(F.col("expected_rows").isNull(), "extra")
        .when(F.col("expected_rows") == F.col("actual_rows"), "ok")
        .otherwise("mismatch")
    )
    return j.withColumn("status", status)
