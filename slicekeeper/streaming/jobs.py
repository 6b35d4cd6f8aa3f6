"""Streaming jobs over file sources, run to completion with ``trigger(availableNow=True)``.

Every job keeps its progress in a checkpoint folder: stopping and starting it again with the
same checkpoint resumes where it stopped, without losing or repeating rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slicekeeper import session
from slicekeeper.functions.calendar import in_window
from slicekeeper.functions.dates import lit_ts
from slicekeeper.operators import SLICE_KEY
from slicekeeper.operators import archive as arc
from slicekeeper.operators import manifest as man
from slicekeeper.plans.common import materialize
from slicekeeper.plans.record import RunRecord

TAG_COLUMNS = ["log_id", "logged_at", "inside"]


def _run(query) -> None:
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def calendar_tag_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                        kind, days, start_s, stop_s, files_per_batch: int = 1) -> DataFrame:
    """Tag streamed log events with the calendar window, judged by their own ``logged_at``.

    The Parquet sink commits each batch once through its metadata log, so a restart from the
    checkpoint neither repeats nor loses rows.  Returns the sink's content.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    tagged = stream.select("log_id", "logged_at", in_window(F.col("logged_at"), kind, days, start_s, stop_s).alias("inside"))
    q = (tagged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    _run(q)
    return spark.read.parquet(sink).select(*TAG_COLUMNS)


KEPT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("source_key", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])
STATE_SCHEMA = T.StructType([T.StructField("last_kept", T.LongType())])


def _throttle_state(period: int, lateness_s: int):
    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        pdf = pd.concat(list(batches), ignore_index=True)
        pdf = pdf.sort_values(["received_at", "log_id"], kind="mergesort")
        last = state.get[0] if state.exists else None
        keep = []
        for sec in pdf["sec"].to_numpy():
            if last is None or sec - last > period:
                keep.append(True)
                last = int(sec)
            else:
                keep.append(False)
        # From then on every event that may still arrive lies more than a period after the last kept one.
        idle_ms = (last + period + 1 + lateness_s) * 1000
        if idle_ms > state.getCurrentWatermarkMs():
            state.update((last,))
            state.setTimeoutTimestamp(idle_ms)
        elif state.exists:
            state.remove()
        kept = pdf[pd.Series(keep, index=pdf.index)]
        yield kept[["log_id", "source_key", "logged_at"]]

    return step


def throttle_stream(spark: SparkSession, source: str, schema: T.StructType, sink: str, checkpoint: str,
                    period: int = 60, files_per_batch: int = 1, lateness_days: int = 60) -> DataFrame:
    """Per-key throttle over a log stream, with the last kept second of each key as state.

    Within a batch a key's events are judged in arrival order (``received_at``, then id);
    an event is kept when the key has no state or its whole-second ``logged_at`` is more than
    ``period`` after the state.  Late events not after the state are dropped.

    Events arrive at most ``lateness_days`` after they were logged, and so much out of order.  A key
    whose state can no longer hide any such event is forgotten, so state grows with the keys of that
    time, not with all keys ever seen.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    e = stream.filter(F.col("logged_at").isNotNull()).select(
        "log_id", "source_key", "logged_at", "received_at",
        F.floor(F.unix_micros("logged_at") / 1_000_000).cast("bigint").alias("sec"))
    kept = e.withWatermark("received_at", f"{lateness_days} days").groupBy("source_key").applyInPandasWithState(
        _throttle_state(int(period), lateness_days * 86_400), KEPT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    q = (kept.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(sink))
    _run(q)
    return spark.read.parquet(sink)


@session.in_steps
def archive_stream(spark: SparkSession, source: str, schema: T.StructType, work: DataFrame, held: DataFrame,
                   date_cols: list[str], archive_root: str, parts_log: str, checkpoint: str,
                   files_per_batch: int = 1, manifest: DataFrame | None = None, manifests: str | None = None,
                   run_ts: dt.datetime | None = None, merge_every: int = 100) -> DataFrame:
    """Archive streamed call records into day slices and keep per-slice counts current.

    ``work`` is the worklist of archiving policies (``schema_name``, ``table_name``, ``policy_id``,
    ``date_col``, ``cutoff``, and for a manifest ``entity`` and ``template``); ``held`` the slice keys
    under a restore hold; ``date_cols`` the date columns the policies name.  ``archive_root`` ends with
    the name of the payload table.

    Each batch appends its due rows to the slices under its own ``batch-<id>`` run folder and writes
    what it added to each slice under ``batch_id=<id>`` of ``parts_log``; a replayed batch overwrites
    both, so counts stay exact across restarts.  Late rows simply land in a later batch of their slice.
    The worklist, the held keys and the manifest are pinned beside the checkpoint when the stream first
    starts, and stay the same for its whole life.

    With ``manifest``, the manifest as it was before the stream began, versions of it are kept under
    ``manifests``.  A batch writes only its own parts; they are merged into a new version every
    ``merge_every`` batches and when the stream ends.  See ``latest_manifest``.
    Returns the per-slice counts summed over all batches.
    """
    record = RunRecord(spark, f"{checkpoint.rstrip('/')}-inputs")
    columns = [c for c in ("schema_name", "table_name", "policy_id", "date_col", "cutoff", "entity", "template") if c in work.columns]
    work = record.step("work", lambda: work.select(*columns))
    held = record.step("held", lambda: held.select(*SLICE_KEY))
    if manifest is not None:
        manifest = record.step("manifest", lambda: man.with_parts(man.normalize_manifest(manifest)))
    date_cols = [c for c in date_cols if c in schema.fieldNames()]
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    owners = work.select("schema_name", "table_name", "policy_id")
    parts_log, done = parts_log.rstrip("/"), []

    def merge(batch_id: int) -> None:
        older = latest_manifest(spark, manifests, parts_log, batch_id) or man.upsert_manifest(
            manifest, spark.read.parquet(parts_log).filter(F.col("batch_id") <= batch_id))
        older.write.mode("overwrite").parquet(_manifest_version(manifests, batch_id))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parts = []
        for c in date_cols:
            w = work.filter(F.col("date_col") == c).select("schema_name", "table_name", "cutoff")
            keyed = batch.withColumn("content_date", F.to_date(F.col(c)))
            parts.append(keyed.join(w, ["schema_name", "table_name"]).filter(F.col("content_date") < F.col("cutoff")))
        due = reduce(DataFrame.unionByName, parts).join(held, SLICE_KEY, "left_anti")
        # Reads only the key and date columns; a slice holding much of the batch is then split over tasks.
        sizes = due.groupBy(*SLICE_KEY).agg(F.count("*").alias(arc.SLICE_ROWS)).join(owners, ["schema_name", "table_name"])
        sizes = arc.share_files(sizes, F.col("policy_id")).drop("policy_id")
        sizes = materialize(spark, sizes, f"{record.folder}/sizes/batch_id={batch_id}")
        rows = due.select(*schema.fieldNames(), "content_date").join(sizes, SLICE_KEY)
        tasks = arc.write_tasks(spark, sizes.agg(F.sum(arc.SLICE_ROWS)).first()[0])
        counts = arc.stored_slice_counts(arc.write_slices(rows, archive_root, f"batch-{batch_id}", num_partitions=tasks))
        new_parts(counts, work, archive_root, f"batch-{batch_id}", arc.schema_json(schema), run_ts).write.mode("overwrite").parquet(
            f"{parts_log}/batch_id={batch_id}")
        done.append(batch_id)
        if manifest is not None and batch_id % merge_every == merge_every - 1:
            merge(batch_id)

    q = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    _run(q)
    if manifest is not None and done and done[-1] % merge_every != merge_every - 1:
        merge(done[-1])
    log = spark.read.parquet(parts_log)
    return log.groupBy("policy_id", *SLICE_KEY).agg(F.sum("content_rows").cast("bigint").alias("content_rows"))


def _manifest_version(manifests: str, batch_id: int) -> str:
    return f"{manifests.rstrip('/')}/batch-{batch_id:012d}"


def latest_manifest(spark: SparkSession, manifests: str, parts_log: str, before: int | None = None) -> DataFrame | None:
    """The manifest after the last finished batch: its newest version and the parts logged since.

    With ``before``, versions of that batch and later ones do not count, nor do later parts.  NULL if
    there is no version.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{manifests.rstrip('/')}/batch-*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    versions = {int(path.rsplit("-", 1)[1]): path for path in (status.getPath().getParent().toString() for status in found)}
    versions = {number: path for number, path in versions.items() if before is None or number < before}
    if not versions:
        return None
    newest = max(versions)
    log = spark.read.parquet(parts_log).filter(F.col("batch_id") > newest)
    if before is not None:
        log = log.filter(F.col("batch_id") <= before)
    return man.upsert_manifest(spark.read.parquet(versions[newest]), log)


def new_parts(counts: DataFrame, work: DataFrame, archive_root: str, run_id: str, columns_json: str, run_ts) -> DataFrame:
    """What one batch added to each slice, as the manifest records it."""
    owners = work.select("schema_name", "table_name", "policy_id",
                         *[F.col(c) if c in work.columns else F.lit(None).cast("string").alias(c) for c in ("entity", "template")])
    root = archive_root.rstrip("/")
    return counts.join(owners, ["schema_name", "table_name"]).select(
        "policy_id", *SLICE_KEY, (F.col("entity") == "table").alias("whole_table"), F.lit(root).alias("path"),
        F.col("actual_rows").cast("bigint").alias("content_rows"),
        (F.current_timestamp() if run_ts is None else lit_ts(run_ts)).alias("archived_at"), "template",
        F.lit(columns_json).alias("schema_json"), F.lit(run_id).alias("run_id"), F.lit(root.rsplit("/", 1)[-1]).alias("source"),
    )
