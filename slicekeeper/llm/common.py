"""Session settings, pinned intermediate tables and bounded samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.session import new_work_dir, prepare

# Python tasks receive texts in small Arrow batches, so one batch of very long texts fits in memory.
_ARROW_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open ``<folder>/<name>.parquet`` after applying the session settings the operators rely on."""
    prepare(spark)
    for key, value in _ARROW_CONF.items():
        spark.conf.set(key, value)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def pinned(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then see the same rows whatever happens to the executors that made them, and
    generated values (row numbers, random keys) never change between two uses.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """``names``, each with underscores added until ``df`` has no column of that name in any case."""
    taken, free = {name.lower() for name in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        free.append(name)
    return free


def bucket(column: Column, buckets: int) -> Column:
    """The CRC-32 of the value written as text, modulo ``buckets``; NULL for a NULL value."""
    return F.crc32(column.cast("string")) % buckets


def training_sample(docs: DataFrame, label: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled documents as (text binary, label string), spread evenly by hashed id.

    Only ids are ranked; the texts of the chosen ids are then fetched with one filtered scan. The
    id list holds at most ``rows`` values, which is what makes it safe to broadcast.
    """
    labelled = docs.where(label.isNotNull() & F.col("doc_id").isNotNull())
    chosen = (
        labelled.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return (
        labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
        .select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), label.cast("string").alias("label"))
        .dropDuplicates(["doc_id"])
        .drop("doc_id")
    )
