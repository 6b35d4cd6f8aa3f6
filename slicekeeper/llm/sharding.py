"""A uniform random shuffle into shards of exact sizes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicekeeper.llm.common import pinned, read_table


def draw_hypergeometric(rng: np.random.Generator, marked: int, unmarked: int, drawn: int) -> int:
    """How many of ``drawn`` items taken without replacement are marked, for populations of any size.

    Probabilities follow from their ratios, starting at the likeliest count; counts over twelve
    standard deviations away are left out, whose chance is below what a double can show beside 1.
    """
    total = marked + unmarked
    low, high = max(0, drawn - unmarked), min(marked, drawn)
    if low == high:
        return low
    share = marked / total
    spread = (drawn * share * (1 - share) * (total - drawn) / max(1, total - 1)) ** 0.5
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))
    low, high = max(low, mode - int(12 * spread) - 20), min(high, mode + int(12 * spread) + 20)
    k = np.arange(low, high, dtype=float)
    steps = np.log(marked - k) + np.log(drawn - k) - np.log(k + 1) - np.log(unmarked - drawn + k + 1)
    chances = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(chances - chances.max()))
    return low + int(np.searchsorted(sums, rng.random() * sums[-1], side="right"))


def communication_matrix(parts: list[int], shards: list[int], seed: int) -> np.ndarray:
    """How many rows each part sends to each shard, distributed as in a uniform shuffle of all rows."""
    rng, room = np.random.default_rng(seed), list(shards)
    matrix = np.zeros((len(parts), len(shards)), np.int64)
    for i, rows in enumerate(parts):
        for j in range(len(shards)):
            matrix[i, j] = draw_hypergeometric(rng, room[j], sum(room[j + 1 :]), rows)
            room[j] -= int(matrix[i, j])
            rows -= int(matrix[i, j])
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17, block_rows: int = 1_000_000) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row: a uniform shuffle into shards whose sizes differ by at most one.

    The driver sees one row count per input partition. Each partition is permuted and dealt out by its
    drawn counts; within a shard, rows are permuted again in blocks of about ``block_rows``. ``slot``
    counts from 0 without gaps. All columns are carried; repeated rows are rows of their own.
    """
    spark = rows.sparkSession
    dealt = pinned(
        rows.withColumns({"_part": F.spark_partition_id(), "_first_key": F.rand(seed), "_second_key": F.rand(seed + 1)}),
        "shards",
    )
    counts = sorted((r["_part"], r["count"]) for r in dealt.groupBy("_part").count().collect())
    total = sum(n for _, n in counts)
    sizes = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = communication_matrix([n for _, n in counts], sizes, seed)
    ends = matrix.cumsum(axis=1)
    plan = spark.createDataFrame(
        [(part, ends[i].tolist()) for i, (part, _) in enumerate(counts)], "_part int, _ends array<long>"
    )
    local = F.row_number().over(Window.partitionBy("_part").orderBy("_first_key", "_second_key"))
    sent = dealt.withColumn("_rank", local).join(plan, "_part")
    shard = F.size(F.filter("_ends", lambda end: end < F.col("_rank")))
    blocks = max(1, -(-total // shards // block_rows))
    sent = sent.withColumns({"shard": shard, "_block": F.floor(F.col("_second_key") * blocks)}).drop("_ends", "_rank", "_part")
    tallies = sent.groupBy("shard", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tallies.select("shard", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("shard", "_block").orderBy("_second_key", "_first_key"))
    return (
        sent.withColumn("_within", within)
        .join(firsts, ["shard", "_block"])
        .withColumn("slot", F.col("_first") + F.col("_within") - 1)
        .drop("_block", "_first", "_within", "_first_key", "_second_key")
    )


def sharded_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """The shard and place of every document; shards hold equally many documents, give or take one."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(docs, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
