"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicekeeper.llm.bpe import ByteEncoder, tokenizer_file
from slicekeeper.llm.common import pinned, read_table

END_OF_DOCUMENT = (2).to_bytes(4, "little")
PIECES = "doc_id {}, piece int, start long, length long, ids binary"


def tokenised_pieces(docs: DataFrame, capacity: int = 1024, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Token ids of every document and its end mark, cut into pieces of at most ``capacity`` tokens.

    Only longer documents are cut, all pieces but the first being full. A NULL text counts as empty
    and leaves the end mark alone. Repeated rows give repeated pieces.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_file(tokenizer))
        for batch in batches:
            for begin in range(0, len(batch), 256):
                part = batch.slice(begin, 256)
                rows, numbers, starts, lengths, ids = [], [], [], [], []
                for row, found in enumerate(map(encoder.encode, part["text"].to_pylist())):
                    found += END_OF_DOCUMENT
                    total = len(found) // 4
                    edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    if total < capacity:
                        edges = [0, total]
                    for number, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        rows.append(row)
                        numbers.append(number)
                        starts.append(a)
                        lengths.append(b - a)
                        ids.append(found[4 * a : 4 * b])
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(pa.array(rows, pa.int32())),
                        pa.array(numbers, pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(lengths, pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, PIECES.format(docs.schema["doc_id"].dataType.simpleString()))


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as (length, first rank, past last rank, first sequence, offset).

    Pieces of one length are interchangeable, so each step moves many at once: the longest unplaced
    pieces go to the smallest gap that holds them and fill sequence after sequence with that gap, the
    last one perhaps in part. New sequences open only when no gap fits. The gaps left are those of best
    fit piece by piece. The plan grows with ``capacity``, not with the number of pieces.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity)]
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            gap = next((g for g in range(length, capacity) if gaps[g]), capacity)
            each = min(gap // length, total - rank)
            used = (total - rank) // each
            if gap == capacity:
                first = opened
                opened += used
            else:
                first, free = gaps[gap].pop()
                used = min(free, used)
                if used < free:
                    gaps[gap].append((first + used, free - used))
            for place in range(each):
                plan.append((length, rank, rank + used, first, capacity - gap + place * length))
                rank += used
            if gap > each * length:
                gaps[gap - each * length].append((first, used))
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``, which has a ``length`` of 1 to ``capacity``.

    All other columns are carried along. Sequences fill from offset 0 without gaps between pieces;
    full pieces have sequences of their own, with negative numbers. Empty input gives an empty result.
    """
    spark = pieces.sparkSession
    rows = pinned(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    full = F.col("length") >= capacity
    short = rows.where(~full).select("length", "_row", F.shiftright("_row", 33).alias("_task"))
    # Ranks within a length: counts by task give each task's first rank, so no task sees a whole length.
    tallies = short.groupBy("length", "_task").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = tallies.select("length", "_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy("length", "_task").orderBy("_row")) - 1
    ranked = short.withColumn("_within", within).join(firsts, ["length", "_task"])
    counts = {r["length"]: r["n"] for r in tallies.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, capacity), "length long, _from long, _to long, _sequence long, _offset long"
    )
    rank = F.col("_first") + F.col("_within")
    placed = (
        ranked.join(F.broadcast(plan), "length")  # a few rows for each possible length
        .where((rank >= F.col("_from")) & (rank < F.col("_to")))
        .select("_row", (F.col("_sequence") + rank - F.col("_from")).alias("sequence_id"), F.col("_offset").alias("offset"))
    )
    return (
        rows.where(~full).join(placed, "_row")
        .unionByName(rows.where(full).withColumns({"sequence_id": -1 - F.col("_row"), "offset": F.lit(0).cast("long")}))
        .drop("_row")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences, with a checksum of its token ids."""
    pieces = tokenised_pieces(read_table(spark, folder, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
