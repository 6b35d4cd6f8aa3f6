"""Near-duplicate documents by 64-bit SimHash, found through deletion-variant signatures.

Fingerprints within ``distance`` bits are found by cutting them into so few segments that one
segment of any such pair differs by at most one bit. A segment with one position wiped out (a
one-wildcard variant) is then equal on both sides, so an equality join finds the pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slicekeeper.llm.common import pinned, read_table
from slicekeeper.llm.components import connected_components
from slicekeeper.llm.exact_dedup import keep_rows

BITS = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """The majority of each bit over the hashes of all runs of ``shingle`` words, as a signed long.

    Words are separated by ASCII white space, A-Z count as a-z. Fewer words form one run; no words
    give zero. Hashes are counted in slices, so a very long text needs little memory.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 15):
        part = hashes[i : i + (1 << 15)].view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(hashes)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, ``text_mark`` (64-bit hash of the text) and ``print`` of every row; NULL texts count as empty."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text, shingle) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_mark"], pa.array(prints, pa.int64())], names=["doc_id", "text_mark", "print"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_mark"), F.coalesce("text", F.lit("")).cast("binary").alias("text")
    )
    return texts.mapInArrow(judge, f"doc_id {kind}, text_mark long, print long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _segments(distance: int) -> list[range]:
    """The bit positions of each segment: one segment of any linked pair differs by at most one bit."""
    count = distance // 2 + 1
    return [range(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]


def _signatures(prints: DataFrame, masks: list[tuple[int, int]], *carried: str) -> DataFrame:
    """Each print once per mask: its ``segment``, the mask's number ``variant`` and the bits it keeps."""
    table = F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).cast("long").alias("mask")) for s, m in masks])
    return prints.select("print", *carried, F.posexplode(table).alias("variant", "kept")).select(
        "print", *carried, "kept.segment", "variant", F.col("print").bitwiseAND(F.col("kept.mask")).alias("signature")
    )


def link_prints(prints: DataFrame, distance: int, largest_bucket: int = 64) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``print`` values at most ``distance`` bits apart.

    Prints sharing a signature are compared pairwise while at most ``largest_bucket`` of them do.
    Larger buckets are not compared pairwise: their prints are keyed by every choice of ``distance``
    wiped positions. At most 2^distance prints share such a key, all of them within the distance, so
    a link to the smallest connects them. The links then grow with the prints, not with their pairs.
    """
    segments = _segments(distance)
    whole = [(s, _signed(sum(1 << i for i in bits))) for s, bits in enumerate(segments)]
    wiped = [(s, _signed(sum(1 << i for i in bits if i != gone))) for s, bits in enumerate(segments) for gone in bits]
    keyed = _signatures(prints, wiped)
    # The bucket of a one-wildcard signature holds the prints of two segment values, one bit apart.
    crowded = pinned(
        _signatures(prints, whole)
        .groupBy("segment", "signature")
        .agg(F.count("*").alias("prints"))
        .where(F.col("prints") > largest_bucket // 2)
        .select("segment", F.col("signature").alias("print")),
        "crowded",
    )
    some_crowded = not crowded.isEmpty()
    if some_crowded:
        hot = pinned(
            _signatures(crowded.withColumnRenamed("segment", "own").select("print", "own"), wiped, "own")
            .where("own = segment")
            .select("variant", "signature")
            .distinct(),
            "crowded-signatures",
        )
        inside = keyed.join(hot, ["variant", "signature"], "left_semi").select("print").distinct()
        keyed = keyed.join(hot, ["variant", "signature"], "left_anti")
    other = keyed.select("variant", "signature", F.col("print").alias("other"))
    apart = F.bit_count(F.col("print").bitwiseXOR(F.col("other")))
    # Each print stands here under all its signatures, which Spark's size estimate leaves out: unasked it would
    # broadcast a side many times larger than it takes it for.
    links = (
        keyed.join(other.hint("merge"), ["variant", "signature"])
        .where((F.col("print") < F.col("other")) & (apart <= distance))
        .select(F.col("print").alias("a"), F.col("other").alias("b"))
    )
    return links.unionByName(_link_crowded(inside, distance)) if some_crowded else links


def _link_crowded(prints: DataFrame, distance: int) -> DataFrame:
    """Links every print to the smallest one that differs at the same ``distance`` positions only."""
    masks = np.array(
        [_signed((1 << BITS) - 1 - sum(1 << i for i in gone)) for gone in combinations(range(BITS), distance)], np.int64
    )

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = np.arange(len(masks), dtype=np.int32)
        for batch in batches:
            values = batch["print"].to_numpy()
            for i in range(0, len(values), 64):
                part = values[i : i + 64]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(part, len(masks))),
                        pa.array(np.tile(number, len(part))),
                        pa.array((part[:, None] & masks).ravel()),
                    ],
                    names=["print", "variant", "signature"],
                )

    keyed = prints.mapInArrow(spread, "print long, variant int, signature long")
    # A signature leaves 2^distance possible prints: that bounds each list.
    together = keyed.groupBy("variant", "signature").agg(F.min("print").alias("a"), F.max("print").alias("z"), F.collect_set("print").alias("all"))
    return together.where("a <> z").select("a", F.explode("all").alias("b")).where("a <> b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``text_mark``, ``print``, ``component_id`` and ``kept`` for every row of ``docs``.

    Documents whose fingerprints differ by at most ``distance`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Texts without words share the fingerprint zero.
    ``kept`` marks one row per component, its smallest id; NULL ids come last, and a component of
    NULL ids only has a NULL id.
    """
    rows = pinned(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_mark")).alias("first")
    prints = pinned(rows.groupBy("print").agg(first), "prints")
    # Every print is looked up under many signatures, so a small table still makes work for all cores.
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, prints.count() // 100_000)
    roots = connected_components(link_prints(prints.select("print").repartition(tasks, "print"), distance))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    # Both tables below are written out, so that Spark can split a component or print that holds many rows.
    groups = pinned(rooted.groupBy("root").agg(F.min("first").alias("least")), "components")
    named = pinned(rooted.join(groups, "root").select("print", F.col("least").alias("first")), "named-prints")
    return rows.join(named, "print").select(
        "doc_id",
        "text_mark",
        "print",
        F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_mark") == F.col("first.text_mark"))).alias("kept"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the near-duplicate component it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate component, with all its columns: the one with the smallest id.

    NULL and empty texts, and others without words, are near-duplicates of each other. Of repeated rows one stays.
    """
    stays = near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"))
    return keep_rows(docs, stays.distinct())
