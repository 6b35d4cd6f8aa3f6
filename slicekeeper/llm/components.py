"""Connected components of a link table that never leaves the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from slicekeeper.llm.common import pinned


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node with a link to another.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and self-links do not matter,
    rows with NULLs are ignored. Each round hangs every node's neighbours below its smallest
    neighbour, first the larger ones, then the smaller ones, until only stars remain; the number of
    rounds grows with the logarithm of the node count. Every round is written to the shared folder.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    links, before = _round(links, "links")
    while before[0]:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Written out, so that Spark can split the neighbours of a node with very many over several tasks.
        least = pinned(both.groupBy("node").agg(F.least(F.min("root"), "node").alias("least")), "least")
        larger = (
            both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        ).distinct()
        least = pinned(larger.groupBy("node").agg(F.min("root").alias("least")), "least")
        smaller = larger.join(least, "node")
        links, after = _round(
            smaller.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .unionByName(least.select("node", F.col("least").alias("root")))
            .distinct(),
            "links",
        )
        if after == before:
            break
        before = after
    return links


def _round(links: DataFrame, label: str) -> tuple[DataFrame, tuple]:
    """Pin the links; their count and a checksum tell whether a round changed them."""
    seen = Observation()
    watched = links.observe(seen, F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "root")).alias("sum"))
    stored = pinned(watched, label)
    found = seen.get
    return stored, (found["n"], found["sum"])
