"""Allow or block pages by rules, and judge the hosts no rule covers by their links.

Trust flows along links from hosts with allowed pages (personalised PageRank); distrust flows against
them from hosts with blocked pages, since linking to bad hosts speaks against a host. A subdomain and
its parent domain count as linking to each other, up to the domain that its owner registered.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm.common import pinned, read_table


class Rule(NamedTuple):
    """Applies to ``host`` and its subdomains where the url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]

_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z lower-cased; empty for NULL or another form."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, _URL, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest matching rule as a struct of ``rule`` and ``verdict``, or NULL. Meant for short rule lists."""
    chosen = F.lit(None)
    for rule in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, found).otherwise(chosen)
    return chosen


@cache
def public_suffixes() -> frozenset[str]:
    """Rules of the Public Suffix List kept beside this module, non-ASCII ones also as they stand in urls."""
    lines = (files(__package__) / "public_suffix_list.dat").read_text("utf-8").splitlines()
    rules = {line.split()[0] for line in lines if line.strip() and not line.startswith("//")}
    return frozenset(rules | {rule.encode("idna").decode() for rule in rules if not rule.isascii()})


def parent_domains(host: str, suffixes: frozenset[str]) -> list[str]:
    """The domains above ``host``, nearest first, down to the registrable one: a public suffix and one label.

    ``suffixes`` follows the Public Suffix List: ``*.`` stands for any label, ``!`` marks an exception.
    Where no rule fits, the last label is the suffix. Addresses, and names longer than the 253
    characters that DNS allows, have no parents. A port stays with the name.
    """
    name = re.sub(r":\d*$", "", host)
    if len(name) > 253 or re.fullmatch(r"[\d.]+|\[.*", name):
        return []
    labels, parts = name.split("."), host.split(".")
    tails = [".".join(labels[i:]) for i in range(len(labels))]
    shared = 1
    for i, (tail, above) in enumerate(zip(tails, [*tails[1:], ""], strict=True)):
        if f"!{tail}" in suffixes:
            shared = len(labels) - i - 1
            break
        if tail in suffixes or f"*.{above}" in suffixes:
            shared = len(labels) - i
            break
    return [".".join(parts[i:]) for i in range(1, len(parts) - shared)]


def host_links(pages: DataFrame, suffixes: frozenset[str]) -> DataFrame:
    """``source``, ``target`` and ``weight`` between different hosts; ``pages`` has ``host`` and ``html``."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = [[host, *parent_domains(host, suffixes)] for host in batch["source"].to_pylist()]
            steps = {step for chain in chains for step in zip(chain, chain[1:], strict=False)}
            below, above = zip(*steps, strict=True) if steps else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(below, pa.string()), pa.array(above, pa.string())], names=["below", "above"])

    linked = pages.select(
        F.col("host").alias("source"),
        F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1)))).alias("target"),
    ).select("source", lower_ascii(F.col("target")).alias("target"))
    links = linked.where("source <> target and source <> ''").groupBy("source", "target").agg(F.count("*").cast("double").alias("weight"))
    hosts = links.select("source").unionByName(links.select(F.col("target").alias("source"))).unionByName(pages.select(F.col("host").alias("source")))
    steps = hosts.distinct().mapInArrow(climb, "below string, above string").distinct()
    one = F.lit(1.0).alias("weight")
    return links.unionByName(steps.select(F.col("below").alias("source"), F.col("above").alias("target"), one)).unionByName(
        steps.select(F.col("above").alias("source"), F.col("below").alias("target"), one)
    )


def propagate(links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """``host``, ``trust`` and ``distrust`` that flow from ``seeds`` (``host``, ``trusted``, ``blocked``).

    Both flows run at once, distrust over the reversed links, until four steps reach no further host and
    change no host's rank by more than ``tolerance`` of it. Every fourth step is written to the shared folder.
    """
    both = links.withColumn("kind", F.lit("trust")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight", F.lit("distrust").alias("kind"))
    )
    out = both.groupBy("kind", "source").agg(F.sum("weight").alias("out"))
    edges = pinned(
        both.join(out, ["kind", "source"]).select("kind", F.col("source").alias("host"), "target", (F.col("weight") / F.col("out")).alias("share")),
        "host-links",
    )
    sums = seeds.agg(F.sum("trusted").alias("t"), F.sum("blocked").alias("b")).first()
    start = pinned(
        seeds.select("host", F.lit("trust").alias("kind"), (F.col("trusted") / F.lit(float(sums["t"] or 1))).alias("seed"))
        .unionByName(seeds.select("host", F.lit("distrust").alias("kind"), (F.col("blocked") / F.lit(float(sums["b"] or 1))).alias("seed")))
        .where("seed > 0"),
        "host-seeds",
    )
    rank = start.withColumnRenamed("seed", "rank")
    kept = start.select("kind", "host", ((1 - damping) * F.col("seed")).alias("rank"))
    unsettled = 1
    while unsettled:
        before = rank
        for _ in range(4):
            moved = edges.join(rank, ["kind", "host"]).select("kind", F.col("target").alias("host"), (damping * F.col("rank") * F.col("share")).alias("rank"))
            rank = moved.unionByName(kept).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        both = rank.withColumn("before", F.lit(0.0)).unionByName(before.select("kind", "host", F.lit(0.0).alias("rank"), F.col("rank").alias("before")))
        compared = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("before").alias("before"))
        seen = Observation()
        moves = F.abs(F.col("rank") - F.col("before")) > tolerance * F.col("rank") + 1e-300  # the least a double can settle
        rank = pinned(compared.observe(seen, F.count_if(moves).alias("n")).drop("before"), "host-ranks")
        unsettled = seen.get["n"]
    score = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    return rank.groupBy("host").agg(score("trust"), score("distrust"))


def judge_pages(
    pages: DataFrame, rules: list[Rule] = RULES, most_distrust: float = 0.5, suffixes: frozenset[str] | None = None
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every row of ``pages``.

    The longest rule that fits decides. Elsewhere a host is blocked when distrust makes up more than
    ``most_distrust`` of what reaches it; a host that neither flow reaches is allowed. A NULL url, or
    one without ``://``, has an empty host and path and no rule. Hosts below one of the public
    ``suffixes`` (``co.uk``, ``github.io``) are unrelated; by default these are ``public_suffixes()``.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    ruled = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn(
        "match", matching_rule(F.col("host"), F.col("path"), rules)
    )
    count = lambda verdict: F.count_if(F.col("match.verdict") == verdict).alias({"allow": "trusted", "block": "blocked"}[verdict])
    seeds = ruled.groupBy("host").agg(count("allow"), count("block"))
    links = host_links(pages.select(host.alias("host"), "html"), public_suffixes() if suffixes is None else suffixes)
    flows = propagate(links, seeds)
    doubted = F.col("distrust") > most_distrust * (F.col("trust") + F.col("distrust"))
    by_host = F.when(doubted, "block").otherwise("allow")
    return ruled.join(flows, "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", by_host).alias("verdict"), "trust", "distrust",
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may enter the corpus, and the rule that says so."""
    return judge_pages(read_table(spark, folder, "pages"))
