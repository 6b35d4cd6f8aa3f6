"""Exact deduplication by 128-bit content hash, with byte comparison inside the groups."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slicekeeper.llm.common import free_names, pinned, read_table

WHITE_SPACE = " \t\n\u000b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for char in WHITE_SPACE:
        text = F.replace(text, F.lit(char), F.lit(""))
    return text


def find_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): which row of its group of copies stays.

    Texts are copies when equal without ASCII white space; NULL equals empty. Of a group the row with
    the most code points in its original text stays, then the smallest ``doc_id`` (NULL last); of rows
    that repeat even that, exactly one. Returns ``doc_id``, ``text_mark`` (64-bit hash of the original
    text), ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared text.

    Rows are grouped by ``content_hash``. Where one hash covers several different texts, found by
    comparing the bytes of every group, the texts themselves separate the rows.
    """
    content = without_white_space(F.col("text"))
    rows = pinned(
        docs.select("doc_id", "text").select(
            "doc_id",
            F.xxhash64("text").alias("text_mark"),
            F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
            F.unhex(content_hash(content)).alias("digest"),
            F.sha2(content, 256).alias("text_sha256"),
            F.monotonically_increasing_id().alias("row_number"),
        ),
        "copies",
    )
    repeated = _groups(rows, ["digest"])
    texts = docs.select(F.unhex(content_hash(content)).alias("digest"), content.alias("content"))
    # Only the smallest and largest text of a digest leave each task, however large its group.
    mixed = pinned(
        texts.join(_broadcast_if_few(repeated.select("digest")), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("content").alias("first"), F.max("content").alias("last"))
        .where("first <> last")
        .select("digest"),
        "collisions",
    )
    if mixed.isEmpty():
        return _choose(rows, repeated, ["digest"])
    collided = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_mark"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("points"),
        F.unhex(content_hash(content)).alias("digest"),
        F.sha2(content, 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row_number"),
        content.alias("content"),
    ).join(mixed, "digest", "left_semi")
    collided = pinned(collided, "collided")
    return _choose(rows.join(mixed, "digest", "left_anti"), repeated, ["digest"]).unionByName(
        _choose(collided, _groups(collided, ["digest", "content"]), ["digest", "content"])
    )


def _broadcast_if_few(digests: DataFrame, most: int = 2_000_000) -> DataFrame:
    """Digests of 16 bytes each, sent to every executor up to ``most``, which spares the texts a shuffle."""
    return F.broadcast(digests) if digests.count() <= most else digests


def _groups(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Size and best row of every group of two or more.

    The groups are written out: they are then known to be small enough to broadcast, or else both sides of
    the join with the rows are plain shuffles, which Spark splits where one group holds many rows.
    """
    best = F.min(F.struct((-F.col("points")).alias("points"), F.col("doc_id").isNull().alias("unknown"), "doc_id", "row_number"))
    return pinned(rows.groupBy(*keys).agg(best.alias("best"), F.count("*").alias("group_size")).where("group_size > 1"), "copy-groups")


def _choose(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    alone = F.col("best").isNull()
    return rows.join(groups, keys, "left").select(
        "doc_id",
        "text_mark",
        F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | (F.col("row_number") == F.col("best.row_number"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one for each group of copies, with all their columns.

    NULL and empty texts are copies of each other. See ``find_copies`` for ties.
    """
    stays = find_copies(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"))
    return keep_rows(docs, stays)


def keep_rows(docs: DataFrame, stays: DataFrame) -> DataFrame:
    """One row of ``docs`` for each id and text hash in ``stays`` (``_id``, ``_mark``); NULL ids match."""
    mark, copy, wanted_id, wanted_mark = free_names(docs, "_text_mark", "_copy", "_id", "_mark")
    stays = stays.withColumnsRenamed({"_id": wanted_id, "_mark": wanted_mark})
    match = F.col("doc_id").eqNullSafe(F.col(wanted_id)) & (F.col(mark) == F.col(wanted_mark))
    once = Window.partitionBy("doc_id", mark).orderBy(mark)
    return (
        docs.withColumn(mark, F.xxhash64("text"))
        .join(stays, match, "left_semi")
        .withColumn(copy, F.row_number().over(once))
        .where(F.col(copy) == 1)
        .drop(copy, mark)
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of the copy that stays in its place."""
    return find_copies(read_table(spark, folder, "documents")).drop("text_mark")
