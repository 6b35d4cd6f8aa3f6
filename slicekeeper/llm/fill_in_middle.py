"""Rearranges documents so that a model learns to fill in the middle between a start and an end.

Finding where a document is cut needs its lines counted. A text is chunked where a hash of the last
eight bytes says so, so equal passages of different documents give equal chunks. What is known of a
chunk, its characters and where its lines end, is kept under its content and used again. Counts add
up over chunks, which tells the chunk each cut falls into without looking at the others.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm.common import read_table

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")


def content_chunks(data: bytes, mean_bytes: int = 512, least_bytes: int = 64) -> list[bytes]:
    """Cut ``data`` after every window of eight bytes whose hash is small, at least ``least_bytes`` apart."""
    if len(data) <= 8:
        return [data] if data else []
    windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = windows * np.uint64(0x9E3779B97F4A7C15)
    cuts, last = [0], 0
    for at in (np.flatnonzero(hashes < np.uint64(2**64 // mean_bytes)) + 8).tolist():
        if at - last >= least_bytes and at < len(data):
            cuts.append(at)
            last = at
    return [data[a:b] for a, b in zip(cuts, [*cuts[1:], len(data)], strict=True)]


def characters(data: bytes) -> int:
    """Code points that begin in ``data``, which may start or end inside one."""
    return len(data) if data.isascii() else int((np.frombuffer(data, np.int8) >= -0x40).sum())


class LineCounter:
    """Lines and characters of texts, worked out once per distinct chunk; at most ``kept_bytes`` of chunks stay."""

    def __init__(self, kept_bytes: int = 32 << 20):
        self.kept_bytes, self.held = kept_bytes, 0
        self.known: dict[bytes, tuple[int, np.ndarray]] = {}

    def summary(self, chunk: bytes) -> tuple[int, np.ndarray]:
        """The chunk's characters and the offsets just after its line feeds."""
        found = self.known.get(chunk)  # compares the bytes, so chunks that merely hash alike stay apart
        if found is None:
            found = characters(chunk), np.flatnonzero(np.frombuffer(chunk, np.uint8) == 10) + 1
            if self.held + len(chunk) > self.kept_bytes:
                self.known, self.held = {}, 0
            self.known[chunk] = found
            self.held += len(chunk)
        return found

    def cuts(self, data: bytes, choose) -> tuple[int, list[tuple[int, int]]]:
        """The number of lines, and (byte offset, characters before) after each line count ``choose(lines)`` names."""
        chunks = content_chunks(data)
        summaries = list(map(self.summary, chunks))
        starts = [0, *accumulate(map(len, chunks))]
        points = [0, *accumulate(points for points, _ in summaries)]
        feeds = list(accumulate(len(ends) for _, ends in summaries))
        lines = (feeds[-1] if feeds else 0) + (not data.endswith(b"\n") and bool(data))
        places = []
        for count in choose(lines):
            if count == 0:
                places.append((0, 0))
            elif count == lines:
                places.append((len(data), points[-1]))
            else:
                at = bisect_left(feeds, count)
                end = int(summaries[at][1][count - 1 - (feeds[at - 1] if at else 0)])
                places.append((starts[at] + end, points[at] + characters(chunks[at][:end])))
        return lines, places


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row of ``docs``.

    The text's ``n`` lines are cut at two places drawn from ``seed`` and ``doc_id``, so a rerun gives the
    same. ``output`` is the prefix, the suffix and then the middle, each behind its mark (form ``psm``),
    or the suffix first (``spm``, ``suffix_first`` percent). The text stays as it is (``plain``) if it is
    empty or NULL, holds a mark itself, or falls outside the ``share`` percent that are rearranged; the
    character counts are then NULL. A NULL ``doc_id`` counts as an empty one. Repeated rows give equal
    results; an empty table gives an empty one; columns other than ``doc_id`` and ``text`` are ignored.
    """
    marks = [mark.encode() for mark in MARKS]

    def rearrange(name: str, data: bytes, counter: LineCounter) -> tuple:
        digest = hashlib.sha256(f"{seed}:{name}".encode()).digest()
        draws = [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]
        lines, ((a, before), (b, until)) = counter.cuts(data, lambda n: sorted(draw % (n + 1) for draw in draws[:2]))
        if not data or draws[2] % 100 >= share or any(mark in data for mark in marks):
            return lines, "plain", None, None, data
        prefix, middle, suffix = marks[0] + data[:a], marks[2] + data[a:b], marks[1] + data[b:]
        if draws[3] % 100 < suffix_first:
            return lines, "spm", before, until - before, suffix + prefix + middle
        return lines, "psm", before, until - before, prefix + suffix + middle

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = LineCounter()
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        for batch in filter(len, batches):
            found = [rearrange(*row, counter) for row in zip(batch["name"].to_pylist(), batch["text"].to_pylist(), strict=True)]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*found, strict=True), kinds, strict=True)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=names)

    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    return texts.mapInArrow(judge, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""

    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, end, 1), start, -1)

    def after(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (
        F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, after(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(after(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was cut, with digests of the result and of the text rebuilt from it."""
    return fill_in_middle(read_table(spark, folder, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
