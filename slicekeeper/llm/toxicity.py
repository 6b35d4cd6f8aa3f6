"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slicekeeper.llm.common import bucket, free_names, read_table, training_sample
from slicekeeper.llm.words import letter_pieces

FEATURES = 1 << 20


def text_features(text: bytes) -> np.ndarray:
    """Hashed feature numbers of a text, repeats included: words, word pairs and pairs that skip a word."""
    words = letter_pieces(text)
    hashes = np.fromiter(map(xxh64_intdigest, words, repeat(3)), np.uint64, len(words))
    pairs = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]
    skips = hashes[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[2:]
    return (np.concatenate([hashes, pairs, skips]) >> np.uint64(44)).astype(np.int64)


class FtrlProximal:
    """Online logistic regression with one learning rate per weight and an L1 penalty.

    A weight stays exactly zero until its summed gradients exceed ``l1``, so what is learned is a
    short list of features. The intercept is free of that penalty.
    """

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 12.0, l2: float = 0.1):
        self.alpha, self.beta, self.l2 = alpha, beta, l2
        self.l1 = np.append(np.full(FEATURES, l1), 0.0)
        self.z, self.n = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)

    def weights(self, at) -> np.ndarray:
        z, n, l1 = self.z[at], self.n[at], self.l1[at]
        active = np.abs(z) > l1
        return np.where(active, (np.sign(z) * l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, features: np.ndarray, label: int) -> None:
        at = np.append(features, FEATURES)  # the last one is the intercept
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += gradient - (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.alpha * weights
        self.n[at] = n + gradient**2


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task learns from the whole (bounded) sample, in an order that does not depend on its arrival."""
    rows = [
        (xxh64_intdigest(text), int(label), np.unique(text_features(text)).astype(np.int32))
        for batch in batches
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True)
    ]
    rows.sort(key=lambda row: row[:2])
    model = FtrlProximal()
    for _ in range(4):
        for _, label, features in rows:
            model.learn(features, label)
    weights = model.weights(slice(None))
    used = np.flatnonzero(weights)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], names=["feature", "weight"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, sample_rows: int = 10_000) -> dict[int, float]:
    """Non-zero weights learned from at most ``sample_rows`` labelled documents where ``learn_from`` holds.

    The number of weights is bounded by the feature count. A document labelled both ways counts as
    toxic; NULL labels are ignored. With nothing to learn from, the result is empty.
    """
    marks = labels.where(learn_from & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id")
    marks = marks.agg(F.max("toxic").alias("_toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")  # at most sample_rows ids
    sample = training_sample(labelled, F.col("_toxic"), sample_rows)
    return {r["feature"]: r["weight"] for r in sample.coalesce(1).mapInArrow(_fit_task, "feature long, weight double").collect()}


def score_toxicity(docs: DataFrame, weights: dict[int, float], name: str = "toxicity") -> DataFrame:
    """Add ``toxicity`` (0 to 1), or ``name``, to every row of ``docs``, from its whole text.

    A feature counts once however often it occurs. A NULL or empty text, or one without words, gets
    the share the intercept stands for. Without weights nothing is known to be toxic, and every score is 0.
    Repeated rows score alike; no row is dropped. A column named like the added one is replaced.
    """
    kept = [column for column in docs.columns if column != name]
    body = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.select(kept).schema.fields]
    text_at = kept.index("text")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(FEATURES, np.float32)
        at = np.fromiter((k for k in weights if k < FEATURES), np.int64)
        table[at] = [weights[k] for k in at.tolist()]
        intercept = weights.get(FEATURES, 0.0)
        for batch in batches:
            margins = np.full(len(batch), intercept)
            for i, text in enumerate(batch.column(text_at).cast(pa.binary()).to_pylist()):
                if text:
                    found = text_features(text)
                    margins[i] += table[np.unique(found[table[found] != 0])].sum()
            scores = 1 / (1 + np.exp(-np.clip(margins, -35, 35))) if weights else np.zeros(len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, name])

    return docs.select(*[F.col(f"`{column}`") for column in kept]).mapInArrow(judge, ", ".join([*body, f"`{name}` double"]))


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled documents."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(bucket(F.col("doc_id"), 4) == 2, F.lit(False))
    weights = fit_toxicity(docs, labels, ~held_out)
    return score_toxicity(docs.select("doc_id", "text"), weights).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Drop documents whose own words raise their toxicity to ``threshold``.

    NULL and empty texts, and others without known words, stay however many labelled documents are toxic.
    Repeated rows stay or go together, and all columns stay as they are. Without labels all documents stay.
    """
    weights = fit_toxicity(docs, labels, F.lit(True))
    common = 1 / (1 + math.exp(-weights.get(FEATURES, 0.0)))
    (score,) = free_names(docs, "toxicity")
    clean = score_toxicity(docs, weights, score).where(F.col(score) < max(threshold, common + 1e-9))
    return clean.select(*[F.col(f"`{c}`") for c in docs.columns])
