"""Prepares a training corpus: keep known languages, drop toxic text and duplicates, pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slicekeeper.llm import exact_dedup, language_id, packing, simhash, toxicity
from slicekeeper.llm.common import pinned, read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in a language the corpus labels; those without letters go."""
    read_table(spark, sf_dir, "documents")
    return language_id.keep_known_languages(docs)


def clean_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not read like those labelled toxic."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def unique_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of texts that are equal without white space."""
    return exact_dedup.drop_copies(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the remaining documents, placed in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.tokenised_pieces(docs))


STAGES = [
    ("language", known_languages),
    ("toxicity", clean_language),
    ("exact duplicates", unique_texts),
    ("near duplicates", distinct_texts),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is written as Parquet and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
