"""Licence texts and notices in documents, found through a positional index of rare words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm.common import read_table
from slicekeeper.llm.words import alphanumeric_words


class Template(NamedTuple):
    """Licence wording: found where most words stand in place and the key phrase stands in full."""

    label: str
    wording: str
    key_phrase: str


# Short names of licences; a place counts when all words stand in a row.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Opening words of common licences and their usual notices.
TEMPLATES = [
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy", "free of charge to any person"),
    Template("mit", "released under the mit license", "the mit license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "general public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "general public license version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this software"),
    # Notices, titles and key clauses.
    Template("mit", "without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies", "modify merge publish distribute sublicense"),
    Template("apache-2.0", "apache license version 2 0 january 2004", "apache license version 2 0"),
    *[
        Template(f"gpl-{n}.0", wording, wording)
        for n in (2, 3)
        for wording in (
            f"gnu general public license as published by the free software foundation either version {n}",
            f"gnu general public license as published by the free software foundation version {n}",
            f"gnu general public license version {n}",
        )
    ],
    Template("bsd", "redistributions of source code must retain the above copyright notice this list of conditions", "source code must retain the above copyright notice"),
    Template("isc", "permission to use copy modify and distribute this software for any purpose", "distribute this software for any purpose"),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "will the authors be held liable"),
    Template("zlib", "the origin of this software must not be misrepresented you must not claim that you wrote the original software", "must not be misrepresented"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    Template("cc0-1.0", "waived all copyright and related or neighboring rights", "waived all copyright and related or neighboring rights"),
    # Names that stand for one licence wherever they occur in full.
    *[
        Template(label, name, name)
        for label, name in [
            ("lgpl", "gnu lesser general public license"), ("lgpl", "gnu library general public license"),
            ("agpl-3.0", "gnu affero general public license"), ("epl", "eclipse public license"),
            ("mpl-2.0", "mozilla public license version 2 0"), ("cc0-1.0", "cc0 1 0"),
            ("cc0-1.0", "creativecommons org publicdomain zero 1 0"),
        ]
    ],
    *[
        Template(f"cc-{short.replace(' ', '-')}-4.0", name, name)
        for short, full in [
            ("by", "creative commons attribution"), ("by sa", "attribution sharealike"), ("by nd", "attribution noderivatives"),
            ("by nc", "attribution noncommercial"), ("by nc sa", "attribution noncommercial sharealike"),
            ("by nc nd", "attribution noncommercial noderivatives"),
        ]
        for name in (f"cc {short} 4 0", f"{full} 4 0", f"creativecommons org licenses {short} 4 0")
    ],
]


class TemplateIndex:
    """Positional index of the licence words that occur in the fewest documents.

    A template's key phrase has to stand in full, so its two rarest words are enough to find it. The index
    lists for each such word the templates it leads to and its place in them. In a document the listed
    words are looked up, each giving places where a template may start; only places that both words of a
    template agree on are compared word by word.
    """

    def __init__(self, idf: dict[str, float], templates: list[Template], base: dict[str, str], least_share: float):
        whole = [Template(label, phrase, phrase) for phrase, label in base.items()]
        known = sorted({word for template in [*whole, *templates] for word in template.wording.split()})
        self.numbers = {word.encode(): i + 1 for i, word in enumerate(known)}
        self.base, self.least_share = len(whole), least_share
        self.labels, self.wordings, self.keys, self.needed = [], [], [], []
        postings: list[list[tuple[int, int, int]]] = [[] for _ in range(len(known) + 1)]
        for number, template in enumerate([*whole, *templates]):
            words, key = template.wording.split(), template.key_phrase.split()
            start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
            rarest = sorted(range(start, start + len(key)), key=lambda i: (-idf.get(words[i], 0.0), i))[:2]
            for turn, place in enumerate(rarest):
                postings[self.numbers[words[place].encode()]].append((number, place, 1 << turn))
            self.labels.append(template.label)
            self.wordings.append(np.array([self.numbers[word.encode()] for word in words], np.int32))
            self.keys.append(slice(start, start + len(key)))
            self.needed.append((1 << len(rarest)) - 1)
        self.sizes = np.array([len(found) for found in postings])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.postings = np.array([posting for found in postings for posting in found], np.int64).reshape(-1, 3)

    def _candidates(self, ids: np.ndarray, at: np.ndarray) -> dict[int, np.ndarray]:
        """For each template the places where it may start, going by its two rarest words."""
        at = at[self.sizes[ids[at]] > 0]
        sizes = self.sizes[ids[at]]
        rows = np.repeat(self.firsts[ids[at]] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        template, place, turn = self.postings[rows].T
        starts = np.repeat(at, sizes) - place
        order = np.lexsort((starts, template))
        template, starts, turn = template[order], starts[order], turn[order]
        first = np.flatnonzero(np.append(True, (template[1:] != template[:-1]) | (starts[1:] != starts[:-1])))
        agreed = np.bitwise_or.reduceat(turn, first) == np.array(self.needed)[template[first]]
        template, starts = template[first[agreed]], starts[first[agreed]]
        return {int(number): starts[template == number] for number in np.unique(template)}

    def _shares(self, ids: np.ndarray, number: int, starts: np.ndarray) -> np.ndarray:
        """How much of a template stands in place at each start; nothing where its key phrase is not complete."""
        wording = self.wordings[number]
        places = starts[:, None] + np.arange(len(wording))
        inside = (places >= 0) & (places < len(ids))
        agree = inside & (ids[np.where(inside, places, 0)] == wording)
        return agree.mean(axis=1) * agree[:, self.keys[number]].all(axis=1)

    def scan(self, text: bytes) -> tuple:
        """Word count, places of base phrases, their first and last start, base labels, all labels, score."""
        words = alphanumeric_words(text)
        ids = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        at = np.flatnonzero(ids)
        places, base_labels, labels, score = [], set(), set(), 0.0
        for number, starts in self._candidates(ids, at).items() if self.sizes[ids[at]].any() else ():
            shares = self._shares(ids, number, starts)
            if number < self.base:
                places.append(starts[shares == 1])
            if shares.max() >= (1 if number < self.base else self.least_share):
                (base_labels if number < self.base else labels).add(self.labels[number])
                score = max(score, float(shares.max()))
        starts = np.concatenate(places) if places else np.empty(0, np.int64)
        ends = (int(starts.min()), int(starts.max())) if len(starts) else (None, None)
        joined = ",".join(sorted(base_labels)), ",".join(sorted(base_labels | labels))
        return len(words), len(starts), *ends, *joined, score


def word_rarity(texts: DataFrame, words: list[str]) -> dict[str, float]:
    """Inverse document frequency of the given words over every row of ``texts``."""
    vocabulary = {w.encode(): w for w in words}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = dict.fromkeys(vocabulary, 0), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"].to_pylist():
                for word in vocabulary.keys() & alphanumeric_words(text):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([None, *vocabulary.values()], pa.string()), pa.array([rows, *seen.values()], pa.int64())],
            names=["word", "rows"],
        )

    counted = texts.select("text").mapInArrow(count, "word string, rows long").groupBy("word").agg(F.sum("rows").alias("rows"))
    rows = {r["word"]: r["rows"] for r in counted.collect()}  # one row per licence word
    total = rows.pop(None, 0)
    return {word: log((total + 1) / (n + 1)) for word, n in rows.items()}


def scan_licenses(
    docs: DataFrame, templates: list[Template] = TEMPLATES, base: dict[str, str] = BASE_PHRASES, least_share: float = 0.8
) -> DataFrame:
    """Licence findings of every row of ``docs`` (``doc_id``, ``text``), from its whole text.

    Words are runs of letters and digits, A-Z counting as a-z. ``n_base`` counts the places where a base
    phrase stands in full, ``first_word`` and ``last_word`` are the first and last of these places (NULL
    without any). ``labels`` adds the templates of which at least ``least_share`` of the words stand in
    place around their key phrase; ``score`` is the best share found, 1 for a base phrase. A NULL text
    counts as empty; repeated rows are scanned alike.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    words = sorted({w for t in templates for w in t.wording.split()} | {w for p in base for w in p.split()})
    index = TemplateIndex(word_rarity(texts, words), templates, base, least_share)
    columns = {
        "n_words": pa.int64(), "n_base": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
        "base_labels": pa.string(), "labels": pa.string(), "score": pa.float64(),
    }

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(zip(*map(index.scan, batch["text"].to_pylist()), strict=True)) or [[]] * len(columns)
            arrays = [pa.array(values, kind) for values, kind in zip(found, columns.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=["doc_id", *columns])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and scores of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
