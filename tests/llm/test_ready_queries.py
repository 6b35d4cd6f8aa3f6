"""The ready-made queries and the whole pipeline over small tables, against plain versions of every column."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from slicekeeper.llm import (
    bpe, embedding_dedup, exact_dedup, language_id, license_scan, packing, sharding, simhash, toxicity, url_filter,
)

from .conftest import SYLLABLES, sentence
from .test_exact_dedup import expected as copies
from .test_exact_dedup import squeeze
from .test_licenses import plain as plain_licenses
from .test_simhash import components, plain_print
from .test_tokens import BYTES, WORDS

WORDS_FOR_TOXIC = ["grumblat", "zorkhead", "pliffer"]  # insults made up for the test


@pytest.fixture(scope="module")
def rows(text_rows):
    rng = random.Random(21)
    toxic = []
    for i in range(300):
        words = sentence(rng, SYLLABLES["en"], rng.randint(8, 60)).split()
        for _ in range(2 * (i % 4 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(WORDS_FOR_TOXIC))
        toxic.append((5000 + i, " ".join(words), "en"))
    return text_rows + toxic


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))

    def write(name, data, schema):
        spark.createDataFrame(data, schema).repartition(3).write.parquet(os.path.join(base, f"{name}.parquet"))

    write("documents", [(i, t, lang, "s", len(t or "")) for i, t, lang in rows], "doc_id long, text string, lang string, source string, n_chars long")
    write("labels", [(5000 + i, 1, int(i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int")
    pages = [(0, "https://A.org/x?q", None), (1, "http://example.org/es/a", None), (2, "http://www.example.org/en/12", None),
             (3, "http://b.com/fr/", None), (4, "http://b.com/de/1#a", None), (5, None, None), (6, "no scheme", None), (7, "http://other.net", None)]
    write("pages", pages, "page_id long, url string, html string")
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(20, 64))
    vectors = [(i, (middles[i % 20] + rng.normal(size=64) * 0.15 * (i % 3)).tolist(), i % 2) for i in range(200)]
    write("embeddings", vectors + [(900, None, 1), (901, vectors[0][1], None), (902, [0.0] * 64, 0)], "vec_id long, embedding array<float>, label int")
    return base


def collect(query, spark, folder):
    return query(spark, folder).collect()


def test_languages(spark, folder, rows):
    found = collect(language_id.document_languages, spark, folder)
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    texts = {i: t for i, t, _ in rows if i not in (7, 8, None)}
    for r in found:
        assert r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        if r.doc_id in texts:
            assert (r.lang_pred == "und") == (not re.search(r"[^\W\d_]", texts[r.doc_id] or "")) and r.lang_pred in {"und", *SYLLABLES}


def test_toxicity(spark, folder, rows):
    found = collect(toxicity.document_toxicity, spark, folder)
    assert Counter(r.doc_id for r in found) == Counter(i for i, _, _ in rows)
    for r in found:
        assert r.held_out == (r.doc_id is not None and crc32(str(r.doc_id).encode()) % 4 == 2)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    unseen = [r for r in found if r.held_out and r.doc_id >= 5000]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in unseen]) > 0.95


def test_packing(spark, folder, rows):
    places, pieces = defaultdict(list), defaultdict(list)
    for r in collect(packing.packed_documents, spark, folder):
        places[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    for sequence in places.values():
        sequence.sort()
        assert [offset for offset, _ in sequence] == [0, *np.cumsum([n for _, n in sequence])[:-1]] and sum(n for _, n in sequence) <= 1024
    for doc_id, text, _ in rows:
        if [i for i, _, _ in rows].count(doc_id) == 1:
            ids = np.array([*BYTES.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            for number, (piece, start, length, checksum) in enumerate(sorted(pieces[doc_id])):
                assert piece == number and checksum == crc32(ids[start : start + length].tobytes()) and (length == 1024 or number == 0)
            assert start + length == len(ids)


def test_copies(spark, folder, rows):
    found = collect(exact_dedup.exact_duplicates, spark, folder)
    want, groups = copies(rows)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == want
    assert sum(r.kept for r in found) == groups == len({squeeze(t) for _, t, _ in rows})


def test_licenses(spark, folder, rows):
    found = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in collect(license_scan.document_licenses, spark, folder))
    assert found == Counter((i, *plain_licenses(t)) for i, t, _ in rows)


def test_pages(spark, folder):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in collect(url_filter.page_verdicts, spark, folder)}
    assert {i: found[i] for i in range(7)} == {
        0: ("a.org", "/x", "org/", "allow"), 1: ("example.org", "/es/a", "example.org/es/", "block"),
        2: ("www.example.org", "/en/12", "example.org/en/1", "block"), 3: ("b.com", "/fr/", "com/fr/", "allow"),
        4: ("b.com", "/de/1", "com/de/", "block"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}
    assert found[7][:3] == ("other.net", "", None)


def test_shards(spark, folder, rows):
    found = collect(sharding.sharded_documents, spark, folder)
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t, _ in rows)
    slots = defaultdict(list)
    for r in found:
        assert r.law == "rows" and r.grown_shard is None
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert sorted(slots) == list(range(8)) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_fingerprints(spark, folder, rows):
    prints = [plain_print(t) for _, t, _ in rows]
    roots, least = components(set(prints), 2), {}
    for (doc_id, _, _), value in zip(rows, prints, strict=True):
        if doc_id is not None:
            least[roots[value]] = min(doc_id, least.get(roots[value], doc_id))
    found = Counter((r.doc_id, r.fingerprint, r.component_id) for r in collect(simhash.document_fingerprints, spark, folder))
    assert found == Counter((r[0], f"{v:016x}", least.get(roots[v])) for r, v in zip(rows, prints, strict=True))


def test_vectors(spark, folder):
    data = {r.vec_id: r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    usable = {i: np.array(r.embedding) for i, r in data.items() if r.embedding and r.label is not None and any(r.embedding)}
    links = {i: {j for j, b in usable.items() if i != j and data[i].label == data[j].label
                 and a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.93} for i, a in usable.items()}
    least = {i: i for i in data}
    for _ in data:
        least = {i: min([least[i], *(least[j] for j in links.get(i, ()))]) for i in data}
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in collect(embedding_dedup.similar_vectors, spark, folder)}
    assert found == {i: (len(links.get(i, ())), least[i], least[i] == i) for i in data}


def test_codec(spark, folder, rows):
    want = Counter()
    for doc_id, text, _ in rows:
        ids = WORDS.encode(text or "", add_special_tokens=False).ids
        decoded = WORDS.decode(ids, skip_special_tokens=False).encode()
        want[doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded).hexdigest()] += 1
    assert Counter(map(tuple, collect(bpe.encoded_documents, spark, folder))) == want


def test_pipeline(spark, folder, rows):
    """Toxic documents and copies are gone, everything else is packed once."""
    docs, counts = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        docs = spark.createDataFrame(kept.collect(), docs.schema)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True)
    left = {r.doc_id for r in docs.collect()}
    texts = [squeeze(r.text) for r in docs.collect()]
    assert len(texts) == len(set(texts)) and not any(word in text for text in texts for word in WORDS_FOR_TOXIC)
    assert len([i for i in left if i is not None and i >= 5000]) > 200
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} == left
    assert sum(r.length for r in packed) == sum(len(BYTES.encode(r.text, add_special_tokens=False).ids) + 1 for r in docs.collect())
