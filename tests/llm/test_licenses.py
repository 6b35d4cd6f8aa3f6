import random
import re

from slicekeeper.llm.license_scan import BASE_PHRASES, TEMPLATES, TemplateIndex, scan_licenses

NOTICES = [
    "Licensed under the Apache License, Version 2.0.",
    "Released under the MIT License. Released under the MIT\n* License",
    "This work is licensed under the GNU General Public License, version 3. General public general public license",
    "Licensed under CC BY-NC 4.0.",
    "mit", "license mit", "MIT-License mit licenses éMIT license", None, "", "word " * 30_000 + "apache license",
]


def plain(text):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places, labels = [], set()
    for phrase, label in BASE_PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i : i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))


def test_base_phrases_match_plain_search(spark, text_rows, no_docs):
    texts = NOTICES + [t for _, t, _ in text_rows]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(texts):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text)
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
        assert 0 <= r.score <= 1
    assert [found[i].labels for i in range(4)] == ["apache,apache-2.0", "mit", "gpl,gpl-3.0", "cc-by-nc-4.0"]
    assert scan_licenses(no_docs).count() == 0


def test_standard_notices(spark):
    gpl = "the GNU {}General Public License as published by\n# the Free Software Foundation, either version {} of the License, or"
    notices = {
        gpl.format("", 3): "gpl,gpl-3.0", gpl.format("", 2): "gpl,gpl-2.0",
        gpl.format("Affero ", 3): "agpl-3.0,gpl", gpl.format("Lesser ", 3): "gpl,lgpl",
        "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007": "gpl,gpl-3.0",
        "Apache License\nVersion 2.0, January 2004": "apache,apache-2.0",
        "License: CC BY 4.0": "cc-by-4.0", "CC BY-NC-SA 4.0": "cc-by-nc-sa-4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa-4.0",
        "https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0", "CC0 1.0 Universal": "cc0-1.0",
        "made available under the terms of the Eclipse Public License 2.0": "epl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "In no event will the authors be held liable for any damages\narising from the use of this software.": "zlib",
        "the authors of this software released a general public notice": "",
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def test_index_finds_what_trying_every_place_finds():
    """The texts mix licence words at random, so that many places are nearly right."""
    rng = random.Random(12)
    wordings = [t.wording.split() for t in TEMPLATES]
    vocabulary = [w for words in wordings for w in words]
    index = TemplateIndex({w: len(w) + i % 3 for i, w in enumerate(sorted(set(vocabulary)))}, TEMPLATES, BASE_PHRASES, 0.8)
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 6)):
            part = list(rng.choice(wordings))
            for _ in range(rng.randint(0, 3)):
                part[rng.randrange(len(part))] = rng.choice([*vocabulary, "other"])
            words += rng.choices(vocabulary, k=rng.randint(0, 3)) + part
        text, labels, best = " ".join(words), set(), 0.0
        for template in TEMPLATES:
            wording, key = template.wording.split(), template.key_phrase.split()
            at = next(i for i in range(len(wording)) if wording[i : i + len(key)] == key)
            for start in range(-len(wording), len(words)):
                place = lambda i: words[start + i] if 0 <= start + i < len(words) else None
                share = sum(place(i) == word for i, word in enumerate(wording)) / len(wording)
                if share >= 0.8 and all(place(at + i) == word for i, word in enumerate(key)):
                    labels.add(template.label)
                    best = max(best, share)
        base = set(filter(None, plain(text)[4].split(",")))
        *_, base_labels, found, score = index.scan(text.encode())
        assert base_labels == ",".join(sorted(base)) and found == ",".join(sorted(labels | base))
        assert abs(score - (1.0 if base else best)) < 1e-9
