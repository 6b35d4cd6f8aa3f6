import random

import numpy as np
from pyspark.sql import functions as F

from slicekeeper.llm import crf
from slicekeeper.llm.exact_dedup import drop_copies
from slicekeeper.llm.language_id import fit_languages, identify_languages, keep_known_languages
from slicekeeper.llm.simhash import drop_near_duplicates
from slicekeeper.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from slicekeeper.llm.words import letter_pieces, letter_words

from .conftest import SYLLABLES, sentence


def test_forward_backward_matches_all_label_paths():
    rng = np.random.default_rng(3)
    potentials, switching = rng.random((7, 2)) + 0.1, rng.random((2, 2)) + 0.1
    lengths = np.array([3, 0, 4])
    found = crf.forward_backward(potentials, lengths, switching)
    for start, length in ((0, 3), (3, 4)):
        sums = np.zeros((length, 2))
        for path in np.ndindex(*[2] * length):
            chance = np.prod([potentials[start + t, y] for t, y in enumerate(path)])
            chance *= np.prod([switching[a, b] for a, b in zip(path, path[1:], strict=False)])
            for t, y in enumerate(path):
                sums[t, y] += chance
        assert np.allclose(found[start : start + length], sums / sums.sum(axis=1, keepdims=True))


def test_languages_of_unseen_documents(docs, no_docs, text_rows):
    model = fit_languages(docs, F.col("doc_id") % 5 != 0)
    found = identify_languages(docs, model).collect()
    assert len(found) == len(text_rows)
    unseen = [r for r in found if r.doc_id is not None and r.doc_id < 240 and r.doc_id % 5 == 0]
    assert np.mean([r.lang_pred == r.lang for r in unseen]) > 0.95
    letters = {r.doc_id: r.lang_pred for r in found}
    assert all(letters[1000 + i] == "und" for i in range(4)) and all(0 <= r.score <= 1 for r in found)
    kept = keep_known_languages(docs)
    assert kept.columns == docs.columns and kept.where("doc_id < 240").count() >= 235
    assert kept.where("doc_id in (1000, 1001, 1002, 1003)").count() == 0
    assert identify_languages(no_docs, fit_languages(no_docs, F.lit(True))).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, ([], b"")).collect()} == {"und"}


def test_words_of_a_text_that_switches_language(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, SYLLABLES[lang], 60), lang) for i, lang in enumerate(["en", "fr", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = sentence(rng, SYLLABLES["de"], 60) + " " + sentence(rng, SYLLABLES["fr"], 30)
    asked = spark.createDataFrame([(1, mixed)], "doc_id long, text string")
    found = identify_languages(asked, fit_languages(docs, F.lit(True))).first()
    assert found.lang_pred == "de" and np.allclose(found.lang_shares, [2 / 3, 0, 1 / 3], atol=0.08)


def test_text_without_spaces_is_judged_to_its_end(spark):
    """The texts are random characters, made up for the test."""
    rng = random.Random(9)
    alphabets = {"ja": "あいうえおかきくけこさしすせそ日本語", "th": "กขคงจฉชซญดตถทธน", "zh": "的一是不了在人有我他这中大来上"}
    text = lambda lang, n: "".join(rng.choice(alphabets[lang]) for _ in range(n))
    rows = [(i, text(lang, 200), lang) for i, lang in enumerate(list(alphabets) * 40)]
    rows += [(1000 + i, sentence(rng, SYLLABLES["en"], 60), "en") for i in range(40)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True))
    mixed = [
        (1, text("zh", 30) + text("ja", 300)), (2, text("th", 30) + text("zh", 300)),
        (3, sentence(rng, SYLLABLES["en"], 20) + " " + text("th", 300)), (4, "thoneran" * 40 + " " + text("ja", 3)),
    ]
    found = identify_languages(spark.createDataFrame(mixed, "doc_id long, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "ja", 2: "zh", 3: "th", 4: "en"}


def test_pieces_hold_every_letter(text_rows):
    for _, text, _ in text_rows:
        words, pieces = letter_words((text or "").encode()), letter_pieces((text or "").encode())
        assert b"".join(pieces) == b"".join(words) and all(0 < len(p.decode()) <= 64 for p in pieces)
    assert letter_pieces("Don't 漢字かなPython".encode()) == [b"don", b"t", "漢字か".encode(), "な".encode(), b"python"]


def test_toxicity_of_unseen_documents(spark, docs, no_docs):
    """The insults are made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(1200):
        toxic = i % 6 == 0
        words = sentence(rng, SYLLABLES["en"], rng.randint(5, 200)).split()
        for _ in range(rng.randint(1, 4) * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grumblat", "zorkhead", "pliffer"]))
        rows.append((i, " ".join(words), int(toxic)))
    texts = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    marks = texts.select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (5000, None)], "doc_id long, toxic int"))
    weights = fit_toxicity(texts.drop("toxic"), marks, F.col("doc_id") % 4 != 2)
    found = [r for r in score_toxicity(texts, weights).collect() if r.doc_id % 4 == 2]
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in found]) > 0.97
    assert len(weights) < 3000
    scores = score_toxicity(docs, weights)
    assert scores.count() == docs.count() and scores.where("toxicity between 0 and 1").count() == docs.count()
    clean = drop_toxic(texts.drop("toxic"), marks)
    assert 960 <= clean.count() <= 1030 and clean.columns == ["doc_id", "text"]
    assert score_toxicity(no_docs, fit_toxicity(no_docs, marks, F.lit(True))).count() == 0


def test_nothing_learned_drops_nothing(spark, docs, no_docs):
    """Labels for two documents only still leave the others in place."""
    none = spark.createDataFrame([], "doc_id long, toxic int")
    few = spark.createDataFrame([(1, 0), (2, 0), (3, 1)], "doc_id long, toxic int")
    assert {r.toxicity for r in score_toxicity(docs, fit_toxicity(docs, none, F.lit(True))).collect()} == {0.0}
    assert drop_toxic(docs, none).count() == docs.count()
    assert drop_toxic(docs, few).count() > 0.9 * docs.count()
    assert keep_known_languages(docs.withColumn("lang", F.lit(None).cast("string"))).count() == docs.count()
    assert drop_toxic(no_docs, none).count() == keep_known_languages(no_docs).count() == 0


def test_columns_named_like_added_ones_keep_their_values(spark, docs):
    names = ["score", "Lang_Pred", "lang_shares", "toxicity", "_toxicity", "_text_mark", "_copy", "_id", "_mark"]
    table = docs.where("doc_id < 240 and doc_id not in (7, 8)").withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})
    none = spark.createDataFrame([(i, i % 2) for i in range(240)], "doc_id long, toxic int")
    for kept in (keep_known_languages(table), drop_toxic(table, none, threshold=2), drop_copies(table), drop_near_duplicates(table)):
        assert kept.columns == table.columns
        rows = kept.collect()
        assert len(rows) > 200 and all(r[name] == f"{name}{r.doc_id}" for r in rows for name in names)


def test_toxic_passages_without_spaces(spark):
    """The texts are random characters, made up for the test; a fixed run of them stands for an insult."""
    rng = random.Random(10)
    text = lambda: "".join(rng.choice("的一是不了在人有我他这中大来上个国") for _ in range(rng.randint(30, 200)))
    rows = [(i, text() + "坏蛋笨猪" * (i % 4 == 0) + text(), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = score_toxicity(table, fit_toxicity(table.drop("toxic"), table, F.col("doc_id") < 400)).where("doc_id >= 400").collect()
    assert np.mean([(r.toxicity >= 0.3) == r.toxic for r in found]) > 0.9
