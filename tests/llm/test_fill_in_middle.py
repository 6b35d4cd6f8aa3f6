import hashlib
import os
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slicekeeper.llm.fill_in_middle import LineCounter, content_chunks, fill_in_middle, original_text, rearranged_documents

PARTS = st.sampled_from(["\n", "\n", "\n\n", "line of text ", "é", "漢字", "👩", " ", "\r", "x" * 100, "a passage that repeats " * 40])


def plainly(doc_id, text):
    """The rearranged document by the rules, written out without chunks."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    name = "" if doc_id is None else doc_id
    draws = [int(hashlib.sha256(f"7:{name}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(draw % (len(lines) + 1) for draw in draws[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return doc_id, len(lines), "plain", None, None, text
    if draws[3] % 100 < 50:
        return doc_id, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=40).map("".join), st.data())
def test_cuts_fall_behind_whole_lines(text, data):
    data_bytes, lines = text.encode(), re.findall(r"[^\n]*\n|[^\n]+", text)
    counts = data.draw(st.lists(st.integers(0, len(lines)), min_size=2, max_size=2))
    found, places = LineCounter(kept_bytes=5000).cuts(data_bytes, lambda n: counts)
    assert b"".join(content_chunks(data_bytes)) == data_bytes
    assert found == len(lines)
    assert [(data_bytes[:at].decode(), chars) for at, chars in places] == [
        ("".join(lines[:n]), len("".join(lines[:n]))) for n in counts
    ]


def test_equal_passages_give_equal_chunks():
    passage = b" ".join(b"word%d" % (i * i) for i in range(4000))
    first, second = content_chunks(b"one start " + passage), content_chunks(b"quite another, longer start " + passage)
    assert len(first) > 20 and len(set(first) & set(second)) > 0.9 * len(first)
    assert len(content_chunks(b"a" * 1_000_000)) < 20_000


# The last texts are made up to hold the marks themselves or parts of them.
TEXTS = ["one\ntwo\nthree\nfour\n", "a\n<P>b\n", "<M>", "<\n<\nS>\n<P\n>", "\n\n\n", "no line end", "é\n漢字\n👩" * 50]


def test_every_document_equals_the_plain_rule(spark, docs, no_docs, text_rows):
    more = spark.createDataFrame([(9000 + i, text) for i, text in enumerate(TEXTS * 5)], "doc_id long, text string")
    rows = docs.select("doc_id", "text").unionByName(more)
    found = fill_in_middle(rows)
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]
    want = Counter(plainly(i, t) for i, t in [(i, t) for i, t, _ in text_rows] + [(9000 + i, t) for i, t in enumerate(TEXTS * 5)])
    assert Counter(map(tuple, found.collect())) == want
    assert {form for _, _, form, *_ in want} == {"plain", "psm", "spm"}
    restored = found.select("doc_id", original_text(F.col("output"), F.col("form")).alias("text"))
    texts = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assert restored.exceptAll(texts).isEmpty() and texts.exceptAll(restored).isEmpty()
    assert fill_in_middle(no_docs).count() == 0


def test_share_leaves_the_rest_plain(docs):
    forms = {r["form"]: r["count"] for r in fill_in_middle(docs, share=30, suffix_first=0).groupBy("form").count().collect()}
    assert set(forms) == {"plain", "psm"} and forms["psm"] < forms["plain"]


def test_document_digests(spark, docs, text_rows, tmp_path):
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    want = Counter()
    for doc_id, text, _ in text_rows:
        *row, output = plainly(doc_id, text)
        want[(*row, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")))] += 1
    assert Counter(map(tuple, rearranged_documents(spark, str(tmp_path)).collect())) == want
