import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row_number string"


def sentence(rng: random.Random, syllables: str, words: int) -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(words))


SYLLABLES = {"en": "th er on an re he in ed nd", "fr": "é eau oi ou le re on qu è", "de": "sch ung ein er ä ch ver en ß"}


@pytest.fixture(scope="session")
def text_rows() -> list[tuple]:
    """Made-up documents in three invented languages with odd ones among them."""
    rng = random.Random(4)
    rows = []
    for i in range(240):
        lang = rng.choice(list(SYLLABLES))
        rows.append((i, sentence(rng, SYLLABLES[lang], rng.randint(3, 120)) + ".", lang))
    long = sentence(rng, SYLLABLES["en"], 30_000)
    odd = [None, "", " \n\t ", "1234 -- 99", "a", "é", "  two   spaces\n\n and lines \t ", "x" * 50_000, long, long + " end",
           "<|endoftext|> in text<|startoftext|>", "\x1c\x85  odd spaces", "é e ́x ÀÉ ŒİΣς 漢字かな 👩‍👩‍👧"]
    rows += [(1000 + i, text, "en" if i % 2 else None) for i, text in enumerate(odd)]
    rows += [(2000 + i, rows[5][1], "en") for i in range(60)]  # a group of copies
    rows += [(3000 + i, rows[6][1].replace(" ", "\n" if i % 2 else "  "), "en") for i in range(20)]
    rows += [(7, rows[7][1], rows[7][2]), (8, "another text under a known id", None), (None, "no id", "en"), (None, "no id", "en"), (None, None, None)]
    return rows


@pytest.fixture(scope="session")
def docs(spark, text_rows):
    """``text_rows`` as a table with further columns, two of them named like ones the operators make."""
    rows = [(i, t, lang, None, len(t or ""), "x", "y") for i, t, lang in text_rows]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
