"""Language identification of code-switched documents with a linear-chain conditional random field."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicekeeper.llm import crf
from slicekeeper.llm.common import bucket, free_names, read_table, training_sample
from slicekeeper.llm.words import letter_pieces

UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")
_MODEL = "languages array<string>, weights binary"


def _small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Pieces of the batches, since words and their scores take many times the memory of the text."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task learns the field from the whole (bounded) sample."""
    rows = [r for b in batches for r in zip(b["text"].to_pylist(), b["label"].to_pylist(), strict=True)]
    rows.sort()
    languages = sorted({label for _, label in rows})
    if languages:
        number = {language: i for i, language in enumerate(languages)}
        weights, switching = crf.fit(
            [letter_pieces(text) for text, _ in rows], [number[label] for _, label in rows], len(languages)
        )
        packed = io.BytesIO()
        np.savez_compressed(packed, weights=weights.astype(np.float16), switching=switching)
        yield pa.RecordBatch.from_pylist(
            [{"languages": languages, "weights": packed.getvalue()}],
            schema=pa.schema([("languages", pa.list_(pa.string())), ("weights", pa.binary())]),
        )


def fit_languages(docs: DataFrame, learn_from: Column, sample_rows: int = 1000) -> tuple[list[str], bytes]:
    """Learn from at most ``sample_rows`` documents whose ``lang`` is set and ``learn_from`` holds.

    Returns the languages and the packed weights, whose size depends on the feature count only.
    With nothing to learn from there are no languages.
    """
    sample = training_sample(docs, F.when(learn_from, F.col("lang")), sample_rows)
    model = sample.coalesce(1).mapInArrow(_fit_task, _MODEL).collect()
    return (model[0]["languages"], bytes(model[0]["weights"])) if model else ([], b"")


JUDGED = ("lang_pred", "score", "lang_shares")


def identify_languages(docs: DataFrame, model: tuple[list[str], bytes], names: Sequence[str] = JUDGED) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_shares`` (or ``names``) to every row of ``docs``, judging whole texts.

    Each word gets a probability per language from its whole document, as does each piece of a few
    characters where a script has no spaces; a document's share of a language is the mean over them, ``lang_pred`` the largest share and ``score`` that share.
    A NULL text, one without letters, or a model without languages gives ``und``, score 0 and NULL
    shares. Equal shares go to the language that sorts first. Repeated rows are judged alike; no row
    is dropped. Columns named like the added ones are replaced.
    """
    languages, packed = model
    kept = [name for name in docs.columns if name not in names]
    schema = docs.select(kept).schema
    out = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, ("string", "double", "array<double>"), strict=True))
    body = [f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in schema.fields]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if languages:
            stored = np.load(io.BytesIO(packed))
            scorer = crf.WordScorer(stored["weights"].astype(np.float32))
            switching = np.exp(stored["switching"]).astype(np.float32)
        for batch in _small_batches(batches):
            found, scores, shares = [UNDETERMINED] * len(batch), [0.0] * len(batch), [None] * len(batch)
            column = batch.column(text_at)
            texts = column.to_pylist() if languages else []
            asked = [i for i, text in enumerate(texts) if text and _LETTER.search(text)]
            words = [letter_pieces(texts[i].encode()) for i in asked]
            lengths = np.fromiter(map(len, words), np.int64, len(words))
            if lengths.sum():
                potentials = scorer.potentials([word for text_words in words for word in text_words])
                posterior = crf.forward_backward(potentials, lengths, switching)
                means = np.add.reduceat(posterior, np.cumsum(lengths) - lengths, axis=0) / lengths[:, None]
                for i, mean in zip(asked, means, strict=True):
                    best = int(mean.argmax())
                    found[i], scores[i], shares[i] = languages[best], min(1.0, float(mean[best])), mean.tolist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found), pa.array(scores, pa.float64()), pa.array(shares, pa.list_(pa.float64()))],
                names=[*batch.schema.names, *names],
            )

    text_at = kept.index("text")
    return docs.select(*[F.col(f"`{name}`") for name in kept]).mapInArrow(judge, ", ".join([*body, out]))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    model = fit_languages(docs, ~held_out)
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def keep_known_languages(docs: DataFrame, least_score: float = 0.3) -> DataFrame:
    """Drop documents without letters and those where no language reaches ``least_score`` of the words.

    NULL and empty texts have no letters. Repeated rows stay or go together, and all columns stay as they
    are. Where no document names its language there is nothing to judge by, and all stay.
    """
    model = fit_languages(docs, F.lit(True))
    if not model[0]:
        return docs
    names = free_names(docs, *JUDGED)
    judged = identify_languages(docs, model, names)
    known = F.col(names[0]) != UNDETERMINED
    return judged.where(known & (F.col(names[1]) >= least_score)).select(*[F.col(f"`{c}`") for c in docs.columns])
