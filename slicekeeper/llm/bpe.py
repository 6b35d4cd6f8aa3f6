"""Byte-pair encoding and decoding that encodes repeated text once.

A text is cut into chunks at spaces picked by a rolling hash of the bytes before them, so equal
passages of different documents give equal chunks wherever they stand. A chunk seen before is taken
from memory; a new one is put together from its words, each distinct word being encoded once. Where
two chunks meet, the words around the cut are encoded together and compared with what they give
apart; if that differs, the chunks are encoded as one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicekeeper.llm.common import read_table

_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
_LONE_START = re.compile(r" \S")


def _last_word(chunk: str) -> str:
    return chunk[chunk.rfind(" ") + 1 :]


def _first_word(chunk: str) -> str:
    """The word after the space that starts ``chunk``."""
    end = chunk.find(" ", 1)
    return chunk[1:] if end < 0 else chunk[1:end]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer without truncation and padding, on one thread: Spark runs a task on every core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split_words(text: str) -> list[str]:
    """Parts of ``text`` between single spaces; a run of spaces stays inside its part."""
    parts = text.split(" ")
    return _LONE_SPACE.split(text) if "" in parts else parts


class ByteEncoder:
    """Token ids of whole texts under a byte-level vocabulary, as little-endian 32-bit numbers.

    Latin text goes through ``tiktoken``, which gives the same ids several times faster. Text with
    other characters, whose classes may differ between Unicode versions, goes through ``tokenizers``, and
    so does text that ``tokenizers`` alone can split, such as a million spaces in a row.
    """

    _OTHER = re.compile("[^\t-\r -~\xa0-\u024f\u2013-\u2026]")
    _SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        special = {added.content: i for i, added in self.tokenizer.get_added_tokens_decoder().items()}
        # Vocabulary files write printable bytes as themselves and the others as characters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [byte for byte in range(256) if byte not in printable]
        byte_of = {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
        ranks = {
            bytes(map(byte_of.__getitem__, token)): i
            for token, i in self.tokenizer.get_vocab().items()
            if token not in special
        }
        self.fast = tiktoken.Encoding("bytes", pat_str=self._SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        if not self._OTHER.search(text):
            try:
                return self.fast.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError as failure:
                if "Regex error" not in str(failure):
                    raise
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class WordEncoder:
    """Token ids of texts, as little-endian 32-bit numbers, with every distinct word encoded once.

    Meant for tokenizers that never join text across a single space. At most ``kept_words`` words
    stay in memory.
    """

    def __init__(self, path: str, kept_words: int = 2_000_000):
        self.tokenizer = load_tokenizer(path)
        self.kept_words = kept_words
        self.known: dict[str, bytes] = {}

    def encode_whole(self, texts: list[str]) -> list[bytes]:
        """Plain encoding, without anything kept."""
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", one.ids).tobytes() for one in found]

    def learn(self, words: set[str]) -> None:
        """Encode the words not known yet, as they stand after a space."""
        fresh = list(words.difference(self.known))
        if len(self.known) + len(fresh) > self.kept_words:
            self.known, fresh = {}, list(words)
        for start in range(0, len(fresh), 4096):
            part = fresh[start : start + 4096]
            self.known.update(zip(part, self.encode_whole([" " + word for word in part]), strict=True))

    def join(self, words: list[str]) -> bytes:
        return b"".join(map(self.known.__getitem__, words))


def cut_chunks(text: str, mean_words: int = 64, window: int = 8) -> list[str]:
    """Cut ``text`` before lone spaces where the hash of the ``window`` bytes before is a multiple of ``mean_words``."""
    data = text.encode()
    found = np.frombuffer(data, np.uint8)
    spaces = np.flatnonzero(found[window:-1] == 32) + window
    hashes = np.zeros(len(spaces), np.uint32)
    for back in range(window, 0, -1):
        hashes = hashes * np.uint32(0x01000193) + found[spaces - back]
    at = spaces[(hashes >> np.uint32(8)) % np.uint32(mean_words) == 0]
    at = at[(found[at - 1] > 32) & (found[at + 1] > 32)]
    edges = [0, *at.tolist(), len(data)]
    return [data[a:b].decode() for a, b in zip(edges, edges[1:], strict=False)]


class ChunkEncoder:
    """Token ids of texts from chunks shared between them; at most ``kept_chunks`` chunks stay in memory."""

    def __init__(self, path: str, kept_chunks: int = 20_000):
        self.words = WordEncoder(path)
        self.kept_chunks = kept_chunks
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [cut_chunks(text) for text in texts]
        fresh = {chunk for chunks in cut for chunk in chunks}
        if len(self.known) + len(fresh) > self.kept_chunks:
            self.known = {}
        words = {chunk: split_words(chunk[1:]) for chunk in fresh.difference(self.known) if _LONE_START.match(chunk)}
        ends = {(_last_word(a), _first_word(b)) for chunks in cut for a, b in zip(chunks, chunks[1:], strict=False)}
        self.words.learn({word for found in words.values() for word in found}.union(*ends))
        self.known.update((chunk, self.words.join(found)) for chunk, found in words.items())
        whole = list(fresh.difference(self.known))  # starts of texts, which have no space before them
        self.known.update(zip(whole, self.words.encode_whole(whole), strict=True))
        pairs = list(ends)
        joint = self.words.encode_whole([f" {a} {b}" for a, b in pairs])
        wrong = {pair for pair, ids in zip(pairs, joint, strict=True) if ids != self.words.join(pair)}
        return [self._repair(chunks, wrong) for chunks in cut]

    def _repair(self, chunks: list[str], wrong: set[tuple[str, str]]) -> bytes:
        """The chunks' ids end to end; chunks that do not agree where they meet are encoded as one."""
        merged = chunks[:1]
        for before, chunk in zip(chunks, chunks[1:], strict=False):
            if wrong and (_last_word(before), _first_word(chunk)) in wrong:
                merged[-1] += chunk
            else:
                merged.append(chunk)
        return b"".join(self.known[c] if c in self.known else self.words.encode_whole([c])[0] for c in merged)


@cache
def _worker_encoder(path: str) -> ChunkEncoder:
    """One encoder for all tasks of a Python worker, so words and chunks stay known between tasks."""
    return ChunkEncoder(path)


class Decoder:
    """Texts of token ids, as the tokenizer's own ``decode`` gives them with special tokens shown."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        # Without a decoder of its own, a tokenizer puts a space between its tokens.
        plain = tokenizer.decoder is None
        self.tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())] if plain else None

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.tokens:
            return " ".join(map(self.tokens.__getitem__, numbers))
        return self.tokenizer.decode(numbers, skip_special_tokens=False)


def encode_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """``doc_id``, ``ids`` (little-endian 32-bit token ids) and ``decoded`` for every row of ``docs``.

    NULL texts count as empty and have no ids. Whole texts are encoded; repeated rows give equal results.
    ``tokenizer`` is a file name in the folder that ``TOKENIZER_DIR`` names, or a full path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(tokenizer_file(tokenizer))
        decoder = Decoder(encoder.words.tokenizer)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                ids = encoder.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(map(decoder.decode, ids), pa.string())],
                    names=["doc_id", "ids", "decoded"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, ids binary, decoded string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    return encode_documents(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
