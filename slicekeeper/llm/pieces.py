"""SentencePiece encoding that knows which bytes of the original text every piece came from.

A text is normalised here rather than inside the library: the longest rule of the model's compiled
character map that fits is applied at each position, then white space is treated as the model asks.
Every byte of the result remembers where it came from. The library splits the normalised text into
pieces, and their ends are read off that record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from slicekeeper.llm.bpe import tokenizer_file
from slicekeeper.llm.common import read_table

SPACE = "▁"  # how vocabularies write a space
_SPACE_BYTES = SPACE.encode()


class CharacterMap:
    """The rules of a compiled character map: a double-array trie of sources, then the replacements.

    The map starts with the size of the trie in bytes. A trie cell holds a label in its low byte, the
    offset to its children above it, and marks whether a rule ends there; replacements end with a zero.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.cells = np.frombuffer(compiled, "<u4", size // 4, 4).tolist()
        self.replacements = compiled[4 + size :]
        self.steps: dict[tuple[int, str], tuple[int, int | None] | None] = {}

    def _children(self, cell: int) -> int:
        return (cell >> 10) << (8 if cell & 0x200 else 0)

    def step(self, at: int, char: str) -> tuple[int, int | None] | None:
        """Where ``char`` leads from trie position ``at``, with the start of the replacement if a rule ends there."""
        if (at, char) not in self.steps:
            self.steps[at, char] = self._walk(at, char.encode())
        return self.steps[at, char]

    def _walk(self, at: int, char: bytes) -> tuple[int, int | None] | None:
        found = None
        for byte in char:
            at ^= byte
            if at >= len(self.cells) or self.cells[at] & 0x800000FF != byte:
                return None
            cell = self.cells[at]
            at ^= self._children(cell)
            found = self.cells[at] & 0x7FFFFFFF if cell & 0x100 else None
        return at, found

    def longest(self, text: str, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest rule that fits at ``start``."""
        at, best = self._children(self.cells[0]), None
        for end in range(start, len(text)):
            step = self.step(at, text[end])
            if step is None:
                break
            at, value = step
            if value is not None:
                best = end + 1, value
        return best and (best[0], self.replacements[best[1] : self.replacements.index(b"\0", best[1])])

    def candidates(self, alphabet: set[str]) -> re.Pattern | None:
        """Matches wherever a rule may start in texts made of ``alphabet``."""
        root = self._children(self.cells[0])
        starts = {char: step for char in alphabet if (step := self.step(root, char))}
        alone = [char for char, (_, value) in starts.items() if value is not None]
        later = {char for at, _ in starts.values() for char in alphabet if self.step(at, char)}
        parts = ["[" + "".join(map(re.escape, alone)) + "]"] if alone else []
        if later:
            first, second = ("[" + "".join(map(re.escape, chars)) + "]" for chars in (starts, later))
            parts.append(f"{first}(?={second})")
        return re.compile("|".join(parts)) if parts else None


def _character_starts(data: np.ndarray) -> np.ndarray:
    """For every byte of UTF-8 text the position of its character's first byte."""
    positions = np.arange(len(data), dtype=np.int32)
    inside = (data & 0xC0) == 0x80
    return np.maximum.accumulate(np.where(inside, 0, positions)) if inside.any() else positions


class Normaliser:
    """Normalises texts as a model does and says where each byte of the result came from."""

    def __init__(self, model: ModelProto):
        self.spec = model.normalizer_spec
        self.suffix = model.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.spec.precompiled_charsmap) if self.spec.precompiled_charsmap else None

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text the vocabulary is applied to, and the original byte offset of each of its bytes and of its end."""
        data = text.encode()
        source = _character_starts(np.frombuffer(data, np.uint8))
        end = len(data)
        rules = self.map and self.map.candidates(set(text))
        if rules:
            data, source = self._replace(text, data, source, rules)
        found = np.frombuffer(data, np.uint8)
        if self.spec.remove_extra_whitespaces and len(found):
            space = found == 32
            stays = ~space
            stays[1:] |= ~space[:-1]  # the first space of a run
            last = len(found) - 1 - int(np.argmin(space[::-1])) if not space.all() else -1
            if last + 1 < len(found):
                end = int(source[last + 1])
            stays[last + 1 :] = False
            found, source = found[stays], source[stays]
        if not len(found):
            return "", np.array([end], np.int32)
        widths = np.where(found == 32, len(_SPACE_BYTES), 1) if self.spec.escape_whitespaces else np.ones(len(found), int)
        blank = _SPACE_BYTES if self.spec.escape_whitespaces else b" "
        data = found.tobytes().replace(b" ", blank)
        source = np.repeat(source, widths)
        if self.spec.add_dummy_prefix:
            if self.suffix:
                data, source = data + blank, np.append(source, [end] * len(blank))
            else:
                data, source = blank + data, np.append([self._leading_space(text)] * len(blank), source)
        return data.decode(), np.append(source, end).astype(np.int32)

    def _leading_space(self, text: str) -> int:
        """Bytes of white space that are dropped before the text begins."""
        at, dropped = 0, 0
        while self.spec.remove_extra_whitespaces and at < len(text):
            end, found = (self.map and self.map.longest(text, at)) or (at + 1, text[at].encode())
            if found != b" ":
                break
            dropped += len(text[at:end].encode())
            at = end
        return dropped

    def _replace(self, text: str, data: bytes, source: np.ndarray, rules: re.Pattern) -> tuple[bytes, np.ndarray]:
        """Apply the longest fitting rule at every place ``rules`` finds, going left to right."""
        starts = np.append(np.flatnonzero(source == np.arange(len(source))), len(data))
        parts, origins, done = [], [], 0
        hit = rules.search(text)
        while hit:
            found = self.map.longest(text, hit.start())
            if found is None:
                hit = rules.search(text, hit.start() + 1)
                continue
            before, after = int(starts[hit.start()]), int(starts[found[0]])
            parts += [data[done:before], found[1]]
            origins += [source[done:before], np.full(len(found[1]), before, np.int32)]
            done = after
            hit = rules.search(text, found[0])
        return b"".join([*parts, data[done:]]), np.concatenate([*origins, source[done:]])


class PieceEncoder:
    """Token ids of whole texts with the original bytes behind each, and texts from token ids."""

    def __init__(self, path: str, longest_part: int = 1 << 20):
        with open(path, "rb") as file:
            model = ModelProto.FromString(file.read())
        kinds = ModelProto.SentencePiece
        if any(piece.type == kinds.USER_DEFINED for piece in model.pieces):
            raise ValueError("models with user-defined symbols are not supported")
        self.normaliser = Normaliser(model)
        self.library = SentencePieceProcessor(model_file=path)
        self.widths = np.array([1 if p.type == kinds.BYTE else len(p.piece.encode()) for p in model.pieces], np.int64)
        # Where no piece goes on past a word, a text can be encoded in parts that begin with a space.
        apart = not any(SPACE in piece.piece.lstrip(SPACE) for piece in model.pieces)
        self.longest_part = longest_part if apart and not self.normaliser.suffix else None
        plain = ModelProto()
        plain.CopyFrom(model)
        plain.DiscardUnknownFields()  # sample encodings, which hold for the original rules only
        plain.normalizer_spec.Clear()
        plain.normalizer_spec.name = "identity"
        for option in ("add_dummy_prefix", "remove_extra_whitespaces", "escape_whitespaces"):
            setattr(plain.normalizer_spec, option, False)
        self.splitter = SentencePieceProcessor(model_proto=plain.SerializeToString())

    def _parts(self, text: str) -> Iterator[str]:
        """A very long text in parts, so that the library's working memory stays bounded."""
        start = 0
        while self.longest_part and len(text) - start > self.longest_part:
            cut = re.compile(f"(?<=[^{SPACE}]){SPACE}").search(text, start + self.longest_part)
            if not cut:
                break
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Token ids, and one more byte offset than ids: token ``i`` stands for the original bytes ``i`` to ``i + 1``.

        A character that takes several byte tokens belongs to the last of them.
        """
        normal, source = self.normaliser.normalise(text)
        parts = list(self._parts(normal))
        ids = np.concatenate([self.splitter.encode_as_numpy(part) for part in parts]) if normal else np.empty(0, np.int32)
        widths = self.widths[ids]
        if (ids == self.library.unk_id()).any():  # stands for text of any length outside the vocabulary
            widths = [len(piece.encode()) for part in parts for piece in self.splitter.encode_as_pieces(part)]
        edges = np.append(0, np.cumsum(widths)).astype(np.int64)
        return ids.astype(np.int32, copy=False), source[edges]

    def decode(self, ids: np.ndarray) -> str:
        return self.library.decode(ids.tolist())


@cache
def _worker_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


def _lists(values: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values).astype(np.int32, copy=False)))


def encode_pieces(docs: DataFrame, model: str = "piece_bpe_32k.model") -> DataFrame:
    """``doc_id``, ``ids``, ``edges`` and ``decoded`` for every row of ``docs``, from its whole text.

    Token ``i`` stands for the UTF-8 bytes ``edges[i]`` up to ``edges[i + 1]`` of the text. A NULL text
    counts as empty: no ids, one edge, empty ``decoded``. Repeated rows give equal results; an empty
    table gives an empty one; columns other than ``doc_id`` and ``text`` are ignored. ``model`` is a file
    name in the folder that ``TOKENIZER_DIR`` names, or a full path.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _worker_encoder(tokenizer_file(model))
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.slice(start, 128)
                ids, edges = zip(*map(encoder.encode, part["text"].to_pylist()), strict=True)
                decoded = pa.array(map(encoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], _lists(ids), _lists(edges), decoded], names=["doc_id", "ids", "edges", "decoded"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, f"doc_id {kind}, ids array<int>, edges array<int>, decoded string")


def piece_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, and digests of its token ids and of the text they decode to."""
    return encode_pieces(read_table(spark, folder, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
