import os
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slicekeeper.llm.bpe import ByteEncoder, ChunkEncoder, cut_chunks, encode_documents, tokenizer_file
from slicekeeper.llm.packing import best_fit_plan, pack_pieces, tokenised_pieces


def plain(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


BYTES, WORDS = plain("byte_bpe_50k.json"), plain("word_bpe_49k.json")
ENCODERS = [
    (BYTES, lambda text, e=ByteEncoder(tokenizer_file("byte_bpe_50k.json")): e.encode(text)),
    (BYTES, lambda text, e=ChunkEncoder(tokenizer_file("byte_bpe_50k.json")): e.encode([text])[0]),
    (WORDS, lambda text, e=ChunkEncoder(tokenizer_file("word_bpe_49k.json"), kept_chunks=50): e.encode([text])[0]),
]
PARTS = st.sampled_from([" ", " ", "  ", "\n", "\t", "a", "the", "'s", "é", "́", "12", "!!", "<|endoftext|>", "\x1c", " ", "漢", "İ", "👩"])


LATIN = st.text(st.characters(max_codepoint=0x24F), max_size=60)


@settings(max_examples=500, deadline=None)
@given(st.lists(PARTS, max_size=40).map("".join) | st.text(max_size=60) | LATIN)
def test_ids_equal_plain_encoding(text):
    for tokenizer, encode in ENCODERS:
        found = np.frombuffer(encode(text), "<u4").tolist()
        assert found == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_texts_equal_plain_encoding(text_rows):
    texts = [" ".join([t or "" for _, t, _ in text_rows[i : i + 40]]) for i in range(0, 280, 40)]
    for tokenizer, encode in ENCODERS:
        for text in texts:
            assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("unit", [" ", "\n", " \n"])
def test_millions_of_white_space_characters(unit):
    text = f"start{unit * 2_000_000}end"
    for tokenizer, encode in ENCODERS:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_chunks_follow_content():
    passage = " ".join(f"word{i * i}" for i in range(2000))
    first, second = cut_chunks("one start " + passage), cut_chunks("quite another start " + passage)
    assert "".join(first) == "one start " + passage
    assert len(first) > 10 and first[2:] == second[-len(first[2:]) :]


def test_documents_decode_like_the_library(docs, no_docs, text_rows):
    want = Counter()
    for doc_id, text, _ in text_rows:
        ids = WORDS.encode(text or "", add_special_tokens=False).ids
        want[doc_id, tuple(ids), WORDS.decode(ids, skip_special_tokens=False)] += 1
    found = encode_documents(docs).collect()
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist()), r.decoded) for r in found) == want
    assert encode_documents(no_docs).count() == 0


def test_pieces_hold_all_tokens_and_sequences_have_no_gaps(docs, no_docs, text_rows):
    packed = pack_pieces(tokenised_pieces(docs)).collect()
    want = Counter(tuple([*BYTES.encode(t or "", add_special_tokens=False).ids, 2]) for _, t, _ in text_rows)
    by_doc = defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and (r.piece == 0 or r.length == 1024)
        by_doc[r.doc_id].append(r)
    once = {i for i, n in Counter(i for i, _, _ in text_rows).items() if n == 1}
    for doc_id, text, _ in text_rows:
        if doc_id in once:
            pieces = sorted(by_doc[doc_id], key=lambda r: r.piece)
            ids = np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist()
            assert ids == [*BYTES.encode(text or "", add_special_tokens=False).ids, 2]
            assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    assert sum(r.length for r in packed) == sum(len(ids) * n for ids, n in want.items())
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in packed) / 1024 * 1.05 + 1
    assert pack_pieces(tokenised_pieces(no_docs)).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_plan_needs_no_more_sequences_than_one_by_one_best_fit(seed):
    rng = np.random.default_rng(seed)
    lengths = sorted(rng.integers(1, 64, 500).tolist(), reverse=True)
    gaps = []
    for length in lengths:
        fits = [g for g in gaps if g >= length]
        gap = min(fits) if fits else 64
        if fits:
            gaps.remove(gap)
        gaps.append(gap - length)
    plan = best_fit_plan(Counter(lengths), 64)
    assert sum(b - a for _, a, b, _, _ in plan) == len(lengths)
    assert max(first + b - a for _, a, b, first, _ in plan) <= len(gaps)


def test_plan_fills_new_sequences_first():
    plan = best_fit_plan({341: 4, 227: 3}, 1024)
    assert max(first + b - a for _, a, b, first, _ in plan) == 2
