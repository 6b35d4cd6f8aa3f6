import hashlib
import os
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from slicekeeper.llm.bpe import tokenizer_file
from slicekeeper.llm.pieces import PieceEncoder, encode_pieces, piece_documents

OURS = PieceEncoder(tokenizer_file("piece_bpe_32k.model"))
PLAIN = SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
TEXTS = st.lists(st.sampled_from([
    " ", " ", "  ", "\n", "\t", "\r\n", "a", "the", "é", "é", "が", "ｶﾞ", "①", "ﬁ", "漢", "👩", "​", "▁", " ", "İ", "<s>",
]), max_size=30).map("".join) | st.text(max_size=40)


@pytest.fixture(scope="module")
def variants(tmp_path_factory):
    """The same vocabulary under other normalisation rules: (our encoder, the library's)."""
    folder, found = tmp_path_factory.mktemp("models"), []
    for rule, extra, dummy, fallback in [("nmt_nfkc", True, True, True), ("nfkc_cf", False, True, True), ("nmt_nfkc", True, False, False)]:
        with open(tokenizer_file("piece_bpe_32k.model"), "rb") as file:
            model = ModelProto.FromString(file.read())
        spec = NormalizerSpec.FromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
        spec.remove_extra_whitespaces, spec.add_dummy_prefix = extra, dummy
        model.normalizer_spec.CopyFrom(spec)
        model.trainer_spec.byte_fallback = fallback
        if not fallback:
            for piece in model.pieces:
                if piece.type == ModelProto.SentencePiece.BYTE:
                    piece.type = ModelProto.SentencePiece.UNUSED
        path = folder / f"{len(found)}.model"
        path.write_bytes(model.SerializeToString())
        found.append((PieceEncoder(str(path)), SentencePieceProcessor(model_file=str(path))))
    return found


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_tokens_and_spans_equal_the_library(variants, text):
    for encoder, library in [(OURS, PLAIN), *variants]:
        ids, edges = encoder.encode(text)
        assert ids.tolist() == library.encode(text)
        assert encoder.decode(ids) == library.decode(library.encode(text))
        spans = [(piece.begin, piece.end) for piece in library.encode_as_proto(text).pieces]
        assert list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)) == spans



def test_long_texts_are_encoded_in_parts(text_rows):
    text = "  ".join(text or "" for _, text, _ in text_rows)
    ids, edges = PieceEncoder(tokenizer_file("piece_bpe_32k.model"), longest_part=1000).encode(text)
    assert ids.tolist() == PLAIN.encode(text)
    assert edges[-1] == len(text.encode())


def test_documents_encode_and_decode_like_the_library(docs, no_docs, text_rows):
    want = Counter()
    for doc_id, text, _ in text_rows:
        ids = PLAIN.encode(text or "")
        want[doc_id, tuple(ids), PLAIN.decode(ids)] += 1
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in encode_pieces(docs).collect()) == want
    assert encode_pieces(no_docs).count() == 0


def test_document_digests(spark, docs, text_rows, tmp_path):
    docs.write.parquet(os.path.join(tmp_path, "documents.parquet"))
    want = Counter()
    for doc_id, text, _ in text_rows:
        ids = PLAIN.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), PLAIN.decode(ids))]
        want[doc_id, len(ids), *digests] += 1
    assert Counter(map(tuple, piece_documents(spark, str(tmp_path)).collect())) == want
