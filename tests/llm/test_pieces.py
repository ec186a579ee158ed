import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as model_format

from blockwatch.llm import pieces, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
with open(PATH, "rb") as file:
    MODEL = file.read()


def folding_model(squeeze: bool) -> bytes:
    """The same pieces behind a character map that folds compatibility characters."""
    spec = model_format.ModelProto.FromString(MODEL)
    spec.normalizer_spec.precompiled_charsmap = model_format.NormalizerSpec.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
    ).precompiled_charsmap
    spec.normalizer_spec.remove_extra_whitespaces = squeeze
    return spec.SerializeToString()


MODELS = [MODEL, folding_model(False), folding_model(True)]
CODERS = [(pieces.PieceModel(m), SentencePieceProcessor(model_proto=m)) for m in MODELS]


def assert_same(text: str, spans: bool = True) -> None:
    for own, theirs in CODERS:
        ids, starts, ends = own.encode(text)
        proto = theirs.encode(text, return_type="proto")
        assert ids.tolist() == theirs.encode(text)
        assert own.decode(ids.tolist()) == theirs.decode(ids.tolist())
        if spans:
            assert [*zip(starts.tolist(), ends.tolist())] == [(p.begin, p.end) for p in proto.pieces]


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", max_codepoint=0x1FFFF)) | st.text("ab ▁\n\té1日ﬁ①ｶﾞ　́"))
def test_same_pieces_and_places_as_the_public_library(text):
    assert_same(text)


@pytest.mark.parametrize("text", ["", "a" * 5000, "ab" * 3000 + "x", "den" * 700, " " * 999 + "x ", "👍🏽 é" * 400])
def test_long_parts(text):
    assert_same(text)


def test_documents_with_odd_rows(spark, tmp_path):
    # Texts made up for the test, with a null, a repeated row and a clashing column name.
    rows = [(1, "Hello  wörld\n", 0), (2, None, 0), (3, "", 0), (4, " 日本 ", 0), (1, "Hello  wörld\n", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    theirs = CODERS[0][1]
    expected = []
    for doc_id, text, _ in rows:
        ids = theirs.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), theirs.decode(ids))]
        expected.append((doc_id, len(ids), *digests))
    assert sorted(map(tuple, queries.piece_round_trip(spark, str(tmp_path)).collect())) == sorted(expected)
    assert pieces.encoded(docs.where("false"), PATH).count() == 0
