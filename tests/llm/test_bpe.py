import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blockwatch.llm import bpe, queries

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
OWN = bpe.ByteBpe(bpe.read_vocabulary(PATH))
THEIRS = Tokenizer.from_file(PATH)


def ids(text):
    return np.frombuffer(OWN.encode(text), dtype="<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", max_codepoint=0xFFFF)) | st.text("ab '\n\tst<|endoftext|>é1"))
def test_same_ids_as_the_public_library(text):
    assert ids(text) == THEIRS.encode(text, add_special_tokens=False).ids
    assert OWN.decode(ids(text)) == text


@pytest.mark.parametrize("text", ["", "a" * 5000, "ab" * 3000 + "<|endoftext|>x", "den" * 700, " " * 999 + "x"])
def test_long_words_and_marks(text):
    assert ids(text) == THEIRS.encode(text, add_special_tokens=False).ids


def test_round_trip_of_documents(spark, tmp_path):
    # Texts made up for the test, with a null, a repeated row and a clashing column name.
    rows = [(1, "Hello  world\n", 0), (2, None, 0), (3, "", 0), (4, "<|endoftext|>", 0), (1, "Hello  world\n", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, token_ids int").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.token_round_trip(spark, str(tmp_path)).collect()}
    for doc_id, text, _ in rows:
        expected = THEIRS.encode(text or "", add_special_tokens=False).ids
        assert got[doc_id].n_tokens == len(expected)
        assert got[doc_id].ids_sha256 == hashlib.sha256(np.array(expected, "<u4").tobytes()).hexdigest()
        assert got[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert queries.token_round_trip(spark, str(tmp_path)).count() == 5
