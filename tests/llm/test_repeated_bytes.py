import hashlib
import random
from collections import defaultdict

import pytest

from blockwatch.llm import queries, repeated_bytes


def repeated(data, length):
    """For each text, which of its bytes lie in a string of ``length`` bytes that occurs more than once."""
    where = defaultdict(int)
    for d in data:
        for k in range(len(d) - length + 1):
            where[d[k : k + length]] += 1
    for d in data:
        gone = bytearray(len(d))
        for k in range(len(d) - length + 1):
            if where[d[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        yield gone


def expected(docs, length=400):
    data = [(t or "").encode() for _, t in docs]
    for (doc_id, _), d, gone, passages in zip(docs, data, repeated(data, length), repeated(data, 200)):
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        yield doc_id, len(d), len(d) - len(kept), spans, hashlib.sha256(kept).hexdigest(), sum(passages)


def corpus():
    """Texts made up for the test: shared passages, near-copies, periodic text and odd rows."""
    rng = random.Random(11)
    text = lambda n: "".join(rng.choice("abcdefé \n") for _ in range(n))
    passages = [text(n) for n in (330, 395, 399, 400, 401, 700, 1500)]
    docs = [text(rng.randint(0, 900)) + "".join(rng.choice(passages) + text(rng.choice([0, 1, 30, 500])) for _ in range(3)) for _ in range(40)]
    base = text(3000)
    for _ in range(10):
        edited = list(base)
        for _ in range(rng.randint(1, 12)):
            edited[rng.randrange(len(edited))] = "X"
        docs.append("".join(edited))
    docs += [docs[0], "ab" * 600, "z" * 2000, "z" * 450, None, "", "short", passages[3], text(5000)]
    return list(enumerate(docs))


@pytest.mark.parametrize("sorted_classes", [4096, 2])
def test_same_bytes_as_a_direct_search(spark, tmp_path, monkeypatch, sorted_classes):
    monkeypatch.setattr(repeated_bytes, "SORTED_CLASSES", sorted_classes)
    docs = corpus()
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, spans string").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, queries.repeated_byte_removal(spark, str(tmp_path)).collect()))
    assert got == sorted(expected(docs))


def test_rows_that_share_an_id(spark):
    # Made-up rows: two different texts and one repeated row under one id.
    texts = ["a" + "bc" * 210, "q" * 300, "q" * 300]
    frame = spark.createDataFrame([(1, t) for t in texts], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeated_bytes.kept_bytes(frame).collect()) == sorted(421 - r for r in (420, 121, 121))


def test_text_without_repeats_keeps_other_columns(spark):
    passage = "é" * 300
    rows = [(1, f"a{passage}b", "x"), (2, f"c{passage}", None), (3, None, "y")]
    got = repeated_bytes.without_repeats(spark.createDataFrame(rows, "doc_id long, text string, spans string"))
    assert sorted(map(tuple, got.collect())) == [(1, "ab", "x"), (2, "c", None), (3, None, "y")]


def test_no_documents(spark):
    assert repeated_bytes.kept_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
