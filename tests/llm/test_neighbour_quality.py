import os

import pytest

from blockwatch.llm import neighbour_quality, queries


def test_held_out_documents_are_told_apart(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    found = queries.text_quality(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = found.where("held_out and quality is not null").select("quality", "predicted").collect()
    right = {q: [r.predicted == q for r in rows if r.quality == q] for q in (0, 1)}
    assert sum(right[0]) / len(right[0]) > 0.85
    assert sum(right[1]) / len(right[1]) > 0.98


def test_odd_rows(spark):
    # Made-up rows: clear texts, shouted ones, nulls, a label without a document and clashing columns.
    texts = [f"the {w} went to the {w} again and was glad" for w in "abcdefgh"] + [f"{w}!! {w}$$ %%{w}" for w in "ABCDEFGH"]
    docs = spark.createDataFrame([*enumerate(texts, 1), (50, None), (51, ""), (1, texts[0])], "doc_id long, text string").selectExpr("*", "1 as label", "0.5D as score")
    labels = spark.createDataFrame([(i, int(i < 9), 9) for i in range(1, 17)] + [(99, 1, 9), (50, None, 9)], "doc_id long, quality int, text int")
    voters = neighbour_quality.fit_voters(docs, labels, "quality")
    got = {r.doc_id: r.score for r in neighbour_quality.scored(docs, voters).collect()}
    assert got[3] > 0.5 > got[12] and got[50] == got[51] == pytest.approx(9 / 17)
    assert neighbour_quality.good_documents(docs, labels).columns == docs.columns
    none = neighbour_quality.fit_voters(docs, labels.where("false"), "quality")
    assert {r.score for r in neighbour_quality.scored(docs, none).collect()} == {0.5}
    assert neighbour_quality.scored(docs.where("false"), voters).count() == 0
