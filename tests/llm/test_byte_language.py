import os

import numpy as np

from blockwatch.llm import byte_language as own
from blockwatch.llm import queries


def test_gradients_agree_with_differences():
    rng = np.random.default_rng(4)
    draw = lambda *shape: rng.normal(0, 0.5, shape)
    weights = [draw(6, 256), draw(6, 256), draw(6, 2), draw(6, 2), draw(3, 5)]
    windows, truth = rng.integers(97, 101, (5, 4)), np.array([0, 2, 1, 1])

    def loss(w):
        net = own.Network(["a", "b", "c"], w[:2], w[2:4], w[4])
        states = own.forward(net, windows)[0].astype(float)
        likely = own.softmax(np.einsum("lu,tur->tlr", w[4][:, :-1], states) + w[4][None, :, -1:], 1)
        return -np.log(likely[:, truth, np.arange(4)]).mean()

    found = own.gradients(own.Network(["a", "b", "c"], weights[:2], weights[2:4], weights[4]), windows, truth)
    for k, at in [(0, (1, 98)), (0, (5, 99)), (1, (2, 97)), (2, (0, 1)), (2, (5, 0)), (3, (3, 1)), (4, (1, 3)), (4, (2, 4))]:
        moved = []
        for by in (1e-3, -1e-3):
            changed = [w.copy() for w in weights]
            changed[k][at] += by
            moved.append(loss(changed))
        assert abs((moved[0] - moved[1]) / 2e-3 - found[k][at]) < 1e-3


def test_held_out_languages(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    rows = queries.text_language(spark, base).join(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r.lang_pred == r.lang for r in rows) / len(rows) > 0.95


def test_odd_rows(spark):
    rows = [(i, "qwx zzq xxw " * 9, "q") for i in range(9)] + [(i, "aeo uia oie " * 9, "a") for i in range(10, 19)]
    rows += [(30, None, "q"), (31, "", None), (32, "12 ?!", "q"), (33, "aei", None), (34, "aeo uia " * 20000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "1 as score")
    net = own.fit_network(docs)
    got = {r.doc_id: r for r in own.languages(docs, net).collect()}
    assert [got[i].lang_pred for i in (2, 12, 30, 31, 32, 34)] == ["q", "a", "und", "und", "und", "a"]
    assert got[30].score == 0 and 0.5 < got[2].score <= 1
    assert own.fit_network(docs.where("lang is null")) is None
    assert {r.lang_pred for r in own.languages(docs, None).collect()} == {"und"}
    assert own.languages(docs.where("false"), net).count() == 0


def test_languages_known_from_short_texts_only(spark):
    # Headlines made up for the test, all shorter than a training window.
    rows = [(i, ("qwx zzq", "zzq xxw qwx")[i % 2], "q") for i in range(10)] + [(i, ("aeo uia", "oie")[i % 2], "a") for i in range(10, 20)]
    docs = spark.createDataFrame(rows + [(20, None, "q")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in own.languages(docs, own.fit_network(docs)).collect()}
    assert got == {i: lang for i, _, lang in rows} | {20: "und"}
    long = spark.createDataFrame([(i, "bnm kjh " * 20, "b") for i in range(30, 40)], docs.schema)
    assert own.fit_network(docs.union(long)).languages == ["a", "b", "q"]
