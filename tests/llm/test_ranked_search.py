import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from blockwatch.llm import queries, ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items):
    terms = [(doc_id, Counter(split(text))) for doc_id, text in docs]
    frequency = Counter(t for _, own in terms for t in own)
    n_docs, length = sum(1 for _, own in terms if own), sum(sum(own.values()) for _, own in terms)
    wanted = defaultdict(list)
    for item, text in dict.fromkeys(items):
        wanted[item] += split(text)
    for item, own in wanted.items():
        scores = []
        for doc_id, have in terms:
            m = 75 + 25 * sum(have.values()) * n_docs // length
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1)))
            score = sum(weight(t) * (10**9 * have[t] // (1000 * have[t] + 12 * m)) for t in own if have[t])
            if score > 0:
                scores.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scores)[:20], 1):
            yield item, rank, doc_id, -score


def test_same_as_scoring_each_pair(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    word = lambda: rng.choice(["A", "the", "été", "x1", "Über", "of", "q'r", "_", "a-b"] + [f"w{i}" for i in range(40)])
    passage = lambda n: " ".join(word() for _ in range(n))
    common = passage(8)
    items = [(i, f"{common if i % 2 else ''} {passage(rng.randint(1, 30))} {'the ' * (i % 4)}") for i in range(25)]
    items += [(30, None), (31, "?!"), (32, "unknown"), items[3], (4, passage(5))]
    docs = [(i, passage(rng.randint(0, 60))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, "..."), (203, passage(5000)), *[(i, docs[7][1]) for i in range(300, 330)]]
    spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    want = sorted(expected(docs, items))
    for index, graph, slab in ((1 << 20, 1 << 16, 1 << 22), (900, 200, 300)):
        monkeypatch.setattr(ranked_search, "INDEX_BYTES", index)
        monkeypatch.setattr(ranked_search, "GRAPH_BYTES", graph)
        monkeypatch.setattr(ranked_search, "SLAB", slab)
        assert sorted(map(tuple, queries.ranked_documents(spark, str(tmp_path)).collect())) == want


def test_shared_sets_are_added_up_once():
    wanted = {0: [0, 1, 2, 3], 1: [0, 1, 2, 4], 2: [0, 1, 5, 5], 7: [6]}
    graph = ranked_search.shared_sets(wanted)
    assert graph.pairs  # the terms 0 and 1, joined with term 2 for two queries
    values = np.arange(1, 15, dtype=np.int64).reshape(7, 2) ** 3
    scores = ranked_search.query_scores(graph, values)
    assert dict(zip(graph.queries.tolist(), scores.tolist())) == {q: values[t].sum(axis=0).tolist() for q, t in wanted.items()}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "b c")], "item_id string, text string")
    assert ranked_search.ranked_documents(docs, items.where("false")).count() == 0
    assert ranked_search.ranked_documents(docs.where("false"), items).count() == 0
