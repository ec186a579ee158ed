import hashlib
import random
import re

from blockwatch.llm import phrase_index, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, window=10):
    for doc_id, text in docs:
        have, hit, ids = split(text), set(), set()
        for item_id, item in items:
            want = split(item)
            width = min(window, len(want))
            for i in range(len(want) - width + 1 if width else 0):
                for j in range(len(have) - width + 1):
                    if have[j : j + width] == want[i : i + width]:
                        hit.update(range(j, j + width))
                        ids.add(str(item_id))
        joined = ",".join(sorted(ids))
        yield doc_id, len(have), len(hit), len(ids), hashlib.sha256(joined.encode()).hexdigest(), bool(hit)


def test_same_as_a_direct_search(spark, tmp_path):
    rng = random.Random(3)
    word = lambda: rng.choice(["a", "B", "the", "été", "x1", "über", "Da", "of", "q"] + [f"w{i}" for i in range(30)])
    passage = lambda n: rng.choice([" ", ", ", "-"]).join(word() for _ in range(n))
    items = [(i, passage(rng.randint(1, 30))) for i in range(12)] + [(20, None), (21, ""), (22, "?!"), (3, passage(12)), (30, "the of")]
    texts = [t for _, t in items if t]
    docs = [(i, f"{passage(rng.randint(0, 80))} {rng.choice(texts).upper() if i % 3 else ''} {passage(5)}") for i in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, texts[0]), (104, " ".join(texts * 40))]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = sorted(map(tuple, queries.benchmark_overlap(spark, str(tmp_path)).collect()))
    assert got == sorted(expected(docs, items))


def test_proximity_and_clean_documents(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "so alpha beta or gamma delta"), (2, "alpha delta"), (3, "x alpha beta gamma delta")], "doc_id long, text string")
    near = phrase_index.contamination(docs, items, slop=1).where("n_hit > 0")
    assert {r.doc_id for r in near.collect()} == {1, 3}
    assert {r.doc_id for r in phrase_index.without_matches(docs, items).collect()} == {1, 2}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert phrase_index.contamination(docs, items).first().n_hit == 0
    assert phrase_index.contamination(docs.where("false"), items).count() == 0
