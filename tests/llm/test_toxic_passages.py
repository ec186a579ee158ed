import itertools
import os
import random
import time

from blockwatch.llm import queries, toxic_passages


def maximal_segments(scores):
    """Best segment of the text, then the best left and right of it, and so on."""
    runs = [(sum(scores[a:b]), a - b, a, b) for a, b in itertools.combinations(range(len(scores) + 1), 2)]
    best, _, a, b = max(runs, default=(0, 0, 0, 0))
    if best <= 1e-9:
        return []
    return maximal_segments(scores[:a]) + [(a, b)] + [(b + x, b + y) for x, y in maximal_segments(scores[b:])]


def test_segments_are_those_of_the_definition():
    rng = random.Random(2)
    for _ in range(200):
        gains = [rng.choice([0, 0, 0, rng.random()]) for _ in range(rng.randint(0, 14))]
        at = [k for k, g in enumerate(gains) if g]
        found = toxic_passages.segments(at, [gains[k] for k in at], 0.3)
        assert [(a, b) for a, b, _ in found] == maximal_segments([g or -0.3 for g in gains])


def test_time_follows_the_number_of_words():
    # Spread words make segments that never join, the slowest case; four times as many take about four times as long.
    def seconds(n):
        start = time.process_time()
        assert len(toxic_passages.segments(list(range(0, 100 * n, 100)), [0.5] * n, 0.3)) == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(200_000) < 10 * seconds(50_000)


def test_held_out_documents_are_told_apart(spark, data_dir):
    base = os.path.join(data_dir, "sf0.1")
    found = queries.toxicity(spark, base).join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    rows = found.where("held_out and toxic is not null").select("toxic", "predicted").collect()
    right = {t: [r.predicted == t for r in rows if r.toxic == t] for t in (0, 1)}
    assert sum(right[1]) / len(right[1]) > 0.75
    assert sum(right[0]) / len(right[0]) > 0.98


def test_odd_rows(spark):
    # Made-up texts in which one made-up word stands for abuse.
    texts = [f"we went to the {w} market and home again" for w in "abcdefghijkl"]
    texts += [f"we went to the {w} market you zorg zorg" for w in "abcdefghijkl"]
    docs = spark.createDataFrame([*enumerate(texts), (50, None), (51, "?!"), (52, "zorg " * 9000)], "doc_id long, text string").selectExpr("*", "1 as label", "'x' as score")
    labels = spark.createDataFrame([(i, int(i > 11)) for i in range(24)] + [(50, None)], "doc_id long, toxic int")
    lexicon = toxic_passages.fit_lexicon(docs.where("doc_id < 52"), labels)
    got = {r.doc_id: r for r in toxic_passages.toxic_passages(docs, lexicon).collect()}
    assert got[20].score > 0.5 > got[3].score >= got[50].score == got[51].score
    assert got[52].score > 0.5 and got[52].segments[0].end_word == 9000
    none = toxic_passages.fit_lexicon(docs, labels.where("false"))
    assert toxic_passages.toxic_passages(docs, none).where("score > 0.5 or size(segments) > 0").count() == 0
    assert toxic_passages.toxic_passages(docs.where("false"), lexicon).count() == 0
