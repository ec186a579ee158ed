import random
import re
import zlib
from collections import Counter

from blockwatch.llm import queries, spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(docs):
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            if h % 199 == 0:
                run = run[: h % len(run)] + run[h % len(run) + 1 :]
            counts[run] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, counts[word], len(near[word]), counts.get(form[word])


def test_same_as_all_pairs(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    stems = ["".join(rng.choice("aàbÀeÿt") for _ in range(rng.randint(5, 9))) for _ in range(150)] + ["x" * 40, "x" * 41]
    variants = [s[:k] + rng.choice("abt") * rng.randint(0, 2) + s[k + 1 :] for s in stems for k in range(3)]
    words = stems * 6 + [w for w in stems[::4] + variants[::9] for _ in range(40)] + [w for w in variants for _ in range(5)]
    words += ["chained"] * 6 + ["chaineds"] * 40 + ["chainedss"] * 250
    rng.shuffle(words)
    docs = [(i, rng.choice([" ", ", ", "1"]).join(w.title() if i % 5 == 0 else w for w in words[i::60])) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "... 12"), (103, " ".join(words[:300])), (3, docs[3][1])]
    spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, word string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want = sorted(expected(docs), key=str)
    assert "chainedss" in {r[2] for r in want if r[1] != r[2]}
    for cell, leaf in ((4096, 128), (24, 4)):
        monkeypatch.setattr(spelling, "CELL_WORDS", cell)
        monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
        assert sorted(map(tuple, queries.spelling_variants(spark, str(tmp_path)).collect()), key=str) == want


def test_crowded_cells_and_empty_tables(spark, monkeypatch):
    monkeypatch.setattr(spelling, "CELL_WORDS", 8)
    rng = random.Random(1)
    mixed = list({"".join(rng.sample("abcdefg", 7)) for _ in range(200)})  # one vector for all
    rows = [(w,) for w in [*mixed, mixed[0][:-1] + "z"] for _ in range(5)]
    found = {r.word: r for r in spelling.spelling_forms(spark.createDataFrame(rows, "word string")).collect()}
    assert len(found) == len(mixed) + 1
    assert {w for w, r in found.items() if r.n_near} == {mixed[0], mixed[0][:-1] + "z"}
    assert spelling.spelling_forms(spark.createDataFrame([], "word string")).count() == 0
