import random
import re

from blockwatch.llm import near_copies, queries, repeated_bytes


def shingles(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def components(docs, width, percent=80):
    sets = {i: shingles(t, width) for i, t in docs}
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while any(label[a] != label[b] for a, b in links):
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def corpus():
    """Texts made up for the test: originals, copies with a few to many changed words, and odd rows."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    docs = []
    for _ in range(12):
        base = [word() for _ in range(rng.randint(8, 300))]
        for rate in [0, 0, *[rng.random() * 0.25 for _ in range(14)]]:
            docs.append(" ".join(word() if rng.random() < rate else w for w in base))
    docs += [None, "", " \n", "one", "ONE", "two words", "two  Words", "\x1cx", "x"]
    order = rng.sample(range(1000), len(docs))
    return list(zip(order, docs))


def test_same_groups_as_comparing_all_pairs(spark, tmp_path):
    docs = corpus()
    spark.createDataFrame([(*d, 7) for d in docs], "doc_id long, text string, bands int").repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_copy_components(spark, str(tmp_path)).collect()}
    assert got == components(docs, 2)


def test_blocks_of_a_large_group_meet(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "CELL_DOCUMENTS", 5)
    docs = corpus()
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    want = components(docs, 5)
    got = near_copies.near_copy_groups(frame).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert {r.doc_id for r in near_copies.without_near_copies(frame).collect()} == {i for i, (_, c) in want.items() if i == c}


def test_no_documents(spark):
    assert near_copies.near_copy_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_repeated_rows_keep_their_text_once(spark):
    # Made-up rows: a part file landed twice, and one id with a revised and with an unrelated text.
    rng = random.Random(2)
    text = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(150))
    one, two, three, other = text(), text(), text(), text()
    rows = [(1, one), (2, two), (3, three)] * 2 + [(3, f"{three} end"), (4, two), (4, other), (5, None)]
    left = near_copies.without_near_copies(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string"))
    got = repeated_bytes.without_repeats(left).collect()
    assert sorted((r.doc_id, r.text or "") for r in got if r.doc_id != 3) == [(1, one), (2, two), (4, other), (5, "")]
    assert [r.text in (three, f"{three} end") for r in got if r.doc_id == 3] == [True]


def test_unrelated_smallest_ids_in_crowded_bands(spark, monkeypatch):
    # Made-up bands: each band of the near-copies 10 and 11 also holds a smaller, unrelated document.
    texts = {i: " ".join(f"w{i}x{k}" for k in range(60)) for i in range(4)} | {i: " ".join(f"same{k}" for k in range(60 + i)) for i in (10, 11)}
    bands = {i: [i, 100 + i] for i in range(4)} | {10: [0, 1, 2, 3], 11: [0, 1, 2, 3]}
    found = spark.createDataFrame([(i, len(shingles(t, 5)), i, i, bands[i]) for i, t in texts.items()], near_copies.PROFILE)
    monkeypatch.setattr(near_copies, "profiles", lambda docs, width: found)
    got = near_copies.near_copy_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: min(i, 10) for i in texts}


def test_an_id_with_two_texts_keeps_the_links_of_both(spark):
    # Made-up texts: the second text of document 1 and document 3 are near-copies, and so are its first and document 2.
    first, second = (" ".join(f"{name}{k}" for k in range(80)) for name in ("ash", "birch"))
    rows = [(1, first), (1, second), (1, second), (2, f"{first} more"), (3, f"{second} more"), (4, "x " * 200_000 + "end"), (5, "y")]
    got = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows) and {r.doc_id: r.component_id for r in got} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5}
