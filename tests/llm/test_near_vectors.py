import numpy as np

from blockwatch.llm import near_vectors, queries


def expected(rows, cosine=0.93):
    good = {i: (np.array(v, float), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: (v / np.linalg.norm(v), label) for i, (v, label) in good.items()}
    links = {i: {j for j in unit if j != i and unit[j][1] == unit[i][1] and unit[i][0] @ unit[j][0] >= cosine} if i in unit else set() for i, _, _ in rows}
    label = {i: i for i in links}
    changed = True
    while changed:
        changed = False
        for i, near in links.items():
            least = min([label[i], *[label[j] for j in near]])
            changed, label[i] = changed or least < label[i], least
    return sorted((i, len(links[i]), label[i], label[i] == i) for i in links)


def vectors():
    """Vectors made up for the test: tight and loose groups, copies, and rows without a direction."""
    rng = np.random.default_rng(8)
    rows = []
    for size in (60, 25, 9, 4, 2, 2, 1, 1, 1) * 3:
        base = rng.normal(size=24)
        rows += [(base + rng.normal(size=24) * rng.choice([0, 0.15, 0.3])).tolist() for _ in range(size)]
    rows = [(v, int(k % 2)) for k, v in enumerate(rows)]
    rows += [(None, 1), ([0.0] * 24, 1), ([float("nan")] * 24, 0), ([None, *[1.0] * 23], 0), (rows[0][0], None), ([], 1)]
    return [(int(i), *row) for i, row in zip(rng.permutation(2000), rows)]


def test_same_links_as_comparing_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 30)
    monkeypatch.setattr(near_vectors, "LEAST_RECALL", 1.0)
    rows = vectors()
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "1 as shard").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(map(tuple, queries.near_vector_components(spark, str(tmp_path)).collect())) == expected(rows)


def test_no_vectors(spark):
    assert near_vectors.near_vector_groups(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    # Vectors made up for the test: one group of copies, and pairs just in range of each other.
    monkeypatch.setattr(near_vectors, "SHARD_VECTORS", 30)
    rng = np.random.default_rng(3)
    first, side = rng.normal(size=(2, 600, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    side -= (side * first).sum(axis=1, keepdims=True) * first
    second = 0.935 * first + (1 - 0.935**2) ** 0.5 * side / np.linalg.norm(side, axis=1, keepdims=True)
    rows = [(i, v.tolist(), 0) for i, v in enumerate([*first, *second, *[rng.normal(size=64)] * 600])]
    got = near_vectors.near_vector_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    links = {r.vec_id: r.n_links for r in got.collect()}
    assert sum(links[i] for i in range(1200)) >= 0.97 * 1200
    assert {links[i] for i in range(1200, 1800)} == {599}
