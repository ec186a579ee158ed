"""The nearest-street join against a brute-force search, on bundled and on invented streets."""

import os

import numpy as np
import pandas as pd
import pytest

from blockwatch import jobs
from blockwatch.operators import nearest
from blockwatch.operators.nearest import TIE_TOLERANCE, NearestConfig, nearest_street_pairs, street_edges
from blockwatch.operators.street_blocks import StreetBlocks
from blockwatch.operators.street_cells import StreetCells
from blockwatch.sources.scans import project_streets, read_table


def brute_force(points, edges):
    ax, ay, bx, by = (edges[c].to_numpy() for c in ("ax", "ay", "bx", "by"))
    ids = edges["trans_id"].to_numpy()
    out = {}
    for pid, px, py in points[["incident_id", "x", "y"]].itertuples(index=False):
        dx, dy = bx - ax, by - ay
        len2 = dx * dx + dy * dy
        with np.errstate(invalid="ignore", divide="ignore"):
            t = np.where(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2, 0.0)
        t = np.clip(t, 0.0, 1.0)
        d = np.hypot(px - (ax + t * dx), py - (ay + t * dy))
        best = d.min()
        tied = {}
        for i in np.nonzero(d <= best + TIE_TOLERANCE)[0]:
            tied[ids[i]] = min(tied.get(ids[i], np.inf), d[i])
        out[pid] = tied
    return out


def check(result, expected):
    got = {}
    for pid, tid, dist in result[["incident_id", "trans_id", "distance"]].itertuples(index=False):
        got.setdefault(pid, {})[tid] = dist
    assert set(got) == set(expected)
    for pid, streets in expected.items():
        assert set(got[pid]) == set(streets), pid
        for tid, d in streets.items():
            assert got[pid][tid] == pytest.approx(d, abs=1e-6)


def test_nearest_street_matches_brute_force(spark, small):
    streets = project_streets(read_table(spark, small, "streets"))
    points = jobs.valid_geocodes(spark, small)
    expected = brute_force(points.toPandas(), street_edges(streets).toPandas())
    check(jobs.nearest_street(spark, small).toPandas(), expected)
    # The search for street tables that don't fit in every task.
    check(nearest_street_pairs(points, streets, config=NearestConfig(shared_bytes=0)).toPandas(), expected)
    blocks = NearestConfig(shared_bytes=0, outline_edges=60, block_edges=40, share_points=100)
    check(nearest_street_pairs(points, streets, config=blocks).toPandas(), expected)
    single = nearest_street_pairs(points, streets, "first", blocks).toPandas()
    assert dict(zip(single["incident_id"], single["trans_id"])) == {point: min(found) for point, found in expected.items()}


def test_cells_are_made_where_the_points_are():
    # Made-up short streets all over a square; the points gather in one corner.
    rng = np.random.default_rng(5)
    ends = rng.uniform(0, 10_000, (4_000, 2))
    edges, (x, y) = np.hstack([ends, ends + 20]), rng.uniform(0, 1_000, (2, 3_000))
    everywhere, wanted = StreetCells(edges, np.arange(4_000)), StreetCells(edges, np.arange(4_000), np.stack([x, y], axis=1))
    assert len(wanted.listed) < len(everywhere.listed) / 5
    elsewhere = rng.uniform(-500, 11_000, (2, 200))  # found too, though not expected
    for px, py in ((x, y), elsewhere):
        for got, want in zip(wanted.nearest(px, py, TIE_TOLERANCE), everywhere.nearest(px, py, TIE_TOLERANCE)):
            assert np.array_equal(got, want)


def test_single_street_takes_smallest_id(spark, small):
    single = jobs.nearest_street_single(spark, small).toPandas()
    pairs = jobs.nearest_street(spark, small).toPandas()
    assert single["incident_id"].is_unique
    assert set(single["incident_id"]) == set(pairs["incident_id"])
    smallest = pairs.groupby("incident_id")["trans_id"].min()
    assert (single.set_index("incident_id")["trans_id"] == smallest.loc[single["incident_id"]].to_numpy()).all()


@pytest.mark.parametrize("config", [NearestConfig(), NearestConfig(shared_bytes=0)])
def test_invented_streets_ties_far_points_and_degenerate_parts(spark, config):
    # Made-up planar streets (metres): two streets meeting at (0, 0), a zero-length street, a
    # multi-part street, and one with a null geometry.
    def part(*xy):
        return [{"x": float(x), "y": float(y)} for x, y in xy]

    streets = spark.createDataFrame(
        [
            ("000001", [part((-500, 0), (0, 0))]),
            ("000002", [part((0, 0), (0, 500))]),
            ("000003", [part((900, 900), (900, 900))]),
            ("000004", [part((3000, 0), (3000, 100)), part((3200, 0), (3300, 0))]),
            ("000005", None),
        ],
        "trans_id string, geometry array<array<struct<x:double,y:double>>>",
    )
    points = spark.createDataFrame(
        [
            (1, 10.0, -10.0),  # equidistant from the shared vertex of 1 and 2
            (2, 900.0, 905.0),  # next to the point street
            (3, 20000.0, 30000.0),  # far from everything: found by the exact descent
            (4, 3100.0, 50.0),  # between the two parts of street 4
            (5, -250.0, 3.0),
            (6, None, 5.0),  # no point: no rows
        ],
        "incident_id long, x double, y double",
    )
    result = nearest_street_pairs(points, streets, config=config).toPandas()
    edges = street_edges(streets).toPandas()
    expected = brute_force(points.dropna().toPandas(), edges)
    check(result, expected)
    assert set(result.loc[result.incident_id == 1, "trans_id"]) == {"000001", "000002"}
    assert nearest_street_pairs(points, streets.where("geometry IS NULL"), config=config).count() == 0


def test_edges_tested_per_point_do_not_follow_street_density():
    rng = np.random.default_rng(4)
    tested = []
    for n in (500, 5000, 50000):
        start = rng.uniform(0, 40000, (n, 2))
        edges = np.hstack([start, start + rng.normal(0, 20000 / np.sqrt(n), (n, 2))])
        edges[:40] = edges[0]  # many streets on one line
        cells = StreetCells(edges, np.arange(n))
        x, y = rng.uniform(-3000, 43000, (2, 3000))
        x[0] = y[0] = -9e6
        _, owner = cells.candidates(x, y)
        tested.append(np.median(np.bincount(owner)))
        point, street, apart = cells.nearest(x, y, TIE_TOLERANCE)
        for k in range(0, 3000, 50):
            (found,) = brute_force(pd.DataFrame({"incident_id": [k], "x": x[k], "y": y[k]}), pd.DataFrame(edges, columns=["ax", "ay", "bx", "by"]).assign(trans_id=range(n))).values()
            assert dict(zip(street[point == k], apart[point == k])) == pytest.approx(found, abs=1e-6)
    assert max(tested) <= 12 and tested[-1] <= tested[0] + 2


def test_pairs_of_large_tables_do_not_read_the_points_again(spark, tmp_path, monkeypatch):
    # Made-up points along one street, more than are looked up at once.
    monkeypatch.setattr(nearest, "BATCH_POINTS", 7)
    streets = spark.createDataFrame([("a", [[(0.0, 0.0), (100.0, 0.0)]])], "trans_id string, geometry array<array<struct<x:double,y:double>>>")
    path = str(tmp_path / "landed-points")
    spark.range(50).selectExpr("id AS incident_id", "double(id) AS x", "double(id) AS y").write.parquet(path)
    pairs = nearest_street_pairs(spark.read.parquet(path), streets, config=NearestConfig(shared_bytes=0))
    assert not any("landed-points" in name for name in pairs.inputFiles())
    assert sorted(map(tuple, pairs.collect())) == [(i, "a", float(i)) for i in range(50)]


@pytest.mark.parametrize("ties", ["all", "first"])
def test_short_rows_go_through_the_search_of_large_tables(spark, tmp_path, ties):
    # Two made-up streets in blocks of their own, and points along the first, between both and at one place.
    streets = spark.createDataFrame([(n, [[(0.0, y), (90.0, y)]]) for n, y in (("a", 0.0), ("b", 10.0))], "trans_id string, geometry array<array<struct<x:double,y:double>>>")
    rows = [(i, float(i), 0.0, f"row {i}") for i in range(40)] + [(i, 7.0, 5.0, None) for i in range(40, 60)]
    path = str(tmp_path / "landed-points")
    spark.createDataFrame(rows, "incident_id long, x double, y double, block string").write.parquet(path)
    config = NearestConfig(shared_bytes=0, block_edges=1, share_points=9)
    found = nearest.nearest_streets(spark.read.parquet(path), streets, ties=ties, config=config, carry=True)
    assert not any("landed-points" in name for name in found.inputFiles())
    want = [(*r, street, r[2]) for r in rows for street in ("ab" if r[2] and ties == "all" else "a")]
    assert sorted(((*r[:-1], round(r[-1], 9)) for r in found.collect()), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("points_at", [0.0, None])
def test_street_attributes_join_the_matches_of_large_tables_while_they_are_narrow(spark, monkeypatch, points_at):
    # Two made-up streets, and one point beside the first or nowhere.
    rows = [(name, [[(0.0, y), (10.0, y)]], name.upper()) for name, y in (("a", 1.0), ("b", 50.0))]
    streets = spark.createDataFrame(rows, "trans_id string, geometry array<array<struct<x:double,y:double>>>, street_nam string")
    points = spark.createDataFrame([(1, 5.0, points_at, "a long text")], "incident_id long, x double, y double, note string")
    sides, join = [], nearest.join_dimension
    monkeypatch.setattr(nearest, "join_dimension", lambda fact, *rest: sides.append(fact.columns) or join(fact, *rest))
    attributes = streets.select("trans_id", "street_nam")
    found = nearest.nearest_streets(points, streets, config=NearestConfig(shared_bytes=0), attributes=attributes)
    assert found.columns == ["incident_id", "x", "y", "note", "trans_id", "distance", "street_nam"]
    assert [tuple(r) for r in found.collect()] == ([(1, 5.0, 0.0, "a long text", "a", 1.0, "A")] if points_at == 0.0 else [])
    assert sides == [["incident_id", "trans_id", "distance"]]


def test_edges_in_the_blocks_of_a_point_do_not_follow_street_density():
    rng = np.random.default_rng(5)
    x, y = rng.uniform(-1000, 41000, (2, 2000))
    for n, depth in ((20000, 3), (160000, 6)):
        start = rng.uniform(0, 40000, (n, 2))
        edges = np.hstack([start, start + rng.normal(0, 20000 / np.sqrt(n), (n, 2))])
        blocks = StreetBlocks(edges[::10], depth)
        block = blocks.block_of(edges)
        low, high = np.minimum(edges[:, :2], edges[:, 2:]), np.maximum(edges[:, :2], edges[:, 2:])
        names = np.unique(block)
        blocks.set_boxes(names, np.array([[*low[block == b].min(axis=0), *high[block == b].max(axis=0)] for b in names]))
        near, point = blocks.near(x, y)
        assert np.bincount(block)[near].sum() / len(x) < 2 * 2500
        assert set(point) == set(range(len(x)))
