"""Boundaries, street coverage, block addresses and the parts of the rate drop, on inputs with known answers."""

import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockwatch import jobs
from blockwatch.operators import blocks, boundaries, clearance, coverage, nearest
from blockwatch.sources.scans import project_streets, read_table


def inside(x, y, edges):
    """Even-odd rule over all edges of an area."""
    x1, y1, x2, y2 = edges.T
    up = (y1 > y) != (y2 > y)
    return (x < (x2[up] - x1[up]) * (y - y1[up]) / (y2[up] - y1[up]) + x1[up]).sum() % 2 == 1


def test_only_points_near_a_boundary_are_tested(spark, small):
    edges = boundaries.polygon_edges(read_table(spark, small, "beats"), F.col("beat_num").cast("int"), F.col("geometry")).cache()
    cells = boundaries.boundary_cells(edges).cache()
    by_area = {area: e[["x1", "y1", "x2", "y2"]].to_numpy() for area, e in edges.toPandas().groupby("area")}
    every = np.concatenate(list(by_area.values()))
    rng, size = random.Random(3), boundaries.CELL_DEGREES
    (west, south), (east, north) = every[:, :2].min(axis=0).tolist(), every[:, :2].max(axis=0).tolist()
    points = [(i, rng.uniform(west - 0.01, east + 0.01), rng.uniform(south - 0.01, north + 0.01)) for i in range(1500)]
    points += [(2000 + i, math.floor(x / size) * size, math.floor(y / size) * size) for i, x, y in points[:300]]  # cell corners
    got = boundaries.with_areas(spark.createDataFrame(points, "id int, longitude double, latitude double"), cells).collect()
    want = {i: sorted(a for a, e in by_area.items() if inside(x, y, e)) for i, x, y in points}
    assert {r.id: sorted(r.areas or []) for r in got} == want
    assert cells.where("size(__partly) = 0").count() > 0.3 * cells.count()


def test_streets_are_cut_at_boundaries(spark):
    # Made-up areas in metres: two squares side by side, the second with a hole, and a third far away.
    ring = lambda x0, y0, x1, y1: [(x0, y0, x1, y0), (x1, y0, x1, y1), (x1, y1, x0, y1), (x0, y1, x0, y0)]
    areas = [(1, ring(0, 0, 1000, 1000)), (2, ring(1000, 0, 2000, 1000) + ring(1400, 400, 1600, 600)), (3, ring(9000, 0, 9500, 500))]
    edges = spark.createDataFrame([(a, *map(float, e)) for a, es in areas for e in es], "area int, x1 double, y1 double, x2 double, y2 double")
    lines = {
        "across": [[(-500, 500), (2500, 500)]],
        "corner": [[(500, -500), (1500, 500)]],  # passes through the corner that both squares share
        "parts": [[(100, 100), (200, 100)], [(1100, 100), (1100, 200), (1100, 200)]],
        "outside": [[(5000, 5000), (5100, 5000)]],
        "point": [[(50, 50)]],
    }
    rows = [(name, [[(float(x), float(y)) for x, y in part] for part in parts]) for name, parts in lines.items()]
    streets = spark.createDataFrame(rows + [("none", None)], "trans_id string, geometry array<array<struct<x:double,y:double>>>")
    metres = coverage.street_metres_by_area(streets, edges)
    assert "geometry" not in metres._jdf.queryExecution().optimizedPlan().toString()  # the streets are taken apart once
    got = {(r.area, r.trans_id): r.metres for r in metres.collect()}
    want = {(1, "across"): 1000, (2, "across"): 800, (2, "corner"): 500 * math.sqrt(2) - 100 * math.sqrt(2), (1, "parts"): 100, (2, "parts"): 100}
    assert got == pytest.approx(want, abs=1e-6)


def test_coverage_holds_the_whole_network(spark, small):
    got = jobs.community_street_coverage(spark, small).toPandas()
    assert len(got) == read_table(spark, small, "communities").count()
    assert (got[["violent_km", "gun_poss_km"]].max(axis=1) <= got["street_km"] + 1e-9).all()
    # Pieces of streets, sampled every few metres, give the same kilometres.
    edges = nearest.street_edges(project_streets(read_table(spark, small, "streets"))).toPandas()
    areas = coverage.projected_boundaries(jobs.boundary_scan(spark, small)).toPandas()
    name = dict(jobs.boundary_scan(spark, small).select("community_area", "community").collect())
    for area in list(name)[:3]:
        own, metres = areas.loc[areas["area"] == area, ["x1", "y1", "x2", "y2"]].to_numpy(), 0.0
        for e in edges.itertuples():
            for k in range(20):
                t = (k + 0.5) / 20
                metres += inside(e.ax + t * (e.bx - e.ax), e.ay + t * (e.by - e.ay), own) * math.hypot(e.bx - e.ax, e.by - e.ay) / 20
        assert got.set_index("community").loc[name[area], "street_km"] == pytest.approx(metres / 1000, rel=0.05, abs=0.05)


def test_streets_of_a_block(spark):
    # Streets made up for the test: (id, direction, name, type, left range, right range).
    rows = [
        ("a", "S", "OLD OAK", "AVE", "4700", "4798", "4701", "4799"),
        ("b", None, "OLD OAK", None, "4650", "4702", "x", "9"),
        ("c", "S", "OLD OAK", "AVE", "4600", "4698", "4601", "4701"),  # only its right side reaches the block
        ("d", "N", "OLD OAK", "AVE", "4700", "4798", "4701", "4799"),
        ("e", "S", "OAK", "AVE", "4700", "4798", "4701", "4799"),
        ("f", "S", "OLD OAK", "ST", "4700", "4798", "4701", "4799"),
        ("g", "S", "OLD OAK", "AVE", "4700", "", "", None),
    ]
    streets = spark.createDataFrame(rows, "trans_id string, pre_dir string, street_nam string, street_typ string, logiclf string, logiclt string, logicrf string, logicrt string")
    found = blocks.streets_on_blocks(spark.createDataFrame([("047XX S OLD OAK AVE",)] * 3 + [("unknown",), (None,), ("XX S OAK AVE",)], "block string"), streets)
    assert sorted(map(tuple, found.collect())) == [("047XX S OLD OAK AVE", i) for i in "abc"]


def test_block_distance_is_never_below_the_nearest_street(spark, small):
    located = jobs.block_geocoding(spark, small).toPandas()
    assert not located.duplicated(["incident_id", "trans_id"]).any()
    assert set(located["incident_id"]) == {r[0] for r in jobs.project_points(spark, small).select("incident_id").collect()}
    best = jobs.nearest_street_single(spark, small).toPandas().set_index("incident_id")
    near = located.dropna().join(best["distance"].rename("least"), on="incident_id")
    assert (near["distance"] >= near["least"] - 1e-6).all() and ((near["distance"] - near["least"]).abs() < 1e-6).mean() > 0.5


def test_parts_of_the_rate_drop(spark, small):
    # Made-up counts: robberies are cleared less, and homicides, cleared most, have gone.
    rows = [("ROBBERY", 2014, 1, a) for a in (1, 1, 0, 0)] + [("HOMICIDE", 2014, 1, 1)] * 4 + [("ROBBERY", 2020, 1, a) for a in (1, 0, 0, 0)] + [("THEFT", 2020, 0, 0), ("ROBBERY", 2021, 1, 1)]
    enriched = spark.createDataFrame(rows, "primary_type string, year int, is_violent int, violent_arrests int")
    years = enriched.select("year").distinct()
    got = {r.primary_type: r for r in clearance.violent_rate_drop_parts(enriched, years).collect()}
    assert set(got) == {"ROBBERY", "HOMICIDE"} and (got["HOMICIDE"].start_count, got["HOMICIDE"].end_count, got["HOMICIDE"].end_arrests) == (4, 0, 0)
    assert got["ROBBERY"].rate_part == pytest.approx(25 * 0.75) and got["HOMICIDE"].rate_part == 0
    assert got["ROBBERY"].mix_part == pytest.approx(-0.5 * (37.5 - 50)) and got["HOMICIDE"].mix_part == pytest.approx(0.5 * 50)
    assert clearance.violent_rate_drop_parts(enriched, years, 2013).count() == 0
    whole = jobs.violent_rate_drop_parts(spark, small).toPandas()
    drop = 100 * (whole["start_arrests"].sum() / whole["start_count"].sum() - whole["end_arrests"].sum() / whole["end_count"].sum())
    assert whole["rate_part"].sum() + whole["mix_part"].sum() == pytest.approx(drop)
