"""Hot-spot clusters and polygon containment against direct computations on invented inputs."""

import json
import math
import random

from blockwatch.operators.boundaries import boundary_cells, locate_points, polygon_edges
from blockwatch.operators.clusters import chained_clusters
from pyspark.sql import functions as F


def union_find_clusters(points, eps, min_size):
    parent = {p[1]: p[1] for p in points}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i, (yi, ii, xi, vi) in enumerate(points):
        for yj, ij, xj, vj in points[i + 1 :]:
            if yi == yj and math.hypot(xi - xj, vi - vj) <= eps:
                ra, rb = find(ii), find(ij)
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for y, i, _, _ in points:
        groups.setdefault(find(i), []).append((y, i))
    out = set()
    for members in groups.values():
        if len(members) >= min_size:
            cid = min(i for _, i in members)
            out |= {(y, i, cid, len(members)) for y, i in members}
    return out


def test_chained_clusters_match_union_find(spark):
    # Made-up points: a chain, a dense blob with many repeats of one point, scattered noise and a
    # second year at the same place (years never link).
    rng = random.Random(7)
    pts = []
    nid = 1
    for k in range(30):
        pts.append((2020, nid, 1000.0 + 45.0 * k, 500.0)); nid += 1
    for _ in range(40):
        pts.append((2020, nid, 5000.0, 5000.0)); nid += 1
    for _ in range(25):
        pts.append((2020, nid, 5000.0 + rng.uniform(-60, 60), 5000.0 + rng.uniform(-60, 60))); nid += 1
    for _ in range(60):
        pts.append((2020, nid, rng.uniform(0, 20000), rng.uniform(0, 20000))); nid += 1
    for k in range(22):
        pts.append((2021, nid, 1000.0 + 10.0 * k, 500.0)); nid += 1
    df = spark.createDataFrame(pts, "year int, incident_id long, x double, y double")
    got = {tuple(r) for r in chained_clusters(df, eps=50.0, min_size=20).collect()}
    assert got == union_find_clusters(pts, 50.0, 20)


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def test_point_in_polygon_with_hole_and_multipart(spark):
    # Made-up areas in degrees: area 1 is a square with a square hole; area 2 fills the hole and
    # has a second, separate part; area 3 is a plain polygon.
    areas = [
        (1, json.dumps({"type": "MultiPolygon", "coordinates": [[_square(0, 0, 0.1, 0.1), _square(0.04, 0.04, 0.06, 0.06)]]})),
        (2, json.dumps({"type": "MultiPolygon", "coordinates": [[_square(0.04, 0.04, 0.06, 0.06)], [_square(0.2, 0.0, 0.25, 0.05)]]})),
        (3, json.dumps({"type": "Polygon", "coordinates": [[[0.3, 0.0], [0.4, 0.0], [0.35, 0.08], [0.3, 0.0]]]})),
    ]
    geo = spark.createDataFrame(areas, "area int, geometry string")
    cells = boundary_cells(polygon_edges(geo, F.col("area"), F.col("geometry")))
    pts = spark.createDataFrame(
        [(1, 0.01, 0.01), (2, 0.05, 0.05), (3, 0.22, 0.02), (4, 0.35, 0.02), (5, 0.39, 0.07), (6, 0.15, 0.05), (7, -1.0, -1.0)],
        "id int, longitude double, latitude double",
    )
    got = {r["id"]: r["located"] for r in locate_points(pts, cells).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 4: 3, 5: None, 6: None, 7: None}
