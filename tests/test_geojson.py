"""GeoJSON layers: files written out by hand, in the forms that portals serve."""

import json

import pytest

from blockwatch.sources import geojson, scans

# Made-up features: numbers as text or as numbers, an altitude, a hole, and a missing geometry.
LINE = {"type": "LineString", "coordinates": [[-87.63, 41.88], [-87.5, 41.9, 180.0]]}
LINES = {"type": "MultiLineString", "coordinates": [[[-87.6, 41.8], [-87.6, 41.7]], [[-87.61, 41.81], [-87.62, 41.82], [-87.63, 41.83]]]}
RING = [[0, 0], [4, 0], [4, 4.5], [0, 0]]
HOLE = [[1, 1], [2, 1], [2, 2], [1, 1]]
STREETS = [("000001", "OAK", "12.5", LINE), ("000002", "ELM", 7, LINES), ("000003", "É", None, None)]
AREAS = [("1", "NORTH", {"type": "Polygon", "coordinates": [RING, HOLE]}), ("2", "SOUTH", {"type": "MultiPolygon", "coordinates": [[RING, HOLE], [[[9, 9], [9, 8], [8, 8], [9, 9]]]]})]


def deliver(folder, layer, features):
    made = [{"type": "Feature", "properties": p, "geometry": g} for p, g in features]
    (folder / f"{layer}.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": made}, indent=2))


@pytest.fixture
def delivery(tmp_path):
    deliver(tmp_path, "streets", [({"trans_id": i, "street_nam": n, "length": m, "class": "4", "unknown": [1]}, g) for i, n, m, g in STREETS])
    deliver(tmp_path, "communities", [({"area_num_1": i, "community": n, "shape_area": "1e3"}, g) for i, n, g in AREAS])
    deliver(tmp_path, "beats", [({"beat_num": "0111", "district": "1"}, AREAS[0][2])])
    return tmp_path


def test_landed_tables_keep_properties_and_vertices(spark, delivery):
    landed = geojson.land_layers(spark, str(delivery), f"{delivery}/landed")
    streets = {r.trans_id: r for r in scans.read_table(spark, f"{delivery}/landed", "streets").collect()}
    assert {i: (r.street_nam, r.length) for i, r in streets.items()} == {"000001": ("OAK", 12.5), "000002": ("ELM", 7.0), "000003": ("É", None)}
    assert [[tuple(v) for v in part] for part in streets["000001"].geometry] == [[(-87.63, 41.88), (-87.5, 41.9)]]
    assert [[list(v) for v in part] for part in streets["000002"].geometry] == LINES["coordinates"]
    assert streets["000003"].geometry is None and streets["000003"].geometry_type is None
    assert {r.area_num_1: json.loads(r.geometry) for r in landed["communities"].collect()} == {i: g for i, _, g in AREAS}
    assert landed["communities"].first().shape_area == 1000.0
    with pytest.raises(Exception, match="already exists"):
        geojson.land_layers(spark, str(delivery), f"{delivery}/landed")


def test_extents(spark, delivery):
    found = {}
    for layer in geojson.LAYERS:
        table = scans.read_table(spark, str(delivery), layer, fmt="geojson")
        found |= {(r[0], r[1]): tuple(r[2:]) for r in geojson.feature_extents(table, layer).collect()}
    assert found == {
        ("streets", "000001"): ("OAK", "LineString", 1, 2, -87.63, 41.88, -87.5, 41.9),
        ("streets", "000002"): ("ELM", "MultiLineString", 2, 5, -87.63, 41.7, -87.6, 41.83),
        ("streets", "000003"): ("É", None, 0, 0, None, None, None, None),
        ("communities", "1"): ("NORTH", "Polygon", 1, 8, 0.0, 0.0, 4.0, 4.5),
        ("communities", "2"): ("SOUTH", "MultiPolygon", 2, 12, 0.0, 0.0, 9.0, 9.0),
        ("beats", "0111"): (None, "Polygon", 1, 8, 0.0, 0.0, 4.0, 4.5),
    }


def test_scans_read_geojson(spark, delivery):
    street = scans.street_scan(spark, str(delivery), fmt="geojson").where("trans_id = '000001'").first()
    assert street.geometry[0][0].x == pytest.approx(447726.870, abs=1e-3)
    assert street.geometry[0][0].y == pytest.approx(4636644.757, abs=1e-3)
    areas = scans.boundary_scan(spark, str(delivery), "community_area", fmt="geojson").collect()
    assert {(r.community_area, r.community) for r in areas} == {(1, "NORTH"), (2, "SOUTH")}


def test_wrong_kinds_of_geometry_stop_the_read(spark, tmp_path):
    deliver(tmp_path, "streets", [({"trans_id": "1"}, {"type": "Point", "coordinates": [1, 2]})])
    with pytest.raises(Exception, match="unexpected geometry type Point"):
        scans.read_table(spark, str(tmp_path), "streets", fmt="geojson").collect()
