"""Scans of landed incidents and arrests, on rows made up for the test."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from blockwatch.operators.geocode import valid_geocodes
from blockwatch.sources import scans, schemas


def table(spark, name, rows):
    """Rows given as dictionaries, with nulls in all other columns."""
    fields = [f.name for f in schemas.SCHEMAS[name].fields]
    return spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], schemas.SCHEMAS[name])


INCIDENTS = [
    {"incident_id": 1, "date": datetime(2013, 12, 31, 23, 59, 59)},
    {"incident_id": 2, "date": datetime(2014, 1, 1), "longitude": -87.63, "latitude": 41.88},
    {"incident_id": 2, "date": datetime(2014, 1, 1), "longitude": -87.63, "latitude": 41.88},
    {"incident_id": 3, "date": datetime(2015, 12, 31, 23, 59, 59, 999999), "longitude": float("nan"), "latitude": 41.0},
    {"incident_id": 4, "date": datetime(2017, 6, 1), "latitude": 41.0},
    {"incident_id": 5, "date": None},
]


@pytest.mark.parametrize("landed_by_year", [False, True])
def test_incident_slices_keep_duplicates_and_read_their_own_folder(spark, tmp_path, landed_by_year):
    rows, path = table(spark, "incidents", INCIDENTS), f"{tmp_path}/incidents.parquet"
    if landed_by_year:
        scans.land_by_year(rows.where("incident_id < 3"), "date", path)
        scans.land_by_year(rows.where("incident_id >= 3"), "date", path)
    else:
        rows.write.parquet(path)
    found = scans.incident_scan(spark, str(tmp_path))
    assert found.columns == [*rows.columns, "x", "y"]
    assert sorted(r.incident_id for r in found.collect()) == [2, 2, 3, 4]
    points = {r.incident_id: (r.x, r.y) for r in found.collect()}
    assert points[2] == pytest.approx((447726.870, 4636644.757), abs=1e-3)
    assert points[3] == points[4] == (None, None)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(year_slice") == 3  # 2014, 2015 and 2017
    assert [r.incident_id for r in scans.incident_scan(spark, str(tmp_path), 2015, 2016).collect()] == [3]
    assert scans.incident_scan(spark, str(tmp_path), 2018).count() == 0
    assert scans.read_table(spark, str(tmp_path), "incidents").columns == rows.columns


def test_arrest_slices(spark, tmp_path):
    rows = [{"cb_no": n, "arrest_date": datetime(2012 + n, 5, 5), "charges_class": "A |  | B "} for n in (1, 2, 3, 3)]
    table(spark, "arrests", rows).write.parquet(f"{tmp_path}/arrests.parquet")
    found = scans.arrest_scan(spark, str(tmp_path)).collect()
    assert sorted((r.cb_no, r.charges_class) for r in found) == [(2, "A |  | B "), (3, "A |  | B "), (3, "A |  | B ")]


def test_yearly_sample(spark):
    rows = [{"incident_id": i, "date": datetime(2014 + i % 3, 1, 1 + i % 28)} for i in range(90)] + [{"incident_id": 99}]
    found = scans.yearly_sample(table(spark, "incidents", rows), 7).groupBy(F.year("date").alias("y")).count().collect()
    assert {r.y: r["count"] for r in found} == {2014: 7, 2015: 7, 2016: 7}


def test_valid_geocodes(spark):
    # The known bad geocode, missing and not-a-number points go; a point next to the bad one stays.
    places = [(1, -87.63, 41.88), (2, -91.686565684, 36.619446395), (3, None, 41.0), (4, -87.0, float("nan")), (5, -91.6865, 36.6194)]
    current = spark.createDataFrame(places, "incident_id long, longitude double, latitude double")
    assert {r.incident_id for r in valid_geocodes(current).collect()} == {1, 5}


def test_projected_streets(spark):
    streets = spark.createDataFrame([("1", [[(-87.63, 41.88), (-87.0, 0.0)], []]), ("2", None)], "trans_id string, geometry array<array<struct<lon:double,lat:double>>>")
    found = {r.trans_id: r.geometry for r in scans.project_streets(streets).collect()}
    assert tuple(found["1"][0][0]) == pytest.approx((447726.870, 4636644.757), abs=1e-3)
    assert tuple(found["1"][0][1]) == pytest.approx((500000.0, 0.0), abs=1e-6)  # central meridian and equator
    assert found["1"][1] == [] and found["2"] is None
