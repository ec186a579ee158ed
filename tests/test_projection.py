import math

import pytest
from pyspark.sql import functions as F

from blockwatch.functions.projection import project_columns
from blockwatch.operators.geocode import BAD_GEOCODE_EASTING


def test_projection_known_points(spark):
    df = spark.createDataFrame([(-87.63, 41.88), (-87.0, 0.0), (-91.686565684, 36.619446395), (None, 41.0)], "longitude double, latitude double")
    rows = project_columns(df).collect()
    assert rows[0]["x"] == pytest.approx(447726.870, abs=0.01)
    assert rows[0]["y"] == pytest.approx(4636644.757, abs=0.01)
    # On the central meridian at the equator the easting is the false easting and northing is zero.
    assert rows[1]["x"] == pytest.approx(500000.0, abs=1e-6)
    assert rows[1]["y"] == pytest.approx(0.0, abs=1e-6)
    assert rows[2]["x"] == pytest.approx(BAD_GEOCODE_EASTING, abs=1e-3)
    assert rows[3]["x"] is None and rows[3]["y"] is None


def test_projection_scale_near_meridian(spark):
    # Moving 0.001 degrees of latitude on the central meridian covers about 111 m times the scale factor.
    df = spark.createDataFrame([(-87.0, 41.0), (-87.0, 41.001)], "longitude double, latitude double")
    a, b = [r["y"] for r in project_columns(df).orderBy("latitude").collect()]
    assert 110.0 < (b - a) < 111.5
    assert not math.isnan(a)


def test_filters_on_projected_points_do_not_repeat_the_projection(spark):
    df = spark.range(3).selectExpr("id", "-87.6 + id AS longitude", "41.8 AS latitude")
    near = project_columns(df).where("x > 0 AND y > 0 AND NOT isnan(x)")
    plan = near._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("SINH(") <= 2 + 4
    assert near.count() == 3
