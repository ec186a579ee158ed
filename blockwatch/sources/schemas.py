"""Declared schemas of the landed inputs; scans never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

INCIDENTS = T.StructType(
    [
        T.StructField("incident_id", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("block", T.StringType()),
        T.StructField("iucr", T.StringType()),
        T.StructField("primary_type", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("location_description", T.StringType()),
        T.StructField("arrest", T.BooleanType()),
        T.StructField("domestic", T.BooleanType()),
        T.StructField("beat", T.IntegerType()),
        T.StructField("district", T.IntegerType()),
        T.StructField("ward", T.IntegerType()),
        T.StructField("community_area", T.IntegerType()),
        T.StructField("fbi_code", T.StringType()),
        T.StructField("x_coordinate", T.DoubleType()),
        T.StructField("y_coordinate", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("updated_on", T.TimestampNTZType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)

ARRESTS = T.StructType(
    [
        T.StructField("cb_no", T.LongType()),
        T.StructField("case_number", T.StringType()),
        T.StructField("arrest_date", T.TimestampNTZType()),
    ]
    + [
        T.StructField(f"{prefix}_{part}", T.StringType())
        for prefix in ("charge_1", "charge_2", "charges")
        for part in ("statute", "description", "type", "class")
    ]
)

LONLAT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
XY = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

STREETS = T.StructType(
    [
        T.StructField("trans_id", T.StringType()),
        T.StructField("pre_dir", T.StringType()),
        T.StructField("street_nam", T.StringType()),
        T.StructField("street_typ", T.StringType()),
        T.StructField("suf_dir", T.StringType()),
        T.StructField("logiclf", T.StringType()),
        T.StructField("logiclt", T.StringType()),
        T.StructField("logicrf", T.StringType()),
        T.StructField("logicrt", T.StringType()),
        T.StructField("class", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("geometry", T.ArrayType(T.ArrayType(LONLAT))),
    ]
)

COMMUNITIES = T.StructType(
    [
        T.StructField("area_num_1", T.StringType()),
        T.StructField("community", T.StringType()),
        T.StructField("shape_area", T.DoubleType()),
        T.StructField("shape_len", T.DoubleType()),
        T.StructField("geometry", T.StringType()),
    ]
)

BEATS = T.StructType(
    [
        T.StructField("beat_num", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("beat", T.StringType()),
        T.StructField("geometry", T.StringType()),
    ]
)

SCHEMAS = {
    "incidents": INCIDENTS,
    "arrests": ARRESTS,
    "streets": STREETS,
    "communities": COMMUNITIES,
    "beats": BEATS,
}

INCIDENT_COLUMNS = tuple(f.name for f in INCIDENTS.fields)
