"""Street and boundary layers delivered as GeoJSON, the form in which open-data portals serve them.

A layer is a ``{name}.geojson`` file, or a folder of such files, each holding one FeatureCollection.  One task
reads one file, so large layers are best delivered in several.  Layers are read with a declared schema: the
feature's properties as text, which is then cast to the types of the table (portals write numbers either
way), and coordinates as text, which is parsed by the type of the geometry.  A property or geometry that does
not fit its type stops the read.

The landed tables have the columns of :mod:`blockwatch.sources.schemas`, so every scan and job reads them like
any other delivery.  A feature without a geometry stays, with a null one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

LAYERS = ("streets", "communities", "beats")
# Identity and name of a feature in each layer; beats have no names.
LABELS = {"streets": ("trans_id", "street_nam"), "communities": ("area_num_1", "community"), "beats": ("beat_num", None)}

_GEOMETRY = ("geometry", "geometry_type")
_POSITION = "array<double>"
_LINE = f"array<{_POSITION}>"
_POLYGON = f"array<{_LINE}>"


def by_type(kind: Column, coordinates: Column, single: str, several: str, element: str) -> Column:
    """``coordinates`` (text) as an array of ``element``, whether the geometry is a single or a multiple one."""
    one, many = F.from_json(coordinates, element, {"mode": "FAILFAST"}), F.from_json(coordinates, f"array<{element}>", {"mode": "FAILFAST"})
    unknown = F.raise_error(F.concat(F.lit("unexpected geometry type "), kind))
    return F.when(kind == single, F.array(one)).when(kind == several, many).when(kind.isNotNull(), unknown)


def read_layer(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """The features at ``path`` as a table with the declared columns of ``layer``."""
    table = schemas.SCHEMAS[layer]
    names = [f.name for f in table.fields if f.name not in _GEOMETRY]
    properties = ", ".join(f"`{n}`: string" for n in names)
    collection = f"features array<struct<properties: struct<{properties}>, geometry: struct<type: string, coordinates: string>>>"
    features = spark.read.schema(collection).options(multiLine=True, mode="FAILFAST").json(path).select(F.inline("features"))
    kind, coordinates = F.col("geometry.type"), F.col("geometry.coordinates")
    if layer == "streets":
        lines = by_type(kind, coordinates, "LineString", "MultiLineString", _LINE)
        geometry = F.transform(lines, lambda line: F.transform(line, lambda p: F.struct(p[0].alias("lon"), p[1].alias("lat"))))
    else:
        geometry = F.format_string('{"type":"%s","coordinates":%s}', kind, coordinates)
    found = {"geometry": F.when(kind.isNotNull(), geometry), "geometry_type": kind}
    return features.select(*[found.get(f.name, F.col(f"properties.{f.name}")).cast(f.dataType).alias(f.name) for f in table.fields])


def land_layers(spark: SparkSession, source: str, target: str) -> dict[str, DataFrame]:
    """Write the layers delivered under ``source`` as Parquet tables under ``target``, a new folder; return them."""
    landed = {}
    for layer in LAYERS:
        path = f"{target.rstrip('/')}/{layer}.parquet"
        read_layer(spark, f"{source.rstrip('/')}/{layer}.geojson", layer).write.mode("errorifexists").parquet(path)
        landed[layer] = spark.read.schema(schemas.SCHEMAS[layer]).parquet(path)
    return landed


def feature_extents(table: DataFrame, layer: str) -> DataFrame:
    """What was landed for each feature: ``layer``, ``feature_id``, ``name``, ``geometry_type``, its number of
    ``parts`` (lines or polygons) and ``vertices``, and its bounds in degrees, null without a geometry."""
    identity, name = LABELS[layer]
    if layer == "streets":
        kind, parts = F.col("geometry_type"), F.col("geometry")
        vertices = F.flatten("__parts")
        lon, lat = F.transform(vertices, lambda v: v["lon"]), F.transform(vertices, lambda v: v["lat"])
    else:
        shape = F.from_json("geometry", "type string, coordinates string")
        kind, parts = shape["type"], by_type(shape["type"], shape["coordinates"], "Polygon", "MultiPolygon", _POLYGON)
        vertices = F.flatten(F.flatten("__parts"))
        lon, lat = F.transform(vertices, lambda v: v[0]), F.transform(vertices, lambda v: v[1])
    found = table.select(
        F.lit(layer).alias("layer"),
        F.col(identity).alias("feature_id"),
        (F.col(name) if name else F.lit(None).cast("string")).alias("name"),
        kind.alias("geometry_type"),
        parts.alias("__parts"),
    )
    count = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.size(c)).cast("long")
    return found.withColumns({"__lon": lon, "__lat": lat}).select(
        "layer",
        "feature_id",
        "name",
        "geometry_type",
        count("__parts").alias("parts"),
        count("__lon").alias("vertices"),
        F.array_min("__lon").alias("min_lon"),
        F.array_min("__lat").alias("min_lat"),
        F.array_max("__lon").alias("max_lon"),
        F.array_max("__lat").alias("max_lat"),
    )
