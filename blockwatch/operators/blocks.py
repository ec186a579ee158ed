"""Incidents located by their hundred-block address instead of their recorded point.

``047XX S NAME AVE`` stands for house numbers 4700 to 4799.  Each distinct block is matched once to the streets whose
address ranges reach into it, by an equi-join on street name and hundred; incidents then pick up the streets of
their block, so a block with very many incidents is matched once too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import project_columns
from ..session import join_dimension
from ..sources.scans import project_streets
from .geocode import has_point, is_bad_geocode
from .nearest import segment_distance, street_edges

BLOCK = r"^([0-9]+)XX (\S+) (.+) (\S+)$"
RANGES = (("logiclf", "logiclt"), ("logicrf", "logicrt"))


def _whole(text: str) -> F.Column:
    return F.when(F.col(text).rlike("^[0-9]+$"), F.col(text).try_cast("long"))


def parsed_blocks(blocks: DataFrame) -> DataFrame:
    """Distinct ``block`` texts with ``hundred``, ``direction``, ``name`` and ``type``; others than ``047XX S NAME AVE`` are left out."""
    part = lambda k: F.regexp_extract("block", BLOCK, k)
    distinct = blocks.select("block").where(F.col("block").rlike(BLOCK)).distinct()
    return distinct.select("block", part(1).try_cast("long").alias("hundred"), part(2).alias("direction"), part(3).alias("name"), part(4).alias("type"))


def streets_on_blocks(blocks: DataFrame, streets: DataFrame) -> DataFrame:
    """``block`` and ``trans_id`` of every street on each distinct block."""
    wanted = parsed_blocks(blocks)
    ranges = F.array(*[F.struct(F.floor(_whole(lo) / 100).alias("lo"), F.floor(_whole(hi) / 100).alias("hi")) for lo, hi in RANGES])
    sides = streets.select("trans_id", "street_nam", "pre_dir", "street_typ", F.inline(ranges)).where("lo <= hi")
    hundreds = sides.withColumn("hundred", F.explode(F.sequence("lo", "hi"))).withColumnRenamed("street_nam", "name")
    fits = lambda own, given: F.col(own).isNull() | (F.col(own) == F.col(given))
    return wanted.join(hundreds, ["name", "hundred"]).where(fits("pre_dir", "direction") & fits("street_typ", "type")).select("block", "trans_id").distinct()


def block_geocoding(current: DataFrame, streets: DataFrame) -> DataFrame:
    """Per current incident and street on its block: the distance in metres from the incident's point to that street.

    An incident without such a street keeps one row with a null ``trans_id``.  The distance is null where the incident
    has no usable point or the street no geometry.
    """
    edges = street_edges(project_streets(streets)).groupBy("trans_id").agg(F.collect_list(F.struct("ax", "ay", "bx", "by")).alias("edges"))
    matched = streets_on_blocks(current, streets).join(edges, "trans_id", "left")
    points = project_columns(current.select("incident_id", "block", "longitude", "latitude"))
    usable = has_point() & ~is_bad_geocode()
    rows = join_dimension(points.withColumn("usable", usable), matched, "block", "left")
    nearest = F.array_min(F.transform("edges", lambda e: segment_distance(F.col("x"), F.col("y"), e["ax"], e["ay"], e["bx"], e["by"])))
    return rows.select("incident_id", "trans_id", F.when(F.col("usable"), nearest).alias("distance"))
