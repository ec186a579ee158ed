"""How much of each community's whole street network sees violence or gun possession.

Streets are cut where they cross a community boundary, and every piece belongs to the community that holds its
middle.  Street edges meet boundary edges only in shared grid cells, so no street is compared with every boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.projection import project_vertex
from ..session import materialize
from ..sources.scans import project_streets
from .boundaries import boundary_cells, polygon_edges, with_areas
from .nearest import street_edges

CELL_METRES = 400.0


def projected_boundaries(communities_dim: DataFrame) -> DataFrame:
    """Boundary edges of the communities (``area``, ``x1``, ``y1``, ``x2``, ``y2``) in planar metres."""
    edges = polygon_edges(communities_dim, F.col("community_area"), F.col("comm_geom"))
    ends = edges.select("area", *[project_vertex(F.col(f"x{k}"), F.col(f"y{k}")).alias(f"p{k}") for k in (1, 2)])
    return ends.select("area", *[F.col(f"p{k}.{c}").alias(f"{c}{k}") for k in (1, 2) for c in ("x", "y")])


def _in_cells(edges: DataFrame, ends: tuple[str, str, str, str]) -> DataFrame:
    """``edges`` once for each grid cell that their bounding box touches."""
    x1, y1, x2, y2 = ends
    cells = lambda a, b: F.sequence(F.floor((F.least(a, b) - 0.01) / CELL_METRES), F.floor((F.greatest(a, b) + 0.01) / CELL_METRES))
    return edges.withColumn("cx", F.explode(cells(x1, x2))).withColumn("cy", F.explode(cells(y1, y2)))


def street_metres_by_area(streets: DataFrame, boundaries: DataFrame) -> DataFrame:
    """``area``, ``trans_id`` and ``metres``, the length of each street inside each area that it enters.

    ``streets`` have projected geometry; a stretch along a boundary may fall on either side.
    """
    edges = street_edges(streets).withColumn("metres", F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))).where("metres > 0")
    edges = materialize(edges, "street-edges")  # read for the cuts and for the pieces, and slow to project
    ends = ["ax", "ay", "bx", "by"]
    met = _in_cells(edges.select(*ends).distinct(), ends).join(_in_cells(boundaries.drop("area"), ("x1", "y1", "x2", "y2")), ["cx", "cy"])
    # Where a + t (b - a) meets the boundary edge at its share u; a corner may be met through either of its edges.
    cross = "((bx - ax) * (y2 - y1) - (by - ay) * (x2 - x1))"
    met = met.withColumns(
        {
            "t": F.expr(f"try_divide((x1 - ax) * (y2 - y1) - (y1 - ay) * (x2 - x1), {cross})"),
            "u": F.expr(f"try_divide((x1 - ax) * (by - ay) - (y1 - ay) * (bx - ax), {cross})"),
        }
    )
    cuts = met.where("t > 0 AND t < 1 AND u > -1e-6 AND u < 1 + 1e-6").groupBy(*ends).agg(F.collect_set("t").alias("cuts"))
    marks = F.array_sort(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.coalesce("cuts", F.array().cast("array<double>"))))
    pieces = edges.join(cuts, ends, "left").withColumn("marks", marks)
    pieces = pieces.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("marks") - 1)))
    start, end = F.get("marks", F.col("k") - 1), F.get("marks", F.col("k"))
    pieces = pieces.select("trans_id", *ends, ((start + end) / 2).alias("middle"), ((end - start) * F.col("metres")).alias("metres"))
    middles = pieces.select("trans_id", "metres", F.expr("ax + middle * (bx - ax)").alias("x"), F.expr("ay + middle * (by - ay)").alias("y"))
    placed = with_areas(middles, boundary_cells(boundaries, CELL_METRES), "x", "y", CELL_METRES)
    return placed.select("trans_id", "metres", F.explode("areas").alias("area")).groupBy("area", "trans_id").agg(F.sum("metres").alias("metres"))


def community_street_coverage(street_counts: DataFrame, streets: DataFrame, communities_dim: DataFrame) -> DataFrame:
    """Per community: kilometres of street, and the part of them on streets with violence and with gun possession.

    ``street_counts`` are the incident counts per community and street.  Communities without streets are kept.
    """
    inside = street_metres_by_area(project_streets(streets), projected_boundaries(communities_dim))
    names = communities_dim.select("community_area", "community")
    lengths = names.join(inside.withColumnRenamed("area", "community_area"), "community_area", "left")
    seen = lengths.join(street_counts.select("community", "trans_id", "violent_incidents", "gun_poss_count"), ["community", "trans_id"], "left")
    km = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("metres"))), F.lit(0.0)) / 1000
    sums = seen.groupBy("community").agg(
        km(F.lit(True)).alias("street_km"), km(F.col("violent_incidents") > 0).alias("violent_km"), km(F.col("gun_poss_count") > 0).alias("gun_poss_km")
    )
    return sums.withColumns({f"{kind}_pct": F.try_divide(F.col(f"{kind}_km") * 100, F.col("street_km")) for kind in ("violent", "gun_poss")})
