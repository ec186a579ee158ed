"""Point-in-polygon assignment of incident points to community areas and police beats.

Boundaries are GeoJSON (Multi)Polygons in degrees; containment is tested in the lon/lat plane with
the even-odd rule, so holes and multi-part areas need no special handling.

Plan: boundary edges are cut into horizontal bands (grid rows of ``cell`` degrees).  A cell that no boundary
of an area passes through lies wholly inside or outside that area, which is settled once for the cell.  The
other cells keep the area's edges that cross their band and reach at least to their left side, which are the
only edges a ray cast in the +x direction from a point of the cell can cross.  The cells form a small table (it is
bounded by the city's area and the boundary lengths, not by the incidents), broadcast to the point
side after its size is checked.  Each point is then equi-joined to its own cell, and only points in cells on a
boundary are tested against a handful of edges: no shuffle of the points, no cross join, and a
location holding many points costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .geocode import has_point

CELL_DEGREES = 0.004  # grid cell side: about 450 m north-south
BROADCAST_MAX_EDGES = 20_000_000  # cell tables holding more edge copies are joined by shuffle

_MULTI = "struct<type:string,coordinates:array<array<array<array<double>>>>>"
_SINGLE = "struct<type:string,coordinates:array<array<array<double>>>>"


def polygon_edges(areas: DataFrame, area: Column, geometry: Column) -> DataFrame:
    """``area``, ``x1``, ``y1``, ``x2``, ``y2``: every ring edge of every polygon of each area.

    Rings are closed by joining the last vertex to the first; zero-length edges are dropped.
    """
    multi = F.from_json(geometry, _MULTI)
    single = F.from_json(geometry, _SINGLE)
    polygons = F.when(single["type"] == F.lit("Polygon"), F.array(single["coordinates"])).otherwise(multi["coordinates"])
    rings = areas.select(area.alias("area"), F.explode(F.flatten(polygons)).alias("ring")).where(F.size("ring") >= 2)
    n = F.size("ring")
    ring = F.col("ring")
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            ring[i][0].alias("x1"),
            ring[i][1].alias("y1"),
            ring[F.pmod(i + 1, n)][0].alias("x2"),
            ring[F.pmod(i + 1, n)][1].alias("y2"),
        ),
    )
    out = rings.select("area", F.explode(edges).alias("e")).select("area", "e.*")
    return out.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def _cell(v: Column, size: float) -> Column:
    return F.floor(v / F.lit(size)).cast("long")


def _passes_through(size: float) -> Column:
    """Whether the edge ``x1``, ``y1``, ``x2``, ``y2`` may touch the cell ``cx``, ``cy`` (never missed)."""
    low, left = F.col("cy").cast("double") * F.lit(size), F.col("cx").cast("double") * F.lit(size)

    def x_in_band(x: str, y: str, other_x: str, other_y: str) -> Column:
        """The x of this end, or of the place where the edge leaves the cell's band towards it."""
        within = F.greatest(low, F.least(low + size, F.col(y)))
        slope = F.try_divide(F.col(other_x) - F.col(x), F.col(other_y) - F.col(y))
        return F.col(x) + F.coalesce((within - F.col(y)) * slope, F.lit(0.0))

    ends = x_in_band("x1", "y1", "x2", "y2"), x_in_band("x2", "y2", "x1", "y1")
    margin = size * 1e-6
    return (F.least(*ends) <= left + size + margin) & (F.greatest(*ends) >= left - margin)


def boundary_cells(edges: DataFrame, size: float = CELL_DEGREES) -> DataFrame:
    """``cx``, ``cy``, ``__whole``, ``__partly``: per grid cell, the areas that cover it all, and those whose boundary
    passes through it with their relevant edges."""
    banded = edges.withColumn(
        "cy", F.explode(F.sequence(_cell(F.least("y1", "y2"), size), _cell(F.greatest("y1", "y2"), size)))
    )
    boxes = edges.groupBy("area").agg(
        F.min(F.least("x1", "x2")).alias("bx0"),
        F.max(F.greatest("x1", "x2")).alias("bx1"),
        F.min(F.least("y1", "y2")).alias("by0"),
        F.max(F.greatest("y1", "y2")).alias("by1"),
    )
    covered = boxes.select(
        "area", F.explode(F.sequence(_cell(F.col("bx0"), size), _cell(F.col("bx1"), size))).alias("cx"), "by0", "by1"
    )
    covered = covered.select("area", "cx", F.explode(F.sequence(_cell(F.col("by0"), size), _cell(F.col("by1"), size))).alias("cy"))
    # An edge ending left of the cell's west side cannot cross a +x ray from a point of the cell.
    right = F.greatest("x1", "x2") >= F.col("cx").cast("double") * F.lit(size)
    per_area = (
        covered.join(banded, ["area", "cy"])
        .where(right)
        .groupBy("cx", "cy", "area")
        .agg(F.bool_or(_passes_through(size)).alias("partly"), F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    )
    centre = [(F.col(c).cast("double") + 0.5) * F.lit(size) for c in ("cx", "cy")]
    whole = ~F.col("partly") & (F.pmod(_crossings(*centre, F.col("edges")), F.lit(2)) == 1)
    settled = per_area.withColumn("whole", whole).where("partly OR whole")
    return settled.groupBy("cx", "cy").agg(
        F.collect_list(F.when(F.col("whole"), F.col("area"))).alias("__whole"),
        F.collect_list(F.when(F.col("partly"), F.struct("area", "edges"))).alias("__partly"),
    )


def _crossings(px: Column, py: Column, edges: Column) -> Column:
    """Number of edges crossed by the ray from (px, py) towards +x."""

    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        at = (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return acc + F.when(straddles & (px < at), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges, F.lit(0), step)


def with_areas(points: DataFrame, cells: DataFrame, lon: str = "longitude", lat: str = "latitude", size: float = CELL_DEGREES) -> DataFrame:
    """``points`` with ``areas``: the ids of all areas whose polygon contains the point, null outside the grid."""
    n_edges = cells.select(F.sum(F.size("__whole") + F.aggregate("__partly", F.lit(1), lambda a, c: a + F.size(c["edges"])))).first()[0] or 0
    side = F.broadcast(cells) if n_edges <= BROADCAST_MAX_EDGES else cells
    located = points.withColumns({"__cx": _cell(F.col(lon), size), "__cy": _cell(F.col(lat), size)})
    joined = located.join(side.withColumnsRenamed({"cx": "__cx", "cy": "__cy"}), ["__cx", "__cy"], "left")
    px, py = F.col(lon), F.col(lat)
    inside = F.filter("__partly", lambda c: F.pmod(_crossings(px, py, c["edges"]), F.lit(2)) == 1)
    tested = F.concat("__whole", F.transform(inside, lambda c: c["area"]))
    return joined.withColumn("areas", F.when(F.size("__partly") > 0, tested).otherwise(F.col("__whole"))).drop("__cx", "__cy", "__whole", "__partly")


def locate_points(points: DataFrame, cells: DataFrame, lon: str = "longitude", lat: str = "latitude", size: float = CELL_DEGREES) -> DataFrame:
    """``points`` with ``located``: the smallest area id whose polygon contains the point, or null."""
    return with_areas(points, cells, lon, lat, size).withColumn("located", F.array_min("areas")).drop("areas")


def point_in_areas(current: DataFrame, areas: DataFrame, area_col: str, recorded_col: str, names: tuple[str, str]) -> DataFrame:
    """Compare each current incident's recorded area with the polygon containing its point.

    ``names`` are the output names of the recorded and the located area.
    """
    edges = polygon_edges(areas, F.col(area_col).cast("double").cast("int"), F.col("geometry"))
    cells = boundary_cells(edges)
    pts = current.where(has_point()).select("incident_id", recorded_col, "longitude", "latitude")
    out = locate_points(pts, cells)
    recorded, located = names
    agrees = F.coalesce(F.col(recorded_col) == F.col("located"), F.lit(False))
    return out.select(
        "incident_id", F.col(recorded_col).alias(recorded), F.col("located").alias(located), agrees.alias("agrees")
    )
