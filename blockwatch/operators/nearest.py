"""Exact nearest street segment for planar points, as a distributed search.

A street is a set of polyline parts; its distance to a point is the least Euclidean distance to
any edge of any part (a one-vertex or zero-length part is a point).  All equally near streets are
returned (ties within ``TIE_TOLERANCE``), and there is no distance cap.

**Streets that fit in every task.**  The edges are counted first.  Up to ``shared_bytes`` they are sent to
all tasks once, in cells that follow the street density (see :mod:`blockwatch.operators.street_cells`), and
points are looked up in Arrow batches that hold nothing but their coordinates.  The incident side is never
shuffled, so a hot location holding a large share of all rows costs no more than any other.

**Larger street tables** are cut into blocks of nearby edges (see :mod:`blockwatch.operators.street_blocks`).
Each point goes to the blocks that may hold its nearest edge, mostly to one.  A block with many points is searched in several shares, so a task holds a bounded number of
edges and points, however dense the streets are and wherever the incidents gather.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ..session import join_dimension, materialize
from .street_blocks import StreetBlocks
from .street_cells import StreetCells, spread

TIE_TOLERANCE = 1e-6  # metres: distances this close count as equal
BATCH_POINTS = 30_000  # looked up at once in a block
_ENDS = ("ax", "ay", "bx", "by")


@dataclass(frozen=True)
class NearestConfig:
    shared_bytes: int = 128 * 1024 * 1024  # street tables up to this estimated size are sent to all tasks
    shared_bytes_per_edge: int = 200  # with the cells that list it
    outline_edges: int = 100_000  # sampled from larger tables to cut them into blocks
    block_edges: int = 25_000  # about as many in each block, so that there are several blocks for each core
    share_points: int = 500_000  # of a block that one task holds at once


DEFAULT_CONFIG = NearestConfig()


# --------------------------------------------------------------------------------------------- edges
def street_edges(streets: DataFrame) -> DataFrame:
    """Explode projected street geometry (``trans_id``, ``geometry``) into two-point edges.

    Output: ``trans_id``, ``ax``, ``ay``, ``bx``, ``by``.  A one-vertex part becomes one degenerate
    edge, so it behaves as a point.  Vertices with a null or NaN coordinate are skipped.
    """

    def ok(v: Column) -> Column:
        return v["x"].isNotNull() & v["y"].isNotNull() & ~F.isnan(v["x"]) & ~F.isnan(v["y"])

    parts = (
        streets.where(F.col("geometry").isNotNull())
        .select("trans_id", F.explode("geometry").alias("part"))
        .select("trans_id", F.filter("part", ok).alias("part"))
        .where(F.size("part") >= 1)
    )
    n = F.size("part")
    idx = F.sequence(F.lit(0), F.greatest(n - 2, F.lit(0)))
    part = F.col("part")
    edge = F.transform(
        idx,
        lambda i: F.struct(
            part[i]["x"].alias("ax"),
            part[i]["y"].alias("ay"),
            part[F.least(i + 1, n - 1)]["x"].alias("bx"),
            part[F.least(i + 1, n - 1)]["y"].alias("by"),
        ),
    )
    return parts.select("trans_id", F.explode(edge).alias("e")).select("trans_id", "e.*")


def segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance from (px, py) to the segment a-b.

    The projection parameter is clamped to [0, 1], so an end is used when the foot of the
    perpendicular falls outside the segment; a zero-length segment is a point.  Each subterm
    appears once, which matters inside higher-order functions (evaluated without code generation).
    """
    dx = bx - ax
    dy = by - ay
    t = F.coalesce(F.try_divide((px - ax) * dx + (py - ay) * dy, dx * dx + dy * dy), F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


_MATCH = "struct<trans_id:string,distance:double>"


# ------------------------------------------------------------------------------------ street index
@dataclass
class StreetIndex:
    """Street edges in the form in which points are looked up.

    Built once per street table and reused by every batch of points, including streaming
    micro-batches.  The edges are counted first, and this decides between the two forms.
    """

    config: NearestConfig
    edges: DataFrame  # trans_id, ax, ay, bx, by; with their block if the table is large
    n_edges: int
    shared: Broadcast | None = None  # the cells and the street ids, if they fit in every task
    blocks: Broadcast | None = None  # otherwise where the blocks are

    @classmethod
    def build(cls, streets: DataFrame, config: NearestConfig = DEFAULT_CONFIG) -> "StreetIndex":
        edges = street_edges(streets).persist()
        context, n_edges = edges.sparkSession.sparkContext, edges.count()
        if n_edges == 0:
            return cls(config, edges, n_edges)
        if n_edges * config.shared_bytes_per_edge <= config.shared_bytes:
            rows = edges.toArrow()
            ids, street = np.unique(rows["trans_id"].to_numpy(), return_inverse=True)
            return cls(config, edges, n_edges, shared=context.broadcast((StreetCells(_ends(rows), street), pa.array(ids, pa.string()))))
        # An even choice by hash, of one edge at least.
        chosen = edges.where(F.pmod(F.xxhash64("trans_id", *_ENDS), F.lit(n_edges)) < config.outline_edges)
        outline = _ends(chosen.union(edges.limit(1)).toArrow())
        blocks = StreetBlocks(outline, max(0, math.ceil(math.log2(n_edges / config.block_edges))))

        @F.arrow_udf("int")
        def block_of(ax: pa.Array, ay: pa.Array, bx: pa.Array, by: pa.Array) -> pa.Array:
            return pa.array(blocks.block_of(np.stack([c.to_numpy() for c in (ax, ay, bx, by)], axis=1)), pa.int32())

        placed = materialize(edges.withColumn("block", block_of(*_ENDS)), "street-blocks")
        edges.unpersist()
        bounds = [F.min(F.least("ax", "bx")), F.min(F.least("ay", "by")), F.max(F.greatest("ax", "bx")), F.max(F.greatest("ay", "by"))]
        boxes = np.array([tuple(row) for row in placed.groupBy("block").agg(*bounds).collect()])
        blocks.set_boxes(boxes[:, 0].astype(np.int64), boxes[:, 1:])
        return cls(config, placed, n_edges, blocks=context.broadcast(blocks))

    def release(self) -> None:
        self.edges.unpersist()
        for sent in (self.shared, self.blocks):
            if sent is not None:
                sent.unpersist()


def _ends(edges: pa.Table) -> np.ndarray:
    return np.stack([edges[c].to_numpy() for c in _ENDS], axis=1)


# ------------------------------------------------------------------------------------- street blocks
def _block_search(points: DataFrame, index: StreetIndex, key: str, ties: str) -> DataFrame:
    """The rows of ``points`` with ``trans_id`` and ``distance`` of their nearest streets, searched block by block."""
    blocks = index.blocks

    @F.arrow_udf("array<int>")
    def near(x: pa.Array, y: pa.Array) -> pa.Array:
        block, point = blocks.value.near(x.to_numpy(), y.to_numpy())
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(point, np.arange(len(x) + 1)), pa.int32()), pa.array(block, pa.int32()))

    # Written once: the points are counted by block, and then searched.
    placed = materialize(points.select(F.struct(*points.columns).alias("row"), near("x", "y").alias("blocks")), "placed-points")
    # Most points have one block, which settles them.  Only the matches of the others are compared between blocks.
    settled = _search_blocks(placed.where(F.size("blocks") == 1), index, key, ties)
    found = _search_blocks(placed.where(F.size("blocks") > 1), index, key, "all")
    id_ = F.col(f"row.{key}")
    found = found.withColumn("best", F.min("distance").over(Window.partitionBy(id_))).where(F.col("distance") <= F.col("best") + F.lit(TIE_TOLERANCE))
    # A street may lie in several blocks.
    order = ("trans_id", "distance") if ties == "first" else ("distance",)
    found = found.withColumn("place", F.row_number().over(Window.partitionBy(id_, *["trans_id"] * (ties == "all")).orderBy(*order))).where("place = 1")
    return settled.unionByName(found.drop("best", "place")).select("row.*", "trans_id", "distance")


def _search_blocks(placed: DataFrame, index: StreetIndex, key: str, ties: str) -> DataFrame:
    """``row``, ``trans_id`` and ``distance`` of the nearest streets in each of the ``blocks`` of a row."""
    placed = placed.select("row", F.explode("blocks").alias("block"))
    shares = placed.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / index.config.share_points).cast("int").alias("shares"))
    shares = F.broadcast(materialize(shares, "block-shares"))  # a row for each block
    asked = placed.join(shares, "block").withColumn("share", F.pmod(F.xxhash64(f"row.{key}"), F.col("shares")).cast("int")).drop("shares")
    edges = index.edges.join(shares, "block").withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))).drop("shares")
    # Both sides are small in bytes but long to search, so adaptive execution must not merge them into a few tasks.
    parts = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, edges = (side.repartition(parts, "block", "share") for side in (asked, edges))

    def search(points: pa.Table, edges: pa.Table) -> pa.Table:
        ids, street = np.unique(edges["trans_id"].to_numpy(), return_inverse=True)
        rows = points["row"].combine_chunks()
        # Many incidents may share a place, which is looked up once.
        places, place = np.unique(rows.field("x").to_numpy() + 1j * rows.field("y").to_numpy(), return_inverse=True)
        x, y = places.real.copy(), places.imag.copy()
        cells, found = StreetCells(_ends(edges), street, np.stack([x, y], axis=1)), []
        # A few places at a time: their candidates stay in the processor's cache.
        for start in range(0, len(x), BATCH_POINTS):
            at, street, distance = cells.nearest(x[start : start + BATCH_POINTS], y[start : start + BATCH_POINTS], TIE_TOLERANCE)
            if ties == "first":
                new = np.diff(at, prepend=-1) != 0
                at, street, distance = at[new], street[new], distance[new]
            found.append((at + start, street, distance))
        at, street, distance = map(np.concatenate, zip(*found))
        first, end = (np.searchsorted(at, place, side) for side in ("left", "right"))
        match, point = spread(first, end - first)
        return pa.table({"row": rows.take(pa.array(point)), "trans_id": pa.array(ids[street[match]], pa.string()), "distance": pa.array(distance[match])})

    schema = StructType([placed.schema["row"], StructField("trans_id", StringType()), StructField("distance", DoubleType())])
    return asked.groupBy("block", "share").cogroup(edges.groupBy("block", "share")).applyInArrow(search, schema)


# ------------------------------------------------------------------------------------- shared streets
def _lookup(index: StreetIndex, ties: str) -> Column:
    """Matches of the point ``x``, ``y``: an array of street and distance, in order of streets."""
    shared = index.shared

    @F.arrow_udf(f"array<{_MATCH}>")
    def matches(x: pa.Array, y: pa.Array) -> pa.Array:
        cells, ids = shared.value
        point, street, distance = cells.nearest(x.to_numpy(zero_copy_only=False), y.to_numpy(zero_copy_only=False), TIE_TOLERANCE)
        if ties == "first":
            new = np.diff(point, prepend=-1) != 0
            point, street, distance = point[new], street[new], distance[new]
        found = pa.StructArray.from_arrays([ids.take(pa.array(street)), pa.array(distance)], names=["trans_id", "distance"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(point, np.arange(len(x) + 1)), pa.int32()), found)

    return matches("x", "y")


# -------------------------------------------------------------------------------------------- entry
def _located(points: DataFrame) -> DataFrame:
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))


def nearest_streets(
    points: DataFrame,
    streets: "DataFrame | StreetIndex",
    key: str = "incident_id",
    ties: str = "all",
    config: NearestConfig = DEFAULT_CONFIG,
    attributes: DataFrame | None = None,
    carry: bool = False,
) -> DataFrame:
    """Join each point of ``points`` (unique ``key``, planar ``x``, ``y``) to its nearest streets.

    ``streets`` is a :class:`StreetIndex` or a DataFrame with ``trans_id`` and projected
    ``geometry``.  Returns the columns of ``points`` plus ``trans_id`` and ``distance``: one row per
    equally near street (``ties='all'``) or only the smallest ``trans_id`` among them
    (``ties='first'``).  Points with a null or NaN coordinate, and every point when there are no
    streets, give no rows.  ``attributes`` are columns of the streets by ``trans_id``, to be added to the result.

    With a large street table, rows of a few short columns are best sent through the search along with their points
    (``carry``).  Others are joined to the matches afterwards, so that a task holds no long rows.
    """
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    index = streets if isinstance(streets, StreetIndex) else StreetIndex.build(streets, config)
    pts = _located(points)
    payload = points.columns
    described = lambda found: found if attributes is None else join_dimension(found, attributes, "trans_id")
    added = ["trans_id", "distance"] + [c for c in (attributes.columns if attributes is not None else []) if c != "trans_id"]
    if index.shared is not None:
        found = pts.select(*payload, F.explode(_lookup(index, ties)).alias("__m")).select(*payload, "__m.trans_id", "__m.distance")
    elif index.blocks is None:
        found = pts.select(*payload, F.lit(None).cast("string").alias("trans_id"), F.lit(None).cast("double").alias("distance")).limit(0)
    elif carry:
        found = _block_search(pts, index, key, ties)
    else:
        # The matches get the attributes while they are narrow; the wide rows of the points aren't shuffled for them.
        matches = _block_search(pts.select(key, "x", "y"), index, key, ties).select(key, "trans_id", "distance")
        return pts.join(described(matches), key).select(*payload, *added)
    return described(found).select(*payload, *added)


def nearest_street_pairs(
    points: DataFrame, streets: "DataFrame | StreetIndex", ties: str = "all", config: NearestConfig = DEFAULT_CONFIG
) -> DataFrame:
    """``incident_id``, ``trans_id``, ``distance`` for points with ``incident_id``, ``x``, ``y``."""
    index = streets if isinstance(streets, StreetIndex) else StreetIndex.build(streets, config)
    if index.blocks is not None:
        # The matches are the result; the points needn't be read again to join them.
        found = _block_search(_located(points).select("incident_id", "x", "y"), index, "incident_id", ties)
    else:
        found = nearest_streets(points.select("incident_id", "x", "y"), index, "incident_id", ties)
    return found.select("incident_id", "trans_id", "distance")
