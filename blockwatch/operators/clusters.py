"""Density clusters of points: connected groups of points chained within ``eps`` (per year).

No step compares all pairs of a group:

* Points are first collapsed to distinct locations per year, so a location shared by thousands of
  incidents is one node.
* The plane is cut into square cells of side ``eps / sqrt(2)``: any two points of one cell are
  within ``eps``, so a cell is connected without testing its points against each other, and the
  graph's nodes are cells.
* Two cells can only be linked when they are at most two cells apart.  Each distinct location is
  joined to the locations of its twelve "forward" neighbour cells (an equi-join on the cell key,
  skew-split by adaptive execution), and a cell pair becomes an edge when some pair is within
  ``eps``.
* Components are found by min-label propagation with pointer jumping over the cell graph.  Every
  round's labels are written to the work folder, so lineage stays short and a lost executor
  recomputes one round only.

A cell's label is the smallest incident id among its points, so a component's final label is the
smallest incident id of the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def _forward_offsets(reach: int) -> list[tuple[int, int]]:
    return [(dx, dy) for dx in range(0, reach + 1) for dy in range(-reach, reach + 1) if dx > 0 or (dx == 0 and dy > 0)]


def connected_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Min-label propagation: ``labels`` (``node``, ``label``) over undirected ``edges`` (``a``, ``b``).

    Each round takes the least label among a node and its neighbours, then jumps each label to the
    label of the node it names (labels are node ids), which roughly halves the remaining distance.
    Labels only ever fall, so the rounds end when none changes.  The joins merge sorted rows: a broadcast
    in each round would pass the labels through the driver again and again.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both, "cluster-edges")
    current = labels
    while True:
        pulled = both.join(current.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("__n"))
        step = current.join(pulled.hint("merge"), "node", "left").select("node", F.least("label", F.coalesce("__n", "label")).alias("label"))
        jump = step.alias("s").join(step.alias("t").hint("merge"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        )
        nxt = materialize(jump, "cluster-labels")
        changed = nxt.join(current.withColumnRenamed("label", "__old").hint("merge"), "node").where(F.col("label") != F.col("__old")).limit(1).count()
        current = nxt
        if changed == 0:
            return current


def chained_clusters(points: DataFrame, eps: float = 50.0, min_size: int = 20) -> DataFrame:
    """Clusters of ``points`` (``year``, ``incident_id``, ``x``, ``y``) chained within ``eps`` metres.

    Returns ``year``, ``incident_id``, ``cluster_id`` (smallest incident id of the cluster) and
    ``cluster_size`` for incidents of clusters with at least ``min_size`` incidents.
    """
    side = eps / math.sqrt(2.0)
    reach = math.ceil(eps / side)
    cells = points.withColumns({"gx": F.floor(F.col("x") / side).cast("long"), "gy": F.floor(F.col("y") / side).cast("long")})
    # One node per cell: its label is the least incident id among its points.
    cell_nodes = cells.groupBy("year", "gx", "gy").agg(F.min("incident_id").alias("node"))
    cell_nodes = materialize(cell_nodes, "cluster-cells")
    locations = cells.select("year", "gx", "gy", "x", "y").distinct()
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx, dy in _forward_offsets(reach)])
    probes = locations.select(
        "year", "gx", "gy", F.col("x").alias("px"), F.col("y").alias("py"), F.explode(offsets).alias("o")
    ).select(
        "year",
        F.col("gx").alias("ax"),
        F.col("gy").alias("ay"),
        (F.col("gx") + F.col("o.dx")).alias("gx"),
        (F.col("gy") + F.col("o.dy")).alias("gy"),
        "px",
        "py",
    )
    near = probes.join(locations, ["year", "gx", "gy"]).where(F.hypot(F.col("px") - F.col("x"), F.col("py") - F.col("y")) <= F.lit(eps))
    cell_pairs = near.select("year", "ax", "ay", "gx", "gy").distinct()
    na = cell_nodes.select("year", F.col("gx").alias("ax"), F.col("gy").alias("ay"), F.col("node").alias("a"))
    edges = cell_pairs.join(na, ["year", "ax", "ay"]).join(cell_nodes.withColumnRenamed("node", "b"), ["year", "gx", "gy"]).select("a", "b")
    labels = connected_labels(edges, cell_nodes.select("node", F.col("node").alias("label")))
    member = cells.join(cell_nodes, ["year", "gx", "gy"]).join(labels, "node").select(
        "year", "incident_id", F.col("label").alias("cluster_id")
    )
    sizes = member.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return member.join(sizes.where(F.col("cluster_size") >= min_size), "cluster_id").select(
        "year", "incident_id", "cluster_id", "cluster_size"
    )
