"""Near-duplicate embeddings through robust-pruned neighbour graphs on overlapping shards.

Vectors of one label are compared with each other.  Each goes to the shards of its ``overlap`` most similar
pivots, a bounded sample.  A large shard is cut into blocks, and tasks take pairs of blocks, so no task holds
more than ``2 * BLOCK_VECTORS`` vectors.  In a task:

1. overlapping clusters each give a flat graph in which an edge stays only if no kept neighbour is much
   closer to its end (robust pruning), and their edge lists are united;
2. all vectors search the graph from the clusters' medoids, nearest first, and go on for as long as they
   find vectors in range;
3. what was found is confirmed by its cosine in double precision.

A pair that shares several shards counts in the first.  The result is audited against exact search for a
sample of different vectors.  Each that has links counts the same, so a large group cannot hide what small
ones lose.  If recall is below ``LEAST_RECALL``, the search repeats with twice the overlap and breadth.

Rows: vectors that are null, zero or hold null or non-finite components, and vectors without a label, are
linked with nothing.  Repeated rows of an id count as one vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.clusters import connected_labels
from ..session import materialize

COSINE = 0.93
BLOCK_VECTORS = 1024
SHARD_VECTORS = 500
MOST_PIVOTS = 8192
OVERLAP = 2
CLUSTER_VECTORS = 128
NEAREST, EDGES, SLACK = 48, 12, 1.2
BREADTH = 16
AUDITED = 2000
LEAST_RECALL = 0.98


def unit_vectors(column: pa.Array) -> list[np.ndarray | None]:
    """Vectors of length 1 in double precision, or None where there is no direction."""
    out = []
    for value in column:
        vector = value.values.to_numpy(zero_copy_only=False).astype(np.float64) if value.is_valid else np.zeros(0)
        size = np.linalg.norm(vector) if len(vector) and np.isfinite(vector).all() else 0.0
        out.append(vector / size if size > 0 and np.isfinite(size) else None)
    return out


def units(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``unit`` (packed doubles) of the vectors that can have links."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [None if v is None else v.tobytes() for v in unit_vectors(batch.column(2))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["vec_id", "label", "unit"])

    rows = vectors.where("label is not null").select(F.col("vec_id").cast("long"), F.col("label").cast("string"), "embedding")
    return rows.mapInArrow(pack, "vec_id long, label string, unit binary").where("unit is not null")


def pruned_edges(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each vector to near ones that no kept neighbour covers."""
    n = len(distance)
    near = np.argsort(distance + np.where(np.eye(n, dtype=bool), np.inf, 0), axis=1)[:, : min(NEAREST, n - 1)]
    gap, every, edges = np.take_along_axis(distance, near, axis=1), np.arange(n), []
    gap = np.maximum(gap, 0)
    open_to = np.ones(near.shape, bool)
    for _ in range(min(EDGES, near.shape[1])):
        best = np.where(open_to, gap, np.inf).argmin(axis=1)
        rows = every[open_to[every, best]]
        chosen = near[rows, best[rows]]
        edges.append((rows, chosen))
        open_to[rows] &= SLACK * distance[chosen[:, None], near[rows]] > gap[rows]
        open_to[rows, best[rows]] = False
    return np.concatenate([a for a, _ in edges] or [every[:0]]), np.concatenate([b for _, b in edges] or [every[:0]])


def in_range(vectors: np.ndarray, cosine: float, breadth: int = BREADTH) -> np.ndarray:
    """Which pairs of ``vectors`` the graph search finds at ``cosine`` or more, after ``breadth`` steps at least."""
    every = vectors
    vectors, place = np.unique(vectors.round(12), axis=0, return_inverse=True)  # copies are one node of the graph
    n = len(vectors)
    distance = 1 - vectors @ vectors.T
    pivots = np.random.default_rng(n).choice(n, -(-n // CLUSTER_VECTORS), replace=False)
    near_pivots = np.argsort(distance[:, pivots], axis=1)[:, :2]
    graph, medoids = np.zeros((n, n), bool), []
    for k in range(len(pivots)):
        own = np.flatnonzero((near_pivots == k).any(axis=1))
        if not len(own):
            continue
        inside = distance[np.ix_(own, own)]
        a, b = pruned_edges(inside)
        graph[own[a], own[b]] = graph[own[b], own[a]] = True
        medoids.append(own[inside.sum(axis=1).argmin()])
    seen, waiting = np.zeros((n, n), bool), np.full((n, n), np.inf)
    seen[:, medoids], waiting[:, medoids] = True, distance[:, medoids]
    rows, turn = np.arange(n), 0
    while len(rows):
        best = waiting[rows].argmin(axis=1)
        reached = waiting[rows, best]
        going = reached < np.inf if turn < breadth else reached <= 1 - cosine
        rows, best, turn = rows[going], best[going], turn + 1
        waiting[rows, best] = np.inf
        row, found = np.nonzero(graph[best] & ~seen[rows])
        row = rows[row]
        seen[row, found], waiting[row, found] = True, distance[row, found]
    seen |= seen.T
    np.fill_diagonal(seen, True)
    found = seen[np.ix_(place, place)] & (every @ every.T >= cosine)
    np.fill_diagonal(found, False)
    return found


def shard_links(vectors: DataFrame, cosine: float, overlap: int) -> DataFrame:
    """Rows ``a``, ``b``, ``n``: links that connect all linked vectors (``n`` 0), and counts of links of ``a``."""
    largest = vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    wanted = min(MOST_PIVOTS, -(-largest // SHARD_VECTORS)) or 1
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(wanted).collect()
    pivots = [np.frombuffer(unit) for unit in dict.fromkeys(bytes(r.unit) for r in chosen)]
    pivots = pivots if len(pivots) > overlap else pivots[:1]  # otherwise all shards would hold all vectors
    places = {size: [k for k, p in enumerate(pivots) if len(p) == size] for size in {len(p) for p in pivots}}
    shared = vectors.sparkSession.sparkContext.broadcast((len(pivots), {size: (at, np.stack([pivots[k] for k in at])) for size, at in places.items()}))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_pivots, by_size = shared.value
        for batch in batches:
            shards = []
            for unit in batch.column(2):
                vector = np.frombuffer(unit.as_py())
                like = np.full(n_pivots, -2.0)
                if len(vector) in by_size:
                    at, same_size = by_size[len(vector)]
                    like[at] = same_size @ vector
                shards.append(np.sort(np.argsort(-like, kind="stable")[:overlap]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))], names=["vec_id", "label", "unit", "shards"])

    placed = vectors.mapInArrow(place, "vec_id long, label string, unit binary, shards array<int>")
    placed = materialize(placed, "vector-shards").withColumns({"size": F.octet_length("unit"), "shard": F.explode("shards")})
    key = ["label", "size", "shard"]
    blocks = placed.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("n_blocks"))
    cells = placed.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks")).cast("int"))
    cells = cells.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    breadth = BREADTH * overlap // OVERLAP

    def compare(cell: pa.Table) -> pa.Table:
        ids, shard, own = cell["vec_id"].to_numpy(), cell["shard"][0].as_py(), cell["own"].to_numpy()
        a, b = np.nonzero(np.triu(in_range(np.stack([np.frombuffer(u.as_py()) for u in cell["unit"]]), cosine, breadth)))
        if cell["low"][0] != cell["high"][0]:
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        shards = np.array(cell["shards"].to_pylist())
        earlier = ((shards[a][:, :, None] == shards[b][:, None, :]) & (shards[a] < shard)[:, :, None]).any(axis=(1, 2)) if len(a) else a.astype(bool)
        a, b = a[~earlier], b[~earlier]
        group, links = np.arange(len(ids)), []
        for x, y in zip(a.tolist(), b.tolist()):
            if group[x] != group[y]:
                group[group == group[y]] = group[x]
                links.append((ids[x], ids[y], 0))
        counts = np.bincount(np.concatenate([a, b]), minlength=len(ids))
        links += [(ids[k], ids[k], counts[k]) for k in np.flatnonzero(counts)]
        return pa.table({c: pa.array([r[k] for r in links], pa.int64()) for k, c in enumerate("abn")})

    return cells.select("vec_id", "unit", "shards", "own", *key, "low", "high").groupBy(*key, "low", "high").applyInArrow(compare, "a long, b long, n long")


def recall(vectors: DataFrame, counts: DataFrame, cosine: float) -> float:
    """Mean share of its true links that a linked vector has in ``counts`` (``vec_id``, ``n_links``).

    Taken over a bounded sample in which equal vectors are one.
    """
    different = vectors.groupBy("label", F.xxhash64("unit")).agg(F.min("vec_id").alias("vec_id"))
    chosen = different.orderBy(F.xxhash64(F.lit(7), "vec_id"), "vec_id").limit(AUDITED).select("vec_id")
    kinds: dict[tuple[str, int], list] = {}
    for r in vectors.join(F.broadcast(chosen), "vec_id").collect():
        kinds.setdefault((r.label, len(r.unit)), []).append((r.vec_id, np.frombuffer(r.unit)))
    asked = {kind: (np.array([i for i, _ in rows]), np.stack([v for _, v in rows])) for kind, rows in kinds.items()}
    shared = vectors.sparkSession.sparkContext.broadcast(asked)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {kind: np.zeros(len(ids), np.int64) for kind, (ids, _) in shared.value.items()}
        for batch in batches:
            ids, units, places = batch.column(0).to_numpy(), batch.column(2).to_pylist(), {}
            for k, kind in enumerate(zip(batch.column(1).to_pylist(), map(len, units))):
                places.setdefault(kind, []).append(k)
            for kind in places.keys() & total.keys():
                at, (own, rows) = places[kind], shared.value[kind]
                near = np.stack([np.frombuffer(units[k]) for k in at]) @ rows.T >= cosine
                total[kind] += (near & (ids[at][:, None] != own)).sum(axis=0)
        for kind, n in total.items():
            yield pa.RecordBatch.from_arrays([pa.array(shared.value[kind][0], pa.int64()), pa.array(n)], names=["vec_id", "n"])

    truth = vectors.mapInArrow(exact, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n")).where("n > 0")
    share = F.least("n", F.coalesce("n_links", F.lit(0))) / F.col("n")
    found = truth.join(counts, "vec_id", "left").agg(F.avg(share)).first()[0]
    return 1.0 if found is None else found


def near_vector_groups(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per vector of ``vectors`` (``vec_id``, ``embedding``, ``label``): ``n_links`` and ``component_id``."""
    known, overlap = materialize(units(vectors).dropDuplicates(["vec_id"]), "unit-vectors"), OVERLAP
    while True:
        found = materialize(shard_links(known, cosine, overlap), "vector-links")
        counts = found.where("n > 0").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
        if overlap >= MOST_PIVOTS or recall(known, counts, cosine) >= LEAST_RECALL:
            break
        overlap *= 2
    links = found.where("n = 0").select("a", "b")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    groups = connected_labels(links, nodes.select("node", F.col("node").alias("label"))).withColumnRenamed("node", "vec_id")
    every = vectors.select(F.col("vec_id").cast("long")).distinct()
    return every.join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("label", "vec_id").alias("component_id")
    )
