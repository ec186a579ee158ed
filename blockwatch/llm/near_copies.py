"""Near-copies of documents: fast similarity sketches, banding, and exact checks on full shingle sets.

1. Each document's set of word shingles gets a sketch of ``BANDS * ROWS`` coordinates.  In every round
   each shingle throws one hashed value into one hashed bin, and the least value per bin stays.  A
   document is done once all bins are full, mostly after one or two rounds; the rounds after the first
   half visit the bins one by one, so every coordinate is sure to fill.  Two sketches agree in a
   coordinate with about the sets' similarity, with the same concentration as independent minima.
2. Documents with equal sets are one class, and only its smallest id goes on.
3. Classes that share a band are candidates.  Each band links its members to its smallest id only, so a
   band of any size gives one row per member.  All these links stay, so any two members of a band are in one
   group, whatever the smallest is like.  A pair at the threshold of 0.8 shares no band with a chance of about
   3 in a million.
4. Chained candidates make groups.  A group is cut into cells of bounded size that together hold all
   pairs of its blocks.  In a cell documents are compared exactly, on full sets, with all others at once;
   only documents outside the largest class found so far need that.  Cells return spanning links.

Rows: null, empty and white-space texts have empty sets and are linked with nothing.  Repeated rows are
documents of their own that share an id; the links of one are links of all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.clusters import connected_labels
from ..session import join_dimension, materialize
from .wordbytes import MULTIPLIER, NOT_SPACE, blocks, mix, shingle_sets, words

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 70, 8
CELL_DOCUMENTS = 1024
CELL_SHINGLES = 1_500_000

EMPTY = np.iinfo(np.uint64).max
PROFILE = "doc_id long, n_shingles long, key_1 long, key_2 long, bands array<long>"


def sketches(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set of hashes."""
    out, open_rows = np.full((len(sets), size), EMPTY, np.uint64), np.arange(len(sets))
    values, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for turn in range(2 * size):
        thrown = mix(values + np.uint64(turn + 1) * MULTIPLIER)
        bins = (thrown >> np.uint64(32)) * np.uint64(size) >> np.uint64(32) if turn < size else np.uint64(turn - size)
        thrown = mix(thrown) >> np.uint64(12) | np.uint64(turn << 52)
        np.minimum.at(out.reshape(-1), row * size + bins.astype(np.int64), thrown)
        still = (out[open_rows] == EMPTY).any(axis=1)
        if not still.any():
            break
        if not still.all():
            open_rows = open_rows[still]
            left = np.isin(row, open_rows)
            values, row = values[left], row[left]
    return out


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Size, two-part key and band keys of each document's shingle set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks(batch.column(1)):
                sets = shingle_sets(words(data, bounds, NOT_SPACE), width)
                full = [s for s in sets if len(s)]
                bands = np.zeros((len(full), BANDS), np.uint64)
                if full:
                    coordinates = sketches(full, BANDS * ROWS).reshape(len(full), BANDS, ROWS)
                    bands += np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        bands = mix(bands * MULTIPLIER + coordinates[:, :, k])
                ends = np.cumsum([0] + [BANDS * bool(len(s)) for s in sets])
                keys = [[int(mix(s ^ np.uint64(k)).sum().astype(np.int64)) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0)[row:end],
                        pa.array([len(s) for s in sets], pa.int64()),
                        *[pa.array(k, pa.int64()) for k in keys],
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bands.reshape(-1).view(np.int64))),
                    ],
                    names=["doc_id", "n_shingles", "key_1", "key_2", "bands"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


def spanning_links(ids: list, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect exactly the documents chained by a similarity of ``percent`` or more."""
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    shingles, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    group, asked = np.arange(n), np.zeros(n, bool)
    while True:
        # Two documents need no test once they are in one group, or one of them has been compared with all.
        outside = ~asked & (group != np.bincount(group[~asked], minlength=n).argmax()) if not asked.all() else asked[:0]
        if not outside.any():
            break
        one = int(outside.argmax())
        asked[one] = True
        first, end = np.searchsorted(shingles, sets[one], "left"), np.searchsorted(shingles, sets[one], "right")
        found = end - first
        at = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found) + np.repeat(first, found)
        common = np.bincount(owner[at], minlength=n)
        linked = np.unique(group[100 * common >= percent * (sizes + sizes[one] - common)])
        group[np.isin(group, linked)] = linked[0]
    return [(ids[group[k]], ids[k]) for k in range(n) if group[k] != k]


def links_in_groups(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Exact links (``a``, ``b``) within each group of ``members`` (``doc_id``, ``group``, ``n_shingles``)."""
    sizes = members.groupBy("group").agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / CELL_DOCUMENTS), F.ceil(F.sum("n_shingles") / CELL_SHINGLES)).cast("int").alias("n_blocks")
    )
    placed = members.select("doc_id", "group").join(sizes, "group")
    own = F.pmod(F.xxhash64("doc_id"), F.col("n_blocks")).cast("int")
    placed = materialize(placed, "near-blocks")
    texts = join_dimension(docs.select(F.col("doc_id").cast("long"), "text"), placed, "doc_id")
    cells = texts.withColumn("own", own).select(
        "doc_id", "text", "group", "own", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    ).select("doc_id", "text", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("doc_id")
        sets = [s for _, _, data, bounds in blocks(cell["text"].combine_chunks()) for s in shingle_sets(words(data, bounds, NOT_SPACE), width)]
        links = spanning_links(cell["doc_id"].to_pylist(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return cells.groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")


def near_copy_groups(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``.

    Documents are linked when ``100 * intersection >= percent * union`` of their sets of ``width``-word
    shingles; ``component_id`` is the smallest id reachable over links, the document's own included.
    """
    found = materialize(profiles(docs, width), "shingle-profiles")
    key = ["key_1", "key_2", "n_shingles"]
    classes = found.where("n_shingles > 0").groupBy(key).agg(F.min("doc_id").alias("first_id"))
    firsts = materialize(found.join(classes, key).where("doc_id = first_id").dropDuplicates(key).select("doc_id", "n_shingles", "bands"), "shingle-classes")
    # Rows that share an id but not their text have bands of their own.
    sizes = firsts.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))
    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    buckets = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last").select("band", "a")
    # A document's link to the least of its firsts, and links between its firsts, which all similar documents
    # share, keep the same documents together as links to all its firsts, of which there are up to one for each band.
    shared = banded.join(buckets, "band").where("a < doc_id").groupBy("doc_id").agg(F.collect_set("a").alias("firsts"))
    shared = shared.select(F.array_min("firsts").alias("a"), F.explode(F.array_append("firsts", F.col("doc_id"))).alias("b"))
    candidates = materialize(shared.where("a < b").distinct(), "near-candidates")
    nodes = candidates.select(F.col("a").alias("node")).union(candidates.select("b")).distinct()
    groups = connected_labels(candidates, nodes.select("node", F.col("node").alias("label")))
    members = groups.select(F.col("node").alias("doc_id"), F.col("label").alias("group")).join(sizes, "doc_id")
    links = materialize(links_in_groups(docs, members, width, percent), "near-links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    linked = connected_labels(links, nodes.select("node", F.col("node").alias("label")))
    classes = classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(*key, F.coalesce("label", "first_id").alias("component_id"))
    return found.join(classes, key, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """One row of each group of near-copies, the one with the smallest id, with all its columns.

    Rows that share an id are told apart by a hash of id and text; of rows that share both, one stays.
    """
    row = F.xxhash64(F.col("doc_id").cast("long"), "text")
    groups = near_copy_groups(docs.select(row.alias("doc_id"), "text"), width, percent).withColumnRenamed("doc_id", "__row")
    groups = materialize(groups.groupBy("__row").agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("times")), "near-groups")
    copies = groups.where("__row != group").select("__row", "group")
    members = copies.union(copies.select("group", "group").distinct())
    members = materialize(members.join(docs.select(row.alias("__row"), F.col("doc_id").cast("long")).distinct(), "__row"), "near-members")
    kept = members.groupBy("group").agg(F.min(F.struct("doc_id", "__row")).alias("one")).select("one.__row")
    dropped = materialize(members.join(kept, "__row", "left_anti").select("__row"), "near-copies")
    repeated = materialize(groups.where("times > 1").select("__row").join(dropped, "__row", "left_anti"), "repeated-rows")
    named = docs.withColumn("__row", row)
    single = join_dimension(named, dropped.union(repeated), "__row", "left_anti")
    return single.unionByName(join_dimension(named, repeated, "__row").dropDuplicates(["__row"])).select(docs.columns)
