"""Removal of byte strings that occur more than once in a corpus, by hash-compared suffix sorting.

A byte goes if some string of ``length`` bytes that covers it also starts anywhere else, in the same or in
another document.

1. Each window of ``length`` bytes picks an anchor: the string of half its length inside it with the least hash.
   Equal windows pick equal anchors at equal places, so only windows with a common anchor can be equal.
   Neighbouring windows mostly share their anchor and form a run, about one per quarter of the length.
2. Runs whose anchor occurs once are settled.  Of the others, runs with equal bytes are one class, and a
   class with two members repeats as a whole.
3. For each anchor with several classes, the bytes of one run per class meet in one task.  Their suffixes
   from the anchor on, and backwards from it, are merge-sorted; prefix hashes and a binary search give
   the common extension of two suffixes in a logarithmic number of steps, and neighbours in sorted order
   have the longest.  They bound the windows that can repeat, which are then confirmed byte by byte.
4. Anchors with more than ``SORTED_CLASSES`` classes, such as a passage quoted all over the corpus, never
   meet in one task.  Their windows are counted by two 64-bit hashes, with partial sums in each task.

Rows: null counts as empty; texts under ``length`` bytes stay whole.  Repeated rows are repeats of each
other.  Removal can cut a character in two, so kept bytes are binary; ``without_repeats`` gives text again
and leaves out what is left of such a character.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import cmp_to_key

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, materialize
from .wordbytes import MULTIPLIER, blocks, mix, powers_for, prefix_hashes

LENGTH = 400
PASSAGE = 200  # bytes; passages of 50 words are longer
SORTED_CLASSES = 4096
PIECE = 1 << 19

RUNS = "doc_id long, text_hash int, anchor long, content long, n int, place int, firsts array<int>"
CLASS = ["anchor", "content", "n", "place"]
RANGES = "array<struct<first:int,end:int>>"


def hashes_at(total: np.ndarray, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """Place-independent hashes of the strings of ``length`` bytes from ``starts``, by prefix hashes."""
    return (total[starts + length] - total[starts]) * powers_for(len(total))[1][starts]


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of each ``width`` consecutive ones."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    grid = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    behind = np.minimum.accumulate(grid, axis=1).reshape(-1)
    count = len(values) - width + 1
    return np.minimum(ahead[:count], behind[width - 1 : width - 1 + count])


def anchored_runs(data: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window, number of windows and anchor place of each run of a text."""
    total, columns = prefix_hashes(data), []
    for start in range(0, len(data) - length + 1, PIECE):
        end = min(start + PIECE + length - 1, len(data))
        grams = mix(hashes_at(total, np.arange(start, end - anchor + 1), anchor))
        low = np.uint64((1 << 20) - 1)
        least = sliding_least((grams & ~low) | np.arange(len(grams), dtype=np.uint64), length - anchor + 1)
        at = (least & low).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        n, at = np.diff(first, append=len(at)), at[first]
        content = mix(hashes_at(total, start + first, n + length - 1) + (n * length + at - first).astype(np.uint64) * MULTIPLIER)
        columns.append((grams[at], content, start + first, n, at - first))
    return tuple(np.concatenate(c) for c in zip(*columns)) if columns else (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3


def all_runs(docs: DataFrame, length: int, anchor: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks(batch.column(2)):
                found = [anchored_runs(data[a:b], length, anchor) for a, b in zip(bounds[:-1], bounds[1:])]
                owner = np.repeat(np.arange(row, end), [len(f[0]) for f in found])
                hashes, content, first, n, place = (np.concatenate([f[k] for f in found]) for k in range(5))
                # Equal runs of one text, as in a line repeated many times, make one row.
                order = np.lexsort((first, content, owner))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(owner[order]) != 0) | (content[order][1:] != content[order][:-1])
                at = np.flatnonzero(new)
                one, rows = order[at], pa.array(owner[order[at]])
                firsts = pa.ListArray.from_arrays(pa.array(np.append(at, len(order)), pa.int32()), pa.array(first[order], pa.int32()))
                values = [pa.array(hashes[one].view(np.int64)), pa.array(content[one].view(np.int64)), pa.array(n[one], pa.int32()), pa.array(place[one], pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), *values, firsts],
                    names=[f.split()[0] for f in RUNS.split(", ")],
                )

    return docs.select("doc_id", "text_hash", "text").mapInArrow(find, RUNS)


def common_extension(a: tuple, b: tuple) -> int:
    """Length of the longest common prefix of two suffixes, given as bytes, prefix hashes and start."""
    (x, hx, i), (y, hy, j) = a, b
    power = POWERS
    low, high = 0, min(len(x) - i, len(y) - j)
    while low < high:
        half = (low + high + 1) // 2
        if (hx[i + half] - hx[i]) * power[j] - (hy[j + half] - hy[j]) * power[i] & MASK:
            high = half - 1
        else:
            low = half
    if x[i : i + low] != y[j : j + low]:  # a hash collision
        low = next(k for k in range(low) if x[i + k] != y[j + k])
    return low


MASK = (1 << 64) - 1
POWERS = powers_for(4 * LENGTH)[0][: 4 * LENGTH].tolist()


def longest_extensions(texts: list[bytes], starts: list[int]) -> np.ndarray:
    """For each text's suffix from its start, the longest prefix that it shares with another one's."""
    suffixes = [(t, array("Q", prefix_hashes(np.frombuffer(t, np.uint8)).tobytes()), s) for t, s in zip(texts, starts)]

    def compare(i: int, j: int) -> int:
        a, b = suffixes[i], suffixes[j]
        n = common_extension(a, b)
        rest_a, rest_b = a[0][a[2] + n : a[2] + n + 1], b[0][b[2] + n : b[2] + n + 1]
        return (rest_a > rest_b) - (rest_a < rest_b)

    order = sorted(range(len(suffixes)), key=cmp_to_key(compare))
    shared = [common_extension(suffixes[i], suffixes[j]) for i, j in zip(order, order[1:])]
    out = np.zeros(len(texts), np.int64)
    out[order] = np.maximum([0, *shared], [*shared, 0])
    return out


def as_ranges(repeated: np.ndarray) -> list[dict]:
    """Runs of true values, as their first index and the one behind their last."""
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    return [{"first": int(a), "end": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def repeated_windows(texts: list[bytes], counts: list[int], places: list[int], length: int) -> list[list[dict]]:
    """Ranges of windows of each text that also occur in another text, all with one common anchor."""
    right = longest_extensions(texts, places)
    left = longest_extensions([t[::-1] for t in texts], [len(t) - p for t, p in zip(texts, places)])
    first = np.maximum(np.array(places) - left, 0)
    end = np.minimum(np.array(places) + right - length + 1, counts)
    if len(texts) == 2:
        return [[{"first": int(a), "end": int(b)}] if a < b else [] for a, b in zip(first, end)]
    seen: dict[tuple[int, bytes], list[tuple[int, int]]] = {}
    repeated = [np.zeros(n, bool) for n in counts]
    n = np.maximum(end - first, 0)
    owner = np.repeat(np.arange(len(texts)), n)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(first, n)
    hashes = [hashes_at(prefix_hashes(np.frombuffer(t, np.uint8)), np.arange(a, max(a, b)), length) for t, a, b in zip(texts, first, end)]
    key = mix(np.concatenate(hashes) + (np.array(places)[owner] - start).astype(np.uint64) * MULTIPLIER)
    order = np.argsort(key, kind="stable")
    _, group, size = np.unique(key[order], return_index=True, return_counts=True)
    for at, k in zip(group[size > 1], size[size > 1]):
        seen.clear()
        for w in order[at : at + k].tolist():
            o, s = int(owner[w]), int(start[w])
            seen.setdefault((places[o] - s, texts[o][s : s + length]), []).append((o, s))
        for same in seen.values():
            if len(same) > 1:
                for o, s in same:
                    repeated[o][s] = True
    return [as_ranges(r) for r in repeated]


def sorted_anchors(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of each class, for anchors with a bounded number of classes."""
    fields = f"anchor long, content long, n int, place int, ranges {RANGES}"

    def settle(rows: pa.Table) -> list[dict]:
        columns = rows.to_pydict()
        found = repeated_windows(columns["context"], columns["n"], columns["place"], length)
        return [{k: columns[k][i] for k in CLASS} | {"ranges": r} for i, r in enumerate(found) if r]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("anchor", pa.int64()), ("content", pa.int64()), ("n", pa.int32()), ("place", pa.int32()), ("ranges", pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())])))]
        )
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            keys = held["anchor"].to_numpy()
            cuts = np.flatnonzero(np.diff(keys)) + 1
            done = [r for a, b in zip([0, *cuts[:-1]], cuts) for r in settle(held.slice(a, b - a))]
            held = held.slice(cuts[-1]) if len(cuts) else held
            yield pa.RecordBatch.from_pylist(done, schema)
        if held is not None and len(held):
            yield pa.RecordBatch.from_pylist(settle(held), schema)

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(each, fields)


def counted_windows(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of each class, for anchors with very many classes."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = np.frombuffer(row["context"], np.uint8)
                one = hashes_at(prefix_hashes(data), np.arange(row["n"]), length)
                two = hashes_at(prefix_hashes(data ^ np.uint8(0x55)), np.arange(row["n"]), length)
                same = [pa.array([row[k]] * row["n"], pa.int64()) for k in CLASS]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.arange(row["n"])), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))], names=[*CLASS, "at", "h1", "h2"])

    windows = contexts.mapInArrow(hashed, "anchor long, content long, n long, place long, at long, h1 long, h2 long")
    key = ["anchor", F.expr("place - at").alias("back"), "h1", "h2"]
    often = windows.groupBy(*key).agg(F.count(F.lit(1)).alias("times")).where("times > 1").drop("times")
    found = windows.withColumn("back", F.expr("place - at")).join(often, ["anchor", "back", "h1", "h2"])
    one = F.struct(F.col("at").cast("int").alias("first"), (F.col("at") + 1).cast("int").alias("end"))
    return found.groupBy("anchor", "content", F.col("n").cast("int").alias("n"), F.col("place").cast("int").alias("place")).agg(F.collect_list(one).cast(RANGES).alias("ranges"))


def run_contexts(docs: DataFrame, chosen: DataFrame, length: int) -> DataFrame:
    """The bytes that the windows of the ``chosen`` runs cover."""
    wanted = materialize(chosen.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct(*CLASS, "first", "n_classes")).alias("runs")), "run-choices")
    texts = join_dimension(docs, wanted, ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
    runs = texts.select(F.col("text").cast("binary").alias("bytes"), F.explode("runs").alias("r"))
    return runs.select("r.*", F.substring("bytes", F.col("r.first") + 1, F.col("r.n") + (length - 1)).alias("context"))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and a hash of the text that tells apart rows with one id."""
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.hash("text"))


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges to remove: ``doc_id``, ``text_hash`` and ``spans`` (sorted, apart from each other)."""
    runs = materialize(all_runs(docs, length, length // 2), "anchored-runs")
    times = F.sum(F.size("firsts")).alias("times")
    often = runs.groupBy("anchor").agg(times).where("times > 1").select("anchor")
    runs = materialize(runs.join(often, "anchor"), "shared-runs")
    classes = runs.groupBy(CLASS).agg(times, F.min(F.struct("doc_id", "text_hash", F.col("firsts")[0].alias("first"))).alias("one"))
    classes = materialize(classes, "run-classes")
    several = classes.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_classes")).where("n_classes > 1")
    contexts = materialize(run_contexts(docs, classes.join(several, "anchor").select(*CLASS, "one.*", "n_classes"), length), "run-bytes")
    found = sorted_anchors(contexts.where(F.col("n_classes") <= SORTED_CLASSES).drop("n_classes", "first"), length)
    found = found.unionByName(counted_windows(contexts.where(F.col("n_classes") > SORTED_CLASSES), length))
    whole = F.array(F.struct(F.lit(0).alias("first"), F.col("n").alias("end"))).cast(RANGES)
    found = classes.where("times > 1").select(*CLASS, whole.alias("ranges")).unionByName(found)
    parts = runs.join(found, CLASS).groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("firsts", "ranges")).alias("parts"))
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for parts in batch.column(2):
                covered = {(at + r["first"], at + r["end"] + length - 1) for p in parts.as_py() for r in p["ranges"] for at in p["firsts"]}
                merged.append(merged_spans(sorted(covered)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(merged, spans_type)], names=["doc_id", "text_hash", "spans"])

    return materialize(parts.mapInArrow(merge, f"doc_id long, text_hash int, spans {RANGES}"), "repeated-spans")


def merged_spans(spans: list[tuple[int, int]]) -> list[dict]:
    """Sorted byte ranges without overlaps."""
    runs: list[dict] = []
    for first, end in spans:
        if runs and first <= runs[-1]["end"]:
            runs[-1]["end"] = max(runs[-1]["end"], end)
        else:
            runs.append({"first": first, "end": end})
    return runs


def cut(data: bytes, runs: list[dict]) -> bytes:
    """``data`` without the given ranges."""
    edges = [0, *[e for r in runs for e in (r["first"], r["end"])], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def kept_bytes(docs: DataFrame, length: int = LENGTH, passage: int = PASSAGE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text``, ``kept`` (binary), ``spans``, the byte ranges removed, and ``n_passage``.

    ``n_passage`` counts the bytes in strings of ``passage`` bytes that occur more than once.  They are kept, but show
    texts that share shorter passages; and only texts with ``length`` such bytes in a row are searched for longer strings.
    """
    docs = keyed(docs)
    shorter = repeated_spans(docs, passage)
    long = shorter.where(F.exists("spans", lambda s: s["end"] - s["first"] >= length)).select("doc_id", "text_hash")
    size = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    found = repeated_spans(materialize(join_dimension(docs, long, ["doc_id", "text_hash"], "left_semi"), "repeating-texts"), length)
    spans = shorter.select("doc_id", "text_hash", size.alias("n_passage")).join(found, ["doc_id", "text_hash"], "left")
    joined = join_dimension(docs, materialize(spans, "removed-spans"), ["doc_id", "text_hash"], "left")
    spans_type = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [s.as_py() or [] for s in batch.column(2)]
            n_passage = batch.column(3).fill_null(0)
            kept = [cut(text.as_py().encode(), runs) for text, runs in zip(batch.column(1), spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(kept, pa.binary()), pa.array(spans, spans_type), n_passage], names=["doc_id", "text", "kept", "spans", "n_passage"])

    return joined.select("doc_id", "text", "spans", "n_passage").mapInArrow(remove, f"doc_id long, text string, kept binary, spans {RANGES}, n_passage long")


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with the repeated bytes taken out of ``text``; other columns, and null texts, stay."""

    @F.arrow_udf("string")
    def remove(texts: pa.Array, columns: pa.Array) -> pa.Array:
        pairs = zip(texts, columns)
        return pa.array([cut(t.as_py().encode(), s.as_py()).decode("utf-8", "ignore") if s.is_valid else t.as_py() for t, s in pairs], pa.string())

    spans = repeated_spans(keyed(docs), length).select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("spans").alias("__spans"))
    joined = join_dimension(docs, spans, (F.col("doc_id") == F.col("__id")) & (F.hash(F.coalesce("text", F.lit(""))) == F.col("__hash")), "left")
    return joined.withColumn("text", remove("text", "__spans")).select(docs.columns)
