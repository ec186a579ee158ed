"""Benchmark decontamination through a positional inverted index over the training documents.

The index has one row for each block of whole documents: for every term of the test items that occurs
in the block, the sorted positions of its occurrences.  It is written to the work folder once.  A search
reads it block by block: each run of ``window`` item words starts from its rarest term in that block,
and the offset-adjusted position lists of the next rarest terms cut the possible starts down until all
words are confirmed.  With ``slop`` above 0 each word may lie that many words off its place, which
gives proximity matches; 0 gives exact phrases.

Documents are never shuffled.  Test items are taken in chunks of bounded size, one index for each, so
that a task holds one chunk's windows and one block's postings, however many items there are.

Rows: null and word-less texts have no words and no matches; an item shorter than the window is one
window; items of one id are one item, and items without an id still mark words as hit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .wordbytes import ALPHANUMERIC, blocks, words

WINDOW = 10
ITEM_CHUNK_BYTES = 2 << 20

INDEX = "doc_ids array<long>, n_words array<int>, terms array<int>, ends array<int>, positions array<int>"
MATCHES = "doc_id long, item_id string, first_word int, end_word int"


class Windows(NamedTuple):
    """Word windows of one chunk of items: term numbers (-1 pads short items), lengths, items and vocabulary."""

    terms: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list
    vocabulary: np.ndarray


def item_windows(item_ids: list, texts: list, window: int) -> Windows:
    """All runs of ``window`` consecutive words of the given items."""
    found = [(0, np.zeros(0, np.uint64))]
    for row, end, data, bounds in blocks(pa.array(texts, pa.string())):
        split = words(data, bounds, ALPHANUMERIC)
        found += [(row + k, split.hashes[split.before[k] : split.before[k + 1]]) for k in range(end - row)]
    vocabulary = np.unique(np.concatenate([h for _, h in found]))
    terms, lengths, items = [np.zeros((0, window), np.int64)], [], []
    for item, hashes in found:
        if not len(hashes):
            continue
        numbers = np.searchsorted(vocabulary, hashes)
        width = min(window, len(numbers))
        runs = np.lib.stride_tricks.sliding_window_view(numbers, width)
        terms.append(np.pad(runs, ((0, 0), (0, window - width)), constant_values=-1))
        lengths += [width] * len(runs)
        items += [item] * len(runs)
    return Windows(np.concatenate(terms), np.array(lengths, np.int64), np.array(items, np.int64), item_ids, vocabulary)


def postings(docs: DataFrame, vocabulary: np.ndarray, gap: int) -> DataFrame:
    """The index: positions of the terms of ``vocabulary``, ``gap`` more between two documents than between words."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for row, end, data, bounds in blocks(batch.column(1)):
                split = words(data, bounds, ALPHANUMERIC)
                counts = np.diff(split.before)
                at = np.arange(len(split.hashes)) + gap * np.repeat(np.arange(end - row), counts)
                if len(vocabulary):
                    term = np.minimum(np.searchsorted(vocabulary, split.hashes), len(vocabulary) - 1)
                    known = np.flatnonzero(vocabulary[term] == split.hashes)
                else:
                    term, known = at, np.zeros(0, np.int64)
                order = known[np.argsort(term[known], kind="stable")]
                terms, n = np.unique(term[order], return_counts=True)
                values = (ids[row:end].to_numpy(zero_copy_only=False), counts, terms, np.cumsum(n), at[order])
                fields = zip(values, (pa.int64(), *[pa.int32()] * 4))
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.list_(kind)) for v, kind in fields], names=[f.split()[0] for f in INDEX.split(", ")])

    return docs.select("doc_id", "text").mapInArrow(build, INDEX)


def search(windows: Windows, terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows and start positions of all matches in one block's postings."""
    count = np.zeros(len(windows.vocabulary) + 1, np.int64)  # the last stands for padding
    count[terms] = np.diff(ends, prepend=0)
    begin = np.zeros_like(count)
    begin[terms] = ends - count[terms]
    keys = (np.repeat(terms, count[terms]).astype(np.int64) << 32) + positions
    frequency = count[windows.terms]
    possible = np.flatnonzero(((frequency > 0) | (windows.terms < 0)).all(axis=1))
    frequency = np.where(windows.terms[possible] < 0, np.iinfo(np.int64).max, frequency[possible])
    rarest_first = np.argsort(frequency, axis=1, kind="stable")
    window = start = np.zeros(0, np.int64)
    if len(possible):
        term = windows.terms[possible, rarest_first[:, 0]]
        n = count[term]
        row = np.repeat(np.arange(len(possible)), n)
        start = positions[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + begin[term][row]] - rarest_first[row, 0]
        for k in range(1, rarest_first.shape[1]):
            offset = rarest_first[row, k]
            term = windows.terms[possible[row], offset]
            wanted = (term << 32) + np.maximum(start + offset - slop, 0)
            next_at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
            good = (term < 0) | ((keys[next_at] >= wanted) & (keys[next_at] <= (term << 32) + start + offset + slop))
            row, start = row[good], start[good]
        window = possible[row]
    return window, start


def matches_in(index: DataFrame, windows: Windows, slop: int, gap: int) -> DataFrame:
    """Runs of matched words of each document and item: all windows that overlap or touch, merged."""
    shared = index.sparkSession.sparkContext.broadcast(windows)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = shared.value
        for batch in batches:
            for row in range(batch.num_rows):
                ids, counts, terms, ends, positions = (c[row].values.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns)
                window, start = search(windows, terms, ends, positions, slop)
                first = np.cumsum(counts) - counts + gap * np.arange(len(counts))
                doc = np.searchsorted(first, start, side="right") - 1
                start = np.maximum(start - first[doc], 0)
                end = np.minimum(start + windows.lengths[window], counts[doc])
                order = np.lexsort((start, windows.items[window], doc))
                doc, item, start, end = doc[order], windows.items[window][order], start[order], end[order]
                new = np.ones(len(doc), bool)
                new[1:] = (np.diff(doc) != 0) | (np.diff(item) != 0) | (start[1:] > end[:-1])
                at = np.flatnonzero(new)
                last = np.append(at[1:], len(new)) - 1 if len(at) else at
                names = [windows.item_ids[i] for i in item[at]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[doc[at]]), pa.array(names, pa.string()), pa.array(start[at], pa.int32()), pa.array(end[last], pa.int32())],
                    names=["doc_id", "item_id", "first_word", "end_word"],
                )

    return index.mapInArrow(find, MATCHES)


def phrase_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> tuple[DataFrame, DataFrame]:
    """Search ``docs`` (``doc_id``, ``text``) for windows of ``items`` (``item_id``, ``text``).

    Returns the word counts (``doc_id``, ``n_words``; a row for every document) and the matches
    (``doc_id``, ``item_id``, ``first_word``, ``end_word``).
    """
    items = items.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = -(-size // ITEM_CHUNK_BYTES) or 1
    gap = window + slop + 1
    counts, found = None, None
    for chunk in range(chunks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(chunks)) == chunk).collect()
        windows = item_windows([r.item_id for r in rows], [r.text for r in rows], window)
        index = materialize(postings(docs, windows.vocabulary, gap), "postings")
        if counts is None:
            counts = index.select(F.explode(F.arrays_zip("doc_ids", "n_words")).alias("d")).select(F.col("d.doc_ids").alias("doc_id"), F.col("d.n_words").cast("long").alias("n_words"))
        matches = matches_in(index.where(F.size("terms") > 0), windows, slop, gap)
        found = matches if found is None else found.unionByName(matches)
    return counts, found


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` words inside matches, and the sorted ids of the matched items.

    Rows of one ``doc_id`` that are given more than once count as one document each and share the matches.
    """
    counts, found = phrase_matches(docs, items, window, slop)
    merged = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.struct("first_word", "end_word"))).alias("runs"), F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    # Runs sorted by start: each adds the words beyond the furthest end so far.
    step = F.aggregate(
        "runs",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n")),
        lambda a, r: F.struct(
            F.greatest(a["end"], r["end_word"]).alias("end"),
            (a["n"] + F.greatest(F.lit(0), r["end_word"] - F.greatest(a["end"], r["first_word"]))).alias("n"),
        ),
    )
    hits = merged.select("doc_id", step["n"].alias("n_hit"), "item_ids")
    return counts.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def without_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no window of any item occurs, with all their columns."""
    _, found = phrase_matches(docs, items, window)
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
