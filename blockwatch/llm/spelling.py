"""Spelling variants: frequent words grouped with the more frequent word that differs from them by one edit.

1. Words are counted over all documents, with partial counts in each task.
2. A word becomes a vector of letter counts.  One edit changes the counts by at most two in sum: a replaced
   letter is one more and one fewer, an inserted one is one more.  So near words lie in near boxes.
3. A k-d tree over a sample of the vectors cuts the space into cells.  Each word is stored in its own cell,
   and asks all cells within one edit, once for words of its own length and once for words that are a letter
   longer.  A cell with too many words, such as rearrangements of the same letters, is stored in blocks.
4. In a cell, a k-d tree with tight boxes narrows each question to a few leaves, whose words are compared
   letter by letter.  Per cell and word only the number of near words and the most frequent one go on.
5. Each word's form leads to a more frequent word; the last one of this chain is its root, found by
   doubling the steps.

Rows: null text has no words.  Repeated rows count as documents of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import join_dimension, materialize

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 6
LEAST_TIMES = 5
FORM_FACTOR = 5  # a form occurs at least this many times as often

SAMPLE_WORDS = 50_000  # fits the cells; all words are compared
CELL_WORDS = 4096
LEAF_WORDS = 128
COMPARED = 1 << 20  # pairs of words compared at once
AXES = 32  # letters share an axis if their codes agree in the low five bits

NEAR = "word string, n_near long, near string, near_n long"


class Box(NamedTuple):
    """A node of a k-d tree: the bounds of its points, its two halves or none, and the rows of its points."""

    low: np.ndarray
    high: np.ndarray
    halves: tuple
    rows: np.ndarray


def grow(points: np.ndarray, rows: np.ndarray, leaf: int, bounds: tuple | None = None) -> Box:
    """A k-d tree over ``rows`` of ``points``; with ``bounds``, its boxes cover these without gaps."""
    own = points[rows]
    low, high = bounds or (own.min(axis=0), own.max(axis=0))
    axis = int(own.var(axis=0).argmax()) if len(own) else 0
    if len(rows) <= leaf or own[:, axis].min() == own[:, axis].max():
        return Box(low, high, (), rows)
    cut = max(int(np.median(own[:, axis])), int(own[:, axis].min()) + 1)
    below, above = high.copy(), low.copy()
    below[axis], above[axis] = cut - 1, cut
    left = own[:, axis] < cut
    halves = [(rows[left], (low, below)), (rows[~left], (above, high))]
    return Box(low, high, tuple(grow(points, r, leaf, bounds and b) for r, b in halves), rows)


def reached(box: Box, asking: np.ndarray, points: np.ndarray, more: int, fewer: int) -> Iterator[tuple[Box, np.ndarray]]:
    """Leaves that may hold a vector with ``more`` letters added and ``fewer`` taken away, and the rows asking."""
    own = points[asking]
    near = (np.maximum(box.low - own, 0).sum(axis=1) <= more) & (np.maximum(own - box.high, 0).sum(axis=1) <= fewer)
    asking = asking[near]
    if len(asking) and box.halves:
        for half in box.halves:
            yield from reached(half, asking, points, more, fewer)
    elif len(asking):
        yield box, asking


def letters(words: list[str], length: int) -> np.ndarray:
    """Letter codes of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    row = np.arange(len(codes))[:, None] * AXES
    return np.bincount((row + codes % AXES).reshape(-1), minlength=len(codes) * AXES).reshape(-1, AXES).astype(np.int32)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which words of two lists, of one length or the second one letter longer, are one edit apart."""
    width = short.shape[1]
    shape = len(short), len(long)
    if width == long.shape[1]:
        different = np.zeros(shape, np.uint8)
        for k in range(width):
            # Two differences are as good as more, so the count can't overflow.
            different = np.minimum(different + (short[:, k, None] != long[None, :, k]), 2, dtype=np.uint8)
        return different == 1
    # Letters up to the inserted one agree from the left, and those behind it from the right.
    agree, left = np.ones(shape, bool), np.zeros(shape, np.int32)
    for k in range(width):
        agree &= short[:, k, None] == long[None, :, k]
        left += agree
    agree, both = np.ones(shape, bool), left
    for k in range(1, width + 1):
        agree &= short[:, -k, None] == long[None, :, -k]
        both += agree
    return both >= width


class Frequent:
    """Words of one length with their counts; ``place`` orders them by count, then by letters."""

    def __init__(self, words: list[str], n: np.ndarray, length: int):
        self.words, self.n = words, n
        self.codes = letters(words, length)
        self.counts = letter_counts(self.codes)
        self.order = np.lexsort((self.codes.reshape(-1).view(f"S{length}"), -n))
        self.place = np.empty(len(words), np.int64)
        self.place[self.order] = np.arange(len(words))


def summed(words: Frequent, others: Frequent, row: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """The number of near words of each of ``words``, and the first of them by count."""
    times = np.bincount(row, minlength=len(words.words))
    first = np.full(len(times), len(others.words))
    np.minimum.at(first, row, others.place[other])
    some = np.flatnonzero(times)
    near = others.order[first[some]]
    columns = [pa.array([words.words[k] for k in some]), pa.array(times[some]), pa.array([others.words[k] for k in near]), pa.array(others.n[near])]
    return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2)], names=["word", "n_near", "near", "near_n"])


def near_words(tree: Box, stored: Frequent, asking: Frequent) -> Iterator[pa.RecordBatch]:
    """Near words that are found in one cell; of words of different length, for both sides."""
    longer = stored.codes.shape[1] > asking.codes.shape[1]
    found = [np.zeros((2, 0), np.int64)]
    for leaf, rows in reached(tree, np.arange(len(asking.words)), asking.counts, 1, 0 if longer else 1):
        for at in range(0, len(rows), step := max(1, COMPARED // len(leaf.rows))):
            a, b = np.nonzero(one_edit(asking.codes[rows[at : at + step]], stored.codes[leaf.rows]))
            found.append(np.stack([rows[at + a], leaf.rows[b]]))
    row, other = np.concatenate(found, axis=1)
    yield summed(asking, stored, row, other)
    if longer:
        yield summed(stored, asking, other, row)


def placed_words(words: DataFrame, n_words: int) -> DataFrame:
    """Every word in the cell that stores it, and in the cells that it asks."""
    sample = [r.word for r in words.orderBy(F.xxhash64("word")).limit(SAMPLE_WORDS).collect()] if n_words > CELL_WORDS else []
    points = np.concatenate([np.zeros((1, AXES), np.int32), *[letter_counts(letters([w], len(w))) for w in sample]])
    everything = np.zeros(AXES, np.int32), np.full(AXES, np.iinfo(np.int32).max, np.int32)
    shared = words.sparkSession.sparkContext.broadcast(grow(points, np.arange(len(points)), max(16, len(points) * CELL_WORDS // max(1, n_words)), everything))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).to_pylist()
            lengths = np.array([len(w) for w in texts])
            codes = np.frombuffer("".join(texts).encode("latin-1"), np.uint8)
            counts = np.bincount(np.repeat(np.arange(len(texts)) * AXES, lengths) + codes % AXES, minlength=len(texts) * AXES).reshape(-1, AXES).astype(np.int32)
            for asks, more, fewer, longer in ((False, 0, 0, 0), (True, 1, 1, 0), (True, 1, 0, 1)):
                for cell, rows in reached(shared.value, np.arange(len(texts)), counts, more, fewer):
                    own = batch.take(pa.array(rows))
                    same = [pa.array(np.full(len(rows), v)) for v in (cell.rows[0], asks)]
                    yield pa.RecordBatch.from_arrays([same[0].cast(pa.int32()), pa.array(lengths[rows] + longer, pa.int32()), same[1], *own.columns], names=["cell", "length", "asks", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "cell int, length int, asks boolean, word string, n long")


def near_counts(words: DataFrame) -> DataFrame:
    """Per word with near words: ``n_near``, and ``near`` with the most frequent one and its count."""
    placed = materialize(placed_words(words, words.count()), "spelling-cells")
    blocks = placed.where("NOT asks").groupBy("cell", "length").agg(F.ceil(F.count(F.lit(1)) / (2 * CELL_WORDS)).cast("int").alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    block = F.explode(F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)).alias("block")
    spread = join_dimension(placed, blocks, ["cell", "length"]).select("cell", "length", block, "asks", "word", "n")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, tree, stored = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(4)], axis=1)
            edges = np.flatnonzero((np.diff(keys, axis=0) != 0).any(axis=1)) + 1
            for a, b in zip([0, *edges], [*edges, len(keys)]):
                if key != tuple(keys[a][:3]):
                    key, held, tree = tuple(keys[a][:3]), [], None
                rows = batch.slice(a, b - a)
                if not keys[a][3]:
                    held.append(rows)
                    continue
                if tree is None:
                    stored = pa.Table.from_batches(held)
                    stored = Frequent(stored["word"].to_pylist(), stored["n"].to_numpy(), key[1])
                    tree = grow(stored.counts, np.arange(len(stored.words)), LEAF_WORDS)
                texts, n = rows.column(4).to_pylist(), rows.column(5).to_numpy()
                for length in (key[1], key[1] - 1):
                    own = [k for k, w in enumerate(texts) if len(w) == length]
                    if own:
                        yield from near_words(tree, stored, Frequent([texts[k] for k in own], n[own], length))

    cells = ["cell", "length", "block"]
    found = spread.repartition(*cells).sortWithinPartitions(*cells, "asks").mapInArrow(compare, NEAR)
    first = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), first.alias("near"))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, upper, upper.lower()))


def frequent_words(words: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the words (column ``word``) that are long and frequent enough."""
    return words.where(F.char_length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= LEAST_TIMES)


def document_words(docs: DataFrame) -> DataFrame:
    """Every run of at least ``LEAST_LETTERS`` letters in the texts of ``docs``, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", lower_ascii(F.col("word")).alias("word"))


def varied_words(docs: DataFrame, every: int = 199) -> DataFrame:
    """The words of ``docs``, of which about one in ``every`` lacks a letter, chosen by a hash of id and word.

    It gives a corpus with known misspellings, to see how many of them are found.
    """
    words = document_words(docs)
    chosen = F.crc32(F.concat_ws(":", F.col("doc_id").cast("string"), "word").cast("binary"))
    at = (chosen % F.char_length("word")).cast("int")
    shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.char_length("word")))
    return words.select(F.when(chosen % every == 0, shorter).otherwise(F.col("word")).alias("word"))


def roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``word``, ``root``."""
    found = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = materialize(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        if found.where("moved").isEmpty():
            return found.select("word", "root")
        found = found.select("word", "root")


def spelling_forms(words: DataFrame) -> DataFrame:
    """Group the frequent ones of ``words`` (one row per occurrence) with their likely correct form.

    Returns ``word``, ``form`` (the most frequent near word, if frequent enough), ``root`` (the end of the chain
    of forms, the word itself if it has none), ``n``, ``n_near`` and ``form_n``.
    """
    frequent = materialize(frequent_words(words), "frequent-words")
    near = frequent.join(near_counts(frequent), "word", "left")
    often = -F.col("near.less") >= FORM_FACTOR * F.col("n")
    formed = near.select("word", F.when(often, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(often, -F.col("near.less")).alias("form_n"))
    formed = materialize(formed, "spelling-forms")
    found = formed.join(roots(formed.where("form IS NOT NULL")), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
