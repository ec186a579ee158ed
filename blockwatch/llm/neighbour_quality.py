"""Text quality by nearest-neighbour voting over latent-semantic vectors.

Terms are pairs of neighbouring characters, with capitals, digits, non-ASCII letters and line ends each
folded into one sign.  A scale of 64 more terms fills up with the share of words that repeat the word before.
That leaves 4,096 terms in all, which show layout, symbols and word forms in any language.  A document's term counts are damped, weighted by the rarity of the terms over the whole corpus,
and projected on the leading singular vectors of a labelled sample.  The labelled vectors, a few megabytes
whatever the corpus, are broadcast.  Each task multiplies blocks of documents with all of them, and the most
similar neighbours vote with weights that grow with their cosine.

Rows: null and empty texts have no terms; they get the share of label 1 in the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .wordbytes import NOT_SPACE, blocks, words

SIGNS = 64
TERMS = SIGNS * SIGNS
SAMPLE_ROWS = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 8
BLOCK_ROWS = 128


def folded_signs() -> np.ndarray:
    """The sign of each byte: a-z, then capitals, digits, white space, line ends, non-ASCII, and each symbol."""
    table = np.full(256, 30, np.uint16)
    table[ord("a") : ord("z") + 1] = np.arange(26)
    table[ord("A") : ord("Z") + 1] = 26
    table[ord("0") : ord("9") + 1] = 27
    table[:33] = 28
    table[[ord("\n"), ord("\r")]] = 29
    symbols = [b for b in range(33, 127) if not chr(b).isalnum()]
    table[symbols] = 31 + np.arange(len(symbols))
    return table


SIGN_OF = folded_signs()
REPEATS = slice(TERMS - SIGNS, TERMS)  # no byte has the last sign, so no pair of signs has these numbers


def term_counts(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """First row and term counts, one line for each row, of blocks of rows."""
    for row, end, data, bounds in blocks(column):
        signs, split = SIGN_OF[data], words(data, bounds, NOT_SPACE)
        repeats = np.flatnonzero(split.hashes[1:] == split.hashes[:-1]) + 1
        repeats = np.bincount(np.searchsorted(split.before, repeats, side="right") - 1, minlength=end - row)
        repeats = repeats / np.maximum(np.diff(split.before), 1)
        terms = (signs[:-1] * SIGNS + signs[1:]).astype(np.int64)
        for first in range(0, end - row, BLOCK_ROWS):
            edges = bounds[first : first + BLOCK_ROWS + 1]
            sizes = np.diff(edges)
            own = terms[edges[0] : max(edges[0], edges[-1] - 1)] + TERMS * np.repeat(np.arange(len(sizes)), sizes)[: max(0, edges[-1] - 1 - edges[0])]
            inside = np.ones(len(own), bool)
            cuts = edges[1:-1] - edges[0] - 1  # pairs of signs from two documents
            inside[cuts[(cuts >= 0) & (cuts < len(own))]] = False
            counts = np.bincount(own[inside], minlength=TERMS * len(sizes)).reshape(len(sizes), TERMS)
            counts[:, REPEATS] = 4 * (repeats[first : first + len(sizes), None] * SIGNS > np.arange(SIGNS))
            yield row + first, counts


def document_frequencies(docs: DataFrame) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, over all of them, and the number of documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            total[TERMS] += batch.num_rows
            for _, counts in term_counts(batch.column(0)):
                total[:TERMS] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(TERMS + 1)), pa.array(total)], names=["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(TERMS + 1, np.int64)
    for r in rows:
        total[r.term] = r.n
    return total[:TERMS], int(total[TERMS])


class Voters(NamedTuple):
    """Term weights, projection, and the vectors and labels of the labelled sample."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit(unit(np.log1p(counts, dtype=np.float32) * self.weights) @ self.projection)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the most similar sample rows, weighted by similarity."""
        prior = float(self.labels.mean()) if len(self.labels) else 0.5
        out = np.full(len(counts), prior)
        known = counts.any(axis=1)
        if len(self.labels) and known.any():
            cosines = self.project(counts[known]) @ self.vectors.T
            near = np.argpartition(-cosines, min(NEIGHBOURS, cosines.shape[1]) - 1, axis=1)[:, :NEIGHBOURS]
            weights = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3) ** SHARPNESS
            out[known] = (weights * self.labels[near]).sum(axis=1) / weights.sum(axis=1)
        return out


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def leading_directions(rows: np.ndarray, dimensions: int) -> np.ndarray:
    """The leading right singular vectors, by subspace iteration from a fixed start."""
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], dimensions)).astype(np.float32)
    for _ in range(8):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    return basis


def fit_voters(docs: DataFrame, labels: DataFrame, label: str, sample_rows: int = SAMPLE_ROWS) -> Voters:
    """Voters from at most ``sample_rows`` labelled documents and the term frequencies of all ``docs``."""

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts in term_counts(batch.column(0)):
                packed = [np.minimum(c, 65535).astype(np.uint16).tobytes() for c in counts]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1)[row : row + len(counts)]], names=["counts", "label"])

    seen, documents = document_frequencies(docs)
    sample = labelled_texts(docs, labels, label, sample_rows).select("text", "label").mapInArrow(features, "counts binary, label int")
    rows = sample.toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint16).reshape(-1, TERMS)
    weights = np.log((1 + documents) / (1 + seen)).astype(np.float32) + np.float32(0.1)
    table = Voters(weights, np.eye(TERMS, 1, dtype=np.float32), np.zeros((0, 1), np.float32), rows["label"].to_numpy().astype(np.float32))
    if not len(counts):
        return table
    table = table._replace(projection=leading_directions(unit(np.log1p(counts, dtype=np.float32) * weights), DIMENSIONS))
    return table._replace(vectors=table.project(counts))


def scored(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` of each row of ``docs``: 0 to 1, higher for likelier label 1."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(counts) for _, counts in term_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([*found, np.zeros(0)]))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame, label: str = "quality", least: float = 0.5) -> DataFrame:
    """The documents that score ``least`` or more, with all their columns."""
    voters = fit_voters(docs, labels, label)
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([*[shared.value.score(counts) for _, counts in term_counts(column)], np.zeros(0)]))

    return docs.where(score("text") >= least)
