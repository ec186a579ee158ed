"""Toxic passages by maximum-scoring segments of token log-odds.

Learning: over a bounded sample of labelled documents, each word's log-odds of occurring in toxic against
clean documents is taken with a Dirichlet prior that follows the word's frequency in the whole corpus, and
pulled towards zero by two standard errors, so chance words don't count.  Every word also costs a small
constant, which makes the expected score of clean text negative.

Scoring: one linear scan finds all maximal segments of a text whose score no longer or shorter segment
beats.  By extreme-value theory the number of segments of score S that clean text of n words has by chance
is about ``K * n * exp(-lambda * S)``; segments for which that is under ``EXPECTED`` are reported.  The
document's score maps its least such number to a probability, fitted on the sample.

Rows: null and word-less texts have no segments and get the score of clean text.  Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .wordbytes import ALPHANUMERIC, blocks, words

SAMPLE_ROWS = 20_000
LEAST_DOCUMENTS = 5
PRIOR_SHARE = 0.05  # weight of the prior, as a share of the sample's documents
WORD_COST = 0.05
EXPECTED = 0.01
SEGMENTS = "array<struct<first_word:int,end_word:int,score:double>>"


class Lexicon(NamedTuple):
    """Hashes and log-odds of telling words, the extreme-value parameters, and the calibration line."""

    hashes: np.ndarray
    odds: np.ndarray
    decay: float
    scale: float
    slope: float
    level: float

    def chance(self, score: float, n_words: int) -> float:
        """Expected number of such segments in clean text of this length."""
        return self.scale * n_words * float(np.exp(-self.decay * score))

    def probability(self, score: float, n_words: int) -> float:
        evidence = -np.log(max(self.chance(score, n_words), 1e-300)) if score > 0 else 0.0
        return float(1 / (1 + np.exp(-np.clip(self.slope * max(evidence, 0.0) + self.level, -50, 50))))


def segments(at: list[int], gains: list[float], cost: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, end word, score) of a text.

    ``at`` and ``gains`` give the words that score above zero; every other word costs ``cost``.
    """
    # First, end, total before the segment, total after it, and the last earlier segment with a lower total before
    # it.  Segments that this link leaps over can't be the one sought, so each is looked at a few times in all.
    found: list[list] = []
    total, last = 0.0, 0
    for place, gain in zip(at, gains):
        total -= (place - last) * cost
        new = [place, place + 1, total, total + gain]
        total, last = total + gain, place + 1
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= new[2]:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= new[3]:
                found.append([*new, lower])
                break
            new = [found[lower][0], new[1], found[lower][2], new[3]]
            del found[lower + 1 :]
            lower = found.pop()[4]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def word_scores(column: pa.Array, hashes: np.ndarray, odds: np.ndarray, cost: float) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and maximal segments of each row."""
    for row, end, data, bounds in blocks(column):
        split = words(data, bounds, ALPHANUMERIC)
        place = np.minimum(np.searchsorted(hashes, split.hashes), len(hashes) - 1) if len(hashes) else np.zeros(len(split.hashes), int)
        gain = np.where(hashes[place] == split.hashes, odds[place], 0.0) - cost if len(hashes) else np.zeros(len(place)) - cost
        hits = np.flatnonzero(gain > 0)
        cuts = np.searchsorted(hits, split.before)
        for k in range(end - row):
            own = hits[cuts[k] : cuts[k + 1]]
            n = int(split.before[k + 1] - split.before[k])
            yield n, segments((own - split.before[k]).tolist(), gain[own].tolist(), cost) if len(own) else []


def word_documents(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean sample documents each word occurs."""

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, bounds in blocks(batch.column(0)):
                split = words(data, bounds, ALPHANUMERIC)
                sets = [np.unique(split.hashes[a:b]) for a, b in zip(split.before[:-1], split.before[1:])]
                owner = pa.array(np.repeat(np.arange(row, end), [len(s) for s in sets]))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sets).view(np.int64)), batch.column(1).take(owner)], names=["word", "label"])

    found = sample.select("text", "label").mapInArrow(distinct, "word long, label int")
    counts = found.groupBy("word").agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= LEAST_DOCUMENTS)


def corpus_counts(docs: DataFrame, hashes: np.ndarray) -> tuple[np.ndarray, int]:
    """Occurrences of the given words in all documents, and the number of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(hashes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        total = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for _, _, data, bounds in blocks(batch.column(0)):
                found = words(data, bounds, ALPHANUMERIC).hashes
                place = np.minimum(np.searchsorted(known, found), len(known) - 1)
                total[:-1] += np.bincount(place[known[place] == found], minlength=len(known))
                total[-1] += len(found)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["word", "n"])

    total = np.zeros(len(hashes) + 1, np.int64)
    for r in docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        total[r.word] = r.n
    return total[:-1], int(total[-1])


def chance_decay(odds: np.ndarray, shares: np.ndarray, cost: float) -> float:
    """The positive root of ``sum(share * exp(root * score)) = 1`` over the words of clean text."""
    low, high = 1e-3, 50.0
    rest = 1 - shares.sum()
    for _ in range(80):
        half = (low + high) / 2
        grown = (shares * np.exp(np.minimum(half * (odds - cost), 500))).sum() + rest * np.exp(-half * cost)
        low, high = (half, high) if grown < 1 else (low, half)
    return low


def fit_line(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and level of a logistic line, by Newton steps with a weak pull to zero."""
    x = np.stack([evidence, np.ones(len(evidence))], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        slope = x.T @ (labels - p) - 1e-3 * line
        line = line + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    return float(max(line[0], 0.0)), float(line[1])


def fit_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn from at most ``sample_rows`` labelled documents and the word frequencies of all ``docs``."""
    sample = labelled_texts(docs, labels, label, sample_rows)
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    rows = word_documents(sample).toArrow().sort_by("word") if toxic and clean else None
    if rows is None or not len(rows):
        return Lexicon(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 0.0, float(np.log((toxic + 0.5) / (clean + 0.5))))
    hashes = rows["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    hashes, in_toxic, n = hashes[order], rows["toxic"].to_numpy()[order], rows["n"].to_numpy()[order]
    seen, all_words = corpus_counts(docs, hashes)
    # The prior: as many documents with the word as its corpus frequency would give on average.
    weight = PRIOR_SHARE * (toxic + clean)
    prior = np.clip(seen / max(all_words, 1) * weight, 0.5, max(weight / 2, 0.5))
    with_word = np.stack([in_toxic, n - in_toxic]) + prior
    without = np.maximum(np.array([[toxic], [clean]]) + weight - with_word, 0.5)
    odds = np.log(with_word / without)
    odds = odds[0] - odds[1]
    odds = np.maximum(odds - 2 * np.sqrt((1 / with_word).sum(axis=0)), 0.0)
    telling = odds > WORD_COST
    in_clean = seen / max(all_words, 1) * (n - in_toxic + 0.5) / (n + 1)  # share of each word in clean text
    hashes, odds = hashes[telling], odds[telling]
    table = Lexicon(hashes, odds, chance_decay(odds, in_clean[telling], WORD_COST), 1.0, 1.0, 0.0)
    best = best_segments(sample.select("label", "text"), table).toArrow()
    score, n_words, truth = (best[c].to_numpy().astype(float) for c in ("score", "n_words", "label"))
    # K makes the median best segment of clean texts with any segment as frequent as it is.
    hit = (truth == 0) & (score > 0)
    if hit.any():
        table = table._replace(scale=float(np.median(np.log(2) * np.exp(np.minimum(table.decay * score[hit], 500)) / n_words[hit])))
    evidence = np.where(score > 0, table.decay * score - np.log(table.scale * np.maximum(n_words, 1)), 0.0)
    slope, level = fit_line(np.maximum(evidence, 0.0), truth)
    return table._replace(slope=slope, level=level)


def best_segments(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(lexicon)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(word_scores(batch.column(1), shared.value.hashes, shared.value.odds, WORD_COST))
            top = [max((s for _, _, s in runs), default=0.0) for _, runs in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array(top, pa.float64())], names=["label", "n_words", "score"])

    return rows.mapInArrow(best, "label int, n_words long, score double")


def toxic_passages(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` (0 to 1, higher for likelier toxic) and the toxic ``segments``."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for batch in batches:
            scores, passages = [], []
            for n, runs in word_scores(batch.column(1), table.hashes, table.odds, WORD_COST):
                scores.append(table.probability(max((s for _, _, s in runs), default=0.0), n))
                passages.append([{"first_word": a, "end_word": b, "score": s} for a, b, s in runs if table.chance(s, n) < EXPECTED])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)], names=["doc_id", "score", "segments"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, score double, segments {SEGMENTS}")
