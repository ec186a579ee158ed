"""Language of texts by a small bidirectional gated recurrent network over bytes.

The network is trained here, in numpy, by backpropagation through time on windows of a bounded sample of
labelled texts; a text shorter than a window is repeated until it fills one.  Whole texts are cut into windows of ``WINDOW`` bytes; both directions read each window, every
byte gets language probabilities, and their mean over all bytes of a text is the text's.  Windows of many
texts are read side by side, longest first, so a step of the recurrence is one small matrix product.

Rows: null texts and texts without a letter are ``und`` with score 0, as are all texts if nothing is labelled.
Repeated rows stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordbytes import blocks

WINDOW = 128
TOGETHER = 2048
UNITS = 8
SAMPLE_ROWS = 3000
SAMPLE_WINDOWS = 4
STEPS = 260
TRAINED_WINDOW = 48
UNKNOWN = "und"


class Network(NamedTuple):
    """Weights: one input column per byte and recurrent rows for each direction, and the output layer."""

    languages: list[str]
    inputs: list[np.ndarray]  # 3 * UNITS by 256: update gate, reset gate, candidate
    recurrent: list[np.ndarray]  # 3 * UNITS by UNITS
    output: np.ndarray  # languages by 2 * UNITS + 1


def gate(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def step(x: np.ndarray, recurrent: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of the recurrence for all columns: the new state, both gates, the candidate, and its recurrent part."""
    units = len(state)
    pulled = recurrent @ state
    gates = gate(x[: 2 * units] + pulled[: 2 * units])
    candidate = np.tanh(x[2 * units :] + gates[units:] * pulled[2 * units :])
    return candidate + gates[:units] * (state - candidate), gates, candidate, pulled[2 * units :]


def forward(net: Network, windows: np.ndarray) -> tuple[np.ndarray, list]:
    """States of both directions at every byte of equally long windows (time by rows), and what learning needs."""
    length, rows = windows.shape
    units = net.recurrent[0].shape[1]
    states, kept = np.zeros((length, 2 * units, rows), np.float32), []
    for way, times in enumerate((range(length), range(length - 1, -1, -1))):
        state, trail = np.zeros((units, rows), np.float32), []
        for t in times:
            before = state
            state, *parts = step(net.inputs[way][:, windows[t]], net.recurrent[way], state)
            states[t, way * units : (way + 1) * units] = state
            trail.append((t, before, *parts))
        kept.append(trail)
    return states, kept


def softmax(x: np.ndarray, axis: int) -> np.ndarray:
    x = np.exp(x - x.max(axis=axis, keepdims=True))
    return x / x.sum(axis=axis, keepdims=True)


def gradients(net: Network, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    states, kept = forward(net, windows)
    length, rows = windows.shape
    units = net.recurrent[0].shape[1]
    error = softmax(np.einsum("lu,tur->tlr", net.output[:, :-1], states) + net.output[None, :, -1:], 1)
    error[:, truth, np.arange(rows)] -= 1
    error /= length * rows
    output = np.concatenate([np.einsum("tlr,tur->lu", error, states), error.sum(axis=(0, 2))[:, None]], axis=1)
    pull = np.einsum("lu,tlr->tur", net.output[:, :-1], error)
    inputs, recurrent = [], []
    for way, trail in enumerate(kept):
        d_in, d_rec = np.zeros_like(net.inputs[way]), np.zeros_like(net.recurrent[way])
        later = np.zeros((units, rows), np.float32)
        for t, before, gates, candidate, pulled in reversed(trail):
            d = later + pull[t, way * units : (way + 1) * units]
            update, reset = gates[:units], gates[units:]
            d_candidate = d * (1 - update) * (1 - candidate**2)
            d_x = np.concatenate([d * (before - candidate) * update * (1 - update), d_candidate * pulled * reset * (1 - reset), d_candidate])
            d_h = np.concatenate([d_x[: 2 * units], d_candidate * reset])
            d_rec += d_h @ before.T
            for unit in range(3 * units):
                d_in[unit] += np.bincount(windows[t], weights=d_x[unit], minlength=256)
            later = d * update + net.recurrent[way].T @ d_h
        inputs.append(d_in)
        recurrent.append(d_rec)
    return [*inputs, *recurrent, output]


def train(windows: np.ndarray, truth: np.ndarray, languages: list[str], steps: int = STEPS) -> Network:
    """Fit a network to windows (rows by time) with Adam, from a fixed start."""
    rng = np.random.default_rng(1)
    shapes = [(3 * UNITS, 256)] * 2 + [(3 * UNITS, UNITS)] * 2 + [(len(languages), 2 * UNITS + 1)]
    weights = [rng.normal(0, 0.3, s).astype(np.float32) for s in shapes]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for turn in range(1, steps + 1):
        rows = rng.integers(0, len(windows), 192)
        net = Network(languages, weights[:2], weights[2:4], weights[4])
        rate = 0.03 * min(1.0, 2 * (1 - turn / (steps + 1)))
        for k, g in enumerate(gradients(net, windows[rows].T, truth[rows])):
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            moved = rate * (mean[k] / (1 - 0.9**turn)) / (np.sqrt(square[k] / (1 - 0.99**turn)) + 1e-8)
            weights[k] = (weights[k] - moved).astype(np.float32)
    return Network(languages, weights[:2], weights[2:4], weights[4])


def fit_network(docs: DataFrame, label: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Network | None:
    """Train on windows of at most ``sample_rows`` documents with a label; None if there are none."""
    known = docs.where(F.col(label).isNotNull() & F.col("text").rlike(r"\p{L}"))
    chosen = known.select(F.col("doc_id").alias("id"), F.col(label).cast("string").alias("truth")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    filled = F.expr(f"if(octet_length(text) < {TRAINED_WINDOW}, repeat(concat(text, ' '), {TRAINED_WINDOW} div (octet_length(text) + 1) + 1), text)")
    part = F.col("filled").cast("binary")
    starts = [F.substring(part, F.floor((F.octet_length("filled") - TRAINED_WINDOW) * k / SAMPLE_WINDOWS).cast("int") + 1, F.lit(TRAINED_WINDOW)) for k in range(SAMPLE_WINDOWS)]
    rows = known.select("doc_id", filled.alias("filled")).join(F.broadcast(chosen), F.col("doc_id") == F.col("id")).select("id", "truth", F.explode(F.array(*starts)).alias("bytes")).orderBy("id", "bytes").collect()
    languages = sorted({r.truth for r in rows})
    if not languages:
        return None
    windows = np.frombuffer(b"".join(bytes(r.bytes) for r in rows), np.uint8).reshape(-1, TRAINED_WINDOW).astype(np.int64)
    return train(windows, np.array([languages.index(r.truth) for r in rows]), languages)


class Reader:
    """Runs one direction of a trained network over many windows, in memory that is set aside once.

    The gates' weights are halved, as a logistic gate is ``0.5 + 0.5 * tanh(x / 2)``.
    """

    def __init__(self, inputs: np.ndarray, recurrent: np.ndarray):
        self.units = recurrent.shape[1]
        halves = np.repeat([0.5, 1.0], [2 * self.units, self.units]).astype(np.float32)[:, None]
        self.inputs, self.recurrent = inputs * halves, recurrent * halves
        self.input, self.pulled = (np.empty((3 * self.units, TOGETHER), np.float32) for _ in range(2))

    def step(self, symbols: np.ndarray, state: np.ndarray) -> None:
        """Move ``state`` (units by rows) on by one byte of each row, in place."""
        n, units = len(symbols), self.units
        x, pulled = (a.reshape(-1)[: 3 * units * n].reshape(3 * units, n) for a in (self.input, self.pulled))
        np.take(self.inputs, symbols, axis=1, out=x, mode="clip")
        np.matmul(self.recurrent, state, out=pulled)
        gates, candidate, pull = x[: 2 * units], x[2 * units :], pulled[2 * units :]
        gates += pulled[: 2 * units]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        pull *= gates[units:]
        candidate += pull
        np.tanh(candidate, out=candidate)
        state -= candidate
        state *= gates[:units]
        state += candidate


def byte_probabilities(net: Network, readers: list[Reader], data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of the language probabilities of all bytes of each window; windows come longest first."""
    units, rows, length = readers[0].units, len(starts), int(sizes[0])
    active = np.searchsorted(-sizes, -np.arange(length), side="left")  # windows with a byte at each time
    symbols = [data[starts[:n] + t] for t, n in enumerate(active)]
    state, before = np.zeros((units, rows), np.float32), []
    for now in symbols:
        state = state if len(now) == state.shape[1] else state[:, : len(now)].copy()
        readers[0].step(now, state)
        before.append(net.output[:, :units] @ state)
    total, state = np.zeros((len(net.languages), rows), np.float32), np.zeros((units, 0), np.float32)
    for now in reversed(symbols):
        n = len(now)
        if n > state.shape[1]:
            state = np.concatenate([state, np.zeros((units, n - state.shape[1]), np.float32)], axis=1)
        readers[1].step(now, state)
        likely = before.pop()
        likely += net.output[:, units:-1] @ state
        likely += net.output[:, -1:]
        np.exp(likely, out=likely)
        likely /= likely.sum(axis=0)
        total[:, :n] += likely
    return total


def text_probabilities(net: Network, column: pa.Array) -> np.ndarray:
    """Mean language probabilities over all bytes of each row; zeros for rows without any."""
    out = np.zeros((len(column), len(net.languages)))
    readers = [Reader(i, r) for i, r in zip(net.inputs, net.recurrent)]
    for row, end, data, bounds in blocks(column):
        sizes = np.diff(bounds)
        pieces = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(end - row), pieces)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = bounds[owner] + number * WINDOW
        widths = np.minimum(WINDOW, bounds[owner + 1] - starts)
        order = np.argsort(-widths, kind="stable")
        for first in range(0, len(order), TOGETHER):
            some = order[first : first + TOGETHER]
            np.add.at(out, row + owner[some], byte_probabilities(net, readers, data, starts[some], widths[some]).T)
        out[row:end] /= np.maximum(sizes, 1)[:, None]
    return out


def languages(docs: DataFrame, net: Network | None) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and its ``score``, from 0 to 1."""
    if net is None:
        return docs.select(F.col("doc_id").cast("long"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = text_probabilities(shared.value, batch.column(1))
            lettered = batch.column(2).to_numpy(zero_copy_only=False).astype(bool)
            best = [shared.value.languages[k] if ok else UNKNOWN for k, ok in zip(found.argmax(axis=1), lettered)]
            score = np.where(lettered, np.minimum(found.max(axis=1), 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(best, pa.string()), pa.array(score)], names=["doc_id", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    return docs.select(F.col("doc_id").cast("long"), "text", lettered).mapInArrow(label, "doc_id long, lang_pred string, score double")
