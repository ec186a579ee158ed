"""SentencePiece encoding and decoding of whole text columns, with the source bytes of every piece.

1. A text is normalised by the longest prefix: at each place the compiled character map of the model gives
   the longest source string that it knows, and what stands for it.  Each normalised character keeps the
   source byte that it came from.
2. Normalised text is cut before each run of word marks.  No piece reaches across such a place, so every
   part is merged on its own, best-scored pair first, and is remembered.  Characters without a piece become
   one piece per byte.
3. The pieces' lengths lead back through the kept places to the byte range of the source that each stands
   for.  Of a character in byte pieces, the last one has the range.

Rows: null text counts as empty, gives no pieces and decodes to empty text.  Repeated rows stay.  Only
pair-merging models with byte pieces and without user-defined symbols are read; others raise an error.
"""

from __future__ import annotations

import heapq
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from .wordbytes import blocks

MARK = "▁"  # stands for a space in pieces
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6  # kinds of pieces
PARTS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_PARTS = 100_000
LONG_PART = 200

CODED = "doc_id long, n_tokens long, token_ids array<int>, starts array<int>, ends array<int>, text string"


class CharacterMap:
    """Source strings and their replacements, as models store them: a double-array trie, then the replacements."""

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if size else ()
        self.targets = compiled[4 + size :]

    @staticmethod
    def children(unit: int) -> int:
        return unit >> 10 << ((unit & 1 << 9) >> 6)

    def longest(self, source: bytes, at: int) -> tuple[int, str] | None:
        """Length of the longest known string at a place of ``source``, and its replacement."""
        units, found = self.units, None
        node = self.children(units[0])
        for place in range(at, len(source)):
            node ^= source[place]
            unit = units[node]
            if unit & (1 << 31 | 0xFF) != source[place]:
                break
            node ^= self.children(unit)
            if unit >> 8 & 1:
                found = place + 1 - at, units[node] & (1 << 31) - 1
        if found is None:
            return None
        end = self.targets.index(b"\0", found[1])
        return found[0], self.targets[found[1] : end].decode()


class PieceModel:
    """Encoder and decoder of one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        spec = model_format.ModelProto.FromString(model)
        rules, trained = spec.normalizer_spec, spec.trainer_spec
        kinds = [p.type for p in spec.pieces]
        pieces = [p.piece for p in spec.pieces]
        self.numbers = {p: i for i, (p, kind) in enumerate(zip(pieces, kinds)) if kind == NORMAL}
        if trained.model_type != trained.BPE or kinds.count(BYTE) != 256 or not {*kinds} <= {NORMAL, UNKNOWN, CONTROL, BYTE} or not rules.escape_whitespaces:
            raise ValueError("the model must merge pairs, mark spaces, have byte pieces and no user-defined symbols")
        if trained.treat_whitespace_as_suffix or any(re.search(f"[^{MARK}]{MARK}", p) for p in self.numbers):
            raise ValueError("a piece reaches across the start of a word")
        self.map = CharacterMap(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # Of two pairs, the one with the better score goes first; equal scores share a rank.
        scores = {s: k for k, s in enumerate(sorted({spec.pieces[i].score for i in self.numbers.values()}, reverse=True))}
        self.ranks = {p: scores[spec.pieces[i].score] for p, i in self.numbers.items()}
        self.values = np.array([int(p[3:5], 16) if kind == BYTE else -1 for p, kind in zip(pieces, kinds)])
        self.byte_numbers = [int(np.flatnonzero(self.values == b)[0]) for b in range(256)]
        self.lengths = np.array([len(p) if kind == NORMAL else int(kind == BYTE) for p, kind in zip(pieces, kinds)])
        texts = {CONTROL: "", UNKNOWN: trained.unk_surface}
        self.surfaces = [bytes([v]) if v >= 0 else texts.get(kind, p.replace(MARK, " ")).encode() for p, kind, v in zip(pieces, kinds, self.values.tolist())]
        self.known: dict[str, list[int]] = {}

    def normalised(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text, and the source byte of each of its characters and of its end."""
        if not text:
            return "", np.zeros(1, np.int64)
        if self.map is None and not self.squeeze:
            source = np.frombuffer(text.encode(), np.uint8)
            places = np.append(np.flatnonzero(source & 0xC0 != 0x80), len(source))
            return MARK * self.prefix + text.replace(" ", MARK), np.concatenate([places[: int(self.prefix)], places])
        source, at, letters, places = text.encode(), 0, [], []
        while self.squeeze and at < len(source) and (found := self._target(source, at))[1] == " ":
            at += found[0]
        if self.prefix and at < len(source):
            letters, places = [" "], [at]
        while at < len(source):
            width, target = self._target(source, at)
            for letter in target:
                if not (self.squeeze and letter == " " and (not letters or letters[-1] == " ")):
                    letters.append(letter)
                    places.append(at)
            at += width
        places.append(at)
        if self.squeeze and letters and letters[-1] == " ":
            letters.pop()
            places.pop()
        return "".join(letters).replace(" ", MARK), np.array(places)

    def _target(self, source: bytes, at: int) -> tuple[int, str]:
        """Length of the source string at a place, and what stands for it: an unknown character for itself."""
        if self.map and (found := self.map.longest(source, at)):
            return found
        width = 1 + sum(source[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
        return width, source[at : at + width].decode()

    def merge(self, part: str) -> list[str]:
        """Pieces of one part of normalised text, before bytes are used."""
        ranks = self.ranks.get
        letters = list(part)
        if len(letters) > LONG_PART:
            return self._merge_long(letters)
        none = len(self.ranks)
        pairs = [ranks(a + b, none) for a, b in zip(letters, letters[1:])]
        while pairs and (least := min(pairs)) < none:
            at = pairs.index(least)
            letters[at] += letters[at + 1]
            del letters[at + 1], pairs[at]
            if at:
                pairs[at - 1] = ranks(letters[at - 1] + letters[at], none)
            if at < len(pairs):
                pairs[at] = ranks(letters[at] + letters[at + 1], none)
        return letters

    def _merge_long(self, letters: list[str]) -> list[str]:
        """The same merges from a heap, for parts of any length."""
        n, ranks = len(letters), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(ranks[a + b], i, a + b) for i, (a, b) in enumerate(zip(letters, letters[1:])) if a + b in ranks]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if j >= n or not letters[i] or letters[i] + letters[j] != joined:
                continue  # one of the two has been merged since
            letters[i], letters[j] = joined, ""
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and letters[a] + letters[b] in ranks:
                    heapq.heappush(heap, (ranks[letters[a] + letters[b]], a, letters[a] + letters[b]))
        return [x for x in letters if x]

    def _ids(self, part: str) -> list[int]:
        found: list[int] = []
        for piece in self.merge(part):
            number = self.numbers.get(piece)
            found += [number] if number is not None else [self.byte_numbers[b] for b in piece.encode()]
        if len(part) <= LONG_PART:
            if len(self.known) >= REMEMBERED_PARTS:
                self.known.clear()
            self.known[part] = found
        return found

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Piece numbers of a text, and the first and end byte of the source of each."""
        normal, places = self.normalised(text or "")
        if MARK * 2 in normal:
            parts = PARTS.findall(normal)
        else:
            head, *rest = normal.split(MARK)
            parts = [head] * bool(head) + [MARK + p for p in rest]
        known, found = self.known.get, []
        for part in parts:
            found += known(part) or self._ids(part)
        ids = np.array(found, np.int32)
        # Continuation bytes follow the first piece of a character; only its last piece moves on.
        value = self.values[ids]
        inner = (value[1:] >= 0x80) & (value[1:] < 0xC0)
        length = self.lengths[ids]
        length[:-1][inner] = 0
        end = np.cumsum(length)
        return ids, places[end - length], places[end]

    def decode(self, ids: list[int]) -> str:
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode("utf-8", "replace")
        return text.lstrip(" ") if self.squeeze else text.removeprefix(" ") if self.prefix else text


@lru_cache(maxsize=2)
def worker_model(model: bytes) -> PieceModel:
    """The coder of a Python worker, which keeps its remembered parts from task to task."""
    return PieceModel(model)


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Pieces of each text of ``docs`` for the model file at ``path``, and the text that they decode to.

    Returns ``doc_id``, ``n_tokens``, ``token_ids``, ``starts`` and ``ends`` (the UTF-8 bytes of the source that
    each piece stands for) and ``text``, decoded from the ids.
    """
    with open(path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = worker_model(shared.value)
        for batch in batches:
            for row, end, _, _ in blocks(batch.column(1)):
                coded = [model.encode(text.as_py()) for text in batch.column(1)[row:end]]
                sizes = [len(c[0]) for c in coded]
                offsets = pa.array(np.cumsum([0, *sizes]), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([c[k] for c in coded]), pa.int32())) for k in range(3)]
                texts = [model.decode(c[0].tolist()) for c in coded]
                columns = [batch.column(0)[row:end], pa.array(sizes, pa.int64()), *lists, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in CODED.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, CODED)
