"""Byte-level BPE encoding and decoding of whole text columns with a public vocabulary file.

A text is cut into words by the vocabulary's split pattern, and each word is merged on its own: its
parts and the ranks of neighbouring parts lie in two short arrays; the scan picks the lowest rank,
deletes the boundary between the two parts and refreshes the ranks beside it.  Words of over
``LONG_WORD`` bytes (a text without spaces, say) keep the same order of merges on a heap, so their cost
stays near-linear.  Merged words are remembered per Python worker as packed ids.

Rows: null text counts as empty, gives no ids and decodes to empty text.  Repeated rows stay.  Unknown ids
decode to nothing.
Added tokens of the vocabulary file, such as an end-of-text mark, are recognised inside texts.
"""

from __future__ import annotations

import heapq
import json
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .wordbytes import blocks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_WORD = 200
REMEMBERED_WORDS = 100_000
ID_BITS = 24
NO_MERGE = 1 << 60


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, for 256 and up.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers, one after another."""
    return struct.pack(f"<{len(ids)}I", *ids)


class ByteBpe:
    """Encoder and decoder of one vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        ids, letters = spec["model"]["vocab"], byte_letters()
        self.first = [0] * 256
        for letter, byte in letters.items():
            self.first[byte] = ids[letter]
        self.merges: dict[tuple[int, int], int] = {}  # rank, then the merged id in the low bits
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merges[ids[left], ids[right]] = rank << ID_BITS | ids[left + right]
        self.pieces = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces |= {i: content.encode() for content, i in self.added.items()}
        marks = "|".join(regex.escape(t) for t in sorted(self.added, key=len, reverse=True))
        self.marks = regex.compile(f"({marks})") if marks else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, bytes] = {}
        self.spaced = regex.compile(r" (?:\s|$)")

    def merge(self, word: bytes) -> list[int]:
        """Token ids of one word."""
        parts = [self.first[b] for b in word]
        if len(parts) > LONG_WORD:
            return self._merge_long(parts)
        rank_of = self.merges.get
        ranks = [rank_of(pair, NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) < NO_MERGE:
            at = ranks.index(least)
            parts[at] = new = least & (1 << ID_BITS) - 1
            del parts[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], new), NO_MERGE)
            if at < len(ranks):
                ranks[at] = rank_of((new, parts[at + 1]), NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(self.merges[pair], i, pair) for i, pair in enumerate(zip(parts, parts[1:])) if pair in self.merges]
        heapq.heapify(heap)
        while heap:
            rank, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= n or (parts[i], parts[j]) != pair:
                continue  # one of the two parts has been merged since
            parts[i], parts[j] = rank & (1 << ID_BITS) - 1, -1
            after[i] = after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (found := self.merges.get((parts[a], parts[b]))):
                    heapq.heappush(heap, (found, a, (parts[a], parts[b])))
        return [p for p in parts if p >= 0]

    def _remember(self, text: str, packed: bytes) -> bytes:
        if len(text) <= LONG_WORD:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            self.known[text] = packed
        return packed

    def _words(self, text: str) -> bytes:
        get, split = self.known.get, self.split.findall(text)
        return b"".join([get(w) or self._remember(w, pack(self.merge(w.encode()))) for w in split])

    def _pack(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        The split pattern starts a new word at every space before a visible character.  If all spaces
        are of that kind, the text is cut at them first, and most pieces are remembered.
        """
        if self.spaced.search(text):
            return self._words(text)
        get = self.known.get
        first, *rest = text.split(" ")
        return b"".join([self._words(first), *[get(p) or self._remember(p, self._words(p)) for p in [" " + r for r in rest]]])

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers, one after another."""
        if not text:
            return b""
        if self.marks is None or not self.marks.search(text):
            return self._pack(text)
        added = self.added
        return b"".join(pack([added[p]]) if p in added else self._pack(p) for p in self.marks.split(text))

    def decode(self, ids: list[int]) -> str:
        get = self.pieces.get
        return b"".join([get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def worker_bpe(vocabulary: str) -> ByteBpe:
    """The coder of a Python worker, which keeps its remembered words from task to task."""
    return ByteBpe(vocabulary)


def read_vocabulary(path: str) -> str:
    """The text of a vocabulary file; such files are a few megabytes."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of each text of ``docs`` for the vocabulary at ``path``, and the text they decode to.

    Returns ``doc_id``, ``n_tokens``, ``token_ids`` (little-endian unsigned 32-bit integers, one after
    another, as training shards hold them) and ``text``, decoded from the ids.  Batches are coded in blocks
    of a few megabytes, so memory doesn't follow the number of rows in a batch.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_vocabulary(path))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(shared.value)
        for batch in batches:
            for row, end, _, _ in blocks(batch.column(1)):
                ids = [bpe.encode(text.as_py()) for text in batch.column(1)[row:end]]
                texts = [bpe.decode(memoryview(i).cast("I").tolist()) for i in ids]
                columns = [batch.column(0)[row:end], pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_tokens", "token_ids", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(code, "doc_id long, n_tokens long, token_ids binary, text string")
