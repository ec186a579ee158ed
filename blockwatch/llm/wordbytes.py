"""Words of whole text columns as 64-bit hashes, computed on the UTF-8 bytes of an Arrow batch.

Documents of a batch lie one behind the other in Arrow's buffer, so a few numpy passes split and hash
all of them without a Python object per word.  A batch is cut into blocks of whole documents of about
``BLOCK`` bytes, which bounds memory; one longer document makes one longer block.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK = 1 << 19

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_2 = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes of the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


# Everything but ASCII white space; and letters, digits and all non-ASCII characters.
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))
ALPHANUMERIC = byte_class((ord("0"), ord("9")), (ord("a"), ord("z")), (0x80, 0xFF))


@lru_cache(maxsize=4)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, for blocks of up to ``n`` bytes."""
    base = 0x5851F42D4C957F2D
    both = []
    for b in (base, pow(base, -1, 1 << 64)):
        row = np.full(n, b, dtype=np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def powers_for(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``powers`` at the next power of two, so that few sizes are kept."""
    return powers(max(BLOCK, 1 << max(0, int(n)).bit_length()) + 1)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """``p`` with ``p[j] - p[i]`` the hash of ``data[i:j]`` times the base to the power ``i``."""
    out = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers_for(len(data))[0][: len(data)], out=out[1:])
    return out


def give_back_memory() -> None:
    """Return freed memory to the system.

    Python workers stay alive between tasks, and what one stage has freed but kept would lack in the next.
    """
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def blocks(column: pa.Array, size: int = BLOCK) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks: first row, end row, their bytes, and each row's start and end in them.

    Null rows count as empty.  Memory that the blocks have used goes back to the system after the last one.
    """
    column = column.cast(pa.binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + n + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, n)
        yield row, end, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end
    give_back_memory()


class Words(NamedTuple):
    """Words of a block: hash, first byte and end byte of each, and the number of words before each row."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    before: np.ndarray


def words(data: np.ndarray, bounds: np.ndarray, letters: np.ndarray) -> Words:
    """Split lower-cased (A-Z) rows into maximal runs of the bytes in ``letters`` and hash each run."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(bounds), dtype=np.int64))
    low = LOWER[data]
    inside = letters[low]
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    total = prefix_hashes(low)
    hashes = (total[ends] - total[starts]) * powers_for(len(data))[1][starts]
    return Words(mix(hashes + (ends - starts).astype(np.uint64) * MULTIPLIER), starts, ends, np.searchsorted(starts, bounds))


def shingle_sets(split: Words, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each row's runs of ``width`` words; of all its words if there are fewer."""
    runs = split.hashes
    for k in range(1, width):
        runs = mix(runs[:-1] * MIX_1 + (split.hashes[k:] ^ MULTIPLIER)) if len(runs) > 1 else runs[:0]
    sets = []
    for first, end in zip(split.before[:-1], split.before[1:]):
        if end - first >= width:
            sets.append(np.unique(runs[first : end - width + 1]))
        elif end > first:
            whole = split.hashes[first : first + 1]
            for k in range(first + 1, end):
                whole = mix(whole * MIX_1 + (split.hashes[k : k + 1] ^ MULTIPLIER))
            sets.append(whole)
        else:
            sets.append(runs[:0])
    return sets
