"""Words and shingles of many texts at once, as numpy arrays.

Texts arrive as Arrow string columns.  Their UTF-8 bytes already lie end to
end in one buffer, so words are found, lower-cased and hashed for a whole
block of documents with array operations instead of a loop over words.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return; A-Z are lower-cased and nothing else is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32

# One random 64-bit value per byte, and an odd base for the positions.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a one-to-one mapping)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class _Powers:
    """Powers of a base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = np.ones(1, dtype=np.uint64)
        self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                factors = np.full(size, base, dtype=np.uint64)
                factors[0] = 1
                setattr(self, name, np.multiply.accumulate(factors))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


@dataclass
class Block:
    """Texts that lie end to end in ``data``; text i is data[offsets[i]:offsets[i+1]]."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and each text's offsets.

    Null texts count as empty.
    """
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into runs of whole texts of about ``size`` bytes."""
    if len(column) == 0:
        return
    data, offsets = text_bytes(column)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        part = offsets[first:last + 1]
        yield Block(data[part[0]:part[-1]], part - part[0], first)
        first = last


def byte_runs(data: np.ndarray, k: int) -> np.ndarray:
    """The hash of the ``k`` bytes at each position that has as many behind it."""
    n = len(data)
    if n < k:
        return np.zeros(0, dtype=np.uint64)
    up, down = _POWERS.get(n)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up, out=total[1:])
    return mix((total[k:] - total[:-k]) * down[:n - k + 1])


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for each byte range start[i]:end[i]."""
    up, down = _POWERS.get(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[:-1], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def places(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places in the ranges that begin at ``start``, one range after the other."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) + np.repeat(start - before, length)


def binary(data: np.ndarray, length: np.ndarray) -> pa.Array:
    """Cut bytes that lie end to end into an Arrow binary column of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def gather(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The byte ranges start[i]:end[i] of ``data`` as an Arrow binary column."""
    return binary(data[places(start, end - start)], end - start)


@dataclass
class Words:
    """The words of a block: byte range, hash, and the first word of each text."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    offsets: np.ndarray


def words(block: Block) -> Words:
    """Find and hash the words of every text in a block."""
    data = block.data
    n = len(data)
    if n == 0:
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, none.astype(np.uint64), np.zeros(len(block) + 1, dtype=np.int64))
    inside = ~_IS_SPACE[data]
    edge = np.empty(n + 1, dtype=bool)
    edge[0] = edge[n] = True
    edge[1:n] = inside[1:] != inside[:-1]
    edge[block.offsets] = True
    edges = np.flatnonzero(edge)
    keep = inside[edges[:-1]]
    start, end = edges[:-1][keep], edges[1:][keep]
    return Words(start, end, hash_ranges(_LOWER[data], start, end), np.searchsorted(start, block.offsets))


def runs(value: np.ndarray, offsets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash each run of ``k`` words inside a text.

    Returns one hash per word position and whether the run starting there
    ends within the same text.  Hashes where it does not are meaningless.
    """
    n = len(value)
    out = np.zeros(n, dtype=np.uint64)
    factor = 1
    for i in range(min(k, n)):
        factor = factor * _BASE % (1 << 64)
        out[:n - i] += value[i:] * np.uint64(factor)
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(n)
    return mix(out), left >= k
